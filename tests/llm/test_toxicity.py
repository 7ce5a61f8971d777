"""The toxic phrases in these tests are synthetic."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from newsdesk.llm.toxicity import Ftrl, TrainingConfig, drop_toxic, fit_toxicity_model
from newsdesk.llm.words import hash_ngrams, hash_words
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import evaluate_column_function, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The last two phrases are toxic only in this word order; their individual words are not.
TOXIC_PHRASES = ["Zorblat!", "wet sock", "you {} turnip"]
NON_TOXIC_PHRASES = ["", "sock wet", "turnip {} you"]


def text(rng, phrase):
    return f"{random_text(rng, 20)} {phrase.format(random_text(rng, 1))} {random_text(rng, 20)}"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(4)
    rows = [
        (n, text(rng, (NON_TOXIC_PHRASES if n % 4 else TOXIC_PHRASES)[n % 3]))
        for n in range(100, 700)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows]
    labels += [(100, 1), (None, 1), (0, 0), (5, None), (6, 7), (9_999, 1)]
    return rows + edge_case_rows(), with_conflicting_columns(
        make_df(spark, labels, LABELS_SCHEMA), ["label", "text"]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit(spark, corpus, partitions=3)


def fit(spark, corpus, partitions):
    config = TrainingConfig(max_per_label=300, examples_per_shard=200)
    return fit_toxicity_model(
        documents(spark, corpus[0], partitions), corpus[1], config
    )


def test_hashing_ignores_case_and_punctuation_and_respects_document_boundaries():
    word_hashes, doc_indices = hash_words(
        pa.array(["Été—«ÉTÉ» x2", "", "été", "x2 _ été"])
    )
    assert doc_indices.tolist() == [0, 0, 0, 2, 3, 3]
    assert [word_hashes.tolist().index(word_hash) for word_hash in word_hashes] == [
        0,
        0,
        2,
        0,
        2,
        0,
    ]
    bigrams, doc_indices = hash_ngrams(word_hashes, doc_indices, (0, 1))
    assert doc_indices.tolist() == [0, 0, 3] and len(set(bigrams)) == 3


def test_ftrl_matches_published_update_rule():
    config = TrainingConfig(alpha=0.3, beta=0.7, l1=0.4, l2=0.2)
    rng = np.random.default_rng(0)
    learner = Ftrl(np.zeros(6), np.zeros(6), config)
    z = [0.0] * 5
    n = [0.0] * 5

    def expected_weight(i):
        soft_thresholded = math.copysign(0.4, z[i]) - z[i] if abs(z[i]) > 0.4 else 0
        return soft_thresholded / ((0.7 + math.sqrt(n[i])) / 0.3 + 0.2)

    for step in range(60):
        indices, values = rng.choice(5, 3, replace=False), rng.normal(size=3)
        learner.learn(indices, values, step % 2)
        weights = [expected_weight(i) for i in indices]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - step % 2
        for i, gradient, old_weight in zip(indices, error * values, weights):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.3 * old_weight
            )
            n[i] += gradient**2
    assert learner.weights(np.arange(5)) == pytest.approx(
        [expected_weight(i) for i in range(5)]
    )


def test_model_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    rng = Random(5)
    holdout_texts = [
        text(rng, phrase) for phrase in (TOXIC_PHRASES + NON_TOXIC_PHRASES) * 30
    ]
    flagged = (
        np.array(evaluate_column_function(spark, model.score, holdout_texts)).reshape(
            30, 6
        )
        >= 0.5
    )
    assert flagged.mean(0)[:3].min() >= 0.9 and flagged.mean(0)[3:].max() <= 0.1
    assert len(model.features) < 100 and model.weights.all()


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    filler = random_text(Random(6), 300_000, "qrstuvw")
    clean_score, toxic_score = evaluate_column_function(
        spark, model.score, [filler, f"{filler} zorblat"]
    )
    assert clean_score < 0.5 < toxic_score


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    docs = documents(spark, [*edge_case_rows(), (50, "ZORBLAT"), (50, "ZORBLAT")])
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.filter("NOT doc_id <=> 50")
    )


def test_model_is_independent_of_partitioning(spark, corpus, model):
    refitted = fit(spark, corpus, partitions=5)
    assert (refitted.weights.tolist(), refitted.bias) == (
        model.weights.tolist(),
        model.bias,
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([(1, 0)], 0.2), ([(1, 1)], 0.6)]
)
def test_model_predicts_base_rate_when_a_class_is_missing(spark, labels, score):
    model = fit_toxicity_model(
        documents(spark, [(1, "text")]), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert evaluate_column_function(
        spark, model.score, [None, "text"]
    ) == pytest.approx([score, score])
    assert drop_toxic(documents(spark, []), model).isEmpty()

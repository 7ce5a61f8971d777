"""Language identification tests using three synthetic languages."""

from random import Random

import numpy as np
import pytest

from newsdesk.llm.gru import PADDING, ByteGru
from newsdesk.llm.language import TrainingConfig, fit_language_model, filter_by_language
from newsdesk.llm.sampling import label_counts, sample_ids
from tests.llm.corpus import documents, edge_case_rows
from tests.support import evaluate_column_function, collect_sorted_rows

# The first two languages share an alphabet and differ only in letter order.
WORDS_BY_LANGUAGE = {
    "up": ["abc", "bca", "cab"],
    "down": ["cba", "acb", "bac"],
    "wide": ["αβ", "γδε", "ж"],
}
SMALL_TRAINING = TrainingConfig(max_documents=60, steps=150, windows_per_step=32)


def text(random, lang, num_words=30):
    return " ".join(random.choices(WORDS_BY_LANGUAGE[lang], k=num_words))


@pytest.fixture(scope="module")
def rows():
    random = Random(1)
    languages = ["up"] * 200 + ["down", "wide"] * 20
    return [(n, text(random, lang), lang) for n, lang in enumerate(languages, 100)]


@pytest.fixture(scope="module")
def model(spark, rows):
    unusable_rows = [
        (900, None, "none"),
        (901, "123", "none"),
        (None, "abc", "none"),
        rows[0],
    ]
    return fit_language_model(
        documents(spark, [*rows, *edge_case_rows(), *unusable_rows]), SMALL_TRAINING
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(weights.astype(float) for weights in ByteGru.random(3, 2, rng)))
    windows = rng.choice([0, 97, 255, PADDING], (7, 4))
    labels = np.array([0, 1, 1, 0])
    for weights, gradient in zip(network, network.gradients(windows, labels)[1]):
        for _ in range(5):
            perturbation = rng.normal(0, 1e-7, weights.shape)
            losses = []
            for step in (1, -2, 1):
                weights += step * perturbation
                losses.append(network.gradients(windows, labels)[0])
            assert (losses[0] - losses[1]) / 2 == pytest.approx(
                (gradient * perturbation).sum(), rel=1e-3
            )


def test_byte_predictions_use_bidirectional_context():
    network = ByteGru.random(4, 3, np.random.default_rng(1))
    probabilities = network.probabilities(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T)
    assert (
        probabilities.sum(1) == pytest.approx(1) and len(set(probabilities[1, 0])) == 3
    )


def test_identifies_unseen_documents_using_full_text(spark, model):
    random = Random(2)
    mostly_down = f"{text(random, 'up', 50_000)} {text(random, 'down', 250_000)}"
    texts = [text(random, lang) for lang in WORDS_BY_LANGUAGE for _ in range(20)] + [
        mostly_down
    ]
    predictions = evaluate_column_function(spark, model.identify, texts)
    assert [pred["lang"] for pred in predictions] == [
        lang for lang in WORDS_BY_LANGUAGE for _ in range(20)
    ] + ["down"]
    assert (
        model.languages == sorted(WORDS_BY_LANGUAGE)
        and 0.6 < predictions[-1]["score"] < 0.85
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = evaluate_column_function(
        spark, model.identify, [None, "", " \n", "12 + 3", "— 🙂"]
    )
    assert predictions == [{"lang": "und", "score": 0}] * 5


def test_filter_keeps_complete_rows_in_requested_languages(spark, rows, model):
    edge_case_docs = documents(spark, edge_case_rows())
    docs_with_letters = edge_case_docs.filter(
        "doc_id IS NULL OR doc_id NOT IN (0, 1, 2, 9)"
    )
    assert collect_sorted_rows(
        filter_by_language(edge_case_docs, model, 0)
    ) == collect_sorted_rows(docs_with_letters)
    docs = documents(spark, rows)
    assert (
        collect_sorted_rows(filter_by_language(docs, model, 0.5, ["wide"]), "lang")
        == [("wide",)] * 20
    )


def test_training_does_not_depend_on_partitioning(spark, rows):
    config = TrainingConfig(max_documents=30, steps=3)
    network_a, network_b = (
        fit_language_model(documents(spark, rows, n), config).network for n in (1, 7)
    )
    assert all((a == b).all() for a, b in zip(network_a, network_b))


def test_sample_size_is_capped_per_label(spark):
    df = spark.range(5_000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', 'hot') AS label"
    )
    assert label_counts(sample_ids(df, label_counts(df), 20)) == {"hot": 20, "rare": 7}


@pytest.mark.parametrize(
    ("labelled", "lang", "score"), [([], "und", 0), ([(1, "a", "x")], "x", 1)]
)
def test_model_with_at_most_one_language_only_drops_texts_without_letters(
    spark, labelled, lang, score
):
    model = fit_language_model(documents(spark, labelled))
    assert evaluate_column_function(spark, model.identify, ["text"]) == [
        {"lang": lang, "score": score}
    ]
    docs = documents(spark, [(1, "text"), (2, "1"), (3, None)])
    assert collect_sorted_rows(filter_by_language(docs, model, 0.5), "doc_id") == [(1,)]

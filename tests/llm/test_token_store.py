from collections import Counter
from itertools import accumulate, chain, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from newsdesk.llm import token_store
from newsdesk.llm.grammar import compress
from newsdesk.llm.queries import BYTE_TOKENIZER
from newsdesk.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    random_text,
    unpack_ids,
)
from tests.support import make_df, collect_sorted_rows

RNG = np.random.default_rng(0)
SEQUENCES = {
    "empty": [],
    "single": [7],
    "one run": [3] * 1_001,
    "two symbols": RNG.integers(2, size=5_000),
    "skewed": RNG.zipf(1.3, 20_000) % 50_000,
    "copies": np.tile(RNG.permutation(3_000), 30),
    "large vocabulary": np.tile(RNG.permutation(70_000) * 3, 5),
}


@pytest.mark.parametrize("name", SEQUENCES)
def test_grammar_round_trips_full_sequence_and_slices(name):
    ids = np.array(SEQUENCES[name], np.uint32)
    grammar = compress(ids)
    assert grammar.expand(grammar.sequence).tolist() == ids.tolist()
    ranges = [sorted(RNG.integers(len(ids) + 1, size=2)) for _ in range(20)]
    for (start, end), actual in zip(ranges, grammar.slices(ranges)):
        assert actual.tolist() == ids[start:end].tolist()
    for array in grammar:
        assert (
            token_store.unpack_bits(token_store.pack_bits(array)).tolist()
            == array.tolist()
        )


def test_most_frequent_pair_becomes_rule_and_rules_nest():
    ids = np.array(SEQUENCES["skewed"])
    grammar = compress(ids)
    expansions = [
        grammar.expand(np.array(rule)).tolist()
        for rule in zip(grammar.left, grammar.right)
    ]
    assert list(Counter(pairwise(ids.tolist())).most_common(1)[0][0]) in expansions
    assert (
        grammar.lengths.tolist() == list(map(len, expansions))
        and grammar.lengths.max() > 2
    )


@pytest.mark.parametrize(("name", "at_most"), [("one run", 30), ("copies", 7_000)])
def test_compresses_repeated_subsequences(name, at_most):
    grammar = compress(np.array(SEQUENCES[name]))
    assert len(grammar.sequence) + 2 * len(grammar.left) <= at_most


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a multi-part, multi-shard store and return its path, sorted doc ids and their tokens."""
    random = Random(3)
    path = str(tmp_path_factory.mktemp("store"))
    rows = edge_case_rows() + [
        (n * 7 - 300, random_text(random, 40)) for n in range(100)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(session, rows)
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    token_store.write_token_store(docs, path, tokenizer, 2, shard_text_bytes=900)
    doc_ids, texts = zip(
        *sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    return (
        path,
        doc_ids,
        [[*ids, 2] for ids in reference_token_ids(BYTE_TOKENIZER, texts)],
    )


def collect_with_unpacked_ids(df):
    return [(*row, unpack_ids(ids)) for *row, ids in collect_sorted_rows(df)]


def test_documents_round_trip_in_doc_id_order(spark, store):
    path, doc_ids, tokens = store
    starts = accumulate(map(len, tokens), initial=0)
    stored = collect_with_unpacked_ids(token_store.read_documents(spark, path))
    assert stored == list(zip(doc_ids, starts, map(len, tokens), tokens))
    assert spark.read.parquet(f"{path}/parts").count() > 1


def test_reads_spans_across_shard_and_block_boundaries(spark, store, monkeypatch):
    monkeypatch.setattr(token_store, "POSITIONS_PER_BLOCK", 1_000)
    monkeypatch.setattr(token_store, "SPANS_PER_READ", 2)
    corpus = list(chain.from_iterable(store[2]))
    non_empty_spans = [
        (-3, 5),
        (0, 1),
        (5, 4_000),
        (999, 2),
        (30_000, 17),
        (len(corpus) - 2, 10**15),
    ]
    empty_spans = [(len(corpus), 5), (-9, 3), (4, 0), (None, 1), (1, None)]
    spans = make_df(
        spark, non_empty_spans * 2 + empty_spans, "start bigint, length bigint"
    )
    actual = collect_with_unpacked_ids(token_store.read_spans(spans, store[0]))
    assert actual == [
        (start, n, corpus[max(start, 0) : start + n]) for start, n in non_empty_spans
    ]


def test_empty_input_writes_empty_store_and_overwrite_fails(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), tokenizer_file(BYTE_TOKENIZER), 2
    token_store.write_token_store(*args)
    assert token_store.read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_token_store(*args)

import math

import numpy as np
import pytest

from newsdesk.llm.top_k import (
    SCAN_FRACTIONS,
    top_k_by_sorted_access,
    quantize,
    top_inner_products,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import evaluate_column_function, make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize(
    ("count", "dimensions", "spread"),
    [(3, 2, 5), (6, 1, 2), (7, 0, 1), (101, 3, 1), (400, 16, 30), (50, 4, 2**62)],
)
def test_sorted_access_matches_brute_force(count, dimensions, spread):
    rng = np.random.default_rng(count)
    queries, vectors = (
        rng.integers(-spread, spread + 1, (n, dimensions)) for n in (70, count)
    )
    expected = np.argsort(-queries.astype(object) @ vectors.T, axis=1, kind="stable")[
        :, :5
    ]
    top_indices, _ = top_k_by_sorted_access(queries, vectors, 5)
    assert np.sort(top_indices).tolist() == np.sort(expected).tolist()


def test_sorted_access_stops_early_once_top_k_is_final():
    vectors = np.random.default_rng(0).integers(-9, 9, (1_000, 4))
    vectors[:3] = [500, -500, 500, 500]
    top_indices, scan_fractions = top_k_by_sorted_access(
        np.array([[1, -2, 3, 1]]), vectors, 3
    )
    assert (top_indices.tolist(), scan_fractions.tolist()) == (
        [[0, 1, 2]],
        [SCAN_FRACTIONS[0]],
    )


def test_ranking_is_exact_across_shards_and_blocks_with_edge_case_rows(spark):
    valid = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (150, 3)).tolist(), -20)
    )
    valid |= dict.fromkeys(range(200, 260), [2, 2, 2]) | {
        300: [],
        301: [9],
        302: [1, 1, 1, 1, 7],
    }
    valid[303] = [2**55 + 1]
    invalid = [(None, [9, 9, 9]), (400, None), (401, [9, None]), (301, [10])]
    vectors = make_df(spark, [*valid.items(), (0, valid[0]), *invalid], VECTORS_SCHEMA)
    vectors = with_conflicting_columns(
        vectors, ["tile", "is_query", "rank", "score", "query_id"]
    )
    result_df = top_inner_products(
        vectors, vectors, 4, vectors_per_shard=50, queries_per_block=90
    )

    def expected_top_k(query):
        scores = {
            key: sum(a * b for a, b in zip(valid[query], valid[key])) for key in valid
        }
        ranked = sorted(set(valid) - {query}, key=lambda key: (-scores[key], key))[:4]
        return [(query, rank, key, scores[key]) for rank, key in enumerate(ranked, 1)]

    assert collect_sorted_rows(result_df) == [
        row for query in sorted(valid) for row in expected_top_k(query)
    ]


def test_handles_fewer_than_k_candidates(spark):
    two_row_df = make_df(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert collect_sorted_rows(top_inner_products(two_row_df, two_row_df, 20)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_inner_products(two_row_df, empty_df, 20).isEmpty()
    assert top_inner_products(empty_df, two_row_df, 20).isEmpty()


def test_ranking_is_preserved_when_scores_overflow_int64(spark):
    vectors = make_df(
        spark,
        [(1, [2**40]), (2, [2**41]), (3, [2**42]), (4, [-(2**63)])],
        VECTORS_SCHEMA,
    )
    actual = collect_sorted_rows(
        top_inner_products(vectors.filter("vec_id = 1"), vectors, 3).drop("query_id")
    )
    assert actual == [(1, 3, 2**63 - 1), (2, 2, 2**63 - 1), (3, 4, -(2**63))]


def test_quantize_rounds_down_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [
        [0.999, -0.001, 0.0],
        [],
        None,
        [1, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    quantized = evaluate_column_function(
        spark, lambda column: quantize(column, 64), embeddings, "array<float>"
    )
    assert quantized == [[63, -1, 0], [], None, None, None, None, None]

"""Exact top-k inner products by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Each dimension is a sorted list that is scanned sequentially. A vector's components seen so far and
the values at the current scan positions give lower and upper bounds on its score. A query finishes
once no other vector can reach its top k lower bounds; only those k are then scored exactly.

Vectors are hash-partitioned into shards and queries into blocks. A task searches one shard for one
block (a tile), and Spark merges the per-shard results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, forall, transform, when

from newsdesk.operators.groups import top_per_group
from newsdesk.scratch import materialize

# Bounds are compared after scanning each of these fractions of every list.
SCAN_FRACTIONS = (1 / 8, 1 / 2, 7 / 8, 31 / 32, 1)
QUERIES_PER_COMPARISON = 32


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x); null if any is null, non-finite or too large."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    in_range = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return when(in_range, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    vectors_per_shard: int = 8_192,
    queries_per_block: int = 2_048,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both DataFrames need `vec_id` and an integer `vector`. The vector with a query's own id is
    excluded, and ties go to the smaller id. Shorter vectors are zero-padded. Rows with a null id,
    vector or component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    Scores are clamped to the int64 range. If there are fewer than `k` candidates, all are
    returned; an empty input produces an empty result. Other columns are ignored.
    """
    queries = _clean_vectors(queries)
    vectors = _clean_vectors(vectors)
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    num_shards = max(1, math.ceil(vectors.count() / vectors_per_shard))
    block, shard = (
        f"pmod(xxhash64(vec_id), {count})" for count in (num_blocks, num_shards)
    )
    block_tiles = f"sequence({block}, {num_shards * num_blocks - 1}L, {num_blocks}L)"
    shard_tiles = (
        f"sequence({shard} * {num_blocks}, {shard} * {num_blocks} + {num_blocks - 1})"
    )
    tiles = queries.selectExpr(
        "*", "true AS is_query", f"explode({block_tiles}) AS tile"
    ).union(vectors.selectExpr("*", "false", f"explode({shard_tiles})"))

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        matrix = _to_matrix(tile["vector"].combine_chunks())
        is_query = tile["is_query"].to_numpy()
        # Fetch k + 1, since the results may include the query's own vector.
        top_indices, _ = top_k_by_sorted_access(
            matrix[is_query], matrix[~is_query], k + 1
        )
        query_rows = np.flatnonzero(is_query)[:, None]
        match_rows = np.flatnonzero(~is_query)[top_indices]
        exact = matrix.astype(_choose_exact_dtype(matrix, matrix, headroom=1))
        scores = np.array(
            [exact[m] @ exact[q] for (q,), m in zip(query_rows, match_rows)],
            exact.dtype,
        )
        columns = {
            "query_id": np.broadcast_to(ids[query_rows], top_indices.shape),
            "vec_id": ids[match_rows],
            "score": scores.clip(-(2**63), 2**63 - 1).astype(np.int64),
            "magnitude": scores.astype(np.float64),
        }
        return pa.table({name: column.ravel() for name, column in columns.items()})

    # Tiles are small but compute-heavy, so set the partition count explicitly, not by data size.
    num_partitions = min(
        num_shards * num_blocks,
        int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    matches = tiles.repartition(num_partitions, "tile").groupBy("tile")
    matches = matches.applyInArrow(
        search_tile, "query_id long, vec_id long, score long, magnitude double"
    )
    order = [desc("score"), desc("magnitude"), "vec_id"]
    top_matches = top_per_group(
        matches.filter("query_id != vec_id"), ["query_id"], order, k
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def top_k_by_sorted_access(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` row indices, unordered, and the fraction of the lists scanned.

    Ties go to the earlier row. All queries share one scan, which reads each list from both ends,
    since a negative weight favours a list's smallest values.
    """
    num_vectors = len(vectors)
    top_indices = np.tile(np.arange(min(k, num_vectors)), (len(queries), 1))
    scanned_fractions = np.zeros(len(queries))
    if num_vectors <= k:
        return top_indices, scanned_fractions

    # Bounds are doubled, and scaled to leave room for the tiebreak, so all are distinct integers.
    dtype = _choose_exact_dtype(queries, vectors, headroom=4 * num_vectors)
    weights = queries.astype(dtype) * num_vectors
    tiebreak = np.arange(num_vectors)[::-1].astype(dtype)
    order = np.argsort(vectors, axis=0, kind="stable")
    sorted_lists = np.take_along_axis(vectors, order, axis=0).astype(dtype)

    values = np.zeros_like(sorted_lists)
    seen = np.zeros(vectors.shape, bool)
    depth = 0
    is_candidate = np.ones((len(queries), num_vectors), bool)
    pending = np.arange(len(queries))
    for fraction in SCAN_FRACTIONS:
        next_depth = math.ceil(fraction * num_vectors / 2)
        for entries in slice(depth, next_depth), slice(
            num_vectors - next_depth, num_vectors - depth
        ):
            np.put_along_axis(values, order[entries], sorted_lists[entries], axis=0)
            np.put_along_axis(seen, order[entries], True, axis=0)
        depth = next_depth
        low = sorted_lists[depth]
        high = sorted_lists[num_vectors - 1 - depth]
        midpoints = np.where(seen, 2 * values, low + high)
        margins = np.where(seen, 0, high - low)

        for start in range(0, len(pending), QUERIES_PER_COMPARISON):
            batch = pending[start : start + QUERIES_PER_COMPARISON]
            remaining = is_candidate[batch].any(axis=0)
            remaining = slice(None) if remaining.all() else remaining
            estimates = weights[batch] @ midpoints[remaining].T + tiebreak[remaining]
            max_error = np.abs(weights[batch]) @ margins[remaining].T
            threshold = np.partition(estimates - max_error, -k, axis=1)[:, -k]
            can_qualify = np.zeros((len(batch), num_vectors), bool)
            can_qualify[:, remaining] = estimates + max_error >= threshold[:, None]
            is_candidate[batch] = can_qualify

        done = is_candidate[pending].sum(axis=1) == k
        top_indices[pending[done]] = np.nonzero(is_candidate[pending[done]])[1].reshape(
            -1, k
        )
        scanned_fractions[pending], pending = fraction, pending[~done]
        if not len(pending):
            break
    return top_indices, scanned_fractions


def _choose_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray, headroom: int
) -> type:
    """Return float64 if it holds `headroom` times any score exactly, else object (Python ints)."""
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(initial=0)
        for matrix in (queries, vectors)
    ]
    return (
        np.float64
        if headroom * vectors.shape[1] * math.prod(max_abs) < 2**52
        else object
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return materialize(df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    return matrix

"""Cosine similarity between sparse vectors using block matrix multiplication."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from newsdesk.scratch import materialize

VECTORS_PER_BLOCK = 256
FEATURES_PER_SHARD = 4096

_NORM_SHARD = -1


def cosine_similarities(
    entries: DataFrame,
    vectors_per_block: int = VECTORS_PER_BLOCK,
    features_per_shard: int = FEATURES_PER_SHARD,
) -> DataFrame:
    """Compute the `shared` feature count and `cosine` similarity for each vector pair `a < b`.

    `entries` has three columns: vector name, feature name and a positive value.
    A self-join would emit one row per pair per shared feature. Instead, vectors are hashed
    into blocks and features into shards, and each task multiplies one tile of bounded size:
    a pair of blocks restricted to one shard.
    """
    entries = materialize(entries.toDF("name", "feature", "value"))
    shape = entries.agg(
        approx_count_distinct("name"), approx_count_distinct("feature")
    ).first()
    n_blocks = max(1, math.ceil(shape[0] / vectors_per_block))
    n_shards = max(1, math.ceil(shape[1] / features_per_shard))

    # Norms go in a dedicated shard, which emits every pair, including those with no shared
    # features. The product of a pair's norms is the cosine denominator.
    norms = entries.groupBy("name").agg(
        expr("'' AS feature"),
        expr("sqrt(sum(double(value) * value)) AS value"),
        lit(_NORM_SHARD).alias("shard"),
    )
    sharded = entries.withColumn(
        "shard", pmod(xxhash64("feature"), n_shards)
    ).unionByName(norms)
    replicated = sharded.selectExpr(
        "*",
        f"pmod(xxhash64(name), {n_blocks}) AS block",
        f"explode(sequence(0, {n_blocks - 1})) AS partner",
    ).selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )

    def multiply_tile(key: tuple[int, int, int], tile: pd.DataFrame) -> pd.DataFrame:
        low, high, shard = key
        row_idx, names = pd.factorize(tile["name"], sort=True)
        col_idx, features = pd.factorize(tile["feature"])
        matrix = np.zeros((len(names), len(features)))
        matrix[row_idx, col_idx] = tile["value"]
        block_ids = np.zeros(len(names))
        block_ids[row_idx] = tile["block"]
        shared = np.sign(matrix) @ np.sign(matrix).T
        # Emit same-block pairs only from the diagonal tile to avoid double counting.
        a, b = np.nonzero(
            np.triu(shared, 1) * ((block_ids[:, None] != block_ids) | (low == high))
        )
        product = (matrix @ matrix.T)[a, b]
        return pd.DataFrame(
            {
                "a": names[a],
                "b": names[b],
                "shard": shard,
                "shared": shared[a, b],
                "dot": product,
            }
        )

    partial_products = replicated.groupBy("low", "high", "shard").applyInPandas(
        multiply_tile, "a string, b string, shard bigint, shared double, dot double"
    )
    is_norm = col("shard") == _NORM_SHARD
    dot_product = F.sum(when(is_norm, 0).otherwise(col("dot")))
    return partial_products.groupBy("a", "b").agg(
        F.sum(when(is_norm, 0).otherwise(col("shared"))).cast("bigint").alias("shared"),
        (dot_product / F.sum(when(is_norm, col("dot")))).alias("cosine"),
    )

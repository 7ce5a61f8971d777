"""Bounded-memory approximate aggregations for archives too large to sort or count exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from newsdesk.functions.text import STOP_WORDS
from newsdesk.operators.filters import select_complete
from newsdesk.operators.terms import StopWords, explode_words

# 2 ** 14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
SKETCH_PRECISION = 14
SKETCHES = ("ids", "bylines", "words")

# Per-task sketches are pre-merged into this many buckets to bound the final merge task's input.
SKETCH_BUCKETS = 1_024

# With m counters, a frequent-items sketch's error is at most this factor times total count / m.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_length_quantiles(
    articles: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate word count quantiles per desk. Each estimate is a value observed for that desk."""
    quantiles = percentile_approx(
        "word_count", [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    by_desk = select_complete(articles, ["news_desk", "word_count"]).groupBy(
        "news_desk"
    )
    summaries = by_desk.agg(count("*").alias("n"), quantiles.alias("quantiles"))
    exploded_quantiles = explode(map_from_arrays(lit(list(percents)), "quantiles"))
    return summaries.select("*", exploded_quantiles.alias("percent", "words")).select(
        "news_desk", "percent", "n", "words"
    )


def period_sketches(
    articles: DataFrame, stop_words: StopWords = STOP_WORDS
) -> DataFrame:
    """Compute each period's row count and HyperLogLog sketches of its ids, bylines and words."""
    stats = articles.groupBy("period").agg(
        count("*").alias("n_rows"),
        _sketch("id").alias("ids"),
        _sketch("byline_original").alias("bylines"),
    )
    words = explode_words(
        articles.select("period", "headline_main"), stop_words=stop_words
    )
    return stats.join(
        words.groupBy("period").agg(_sketch("word").alias("words")), "period", "left"
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per period, plus an `all` row from the merged sketches."""
    overall = sketches.agg(
        lit("all").alias("period"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *[hll_union_agg(name).alias(name) for name in SKETCHES],
    )
    estimates = {name: coalesce(hll_sketch_estimate(name), lit(0)) for name in SKETCHES}
    return overall.unionByName(sketches).withColumns(estimates)


def approx_frequent_words(
    articles: DataFrame,
    stop_words: StopWords = STOP_WORDS,
    min_share: float = 0.002,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find all words with a relative frequency of at least `min_share` in a single pass.

    Each task keeps a fixed number of counters, and only those are shuffled. Each `estimate` is
    within `max_error * total` of the true count, so the result may include false positives with a
    share as low as `min_share - 2 * max_error`.
    """
    if not 0 < max_error < min_share / 2:
        raise ValueError("max_error must be positive and below half of min_share")
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    num_candidates = min(math.ceil(1 / (min_share - 2 * max_error)), capacity)
    words = explode_words(articles.select("headline_main"), stop_words=stop_words)
    aggs = expr(f"approx_top_k_accumulate(word, {capacity}) AS sketch"), count(
        "*"
    ).alias("n")
    buckets = words.groupBy((spark_partition_id() % SKETCH_BUCKETS).alias("lot")).agg(
        *aggs
    )
    # Spark fails if a merge task receives no sketch, so add an empty one and use one partition.
    buckets = buckets.drop("lot").union(words.limit(0).agg(*aggs)).repartition(1)
    merge_expr = f"approx_top_k_combine(sketch, {capacity})"
    summary = buckets.selectExpr(
        f"approx_top_k_estimate({merge_expr}, {num_candidates}) AS leading",
        "sum(n) AS total",
    )
    estimates = summary.selectExpr("inline(leading) AS (word, estimate)", "total")
    return estimates.filter(col("estimate") >= col("total") * (min_share - max_error))


def _sketch(column: str) -> Column:
    # The sketch ignores empty strings, so append a suffix to every value.
    return hll_sketch_agg(concat(column, lit(".")), SKETCH_PRECISION)

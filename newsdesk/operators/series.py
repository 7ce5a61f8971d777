"""Monthly time series per group, and dense grids built from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    date_format,
    explode,
    expr,
    flatten,
    inline,
    lit,
    lower,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from newsdesk.functions.dates import month_start
from newsdesk.operators.groups import top_groups
from newsdesk.operators.timestamps import filter_valid_dates


def with_month(df: DataFrame, *required: str, time: str = "pub_date") -> DataFrame:
    """Keep rows with a valid date and non-null required columns; add the publication `month`."""
    return filter_valid_dates(df, *required, column=time).withColumn(
        "month", month_start(time)
    )


def monthly_volume(
    df: DataFrame, key: str = "news_desk", time: str = "pub_date"
) -> DataFrame:
    """Count rows per group and publication month."""
    grouped = with_month(df, key, time=time).groupBy(key, "month")
    return grouped.agg(F.count("*").alias("article_count"))


def monthly_average(
    df: DataFrame,
    key: str = "news_desk",
    time: str = "pub_date",
    value: str = "word_count",
) -> DataFrame:
    """Compute `avg_<value>` per group and publication month, excluding null values."""
    grouped = with_month(df, key, value, time=time).groupBy(key, "month")
    return grouped.agg(avg(value).alias(f"avg_{value}"))


def monthly_sums(
    articles: DataFrame, keys: Sequence[str] = ("news_desk",)
) -> DataFrame:
    """Compute counts and sums per group and publication month; unlike means, they are additive."""
    grouped = with_month(articles, *keys).groupBy(*keys, "month")
    return grouped.agg(
        F.count("*").alias("article_count"),
        F.count("word_count").alias("measured"),
        # Sum as decimal because a few extreme word counts would overflow a 64-bit integer.
        expr("coalesce(sum(CAST(word_count AS decimal(38))), 0) AS total_words"),
    )


def sums_to_averages(sums: DataFrame) -> DataFrame:
    """Replace the word count totals from `monthly_sums` with the mean, `avg_word_count`."""
    mean = try_divide(col("total_words").cast("double"), "measured")
    return sums.withColumn("avg_word_count", mean).drop("total_words", "measured")


def merge_case_variants(
    monthly: DataFrame, key: str = "news_desk", value: str = "avg_word_count"
) -> DataFrame:
    """Merge keys that differ only in case, taking the unweighted mean of their monthly values."""
    grouped = monthly.groupBy(lower(key).alias(key), "month")
    return grouped.agg(F.count("*").alias("spellings"), avg(value).alias(value))


def order_by_group_and_month(df: DataFrame, key: str = "news_desk") -> DataFrame:
    """Sort rows by group name, then chronologically by month."""
    return df.orderBy(key, "month")


def pivot_monthly(
    monthly: DataFrame, key: str = "news_desk", value: str = "article_count"
) -> DataFrame:
    """Pivot to one row per group and one `YYYY-MM` column per observed month, zero-filled."""
    labelled = monthly.withColumn("month", date_format("month", "yyyy-MM"))
    return labelled.groupBy(key).pivot("month").sum(value).fillna(0)


def build_top_groups_grid(
    counts: DataFrame, key: str, axis: str, k: int, axis_values: Column | None = None
) -> DataFrame:
    """Build a zero-filled `article_count` grid for the top `k` groups, with each group's `total`.

    The axis is `axis_values`, defaulting to the values observed in those groups. Its cardinality
    must be bounded (e.g. months or hours) because each group's counts are collected into one row.
    This allows a single pass to both select the top groups and fill their gaps.
    """
    group_counts = counts.groupBy(key).agg(
        F.sum("article_count").alias("total"),
        map_from_entries(collect_list(struct(axis, "article_count"))).alias("cells"),
    )
    top = top_groups(group_counts, key, k).agg(
        collect_list(struct(group_counts.columns)).alias("top")
    )
    if axis_values is None:
        axis_values = array_distinct(flatten(transform("top.cells", map_keys)))
    top_with_axis = top.select(axis_values.alias("points"), inline("top"))
    grid = top_with_axis.withColumn(axis, explode("points"))
    count = coalesce(try_element_at("cells", axis), lit(0)).alias("article_count")
    return grid.select(key, axis, count, "total")

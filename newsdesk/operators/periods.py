"""List an archive's expected and pending periods and summarise their outcomes."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from newsdesk import schema
from newsdesk.functions.dates import month_number, period_key, period_start
from newsdesk.scratch import materialize

DEFAULT_START_YEAR = 2022
DEFAULT_END_YEAR = 2024
MAX_INLINE_PARTITIONS = 5_000


def month_spine(
    feeds: DataFrame,
    as_of: datetime.date,
    start_year: int = DEFAULT_START_YEAR,
    end_year: int = DEFAULT_END_YEAR,
) -> DataFrame:
    """Generate each feed's monthly periods from its start to its end year, capped at `as_of`.

    The year arguments are defaults for feeds with null years. A reversed range produces no rows.
    """
    start_month = (
        greatest(coalesce("start_year", lit(start_year)), lit(1)).cast("bigint") * 12
    )
    end_month = coalesce("end_year", lit(end_year)).cast("bigint") * 12 + 11
    cutoff = least(end_month, month_number(as_of))
    months = feeds.select(
        "feed_id",
        explode(when(start_month <= cutoff, sequence(start_month, cutoff))).alias(
            "month"
        ),
    )
    period = period_key(expr("month DIV 12"), expr("month % 12 + 1"))
    return months.select("feed_id", period.alias("period"))


def pending_periods(
    spine: DataFrame, state: DataFrame, retry_failed: bool = True
) -> DataFrame:
    """Return the periods that have not succeeded yet, flagging failed ones with `is_retry`.

    `state` has at most one `status` per feed and period. If `retry_failed` is false, all
    previously attempted periods are skipped.
    """
    # Manifests are much larger in memory than on disk, so they must not be broadcast.
    statuses = state.select(*schema.FEED_PERIOD_KEY, "status").hint("merge")
    joined = spine.join(statuses, schema.FEED_PERIOD_KEY, "left")
    status = col("status")
    is_pending = ~status.eqNullSafe(schema.SUCCESS) if retry_failed else status.isNull()
    is_retry = status.eqNullSafe(schema.FAILED).alias("is_retry")
    return joined.filter(is_pending).select(*schema.FEED_PERIOD_KEY, is_retry)


def filter_matching_periods(
    df: DataFrame, other: DataFrame, max_inline: int = MAX_INLINE_PARTITIONS
) -> DataFrame:
    """Keep the rows whose `period` occurs in `other`."""
    return filter_matching_partitions(df, other, ["period"], max_inline)


def filter_matching_partitions(
    df: DataFrame,
    other: DataFrame,
    columns: list[str],
    max_inline: int = MAX_INLINE_PARTITIONS,
) -> DataFrame:
    """Keep the rows that match a row of `other` on all partition `columns`.

    Up to `max_inline` partitions are inlined as a filter to enable partition pruning.
    """
    partition_key = concat_ws("/", *columns) if columns[1:] else col(columns[0])
    key_rows = other.select(partition_key).distinct().take(max_inline + 1)
    if len(key_rows) > max_inline:
        partitions = materialize(other.select(columns).distinct())
        return df.join(partitions, columns, "left_semi").select(df.columns)
    return df.filter(partition_key.isin([key for (key,) in key_rows]))


def merge_consecutive_periods(periods: DataFrame) -> DataFrame:
    """Merge each feed's consecutive periods into ranges from `first_period` to `last_period`."""
    # Gaps and islands: month number minus row number is constant across consecutive months.
    row_number = F.row_number().over(Window.partitionBy("feed_id").orderBy("period"))
    runs = periods.withColumn("run", month_number(period_start("period")) - row_number)
    return (
        runs.groupBy("feed_id", "run")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").alias("months"),
        )
        .drop("run")
    )


def outcome_counts(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Count `succeeded` and `failed` outcomes, overall or grouped by `keys`."""
    status = col("status")
    return outcomes.groupBy(*keys).agg(
        count_if(status == schema.SUCCESS).alias("succeeded"),
        count_if(status == schema.FAILED).alias("failed"),
    )


def union_periods(*dfs: DataFrame) -> DataFrame:
    """Union batches of periods by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def period_stats(articles: DataFrame) -> DataFrame:
    """Count rows, distinct ids, words and rows with a language per period, to validate a store."""
    return articles.groupBy("period").agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        coalesce(F.sum("word_count"), lit(0)).alias("total_words"),
        count("language").alias("n_languages"),
    )

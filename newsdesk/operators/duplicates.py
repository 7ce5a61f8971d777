"""Duplicate key detection and deduplication.

Deduplication uses an aggregation instead of a window: each task reduces a key to one row before
the shuffle, so even a placeholder id on a third of all rows causes no skew.
Rows with a null key are not considered duplicates and are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from newsdesk import schema
from newsdesk.operators.filters import quoted
from newsdesk.operators.timestamps import cast_timestamp
from newsdesk.scratch import materialize

DUPLICATE_FILTER_BITS = 1 << 25


def with_dedup_columns(df: DataFrame, order: str = "pub_date") -> DataFrame:
    """Match the deduplicated schema by casting `order` to a timestamp and setting `copies` to 1."""
    return cast_timestamp(df, order, strict=False).withColumn(
        "copies", lit(1).cast("bigint")
    )


def deduplicate_latest(
    df: DataFrame,
    keys: Sequence[str] = ("id",),
    order: str = "pub_date",
    tiebreak: Sequence[str] = schema.DEDUP_TIEBREAK_COLUMNS,
) -> DataFrame:
    """Return the latest row per key, with `order` as a timestamp and the row count as `copies`.

    Ties are broken by the smallest values in `tiebreak`, then in the remaining columns, so the
    result is independent of row order. Null timestamps and tiebreak values rank last. Existing
    `copies` counts are summed, so the output can be deduplicated again together with new rows.
    """
    with_counts = df if "copies" in df.columns else with_dedup_columns(df, order)
    columns = [column for column in df.columns if column != "copies"]
    other_columns = [column for column in columns if column not in (*keys, *tiebreak)]
    # Use the row itself as the sort key so that no column is shuffled twice.
    sort_keys: list[Column | str] = [isnull(order), -unix_micros(order)]
    for column in tiebreak:
        sort_keys += [isnull(column), column]
    latest = with_counts.groupBy(*keys).agg(
        F.min(struct(*sort_keys, *map(quoted, other_columns))).alias("_winner"),
        F.sum("copies").alias("copies"),
    )
    fields = [
        column if column in keys else f"_winner.{quoted(column)}" for column in columns
    ]
    return latest.selectExpr(*fields, "copies")


def key_hash(key: str = "id") -> Column:
    """Return the key's `hash` column, used for duplicate detection."""
    return xxhash64(key).alias("hash")


def flag_possible_duplicates(
    df: DataFrame,
    repeated: DataFrame,
    key: str = "id",
    filter_bits: int = DUPLICATE_FILTER_BITS,
) -> DataFrame:
    """Set `_may_repeat` on rows whose `key_hash` is in `repeated`; false positives are possible.

    The hashes are broadcast as a bitmap of bounded size to avoid shuffling the rows.
    """
    slots = repeated.select(pmod("hash", filter_bits).alias("slot"))
    bitmap = slots.groupBy(expr("slot DIV 64 AS _block")).agg(
        expr("bit_or(shiftleft(1L, int(slot % 64))) AS _marks")
    )
    slot = pmod(key_hash(key), filter_bits)
    joined = df.join(broadcast(bitmap), shiftright(slot, 6) == col("_block"), "left")
    is_candidate = bit_get(coalesce("_marks", lit(0)), (slot % 64).cast("int")) == 1
    return joined.withColumn("_may_repeat", is_candidate).drop("_block", "_marks")


def deduplicate_wide_rows(
    df: DataFrame,
    key: str = "id",
    filter_bits: int = DUPLICATE_FILTER_BITS,
    repeated: DataFrame | None = None,
    excerpt: DataFrame | None = None,
) -> DataFrame:
    """Return the same rows as `deduplicate_latest`, sorting and shuffling only possible duplicates.

    A scan of the key column finds the duplicate keys for `flag_possible_duplicates`. Unflagged rows
    are known to be unique. False positives are harmless, as they deduplicate to themselves.

    `df` is scanned three times, so it should be materialized. Two optional arguments each save a
    scan: `repeated` must include the hashes of all duplicate keys, and `excerpt` all flagged rows.
    """
    if repeated is None:
        repeated = df.groupBy(key_hash(key)).count().filter("count > 1")

    def filter_by_flag(input_df: DataFrame, condition: str) -> DataFrame:
        return (
            flag_possible_duplicates(input_df, repeated, key, filter_bits)
            .filter(condition)
            .drop("_may_repeat")
        )

    candidates = filter_by_flag(df if excerpt is None else excerpt, "_may_repeat")
    unique_rows = filter_by_flag(df, "NOT _may_repeat")
    unique_with_counts = (
        unique_rows if "copies" in df.columns else with_dedup_columns(unique_rows)
    )
    return deduplicate_latest(candidates, [key]).unionByName(unique_with_counts)


def dedup_keep_latest(
    df: DataFrame,
    key: str = "id",
    order: str = "pub_date",
    tiebreak: Sequence[str] = schema.DEDUP_TIEBREAK_COLUMNS,
) -> DataFrame:
    """Keep the latest row per key and all null-key rows, casting `order` to a timestamp."""
    latest = deduplicate_latest(df.filter(isnotnull(key)), [key], order, tiebreak)
    null_key_rows = cast_timestamp(df.filter(isnull(key)), order, strict=False)
    return latest.drop("copies").unionByName(null_key_rows)


def purge_duplicated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop every row with a duplicate key, keeping only rows whose key is unique or null."""
    other_columns = [quoted(column) for column in df.columns if column != key]
    groups = (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(first(struct(other_columns)).alias("_row"), count("*").alias("_copies"))
    )
    unique_rows = groups.filter("_copies = 1").select(key, "_row.*")
    return df.filter(isnull(key)).unionByName(unique_rows)


def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Return the values of `key` that occur more than once, including null."""
    return df.groupBy(key).count().filter("count > 1").select(key)


def duplicate_key_count(df: DataFrame, key: str = "id") -> DataFrame:
    """Count the distinct keys that have duplicates, not the extra rows; nulls count as one key."""
    return repeated_keys(df, key).selectExpr("count(*) AS repeated_keys")


def duplicate_summary(df: DataFrame, key: str = "id") -> DataFrame:
    """Count the rows that deduplicating or purging would leave, reading only the key column."""
    key_counts = df.groupBy(col(key).alias("id")).agg(count("*").alias("n"))
    return key_counts.selectExpr(
        "coalesce(sum(n), 0) AS rows_before",
        "count_if(n > 1) AS repeated_ids",
        "coalesce(sum(if(id IS NULL, n, 1)), 0) AS rows_after",
        "coalesce(sum(if(id IS NULL, 0, n - 1)), 0) AS rows_removed",
        "coalesce(sum(if(id IS NULL OR n = 1, n, 0)), 0) AS rows_after_purge",
    )


def dedup_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts before and after a step that removes rows."""
    combined = before.selectExpr("true AS is_before").union(after.selectExpr("false"))
    return combined.selectExpr(
        "count_if(is_before) AS rows_before", "count_if(NOT is_before) AS rows_after"
    ).selectExpr("*", "rows_before - rows_after AS rows_removed")


def duplicate_conflicts(
    articles: DataFrame,
    key: str = "id",
    columns: Sequence[str] = schema.ARTICLE_COLUMNS,
) -> DataFrame:
    """Count each duplicate key's rows, periods and versions, and list the columns that differ."""
    value_columns = [column for column in columns if column != key]
    # Restrict the wide comparisons to the few duplicate rows. Materializing both steps
    # lets Spark either broadcast the keys or split a hot key's partition.
    duplicate_keys = materialize(repeated_keys(articles, key))
    duplicates = materialize(
        articles.select(key, "period", *value_columns).join(
            duplicate_keys, key, "left_semi"
        )
    )

    key_counts = duplicates.groupBy(key).agg(
        count("*").alias("copies"), count_distinct("period").alias("periods")
    )
    # Wrap values in a struct so that min and max do not skip nulls.
    differing_columns = [
        when(
            expr(f"min(struct({quoted(column)})) != max(struct({quoted(column)}))"),
            column,
        )
        for column in value_columns
    ]
    versions = duplicates.drop("period").distinct().groupBy(key)
    differences = versions.agg(
        count("*").alias("versions"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )
    return key_counts.join(differences, key)

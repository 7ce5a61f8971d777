"""Monthly store: flattened articles in Parquet, partitioned by `period=YYYY-MM`.

The conversion job subpartitions each period by `bucket=N`, with a bounded number of feeds per
bucket.
"""

import secrets
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, expr, lit, pmod, spark_partition_id
from pyspark.sql.types import StructType

from newsdesk import filesystem, schema
from newsdesk.operators.periods import filter_matching_partitions
from newsdesk.scratch import materialize
from newsdesk.sources.tables import COMPRESSION, empty_table

PERIOD_PARTITION_PREFIX = "period="

# Each block of consecutive feed ids maps to a fixed number of buckets, so the bucket count scales
# with the number of feeds.
FEEDS_PER_BLOCK = 1_024
BUCKETS_PER_BLOCK = 4

MIN_ROWS_PER_FILE = 10_000
MAX_OPEN_FILES = 48

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_BUCKET_PARTITION_COLUMNS = ["period", "bucket"]
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}

# Metadata log of a streaming file sink. If it exists, readers only see the files listed in it.
_STREAM_METADATA_DIR = "_spark_metadata"


def has_periods(spark: SparkSession, root: str) -> bool:
    """Return whether any period partition exists under `root`."""
    names = filesystem.list_names(spark, root)
    return any(name.startswith(PERIOD_PARTITION_PREFIX) for name in names)


def is_streaming_sink(spark: SparkSession, root: str) -> bool:
    """Tell whether a stream maintains the store."""
    return _STREAM_METADATA_DIR in filesystem.list_names(spark, root)


def write_monthly_parquet(df: DataFrame, root: str, gather: bool = False) -> None:
    """Write `df` partitioned by `period`, overwriting only the partitions it contains.

    Rows are rebalanced by period only if a scan of that column shows that the write would
    otherwise produce small files. Set `gather` to skip the scan and always rebalance, which is
    useful when `df` is expensive to compute.
    """
    if gather or _avg_rows_per_file(df) < MIN_ROWS_PER_FILE:
        _write(df, root, ["period"], "overwrite", _DYNAMIC_OVERWRITE_OPTIONS)
        return
    with _concurrent_writers(df.sparkSession):
        _write(
            df, root, ["period"], "overwrite", _DYNAMIC_OVERWRITE_OPTIONS, gather=False
        )


def scan_periods(spark: SparkSession, root: str, read_schema: StructType) -> DataFrame:
    """Read all period partitions under `root`, or return an empty DataFrame if there are none."""
    if not has_periods(spark, root):
        return empty_table(spark, read_schema)
    return restore_blank_period(
        spark.read.schema(read_schema).parquet(root).select(read_schema.names)
    )


def scan_articles(spark: SparkSession, root: str) -> DataFrame:
    """Read the 22 article columns and `period` for all stored months."""
    return scan_periods(spark, root, schema.PARTITIONED_ARTICLE)


def scan_converted(spark: SparkSession, root: str) -> DataFrame:
    """Read the conversion job's output, including each article's `feed_id` and `pos`."""
    return scan_periods(spark, root, schema.CONVERTED_ARTICLE)


def restore_blank_period(df: DataFrame) -> DataFrame:
    """Restore empty `period` partition values, which Spark reads back as null."""
    return df.withColumn("period", coalesce("period", lit("")))


def replace_feed_periods(articles: DataFrame, root: str) -> DataFrame:
    """Overwrite each (feed, period) in `articles` and return the stored `count` for each.

    Feeds share buckets because partitioning by feed and month would create too many small files.
    New periods are appended. A bucket is rewritten only if it already contains an incoming
    (feed, period), and rows from its other feeds are preserved. `articles` is evaluated multiple
    times.
    """
    spark = articles.sparkSession
    incoming = articles.select(
        *schema.CONVERTED_ARTICLE.names, _bucket_id().alias("bucket")
    )
    # With the default attempt id, Hadoop would also commit partial output left by a killed job.
    append_options = {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
    if not has_periods(spark, root):
        _write(incoming, root, _BUCKET_PARTITION_COLUMNS, "append", append_options)
        return scan_converted(spark, root).groupBy(schema.FEED_PERIOD_KEY).count()

    def scan_affected_buckets() -> DataFrame:
        read_schema = StructType(list(schema.CONVERTED_ARTICLE)).add("bucket", "long")
        return filter_matching_partitions(
            scan_periods(spark, root, read_schema),
            incoming_keys,
            _BUCKET_PARTITION_COLUMNS,
        )

    incoming_keys = materialize(
        incoming.select("feed_id", *_BUCKET_PARTITION_COLUMNS).distinct()
    )
    existing = scan_affected_buckets()
    stale_keys = materialize(
        incoming_keys.intersect(existing.select(incoming_keys.columns).distinct())
    )
    if not stale_keys.isEmpty():
        merged = existing.join(stale_keys, schema.FEED_PERIOD_KEY, "anti").unionByName(
            incoming
        )
        rewritten = filter_matching_partitions(
            merged, stale_keys, _BUCKET_PARTITION_COLUMNS
        )
        _write(
            rewritten,
            root,
            _BUCKET_PARTITION_COLUMNS,
            "overwrite",
            _DYNAMIC_OVERWRITE_OPTIONS,
        )
        incoming = incoming.join(stale_keys, _BUCKET_PARTITION_COLUMNS, "anti")
    _write(incoming, root, _BUCKET_PARTITION_COLUMNS, "append", append_options)
    return scan_affected_buckets().groupBy(schema.FEED_PERIOD_KEY).count()


def _bucket_id() -> Column:
    block = expr(f"feed_id DIV {FEEDS_PER_BLOCK}")
    return block * BUCKETS_PER_BLOCK + pmod("feed_id", BUCKETS_PER_BLOCK)


def _avg_rows_per_file(df: DataFrame) -> float:
    by_file = df.select(spark_partition_id().alias("task"), "period").groupBy(
        "task", "period"
    )
    return by_file.count().agg(avg("count")).first()[0] or 0


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers to avoid sorting by partition and spilling.

    Spark falls back to sorting beyond `MAX_OPEN_FILES`. An existing session setting is respected.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def _write(
    df: DataFrame,
    root: str,
    partition_cols: list[str],
    mode: str,
    options: dict[str, str],
    gather: bool = True,
) -> None:
    if is_streaming_sink(df.sparkSession, root):
        raise ValueError(
            f"a stream maintains {root}, so readers would not see these rows"
        )
    # Without rebalancing, every task would write a file to every partition. Spark splits skewed
    # partitions.
    clustered = df.hint("rebalance", *partition_cols) if gather else df
    writer = clustered.write.mode(mode).options(**options).partitionBy(partition_cols)
    writer.parquet(root, compression=COMPRESSION)

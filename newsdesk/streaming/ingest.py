"""Streaming ingest and conversion jobs for deliveries, raw files and ingest log entries."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from newsdesk import schema
from newsdesk.jobs.convert import convert_archive
from newsdesk.operators.flatten import flatten_articles
from newsdesk.operators.payloads import (
    explode_documents,
    monthly_payloads,
    with_doc_count,
    with_period,
)
from newsdesk.scratch import materialize, new_scratch_path, scratch_scope
from newsdesk.sources.monthly import has_periods, is_streaming_sink
from newsdesk.sources.raw_zone import filter_newer_than_landed, write_raw
from newsdesk.sources.versioned import VersionedTable
from newsdesk.streaming import runtime


def start_delivery_ingest(
    deliveries: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Stream the latest valid payload per feed and period to the raw zone and count deliveries.

    The raw zone is `<output_dir>/raw`, so `output_dir` can be an archive root. Each micro-batch
    reads only the stored keys for its own periods. Payloads are written before stats are
    committed, so a replayed batch skips those already in the raw zone.
    """
    table = _delivery_stats_table(deliveries.sparkSession, output_dir)
    raw_dir = f"{output_dir}/raw"

    def ingest_batch(batch_df: DataFrame) -> DataFrame:
        incoming = with_period(batch_df)
        delivery_stats = with_doc_count(incoming).selectExpr(
            *schema.FEED_PERIOD_KEY,
            "1L AS received",
            "if(doc_count > 0, 0L, 1L) AS rejected",
            "if(doc_count > 0, struct(fetched_at, delivery_id, doc_count), NULL) AS winner",
        )
        batch_stats = materialize(_add_up(delivery_stats))
        latest = batch_stats.filter("winner IS NOT NULL").select(
            *schema.FEED_PERIOD_KEY, "winner.*"
        )
        updates = materialize(filter_newer_than_landed(latest, raw_dir))
        write_raw(incoming.join(updates, "delivery_id", "left_semi"), raw_dir)
        return batch_stats

    return runtime.merge_batches(deliveries, table, ingest_batch, interval)


def read_delivery_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the received and rejected counts and the current delivery for each feed and period."""
    return _add_up(_delivery_stats_table(spark, output_dir).read()).select(
        *schema.FEED_PERIOD_KEY,
        "received",
        "rejected",
        when(isnull("winner"), schema.FAILED).otherwise(schema.SUCCESS).alias("status"),
        "winner.delivery_id",
        coalesce("winner.doc_count", lit(0)).alias("doc_count"),
    )


def start_conversion(
    raw_files: DataFrame, monthly_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the articles from each new raw file to a dedicated monthly store, exactly once."""
    spark = raw_files.sparkSession
    if has_periods(spark, monthly_dir) and not is_streaming_sink(spark, monthly_dir):
        raise ValueError(
            f"batch jobs maintain {monthly_dir}, and a stream would hide their rows"
        )
    articles = flatten_articles(explode_documents(monthly_payloads(raw_files)))
    writer = articles.hint("rebalance", "period").writeStream.partitionBy("period")
    return runtime.start(
        writer.format("parquet").options(path=monthly_dir), monthly_dir, interval
    )


def ingest_new_files(
    spark: SparkSession,
    json_dir: str,
    monthly_dir: str,
    feed_id: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that converts new or modified `<feed_id>/YYYY/MM.json` files in `json_dir`.

    Spark's file source would keep every path it has seen in driver memory, so the stream is used
    only as a trigger. Each micro-batch lists files on the executors and skips those already in the
    store's conversion log, which also lets the job resume after a restart.
    """

    def convert(*_: object) -> None:
        with scratch_scope(spark):
            convert_archive(spark, json_dir, monthly_dir, feed_id, only_new=True)

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = ticks.writeStream.foreachBatch(convert)
    return runtime.start(writer, new_scratch_path(spark, "ticks"), interval)


def start_manifest_state(
    ingest_log: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains counters and the latest status for each feed and period.

    Handles duplicate and late log entries. State is keyed by feed and period rather than by feed
    alone, so a high-volume feed is spread across many tasks.
    """
    status = col("status")
    by_feed_period = _deduplicate_stream(ingest_log, "entry_id").groupBy(
        schema.FEED_PERIOD_KEY
    )
    stats = by_feed_period.agg(
        count_if(status == schema.SUCCESS).alias("successes"),
        count_if(status == schema.FAILED).alias("failures"),
        F.max(struct("logged_at", "entry_id", "status")).alias("latest"),
    )
    table = _report_stats_table(ingest_log.sparkSession, output_dir)
    return runtime.upsert_aggregate(stats, table, interval)


def read_manifest_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each feed's counters, period counts by current status, and latest log timestamp."""
    status = col("latest.status")
    by_feed = _report_stats_table(spark, output_dir).read().groupBy("feed_id")
    return by_feed.agg(
        F.sum("successes").alias("success_count"),
        F.sum("failures").alias("failed_count"),
        count_if(status == schema.SUCCESS).alias("periods_done"),
        count_if(status == schema.FAILED).alias("periods_failed"),
        F.max("latest.logged_at").alias("last_logged_at"),
    )


def _deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, regardless of how late duplicates arrive.

    Streaming `dropDuplicates` shuffles every row, so each Arrow batch is deduplicated first to
    reduce skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def _add_up(stats: DataFrame) -> DataFrame:
    return stats.groupBy(schema.FEED_PERIOD_KEY).agg(
        F.sum("received").alias("received"),
        F.sum("rejected").alias("rejected"),
        F.max("winner").alias("winner"),
    )


def _delivery_stats_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/delivery-outcomes", schema=schema.DELIVERY_STATS
    )


def _report_stats_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, schema.FEED_PERIOD_KEY, schema.REPORT_STATS)

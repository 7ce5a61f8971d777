"""Helpers for streaming file sources and checkpointed, restartable sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from newsdesk.scratch import scratch_scope
from newsdesk.sources.versioned import VersionedTable

FILES_PER_BATCH = 1000


def file_source_options(files_per_batch: int = FILES_PER_BATCH) -> dict[str, str]:
    """Return options that cap the batch size and stop Spark ignoring files over a week old."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def read_inbox(
    spark: SparkSession,
    inbox: str,
    read_schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `inbox` and its subdirectories, processing each file once."""
    reader = spark.readStream.schema(read_schema).options(
        **file_source_options(files_per_batch)
    )
    return reader.parquet(inbox, recursiveFileLookup=True)


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval` or, if unset, stops once it has caught up.

    The checkpoint is stored in `output_dir` so that it is always reset together with the output.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .start()
    )


def upsert_aggregate(
    aggregate: DataFrame, table: VersionedTable, interval: str | None
) -> StreamingQuery:
    """Write a streaming aggregate to `table`, upserting only the groups each batch changed."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(batch_id, table):
            # Spark commits the state of a replayed batch only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df)

    writer = aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, table.root, interval)


def merge_batches(
    stream: DataFrame,
    table: VersionedTable,
    compute_changes: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch's `compute_changes` result exactly once, without streaming state."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not _is_batch_committed(batch_id, table):
            with scratch_scope(table.spark):
                table.upsert(compute_changes(batch_df))

    return start(stream.writeStream.foreachBatch(merge_batch), table.root, interval)


def _is_batch_committed(batch_id: int, table: VersionedTable) -> bool:
    """Detect a committed batch that Spark replays after a failure. Batch n writes version n + 1."""
    return table.version() > batch_id

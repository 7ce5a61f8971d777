"""Read and write payloads as plain files at `<root>/<feed_id>/YYYY/MM.json`.

Spark's built-in readers hold the full file listing on the driver, and its writers do not support
custom file names. The driver therefore lists only the feed directories, and tasks handle the
remaining listing and I/O through Arrow.
"""

import math
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newsdesk import filesystem
from newsdesk.operators.payloads import explode_documents, monthly_payloads
from newsdesk.scratch import materialize

_FEEDS_PER_TASK = 200
_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_BYTES_PER_OPEN = 64 << 10
_BYTES_PER_BATCH = 8 << 20


def list_raw_files(
    spark: SparkSession, root: str, feed_id: int | None = None
) -> DataFrame:
    """List every feed's JSON files with `feed_id`, `file_path`, `modified_at` and `length`.

    If `feed_id` is set, `root` is that feed's directory. A missing or empty directory yields no
    rows.
    """
    fs, base_path = _resolve_filesystem(spark, root)
    feed_ids_by_dir = {base_path: feed_id}
    if feed_id is None:
        entries = fs.get_file_info(FileSelector(base_path, allow_not_found=True))
        feed_dirs = (
            f
            for f in entries
            if not f.is_file and re.fullmatch(r"-?[0-9]+", f.base_name)
        )
        feed_ids_by_dir = {
            feed_dir.path: int(feed_dir.base_name) for feed_dir in feed_dirs
        }

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for feed in (row for batch in batches for row in batch.to_pylist()):
            selector = FileSelector(
                feed["folder"], allow_not_found=True, recursive=True
            )
            if files := [
                {
                    **feed,
                    "location": file.path,
                    "length": file.size,
                    "nanos": file.mtime_ns,
                }
                for file in fs.get_file_info(selector)
                if file.is_file and file.extension == "json"
            ]:
                yield pa.RecordBatch.from_pylist(files)

    table = pa.table(
        {"folder": list(feed_ids_by_dir), "feed_id": list(feed_ids_by_dir.values())}
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, len(feed_ids_by_dir) // _FEEDS_PER_TASK
    )
    dirs_df = spark.createDataFrame(table, "folder string, feed_id bigint").repartition(
        num_tasks
    )
    listing_schema = (
        "folder string, feed_id bigint, location string, length bigint, nanos bigint"
    )
    return dirs_df.mapInArrow(list_files, listing_schema).selectExpr(
        "feed_id",
        "substr(location, length(folder) + 2) AS file_path",
        "timestamp_micros(nanos DIV 1000) AS modified_at",
        "length",
        "location",
    )


def read_listed_files(files: DataFrame, root: str) -> DataFrame:
    """Load the `body` of each file from `list_raw_files`, balancing the reads across tasks."""
    spark = files.sparkSession
    files = materialize(files)
    fs, _ = _resolve_filesystem(spark, root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = 1 + _BYTES_PER_BATCH // max(batch["length"].to_pylist() + [1])
            for chunk in (
                batch.slice(i, chunk_size) for i in range(0, len(batch), chunk_size)
            ):
                bodies = [
                    fs.open_input_stream(p).read()
                    for p in chunk["location"].to_pylist()
                ]
                yield chunk.append_column("body", pa.array(bodies, pa.binary()))

    (cost_bytes,) = files.agg(F.sum(col("length") + _BYTES_PER_OPEN)).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((cost_bytes or 0) / _BYTES_PER_TASK),
    )
    df = files.repartition(num_tasks).mapInArrow(
        read_files, f"{files.schema.toDDL()}, body binary"
    )
    return df.withColumn("body", col("body").cast("string")).drop("length", "location")


def scan_raw_folders(
    spark: SparkSession, root: str, feed_id: int | None = None
) -> DataFrame:
    """Read all files from `list_raw_files`, including empty ones, as `raw_files` table rows."""
    return read_listed_files(list_raw_files(spark, root, feed_id), root)


def scan_archive(
    spark: SparkSession, root: str, feed_id: int | None = None
) -> DataFrame:
    """Read raw files as one row per document: `feed_id`, `period`, `pos` and `document`."""
    return explode_documents(monthly_payloads(scan_raw_folders(spark, root, feed_id)))


def write_raw_folders(payloads: DataFrame, root: str) -> int:
    """Export payloads as one JSON file per feed and period, and return the file count.

    Each file is written to a temporary path and then renamed, so task retries are idempotent.
    """
    fs, base_path = _resolve_filesystem(payloads.sparkSession, root)
    fs.create_dir(base_path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feed_id, period, body in zip(*batch.columns):
                if not re.fullmatch(r"\d{4}-\d\d", period.as_py(), re.ASCII):
                    raise ValueError(f"{period.as_py()!r} is not a period")
                year, month = period.as_py().split("-")
                year_dir = f"{base_path}/{feed_id.as_py():d}/{year}"
                temp_path = f"{year_dir}/.{uuid.uuid4().hex}"
                fs.create_dir(year_dir)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, f"{year_dir}/{month}.json")
            yield pa.record_batch({"files": [batch.num_rows]})

    counts = payloads.select("feed_id", "period", "body").mapInArrow(
        write_files, "files bigint"
    )
    return counts.agg(F.sum("files")).first()[0] or 0


def _resolve_filesystem(spark: SparkSession, root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        re.sub(r"\As3a:", "s3:", filesystem.qualify_path(spark, root))
    )

"""Backfill a streaming job from a table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from newsdesk import filesystem
from newsdesk.scratch import new_scratch_path, scratch_scope
from newsdesk.streaming.runtime import read_inbox


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    runs: int = 2,
    batches_per_run: int = 2,
) -> None:
    """Replay `df` through a streaming job, restarting the job between runs.

    Rows are split, unmodified, into one partition per micro-batch. Before each run, the next
    partitions are moved to the job's inbox and the job resumes from its checkpoint.
    """
    spark = df.sparkSession
    num_parts = runs * batches_per_run
    with scratch_scope(spark):
        staging_dir = new_scratch_path(spark, "waiting")
        inbox = new_scratch_path(spark, "inbox")
        partitioned = df.withColumn(
            "part", pmod(monotonically_increasing_id(), num_parts)
        )
        partitioned.write.partitionBy("part").parquet(staging_dir)
        for offset in range(0, num_parts, batches_per_run):
            num_files = _move_to_inbox(
                spark, staging_dir, inbox, range(offset, offset + batches_per_run)
            )
            files_per_batch = max(1, math.ceil(num_files / batches_per_run))
            start_job(
                read_inbox(spark, inbox, df.schema, files_per_batch)
            ).awaitTermination()


def _move_to_inbox(
    spark: SparkSession, staging_dir: str, inbox: str, part_ids: range
) -> int:
    """Move staged partitions to the inbox and return the number of files moved."""
    filesystem.make_folder(spark, inbox)
    num_files = 0
    for part_id in part_ids:
        if names := filesystem.list_names(spark, f"{staging_dir}/part={part_id}"):
            filesystem.move(
                spark, f"{staging_dir}/part={part_id}", f"{inbox}/{part_id}"
            )
            num_files += len(names)
    return num_files

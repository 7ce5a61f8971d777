"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from newsdesk import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope_dirs: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)
_table_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class MissingCheckpointDirError(RuntimeError):
    """Raised when a cluster session has no checkpoint directory configured."""


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory used for intermediate results.

    If none is configured, only local mode falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise MissingCheckpointDirError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="newsdesk-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    folder = filesystem.register_unique_folder(
        f"{shared_folder(spark)}/newsdesk-{app_id}/{label}"
    )
    if (folders := _scope_dirs.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories allocated by `new_scratch_path` within the block.

    Those allocated outside any scope are kept, because a returned DataFrame may still read them.
    """
    folders: list[str] = []
    token = _scope_dirs.set(folders)
    try:
        yield
    finally:
        _scope_dirs.reset(token)
        for folder in folders:
            filesystem.remove_registered_folder(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the checkpoint directory and read it back.

    This truncates the lineage and gives Spark accurate size statistics. A downstream join
    broadcasts the table only if it is small, and otherwise shuffles it and splits skewed partitions.
    """
    folder = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(folder)
    materialized = df.sparkSession.read.schema(df.schema).parquet(folder)
    _table_dirs[materialized] = folder
    return materialized


def materialize_in_chunks(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Materialize a DataFrame so each task reads at most `rows_per_task` rows, without a shuffle.

    Spark sizes tasks by bytes on disk, which is too coarse for rows that expand greatly once read.
    The result may belong to a separate session configured to read one file per task.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "table")
    df.write.option("maxRecordsPerFile", rows_per_task).parquet(folder)
    materialized = spark.read.schema(df.schema).parquet(folder)
    partition_counts = materialized.groupBy(spark_partition_id()).count()
    if partition_counts.filter(col("count") > rows_per_task).isEmpty():
        return materialized
    return _read_one_file_per_task(df, folder)


def _read_one_file_per_task(df: DataFrame, folder: str) -> DataFrame:
    isolated_session = df.sparkSession.newSession()
    max_partition_bytes = isolated_session.conf.get("spark.sql.files.maxPartitionBytes")
    isolated_session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return isolated_session.read.schema(df.schema).parquet(folder)


def try_materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to avoid recomputation; a no-op if no checkpoint directory is available."""
    try:
        return materialize(df)
    except MissingCheckpointDirError:
        return df


def try_materialize_per_task(df: DataFrame) -> DataFrame:
    """Like `try_materialize`, but each task reads at most one write task's output.

    Spark would otherwise pack the small files of a filtered table into a few large tasks.
    """
    materialized = try_materialize(df)
    if materialized is df:
        return df
    # The union's empty left side keeps the result in the caller's session, with its config.
    return df.limit(0).union(_read_one_file_per_task(df, _table_dirs[materialized]))


def discard(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`, which must not be read again."""
    for table in tables:
        filesystem.remove_registered_folder(table.sparkSession, _table_dirs.pop(table))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context; lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()

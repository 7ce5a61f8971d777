"""The conversion log: the payload versions attempted in each run, and their outcomes.

The log is kept inside the monthly store it describes, so the two are always reset together.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    last,
    lit,
    max_by,
    struct,
    translate,
    when,
)

from newsdesk import schema
from newsdesk.sources.tables import with_schema
from newsdesk.sources.versioned import VersionedTable

# Columns that identify a version of a month's payload. `landing` is null for JSON files.
VERSION_COLUMNS = ["landing", "modified_at"]


def _log_table(spark: SparkSession, monthly_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{monthly_dir}/_conversions", schema=schema.CONVERSION_ENTRY
    )


def record_conversions(
    outcomes: DataFrame, succeeded: int, failed: int, monthly_dir: str
) -> int:
    """Atomically record a run's outcomes and totals, and return the run number."""
    table = _log_table(outcomes.sparkSession, monthly_dir)
    totals = table.spark.sql(f"SELECT {succeeded} AS succeeded, {failed} AS failed")
    entries = outcomes.unionByName(totals, allowMissingColumns=True)
    run = table.version() + 1
    table.upsert(
        with_schema(entries.withColumn("run", lit(run)), schema.CONVERSION_ENTRY)
    )
    return run


def last_conversion_run(spark: SparkSession, monthly_dir: str) -> int:
    """Return the number of the latest non-empty conversion run, or 0 if there is none."""
    return _log_table(spark, monthly_dir).version()


def read_conversions(spark: SparkSession, monthly_dir: str) -> DataFrame:
    """Read one row per payload conversion attempt, across all runs."""
    entries = _log_table(spark, monthly_dir).read()
    return entries.filter("period IS NOT NULL").drop("succeeded", "failed")


def conversion_runs(spark: SparkSession, monthly_dir: str) -> DataFrame:
    """Read the `succeeded` and `failed` payload counts for each non-empty `run`."""
    entries = _log_table(spark, monthly_dir).read()
    return entries.filter("period IS NULL").select("run", "succeeded", "failed")


def filter_unprocessed_versions(versions: DataFrame, monthly_dir: str) -> DataFrame:
    """Keep payload versions that are new or differ from the month's last attempted version."""
    version = struct(VERSION_COLUMNS)
    attempts_by_period = read_conversions(versions.sparkSession, monthly_dir).groupBy(
        schema.FEED_PERIOD_KEY
    )
    last_attempts = attempts_by_period.agg(max_by(version, "run").alias("_tried"))
    joined = versions.join(last_attempts, schema.FEED_PERIOD_KEY, "left")
    return joined.filter(~version.eqNullSafe(col("_tried"))).drop("_tried")


def conversion_failures(spark: SparkSession, monthly_dir: str) -> DataFrame:
    """Return one row per failed payload version, with the first run that attempted it.

    `state` is "resolved" if a later version converted, "superseded" if later versions also failed,
    and "open" otherwise. `stale_rows` counts the rows left in place from an earlier version.
    """
    attempts = read_conversions(spark, monthly_dir)
    versions = attempts.groupBy(
        *schema.FEED_PERIOD_KEY, *VERSION_COLUMNS, "reason"
    ).agg(F.min("run").alias("run"), F.max("rows_written").alias("rows_written"))
    run_window = Window.partitionBy(schema.FEED_PERIOD_KEY).orderBy("run")
    later_runs = run_window.rowsBetween(1, Window.unboundedFollowing)
    is_converted = isnull("reason")
    is_resolved = F.max(is_converted).over(later_runs)
    state = (
        when(is_resolved, "resolved").when(~is_resolved, "superseded").otherwise("open")
    )
    stale_rows = last(when(is_converted, col("rows_written")), ignorenulls=True).over(
        run_window
    )
    return versions.select(
        "feed_id",
        concat(translate("period", "-", "/"), lit(".json")).alias("file_path"),
        col("run").alias("failed_in_run"),
        "modified_at",
        "reason",
        state.alias("state"),
        coalesce(stale_rows, lit(0)).alias("stale_rows"),
    ).filter(~is_converted)

"""Ingest ledger: the ingest status of each feed and period, persisted across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnull, lit

from newsdesk import schema
from newsdesk.operators.manifests import manifest_counters, manifest_entries
from newsdesk.sources.tables import with_schema
from newsdesk.sources.versioned import VersionedTable


def _ledger_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, schema=schema.LEDGER_ENTRY)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Read all ledger entries, or return an empty DataFrame if the ledger does not exist.

    The ledger is append-only. Each entry records a period's status and the increments to its
    feed's counters. An entry with a null period holds the counters of an imported manifest.
    """
    return _ledger_table(spark, root).read()


def upsert_ledger(outcomes: DataFrame, root: str) -> int:
    """Atomically append outcomes to the ledger and return the run number.

    `outcomes` must have `feed_id`, `period` and `status` columns. If the `logged_at` column is
    missing, it defaults to the current timestamp.
    """
    if "logged_at" not in outcomes.columns:
        outcomes = outcomes.withColumn("logged_at", current_timestamp())
    status = col("status")
    counter_cols = {
        "successes": status == schema.SUCCESS,
        "failures": status == schema.FAILED,
    }
    return _append(outcomes.withColumns(counter_cols), root)


def import_manifests(manifests: DataFrame, root: str) -> int:
    """Import statuses and counters from JSON manifests, skipping feeds already imported.

    Manifests have no timestamp, so any outcome recorded for the same period takes precedence.
    """
    imported = read_ledger(manifests.sparkSession, root).filter(isnull("period"))
    pending = manifests.join(imported, "feed_id", "left_anti")
    counters = manifest_counters(pending).selectExpr(
        "feed_id", "stored_success AS successes", "stored_failed AS failures"
    )
    return _append(
        manifest_entries(pending).unionByName(counters, allowMissingColumns=True), root
    )


def _append(entries: DataFrame, root: str) -> int:
    table = _ledger_table(entries.sparkSession, root)
    run = table.version() + 1
    table.upsert(with_schema(entries.withColumn("run", lit(run)), schema.LEDGER_ENTRY))
    return run

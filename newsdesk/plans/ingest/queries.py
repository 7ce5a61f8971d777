"""Ingestion jobs and audits."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsdesk import schema
from newsdesk.analyses import ingest_health
from newsdesk.jobs import ingest
from newsdesk.jobs.archive import Archive
from newsdesk.operators import manifests, payloads, periods
from newsdesk.scratch import new_scratch_path
from newsdesk.sources.ledger import import_manifests, read_ledger
from newsdesk.sources.raw_zone import read_raw
from newsdesk.sources.tables import read_raw_files, read_table

# Export date of the tables; they are not expected to contain later months.
RUN_DATE = datetime.date(2025, 1, 15)
FIRST_RUN_CUTOFF = datetime.datetime(2025, 1, 11, tzinfo=datetime.UTC)


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery independently and count its documents."""
    deliveries = payloads.with_period(read_table(spark, data_dir, "deliveries"))
    return payloads.validate_payloads(deliveries).select(
        "delivery_id", *schema.FEED_PERIOD_KEY, "status", "reason", "doc_count"
    )


def pending_periods(
    spark: SparkSession, data_dir: str, as_of: datetime.date = RUN_DATE
) -> DataFrame:
    """List the months that each feed's next run has to fetch."""
    months = periods.month_spine(read_table(spark, data_dir, "feeds"), as_of)
    state = manifests.manifest_entries(read_table(spark, data_dir, "manifests"))
    return periods.pending_periods(months, state)


def ingest_archive(
    spark: SparkSession, data_dir: str, as_of: datetime.date = RUN_DATE
) -> DataFrame:
    """Seed the ledger from the manifests, then validate, land and record each pending month."""
    archive = Archive.scratch(spark)
    import_manifests(read_table(spark, data_dir, "manifests"), archive.ledger_dir)
    deliveries = read_table(spark, data_dir, "deliveries")
    feeds = read_table(spark, data_dir, "feeds")
    return ingest.ingest_archive(
        deliveries, feeds, archive.raw_dir, archive.ledger_dir, as_of
    )


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Simulate recovery: stop before the ledger commit, restart, then retry with later data."""
    raw_dir = new_scratch_path(spark, "raw")
    ledger_dir = new_scratch_path(spark, "ledger")
    all_deliveries = read_table(spark, data_dir, "deliveries")
    first_batch = all_deliveries.filter(col("fetched_at") < cutoff)

    ingest.land_pending(
        first_batch, ingest.delivered_months(first_batch), raw_dir, ledger_dir
    )
    for deliveries in (first_batch, all_deliveries):
        ingest.ingest_months(
            deliveries, ingest.delivered_months(deliveries), raw_dir, ledger_dir
        )

    landed = payloads.with_doc_count(read_raw(spark, raw_dir))
    state = manifests.ledger_state(read_ledger(spark, ledger_dir))
    runs = state.selectExpr(*schema.FEED_PERIOD_KEY, "run AS landed_in_run")
    return runs.join(
        landed.drop("body", "fetched_at", "landing"), schema.FEED_PERIOD_KEY
    )


def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ingest log into the manifest state and return the result."""
    ledger_dir = new_scratch_path(spark, "ledger")
    import_manifests(read_table(spark, data_dir, "manifests"), ledger_dir)
    ingest.merge_ingest_log(read_table(spark, data_dir, "ingest_log"), ledger_dir)
    return manifests.ledger_state(read_ledger(spark, ledger_dir)).selectExpr(
        *schema.FEED_PERIOD_KEY,
        "imported_status AS previous_status",
        "status",
        "attempts"
    )


def manifest_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each manifest's counters against the months that it lists."""
    return ingest_health.manifest_counter_audit(
        read_table(spark, data_dir, "manifests")
    )


def manifest_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, corrupt and untracked raw files."""
    return ingest_health.manifest_raw_reconciliation(
        read_table(spark, data_dir, "manifests"), read_raw_files(spark, data_dir)
    )


def archive_coverage_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime.date = RUN_DATE
) -> DataFrame:
    """List each feed's ranges of consecutive months without a usable raw file."""
    months = periods.month_spine(read_table(spark, data_dir, "feeds"), as_of)
    return ingest_health.archive_coverage_gaps(months, read_raw_files(spark, data_dir))


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's failed requests and its peak request rate."""
    return ingest_health.fetch_failure_report(read_table(spark, data_dir, "deliveries"))

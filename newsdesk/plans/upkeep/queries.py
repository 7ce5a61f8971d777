"""Maintenance jobs on a previous run's output. Each query performs that initial run first."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk import schema
from newsdesk.analyses.consistency import article_changes
from newsdesk.jobs import archive as archives
from newsdesk.jobs import ingest, repair
from newsdesk.jobs.archive import Archive
from newsdesk.jobs.clean import CLEAN_TABLE, clean_articles
from newsdesk.jobs.convert import convert_landed
from newsdesk.jobs.load import ARTICLES_TABLE, load_articles
from newsdesk.operators.manifests import latest_successful_periods, ledger_state
from newsdesk.operators.payloads import with_doc_count
from newsdesk.sources.conversion_log import conversion_failures, read_conversions
from newsdesk.sources.ledger import import_manifests, read_ledger
from newsdesk.sources.monthly import scan_converted, write_monthly_parquet
from newsdesk.sources.raw_zone import read_raw
from newsdesk.sources.tables import read_table

FIRST_RUN_TIME = datetime.datetime(2024, 12, 20, tzinfo=datetime.UTC)


def convert_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all raw files, then only the newly landed ones, and return all stored rows."""
    monthly_dir = _convert_twice(spark, data_dir)
    converted = read_conversions(spark, monthly_dir).filter("reason IS NULL")
    runs = converted.groupBy(schema.FEED_PERIOD_KEY).agg(
        F.max("run").alias("converted_in_run")
    )
    articles = scan_converted(spark, monthly_dir).join(runs, schema.FEED_PERIOD_KEY)
    return articles.select(
        *schema.FEED_PERIOD_KEY, "pos", "converted_in_run", *schema.CORE_COLUMNS
    )


def conversion_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed file versions across two conversion runs, with their resolution state."""
    return conversion_failures(spark, _convert_twice(spark, data_dir))


def refresh_open_month(
    spark: SparkSession,
    data_dir: str,
    first_run_time: datetime.datetime = FIRST_RUN_TIME,
) -> DataFrame:
    """Run ingestion twice, re-ingesting only the months that were still open when fetched."""
    archive = Archive.scratch(spark)
    deliveries = read_table(spark, data_dir, "polled_deliveries")
    for run_time in (first_run_time, None):
        months = ingest.delivered_months(
            ingest.filter_fetched_before(deliveries, run_time)
        )
        ingest.refresh_open_months(
            deliveries, months, archive.raw_dir, archive.ledger_dir, run_time
        )

    landed = with_doc_count(read_raw(spark, archive.raw_dir))
    state = latest_successful_periods(read_ledger(spark, archive.ledger_dir)).drop(
        "delivery_id"
    )
    action = "CASE WHEN first_run > 1 THEN 'added' WHEN run > 1 THEN 'refreshed' ELSE 'kept' END"
    return landed.join(state, schema.FEED_PERIOD_KEY).selectExpr(
        *schema.FEED_PERIOD_KEY,
        "delivery_id",
        "doc_count",
        "closed",
        f"{action} AS action",
    )


def repair_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing and corrupt raw payloads from the deliveries, and correct the ledger."""
    archive = Archive.scratch(spark)
    import_manifests(read_table(spark, data_dir, "manifests"), archive.ledger_dir)
    ingest.land_raw_files(read_table(spark, data_dir, "raw_files"), archive.raw_dir)
    deliveries = read_table(spark, data_dir, "deliveries")
    actions = repair.repair_raw_zone(deliveries, archive.raw_dir, archive.ledger_dir)

    state = ledger_state(read_ledger(spark, archive.ledger_dir))
    landed = with_doc_count(read_raw(spark, archive.raw_dir))
    return (
        actions.join(
            state.select(*schema.FEED_PERIOD_KEY, "status"), schema.FEED_PERIOD_KEY
        )
        .join(landed, schema.FEED_PERIOD_KEY, "left")
        .select(*actions.columns, "status", "delivery_id", "doc_count")
        .fillna(0, "doc_count")
    )


def update_archive(
    spark: SparkSession,
    data_dir: str,
    first_run_time: datetime.datetime = FIRST_RUN_TIME,
) -> DataFrame:
    """Apply new and changed payloads to an archive and report each article's change status."""
    archive = Archive.scratch(spark)
    deliveries = read_table(spark, data_dir, "polled_deliveries")
    snapshots = []
    for run_time in (first_run_time, None):
        archives.update_archive(
            archive, ingest.filter_fetched_before(deliveries, run_time)
        )
        snapshots.append(archive.warehouse.table(CLEAN_TABLE))
    return article_changes(*snapshots)


def expire_superseded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both tables with refetched months, expire old versions and count rows per period."""
    archive = Archive.scratch(spark)
    for source in ("articles", "refetched_articles"):
        write_monthly_parquet(read_table(spark, data_dir, source), archive.monthly_dir)
        load_articles(archive.monthly_dir, archive.warehouse)
        clean_articles(archive.warehouse)
    expired_counts = archive.warehouse.free_replaced()

    def summarize_table(name: str) -> DataFrame:
        period_counts = archive.warehouse.table(name).groupBy("period").count()
        return period_counts.selectExpr(
            f"'{name}' AS table_name",
            "period",
            "count AS n_rows",
            f"{expired_counts[name]} AS copies_freed",
        )

    return summarize_table(ARTICLES_TABLE).union(summarize_table(CLEAN_TABLE))


def _convert_twice(spark: SparkSession, data_dir: str) -> str:
    archive = Archive.scratch(spark)
    for source in ("raw_files", "relanded_files"):
        ingest.land_raw_files(read_table(spark, data_dir, source), archive.raw_dir)
        convert_landed(spark, archive.raw_dir, archive.monthly_dir)
    return archive.monthly_dir

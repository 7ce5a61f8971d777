"""Intermediate results of ingestion."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from newsdesk import schema
from newsdesk.jobs import ingest
from newsdesk.operators import manifests, payloads, periods
from newsdesk.plans.ingest.queries import RUN_DATE
from newsdesk.scratch import new_scratch_path
from newsdesk.sources import ledger
from newsdesk.sources.raw_zone import read_raw
from newsdesk.sources.tables import read_raw_files, read_table


def month_spine(
    spark: SparkSession, data_dir: str, as_of: datetime.date = RUN_DATE
) -> DataFrame:
    """List every month that each feed is expected to have."""
    return periods.month_spine(read_table(spark, data_dir, "feeds"), as_of)


def period_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested period of each delivery."""
    deliveries = payloads.with_period(read_table(spark, data_dir, "deliveries"))
    return deliveries.select("delivery_id", *schema.FEED_PERIOD_KEY)


def payload_doc_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each raw file, including files that are not monthly payloads."""
    files = payloads.with_doc_count(read_raw_files(spark, data_dir))
    return files.select("feed_id", "file_path", "doc_count")


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's valid and invalid deliveries."""
    outcomes = payloads.validate_payloads(read_table(spark, data_dir, "deliveries"))
    return periods.outcome_counts(outcomes, "feed_id")


def write_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each month's latest response if valid, and return checksums of the stored payloads."""
    raw_dir = new_scratch_path(spark, "raw")
    ledger_dir = new_scratch_path(spark, "ledger")
    deliveries = read_table(spark, data_dir, "deliveries")
    ingest.land_pending(
        deliveries, ingest.delivered_months(deliveries), raw_dir, ledger_dir
    )
    checksum = md5("body").alias("body_md5")
    return read_raw(spark, raw_dir).select(
        *schema.FEED_PERIOD_KEY, "delivery_id", checksum
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the manifests and return the resulting ledger entries."""
    ledger_dir = new_scratch_path(spark, "ledger")
    ledger.import_manifests(read_table(spark, data_dir, "manifests"), ledger_dir)
    entries = ledger.read_ledger(spark, ledger_dir)
    return entries.select(*schema.FEED_PERIOD_KEY, "status", "successes", "failures")


def upsert_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ingest log and return each feed's JSON manifest, including counters."""
    ledger_dir = new_scratch_path(spark, "ledger")
    ledger.import_manifests(read_table(spark, data_dir, "manifests"), ledger_dir)
    ingest.merge_ingest_log(read_table(spark, data_dir, "ingest_log"), ledger_dir)
    return manifests.ledger_manifests(ledger.read_ledger(spark, ledger_dir))

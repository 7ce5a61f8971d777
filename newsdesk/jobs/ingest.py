"""Validate delivered payloads, land the valid ones and record each month's outcome.

Data is landed before the ledger is updated. If a run fails between the two steps, its months stay
pending and the next run lands them again under the same keys.
"""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from newsdesk import schema
from newsdesk.functions.dates import period_start
from newsdesk.jobs.outcomes import Outcomes, save_outcomes
from newsdesk.operators.manifests import latest_successful_periods, ledger_state
from newsdesk.operators.payloads import (
    successful_deliveries,
    latest_successful_deliveries,
    monthly_payloads,
    validate_payloads,
    with_period,
    with_status,
)
from newsdesk.operators.periods import (
    DEFAULT_END_YEAR,
    DEFAULT_START_YEAR,
    month_spine,
    pending_periods,
)
from newsdesk.scratch import materialize
from newsdesk.sources.ledger import read_ledger, upsert_ledger
from newsdesk.sources.raw_zone import filter_newer_than_landed, write_raw

log = logging.getLogger(__name__)


def ingest_archive(
    deliveries: DataFrame,
    feeds: DataFrame,
    raw_dir: str,
    ledger_dir: str,
    as_of: datetime.date,
    start_year: int = DEFAULT_START_YEAR,
    end_year: int = DEFAULT_END_YEAR,
    retry_failed: bool = True,
) -> DataFrame:
    """Ingest each feed's pending months up to `as_of` and return a report covering all months.

    Months that were not pending have the status `skipped`.
    """
    months = month_spine(feeds, as_of, start_year, end_year)
    outcomes = ingest_months(deliveries, months, raw_dir, ledger_dir, retry_failed)
    report = months.join(
        outcomes.rows.drop("fetched_at"), schema.FEED_PERIOD_KEY, "left"
    )
    return report.fillna("skipped", "status")


def ingest_months(
    deliveries: DataFrame,
    months: DataFrame,
    raw_dir: str,
    ledger_dir: str,
    retry_failed: bool = True,
) -> Outcomes:
    """Land and record the pending months in `months`. Ingested months are never refreshed."""
    outcomes = land_pending(deliveries, months, raw_dir, ledger_dir, retry_failed)
    return _record_outcomes(outcomes, outcomes.rows, ledger_dir)


def refresh_open_months(
    deliveries: DataFrame,
    months: DataFrame,
    raw_dir: str,
    ledger_dir: str,
    run_time: datetime.datetime | None = None,
) -> Outcomes:
    """Land the latest successful delivery for each open month, unless it has already landed.

    A month is closed once it has a payload fetched after the month ended. If a delivery is
    invalid, the failure is recorded, the existing payload is kept and the month stays open.
    Invalid periods and deliveries fetched at or after `run_time` are ignored.
    """
    candidates = (
        months.filter(isnotnull(period_start("period")))
        .join(
            _held(deliveries.sparkSession, ledger_dir), schema.FEED_PERIOD_KEY, "left"
        )
        .join(
            latest_successful_deliveries(filter_fetched_before(deliveries, run_time)),
            schema.FEED_PERIOD_KEY,
            "left",
        )
        .filter("held IS NULL OR NOT closed AND struct(fetched_at, delivery_id) > held")
    )
    outcomes = land_latest_valid(deliveries, candidates, raw_dir)
    return _record_outcomes(outcomes, outcomes.rows, ledger_dir)


def ingest_changes(
    deliveries: DataFrame, months: DataFrame, raw_dir: str, ledger_dir: str
) -> Outcomes:
    """Land each month's latest valid delivery, checking only those newer than its current payload.

    If a month already has a payload, invalid deliveries are reported but the month stays marked
    as successful in the ledger.
    """
    landed_versions = _held(deliveries.sparkSession, ledger_dir)
    candidates = (
        months.join(landed_versions, schema.FEED_PERIOD_KEY, "left")
        .join(successful_deliveries(deliveries), schema.FEED_PERIOD_KEY, "left")
        .filter("held IS NULL OR struct(fetched_at, delivery_id) > held")
    )
    outcomes = land_latest_valid(deliveries, candidates, raw_dir)
    updates = outcomes.rows.join(landed_versions, schema.FEED_PERIOD_KEY, "left")
    return _record_outcomes(
        outcomes, updates.filter("reason IS NULL OR held IS NULL"), ledger_dir
    )


def land_pending(
    deliveries: DataFrame,
    months: DataFrame,
    raw_dir: str,
    ledger_dir: str,
    retry_failed: bool = True,
) -> Outcomes:
    """Land each pending month's latest successful delivery if valid, without updating the ledger.

    There is no fallback to an earlier delivery, which could be stale.
    """
    state = ledger_state(read_ledger(deliveries.sparkSession, ledger_dir))
    pending = pending_periods(months, state, retry_failed).drop("is_retry")
    candidates = pending.join(
        latest_successful_deliveries(deliveries), schema.FEED_PERIOD_KEY, "left"
    )
    return land_latest_valid(deliveries, candidates, raw_dir)


def land_latest_valid(
    deliveries: DataFrame, candidates: DataFrame, raw_dir: str
) -> Outcomes:
    """Land each month's latest valid candidate, or report the latest failure if none is valid.

    Candidates are rows from `successful_deliveries`. A null `delivery_id` marks a month with no
    successful delivery.
    """
    key_cols = [*schema.FEED_PERIOD_KEY, "fetched_at", "delivery_id"]

    def get_payloads(selected: DataFrame) -> DataFrame:
        # Spark broadcasts the materialized ids unless there are millions, which avoids shuffling
        # the payload bodies.
        matched = deliveries.join(
            selected.select("delivery_id"), "delivery_id", "left_semi"
        )
        return with_period(matched).select(*key_cols, "body")

    candidates = materialize(candidates.select(key_cols))
    validated = validate_payloads(get_payloads(candidates)).drop("body", "status")
    missing = candidates.filter(isnull("delivery_id")).selectExpr(
        "*", "0L AS doc_count", "'missing_file' AS reason"
    )
    best = F.max(
        struct(isnull("reason"), "fetched_at", "delivery_id", "reason", "doc_count")
    )
    months = (
        validated.unionByName(missing)
        .groupBy(schema.FEED_PERIOD_KEY)
        .agg(best.alias("best"))
    )
    outcomes = save_outcomes(
        with_status(months.select(*schema.FEED_PERIOD_KEY, "best.*")).select(
            *schema.FEED_PERIOD_KEY,
            "status",
            "delivery_id",
            "reason",
            "doc_count",
            "fetched_at"
        )
    )
    if outcomes.succeeded:
        write_raw(get_payloads(outcomes.rows.filter(isnull("reason"))), raw_dir)
    return outcomes


def land_raw_files(raw_files: DataFrame, raw_dir: str) -> None:
    """Land monthly files that are newer than the raw zone's versions, without validating them."""
    files = monthly_payloads(
        raw_files.withColumnRenamed("modified_at", "fetched_at"), "fetched_at"
    )
    versions = files.drop("body").withColumn("delivery_id", lit(None).cast("bigint"))
    newer = materialize(filter_newer_than_landed(versions, raw_dir))
    write_raw(files.join(newer, schema.FEED_PERIOD_KEY, "left_semi"), raw_dir)


def filter_fetched_before(
    deliveries: DataFrame, time: datetime.datetime | None
) -> DataFrame:
    """Return the deliveries fetched before `time`, or all deliveries if `time` is None."""
    return deliveries.filter(col("fetched_at") < time) if time else deliveries


def delivered_months(deliveries: DataFrame) -> DataFrame:
    """Return the distinct feed-period keys in `deliveries`, for ingesting without a feed list."""
    return with_period(deliveries).select(schema.FEED_PERIOD_KEY).distinct()


def merge_ingest_log(ingest_log: DataFrame, ledger_dir: str) -> None:
    """Merge outcomes from other runs into the ledger, adding each `entry_id` only once."""
    ledger = read_ledger(ingest_log.sparkSession, ledger_dir)
    new = (
        ingest_log.select(schema.LOG_ENTRY.names)
        .distinct()
        .join(ledger, "entry_id", "left_anti")
    )
    upsert_ledger(new, ledger_dir)


def _held(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return latest_successful_periods(read_ledger(spark, ledger_dir)).select(
        *schema.FEED_PERIOD_KEY,
        struct("fetched_at", "delivery_id").alias("held"),
        "closed"
    )


def _record_outcomes(
    outcomes: Outcomes, entries: DataFrame, ledger_dir: str
) -> Outcomes:
    run = upsert_ledger(entries, ledger_dir)
    log.info(
        "Ingest run %d: %d months landed, %d failed",
        run,
        outcomes.succeeded,
        outcomes.failed,
    )
    return outcomes

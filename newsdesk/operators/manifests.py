"""Ingestion state, represented as JSON manifests or ledger entries.

A manifest is `{"completed": {period: status}, "success": n, "failed": n}`, one per feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    when,
)

from newsdesk import schema
from newsdesk.functions.dates import period_start, utc_date
from newsdesk.functions.json_text import is_json_object, parse_object


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """Return one row per feed and listed period whose `status` is a string.

    Manifests that are malformed or have no `completed` object produce no rows.
    """
    completed = parse_object("body", "completed map<string, variant>")["completed"]
    exploded = manifests.select(
        "feed_id", posexplode(completed).alias("pos", "period", "value")
    )
    status = when(schema_of_variant("value") == "STRING", col("value").cast("string"))
    # JSON allows duplicate keys; keep the last value, as most parsers do.
    entries = exploded.groupBy(schema.FEED_PERIOD_KEY).agg(
        max_by(status, "pos").alias("status")
    )
    return entries.filter(isnotnull("status"))


def manifest_counters(manifests: DataFrame) -> DataFrame:
    """Return a `readable` flag and the stored integer counters for each manifest."""

    def parse_counter(counter: str) -> Column:
        return parse_object("body", f"{counter} bigint")[counter].alias(
            f"stored_{counter}"
        )

    readable = is_json_object("body").alias("readable")
    return manifests.select(
        "feed_id", readable, parse_counter("success"), parse_counter("failed")
    )


def ledger_state(entries: DataFrame) -> DataFrame:
    """Return the latest entry per feed and period, with the number of recorded `attempts`."""
    latest = max_by(
        struct("status", "run", "delivery_id", "reason", "doc_count"),
        struct("logged_at", "entry_id", "run"),
    )
    periods = entries.filter(isnotnull("period")).groupBy(schema.FEED_PERIOD_KEY)
    state = periods.agg(
        latest.alias("latest"),
        count("logged_at").alias("attempts"),
        F.max(when(isnull("logged_at"), col("status"))).alias("imported_status"),
    )
    return state.select(
        *schema.FEED_PERIOD_KEY, "latest.*", "attempts", "imported_status"
    )


def latest_successful_periods(entries: DataFrame) -> DataFrame:
    """Return each month's latest successful `run`, `fetched_at` and `delivery_id`, and `first_run`.

    A month is `closed` unless its payload is known to have been fetched before the month ended.
    Months whose payload has since been lost are excluded.
    """
    succeeded = col("status") == schema.SUCCESS
    run = col("run")
    version = struct(isnotnull("fetched_at"), "run", "fetched_at", "delivery_id")
    months = entries.groupBy(schema.FEED_PERIOD_KEY).agg(
        F.max(when(succeeded, version)).alias("last"),
        F.min(when(succeeded, run)).alias("first_run"),
        F.max(when(col("reason") == schema.PAYLOAD_LOST, run).otherwise(0)).alias(
            "lost_in"
        ),
    )
    is_open = utc_date("last.fetched_at") < add_months(period_start("period"), 1)
    return months.filter("last.run > lost_in").select(
        *schema.FEED_PERIOD_KEY,
        "first_run",
        "last.run",
        "last.fetched_at",
        "last.delivery_id",
        (~is_open.eqNullSafe(True)).alias("closed"),
    )


def ledger_counters(entries: DataFrame) -> DataFrame:
    """Return the cumulative `success` and `failed` attempt counts per feed."""
    return entries.groupBy("feed_id").agg(
        coalesce(F.sum("successes"), lit(0)).alias("success"),
        coalesce(F.sum("failures"), lit(0)).alias("failed"),
    )


def ledger_manifests(entries: DataFrame) -> DataFrame:
    """Serialize a ledger as one JSON manifest per feed."""
    statuses = sort_array(collect_list(struct("period", "status")))
    feed_statuses = (
        ledger_state(entries).groupBy("feed_id").agg(statuses.alias("statuses"))
    )
    feeds = ledger_counters(entries).join(feed_statuses, "feed_id", "left")
    completed = map_from_entries(coalesce("statuses", array())).alias("completed")
    body = to_json(struct(completed, "success", "failed"))
    return feeds.select("feed_id", body.alias("body"))

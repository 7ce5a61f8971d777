"""Ingestion audits for API requests, manifests, raw files and document schemas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    when,
)

from newsdesk import schema
from newsdesk.functions.json_text import field_types
from newsdesk.operators.manifests import manifest_counters, manifest_entries
from newsdesk.operators.payloads import (
    explode_documents,
    monthly_payloads,
    with_doc_count,
)
from newsdesk.operators.periods import outcome_counts, merge_consecutive_periods
from newsdesk.scratch import try_materialize

CALLS_PER_MINUTE = 5


def manifest_counter_audit(manifests: DataFrame) -> DataFrame:
    """Validate each manifest's stored counters against its monthly entries."""
    entry_counts = outcome_counts(manifest_entries(manifests), "feed_id")
    audit = manifest_counters(manifests).join(entry_counts, "feed_id", "left")
    audit = audit.fillna(0, ["succeeded", "failed"]).withColumnsRenamed(
        {"succeeded": "listed_success", "failed": "listed_failed"}
    )
    is_consistent = expr(
        "stored_success <=> listed_success AND stored_failed <=> listed_failed"
    )
    return audit.withColumn("consistent", is_consistent)


def manifest_raw_reconciliation(
    manifests: DataFrame, raw_files: DataFrame
) -> DataFrame:
    """Find months whose raw file is missing, is corrupt or has no successful manifest entry."""
    files = with_doc_count(monthly_payloads(raw_files)).drop("body")
    joined = manifest_entries(manifests).join(files, schema.FEED_PERIOD_KEY, "full")
    is_success = col("status").eqNullSafe(schema.SUCCESS)
    doc_count = col("doc_count")
    finding = (
        when(doc_count.isNull() & is_success, "lost_file")
        .when(doc_count == 0, "damaged_file")
        .when((doc_count > 0) & ~is_success, "unrecorded_file")
    )
    return joined.select(
        *schema.FEED_PERIOD_KEY,
        col("status").alias("manifest_status"),
        finding.alias("finding"),
    ).filter(isnotnull("finding"))


def archive_coverage_gaps(spine: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Return ranges of consecutive months in the date spine that have no valid raw file."""
    valid_files = with_doc_count(monthly_payloads(raw_files)).filter("doc_count > 0")
    return merge_consecutive_periods(
        spine.join(valid_files, schema.FEED_PERIOD_KEY, "left_anti")
    )


def payload_schema_drift(raw_files: DataFrame) -> DataFrame:
    """Count documents by period, top-level field and JSON type."""
    documents = explode_documents(monthly_payloads(raw_files)).filter(
        "startswith(document, '{')"
    )
    # Add one null-field sentinel row per document to get each period's total document count.
    fields = array_append(field_types("document"), None)
    exploded = documents.select("period", inline(fields).alias("field", "json_type"))
    counts = try_materialize(
        exploded.groupBy(exploded.columns).agg(count("*").alias("docs"))
    )
    totals = counts.filter("field IS NULL").selectExpr("period", "docs AS total")
    return (
        counts.filter("field IS NOT NULL")
        .join(totals, "period")
        .selectExpr(*counts.columns, "docs / total AS share")
    )


def fetch_failure_report(
    deliveries: DataFrame, rate_limit: int = CALLS_PER_MINUTE
) -> DataFrame:
    """Summarise failed requests per feed and flag feeds that ever exceeded the rate limit."""
    monthly_stats = deliveries.groupBy("feed_id", "archive_year", "archive_month").agg(
        count("*").alias("calls"),
        count_if(col("http_status") == schema.HTTP_OK).alias("answered"),
        count_if(col("http_status") == schema.HTTP_THROTTLED).alias("throttled"),
    )
    feed_stats = monthly_stats.groupBy("feed_id").agg(
        F.sum("calls").alias("calls"),
        expr("sum(calls - answered) AS failed_calls"),
        F.sum("throttled").alias("throttled_calls"),
        count("*").alias("months_asked"),
        expr("count_if(answered = 0) AS months_unanswered"),
    )
    report = feed_stats.join(peak_call_rates(deliveries), "feed_id")
    return report.withColumn("over_limit", col("peak_calls") > rate_limit)


def peak_call_rates(deliveries: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Return each feed's maximum call count in any sliding window of `window_seconds`.

    Each call adds 1 to a running sum at its timestamp and subtracts 1 one window later. Events are
    partitioned into window-sized time buckets, and each call is carried over to the start of the
    next bucket. Buckets can then be summed independently, which distributes a high-volume feed
    across many tasks.
    """
    window_us = window_seconds * 1_000_000
    calls = deliveries.selectExpr(
        "feed_id", "unix_micros(fetched_at) AS made"
    ).selectExpr("*", f"made - pmod(made, {window_us}) AS start")
    events = calls.selectExpr(
        "feed_id",
        f"""stack(3,
            start,          made,           1,
            start + {window_us}, start + {window_us}, 1,
            start + {window_us}, made + {window_us}, -1) AS (bucket, time, step)""",
    )
    deltas = events.groupBy("feed_id", "bucket", "time").agg(
        F.sum("step").alias("step")
    )
    load = F.sum("step").over(Window.partitionBy("feed_id", "bucket").orderBy("time"))
    return (
        deltas.withColumn("load", load)
        .groupBy("feed_id")
        .agg(F.max("load").alias("peak_calls"))
    )

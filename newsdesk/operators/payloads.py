"""From deliveries and raw files to validated payloads and their documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from newsdesk import schema
from newsdesk.functions.dates import period_from_path, period_key
from newsdesk.functions.json_text import (
    payload_failure_reason,
    payload_doc_count,
    payload_documents,
)

DOCUMENTS_PER_CHUNK = 5_000


def with_period(deliveries: DataFrame) -> DataFrame:
    """Add the `period` that each delivery was asked for."""
    return deliveries.withColumn("period", period_key("archive_year", "archive_month"))


def successful_deliveries(deliveries: DataFrame) -> DataFrame:
    """Give `feed_id`, `period`, `fetched_at` and `delivery_id` of the successful requests.

    Bodies are not read, so choosing among deliveries shuffles only a few numbers for each.
    """
    answered = with_period(deliveries.filter(col("http_status") == schema.HTTP_OK))
    return answered.select(*schema.FEED_PERIOD_KEY, "fetched_at", "delivery_id")


def latest_successful_deliveries(deliveries: DataFrame) -> DataFrame:
    """Give the latest of the `answers` for each feed and period."""
    latest = F.max(struct("fetched_at", "delivery_id")).alias("latest")
    months = (
        successful_deliveries(deliveries).groupBy(schema.FEED_PERIOD_KEY).agg(latest)
    )
    return months.select(*schema.FEED_PERIOD_KEY, "latest.*")


def monthly_payloads(raw_files: DataFrame, *carried: str) -> DataFrame:
    """Give `feed_id`, `period` and `body` of the files named `YYYY/MM.json`, ignoring strays."""
    period = period_from_path("file_path").alias("period")
    return raw_files.select("feed_id", period, *carried, "body").filter(
        isnotnull("period")
    )


def with_doc_count(payloads: DataFrame) -> DataFrame:
    """Add `doc_count`, which is 0 for a failed request or a body without usable documents."""
    doc_count = when(_is_http_ok(payloads), payload_doc_count("body")).otherwise(0)
    # Behind a generator the count is not copied into later filters, each parsing the body anew.
    return payloads.withColumn("doc_count", explode(array(doc_count)))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add `doc_count`, `reason` and `status` to rows with a `body`; a bad row stops nothing.

    The reason is the first that applies of http_error (only for rows with an `http_status`),
    malformed, missing_response, missing_docs and empty. A good payload is parsed once.
    """
    reason = when(~_is_http_ok(payloads), "http_error").when(
        col("doc_count") == 0, payload_failure_reason("body")
    )
    return with_status(with_doc_count(payloads).withColumn("reason", reason))


def with_status(outcomes: DataFrame) -> DataFrame:
    """Add the `status` that follows from having a `reason` for failure or none."""
    status = when(isnull("reason"), schema.SUCCESS).otherwise(schema.FAILED)
    return outcomes.withColumn("status", status)


def explode_documents(payloads: DataFrame) -> DataFrame:
    """Replace each `body` by one row per `document`, with its position `pos` from 0.

    An unusable payload gives no row, even if it was cut off after whole documents.
    """
    numbered = posexplode(payload_documents("body")).alias("pos", "document")
    return payloads.select("*", numbered).drop("body")


def explode_documents_or_reason(payloads: DataFrame) -> DataFrame:
    """Like `explode_documents`, but an unusable payload gives one row with its `reason`.

    One pass over the payloads then yields both the data and the report on it.
    """
    parsed = payloads.withColumn("documents", payload_documents("body"))
    failed = coalesce(array_size("documents"), lit(0)) == 0
    judged = parsed.withColumn(
        "reason", when(failed, payload_failure_reason("body"))
    ).drop("body")
    numbered = posexplode_outer("documents").alias("pos", "document")
    return judged.select("*", numbered).drop("documents")


def repartition_documents(
    documents: DataFrame, per_chunk: int = DOCUMENTS_PER_CHUNK
) -> DataFrame:
    """Deal the documents of long payloads out in chunks, for many tasks to flatten them."""
    chunked = documents.withColumn("_chunk", floor(col("pos") / per_chunk))
    return chunked.hint("rebalance", "period", "_chunk").drop("_chunk")


def _is_http_ok(payloads: DataFrame) -> Column:
    if "http_status" not in payloads.columns:
        return lit(True)
    return col("http_status").eqNullSafe(schema.HTTP_OK)

"""Convert raw payloads to flat monthly Parquet.

Articles are written before the conversion log is updated. If a run fails between the two steps,
the next run converts the same payloads again and overwrites the same rows.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when

from newsdesk import schema
from newsdesk.functions.dates import period_from_path
from newsdesk.jobs.outcomes import Outcomes
from newsdesk.operators.flatten import flatten_articles
from newsdesk.operators.payloads import (
    DOCUMENTS_PER_CHUNK,
    explode_documents_or_reason,
    repartition_documents,
    with_status,
)
from newsdesk.operators.periods import filter_matching_partitions
from newsdesk.scratch import materialize, scratch_scope
from newsdesk.sources import conversion_log
from newsdesk.sources.monthly import replace_feed_periods
from newsdesk.sources.raw_folders import list_raw_files, read_listed_files
from newsdesk.sources.raw_zone import current_versions, read_raw
from newsdesk.sources.tables import with_schema

log = logging.getLogger(__name__)


def convert_archive(
    spark: SparkSession,
    json_dir: str,
    monthly_dir: str,
    feed_id: int | None = None,
    only_new: bool = False,
) -> Outcomes:
    """Convert the `<feed_id>/YYYY/MM.json` files under `json_dir`, ignoring other files.

    If `feed_id` is set, `json_dir` is that feed's own directory. With `only_new`, previously
    attempted files are not opened unless their modification time has changed.
    """
    files = list_raw_files(spark, json_dir, feed_id).withColumns(
        {"period": period_from_path("file_path"), "landing": lit(None).cast("bigint")}
    )
    files = files.filter(isnotnull("period"))
    if only_new:
        files = conversion_log.filter_unprocessed_versions(files, monthly_dir)
    return convert_payloads(read_listed_files(files, json_dir), monthly_dir)


def convert_landed(
    spark: SparkSession, raw_dir: str, monthly_dir: str, only_new: bool = True
) -> Outcomes:
    """Convert the payloads in the raw zone.

    With `only_new`, convert only those that landed since their month's last conversion attempt.
    """
    payloads = read_raw(spark, raw_dir).withColumnRenamed("fetched_at", "modified_at")
    if only_new:
        versions = current_versions(spark, raw_dir).withColumnRenamed(
            "fetched_at", "modified_at"
        )
        # Each run processes entire `landing` partitions, so filtering by partition is sufficient.
        unprocessed = conversion_log.filter_unprocessed_versions(versions, monthly_dir)
        payloads = filter_matching_partitions(payloads, unprocessed, ["landing"])
    return convert_payloads(payloads, monthly_dir)


def convert_payloads(payloads: DataFrame, monthly_dir: str) -> Outcomes:
    """Write each payload's articles, overwriting the existing rows for its feed and period.

    A failed payload writes nothing, leaves its month's existing rows intact and does not affect
    other payloads. Each outcome is saved to the conversion log and includes `rows_written`, which
    is counted from the store after the write.
    """
    spark, run_id = payloads.sparkSession, None
    with scratch_scope(spark):
        parsed, metrics = _parse_and_materialize(payloads)
        succeeded = metrics["succeeded"]
        failed = metrics["failed"]
        if succeeded or failed:
            counts = replace_feed_periods(
                _build_articles(parsed, metrics["put_off"]), monthly_dir
            )
            statuses = with_status(
                parsed.filter("reason IS NOT NULL OR pos = 0")
            ).select(
                *schema.FEED_PERIOD_KEY,
                *conversion_log.VERSION_COLUMNS,
                "status",
                "reason"
            )
            report = statuses.join(counts, schema.FEED_PERIOD_KEY, "left").withColumn(
                "rows_written", expr("if(reason IS NULL, count, 0)")
            )
            run_id = conversion_log.record_conversions(
                report, succeeded, failed, monthly_dir
            )
            log.info("Converted %d files; %d failed", succeeded, failed)
        else:
            log.warning("Found no monthly file to convert")
    logged = conversion_log.read_conversions(spark, monthly_dir).filter(
        col("run") == run_id
    )
    outcomes = logged.select(
        *schema.FEED_PERIOD_KEY, "status", "reason", "rows_written"
    )
    return Outcomes(outcomes, succeeded, failed)


def _parse_and_materialize(payloads: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Parse payloads and return the materialized rows with their observed metrics.

    Each document yields one flat row, and a payload without documents yields a failure `reason`.
    Only the first chunk of a large payload is flattened; the remaining documents are deferred as
    raw text in the `put_off` column.
    """
    exploded = explode_documents_or_reason(
        with_schema(payloads, schema.PAYLOAD_VERSION)
    )
    in_first_chunk = col("pos") < DOCUMENTS_PER_CHUNK
    doc = col("document")
    split_cols = {
        "put_off": when(~in_first_chunk, doc),
        "document": when(in_first_chunk, doc),
    }
    observation = Observation()
    observed = flatten_articles(exploded.withColumns(split_cols)).observe(
        observation,
        count_if(col("pos") == 0).alias("succeeded"),
        count("reason").alias("failed"),
        count_if(~in_first_chunk).alias("put_off"),
    )
    return materialize(observed), observation.get


def _build_articles(df: DataFrame, deferred_count: int) -> DataFrame:
    articles = df.filter(col("pos") < DOCUMENTS_PER_CHUNK).select(
        schema.CONVERTED_ARTICLE.names
    )
    if not deferred_count:
        return articles
    deferred = df.filter(col("pos") >= DOCUMENTS_PER_CHUNK)
    documents = deferred.selectExpr(
        *schema.FEED_PERIOD_KEY, "pos", "put_off AS document"
    )
    return articles.unionByName(
        materialize(flatten_articles(repartition_documents(documents)))
    )

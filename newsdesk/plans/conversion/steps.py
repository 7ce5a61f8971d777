"""Intermediate results of conversion and loading."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.functions import dates, json_text, numbers
from newsdesk.jobs.load import ARTICLES_TABLE
from newsdesk.operators import periods, stats
from newsdesk.operators.payloads import explode_documents, monthly_payloads
from newsdesk.plans.conversion.queries import flatten_articles
from newsdesk.scratch import new_scratch_path
from newsdesk.sources import monthly, raw_folders
from newsdesk.sources.tables import read_articles, read_raw_files, read_table
from newsdesk.sources.warehouse import Warehouse

_DOCUMENT_KEY = ("feed_id", "period", "pos")


def period_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's period, or null for unrecognised paths, which conversion skips."""
    period = dates.period_from_path("file_path").alias("period")
    return read_table(spark, data_dir, "raw_files").select(
        "feed_id", "file_path", period
    )


def scan_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw files to a directory tree, scan it and list the documents found."""
    json_dir = new_scratch_path(spark, "json")
    payloads = monthly_payloads(read_raw_files(spark, data_dir))
    raw_folders.write_raw_folders(payloads, json_dir)
    documents = raw_folders.scan_archive(spark, json_dir)
    return documents.select(
        *_DOCUMENT_KEY, json_text.nested_field("document", "_id").alias("id")
    )


def nested_field(
    spark: SparkSession, data_dir: str, name: str = "paywalled"
) -> DataFrame:
    """Extract a document field that is not part of the flattened article schema."""
    documents = explode_documents(monthly_payloads(read_raw_files(spark, data_dir)))
    return documents.select(
        *_DOCUMENT_KEY, json_text.nested_field("document", name).alias(name)
    )


def keywords_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's keywords as a JSON string."""
    return flatten_articles(spark, data_dir).select(*_DOCUMENT_KEY, "keywords")


def multimedia_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's multimedia items, whether encoded as a JSON array or an object."""
    return flatten_articles(spark, data_dir).select(*_DOCUMENT_KEY, "multimedia_count")


def write_monthly_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the articles to monthly partitions and return per-period statistics."""
    return periods.period_stats(scan_articles(spark, data_dir))


def scan_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the articles to monthly partitions and read them back as a single DataFrame."""
    monthly_dir = new_scratch_path(spark, "monthly")
    monthly.write_monthly_parquet(read_articles(spark, data_dir), monthly_dir)
    return monthly.scan_articles(spark, monthly_dir)


def rebuild_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load refetched articles, rebuild the table from all articles and return per-period stats."""
    warehouse = Warehouse.scratch(spark)
    for source_table in ("refetched_articles", "articles"):
        warehouse.rebuild_table(
            read_table(spark, data_dir, source_table), ARTICLES_TABLE
        )
    return periods.period_stats(warehouse.table(ARTICLES_TABLE))


def union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-period statistics with refetched rows appended rather than overwriting."""
    refetched = read_table(spark, data_dir, "refetched_articles")
    appended = periods.union_periods(read_articles(spark, data_dir), refetched)
    return periods.period_stats(appended)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles."""
    return stats.row_count(read_articles(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article count and mean, median and maximum length without running a load."""
    return stats.summary_stats(read_articles(spark, data_dir))


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's mean and median length, rounded to integers as in the load report."""
    rounded_cols = [
        numbers.round_half_even(name).cast("bigint").alias(name)
        for name in ("avg_words", "median_words")
    ]
    length_stats = stats.summary_stats(read_articles(spark, data_dir), keys=["period"])
    return length_stats.select("period", *rounded_cols)

"""Streaming jobs that each replay a full table in micro-batches, with a restart midway."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.operators.payloads import monthly_payloads
from newsdesk.operators.periods import period_stats
from newsdesk.schema import CORE_COLUMNS
from newsdesk.scratch import new_scratch_path
from newsdesk.sources.monthly import scan_converted
from newsdesk.sources.raw_folders import write_raw_folders
from newsdesk.sources.tables import (
    read_articles,
    read_raw_files,
    read_stop_words,
    read_table,
)
from newsdesk.streaming import articles, ingest
from newsdesk.streaming.replay import replay


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deliveries as they arrive and keep each month's latest valid payload."""
    output_dir = new_scratch_path(spark, "archive")
    deliveries = read_table(spark, data_dir, "deliveries")
    replay(deliveries, lambda stream: ingest.start_delivery_ingest(stream, output_dir))
    return ingest.read_delivery_outcomes(spark, output_dir)


def stream_convert_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw file once into monthly Parquet as its row arrives."""
    monthly_dir = new_scratch_path(spark, "monthly")
    raw_files = read_table(spark, data_dir, "raw_files")
    replay(raw_files, lambda stream: ingest.start_conversion(stream, monthly_dir))
    return scan_converted(spark, monthly_dir).select(
        "feed_id", "period", "pos", *CORE_COLUMNS
    )


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw payloads as JSON files, convert them as a stream and return per-period stats."""
    json_dir = new_scratch_path(spark, "json")
    monthly_dir = new_scratch_path(spark, "monthly")
    write_raw_folders(monthly_payloads(read_raw_files(spark, data_dir)), json_dir)
    ingest.ingest_new_files(spark, json_dir, monthly_dir).awaitTermination()
    return period_stats(scan_converted(spark, monthly_dir))


def stream_manifest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each feed's counters and month statuses from the ingest log."""
    output_dir = new_scratch_path(spark, "reports")
    ingest_log = read_table(spark, data_dir, "ingest_log")
    replay(ingest_log, lambda stream: ingest.start_manifest_state(stream, output_dir))
    return ingest.read_manifest_state(spark, output_dir)


def stream_latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated table with the latest record for each article."""
    output_dir = new_scratch_path(spark, "latest")
    articles_df = read_articles(spark, data_dir)
    replay(
        articles_df, lambda stream: articles.start_latest_articles(stream, output_dir)
    )
    return articles.read_latest_articles(spark, output_dir).select(
        *CORE_COLUMNS, "copies"
    )


def stream_desk_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly article volume and length per desk, including late-arriving articles."""
    output_dir = new_scratch_path(spark, "desk-months")
    articles_df = read_articles(spark, data_dir).select(
        "news_desk", "pub_date", "word_count"
    )
    replay(articles_df, lambda stream: articles.start_desk_months(stream, output_dir))
    return articles.read_desk_months(spark, output_dir)


def stream_desk_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain term counts per desk and return each desk's top ten words."""
    output_dir = new_scratch_path(spark, "desk-terms")
    stop_words = read_stop_words(spark, data_dir)
    articles_df = read_articles(spark, data_dir).select("news_desk", "headline_main")
    replay(
        articles_df,
        lambda stream: articles.start_desk_terms(
            stream, output_dir, stop_words=stop_words
        ),
    )
    return articles.read_desk_top_words(spark, output_dir)

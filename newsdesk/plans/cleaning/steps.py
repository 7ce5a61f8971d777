"""Intermediate results of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.operators import duplicates, filters, nulls, timestamps
from newsdesk.schema import ARTICLE_COLUMNS, CORE_COLUMNS
from newsdesk.sources.tables import read_articles


def total_null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null cells in the articles table."""
    return nulls.total_null_cells(read_articles(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the article columns that are more than 10% null."""
    return nulls.drop_sparse_columns(read_articles(spark, data_dir))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop articles with a null in any core column, keeping all columns."""
    return filters.drop_null_rows(read_articles(spark, data_dir), CORE_COLUMNS)


def apply_null_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows retained by the null policy, before date parsing and deduplication."""
    articles = read_articles(spark, data_dir)
    filtered, _ = nulls.apply_null_policy(
        articles, ARTICLE_COLUMNS, protect=CORE_COLUMNS
    )
    return filtered.select(*CORE_COLUMNS)


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core columns with the date cast to timestamp, or null if unparseable."""
    articles = read_articles(spark, data_dir).select(*CORE_COLUMNS)
    return timestamps.cast_timestamp(articles, strict=False)


def duplicate_key_count(
    spark: SparkSession, data_dir: str, key: str = "id"
) -> DataFrame:
    """Count the values of `key` that occur more than once."""
    return duplicates.duplicate_key_count(read_articles(spark, data_dir), key)


def purge_duplicated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all articles whose `web_url` occurs more than once."""
    articles = read_articles(spark, data_dir).select("id", "web_url", "period")
    return duplicates.purge_duplicated_keys(articles, "web_url")


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after deduplication."""
    articles = read_articles(spark, data_dir).select(*CORE_COLUMNS)
    return duplicates.dedup_report(articles, duplicates.dedup_keep_latest(articles))

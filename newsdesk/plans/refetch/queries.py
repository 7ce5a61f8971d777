"""Jobs that save articles or their aggregates, then update them incrementally."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.analyses import consistency
from newsdesk.jobs import refetch, summaries
from newsdesk.operators.series import sums_to_averages
from newsdesk.schema import CORE_COLUMNS
from newsdesk.scratch import new_scratch_path
from newsdesk.sources.monthly import write_monthly_parquet
from newsdesk.sources.tables import read_articles, read_stop_words, read_table


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which articles the refetch would insert, delete or update."""
    return consistency.refetch_changes(
        read_articles(spark, data_dir), _read_refetched_articles(spark, data_dir)
    )


def replace_refetched_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write articles by month, overwrite the refetched partitions and summarize the store."""
    monthly_dir = new_scratch_path(spark, "monthly")
    write_monthly_parquet(read_articles(spark, data_dir), monthly_dir)
    return refetch.replace_periods(
        _read_refetched_articles(spark, data_dir), monthly_dir
    ).drop("n_languages")


def upsert_refetched_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest record for each article, then upsert the refetched articles by id."""
    table = refetch.latest_articles_table(spark, new_scratch_path(spark, "latest"))
    refetch.save_latest_articles(read_articles(spark, data_dir), table)
    merged = refetch.upsert_articles(_read_refetched_articles(spark, data_dir), table)
    return merged.select(*CORE_COLUMNS, "action")


def refresh_desk_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly desk aggregates, then refresh them incrementally from the refetched periods."""
    counts = summaries.desk_month_counts(spark, new_scratch_path(spark, "desk-months"))
    counts.save(read_articles(spark, data_dir))
    return sums_to_averages(
        counts.refresh(_read_refetched_articles(spark, data_dir))
    ).selectExpr(
        "news_desk",
        "month",
        "article_count",
        "avg_word_count",
        "change AS count_change",
    )


def refresh_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save per-desk term counts, then refresh them incrementally from the refetched periods."""
    stop_words = read_stop_words(spark, data_dir)
    counts = summaries.desk_term_counts(
        spark, new_scratch_path(spark, "desk-terms"), stop_words
    )
    counts.save(read_articles(spark, data_dir))
    return counts.refresh(_read_refetched_articles(spark, data_dir)).withColumnRenamed(
        "change", "n_change"
    )


def _read_refetched_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "refetched_articles")

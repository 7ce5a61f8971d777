"""Rebuild the articles table from the monthly store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from newsdesk.functions.numbers import round_half_even
from newsdesk.jobs.convert import convert_payloads
from newsdesk.operators.stats import summary_stats
from newsdesk.sources.drifted import scan_drifted_articles
from newsdesk.sources.monthly import scan_articles
from newsdesk.sources.warehouse import Warehouse

ARTICLES_TABLE = "articles"


def load_articles(
    monthly_dir: str,
    warehouse: Warehouse,
    table: str = ARTICLES_TABLE,
    drifted: bool = False,
) -> DataFrame:
    """Rebuild the table from all stored months, without cleaning, and return a one-row summary.

    Set `drifted` to handle schema drift in months that another tool wrote with different types.
    """
    scan = scan_drifted_articles if drifted else scan_articles
    return load_report(
        warehouse.rebuild_table(scan(warehouse.spark, monthly_dir), table)
    )


def load_report(articles: DataFrame) -> DataFrame:
    """Return one row with the period count, article count and article length statistics."""
    return summary_stats(articles).select(
        articles.agg(count_distinct("period")).scalar().alias("periods"),
        "*",
        round_half_even("avg_words").cast("bigint").alias("avg_rounded"),
        round_half_even("median_words").cast("bigint").alias("median_rounded"),
    )


def convert_and_load(
    payloads: DataFrame,
    monthly_dir: str,
    warehouse: Warehouse,
    table: str = ARTICLES_TABLE,
) -> DataFrame:
    """Convert payloads, rebuild the table from all stored months and summarize both in one row."""
    converted = convert_payloads(payloads, monthly_dir)
    return load_articles(monthly_dir, warehouse, table).selectExpr(
        f"{converted.succeeded}L AS files_converted",
        f"{converted.failed}L AS files_failed",
        "total_articles",
        "avg_rounded AS avg_words",
        "median_rounded AS median_words",
        "max_words",
    )

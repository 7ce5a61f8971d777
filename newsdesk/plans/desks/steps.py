"""Intermediate results of the volume heatmap and the length trend."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.analyses.length import TREND_DESKS
from newsdesk.functions import dates, numbers
from newsdesk.operators import filters, groups, series
from newsdesk.schema import CORE_COLUMNS
from newsdesk.sources.tables import read_articles


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive period and publication month of each article with a valid date."""
    return series.with_month(read_articles(spark, data_dir)).select(
        "id", "period", "month"
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per desk and publication month."""
    return series.monthly_volume(read_articles(spark, data_dir))


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles with a valid date per desk."""
    return groups.group_totals(monthly_volume(spark, data_dir), "news_desk")


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten desks by article count, with their totals."""
    return groups.top_groups(group_totals(spark, data_dir), "news_desk")


def keep_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten desks' monthly counts before gap filling."""
    return groups.filter_top_groups(monthly_volume(spark, data_dir), "news_desk")


def pivot_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the top ten desks' counts into a heatmap matrix with one column per month."""
    return series.pivot_monthly(keep_top_groups(spark, data_dir))


def order_by_group_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts sorted by desk and month for plotting."""
    return series.order_by_group_and_month(monthly_volume(spark, data_dir))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct publication months with their chart axis labels."""
    months = (
        series.with_month(read_articles(spark, data_dir)).select("month").distinct()
    )
    return months.withColumn("month_label", dates.month_label("month"))


def log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each desk's monthly counts with log-scaled values for the heatmap."""
    counts = monthly_volume(spark, data_dir)
    return counts.withColumn("log_count", numbers.log_scale("article_count"))


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter articles to the eight desks in `TREND_DESKS`, including spelling variants."""
    articles = read_articles(spark, data_dir).select(*CORE_COLUMNS)
    return filters.filter_categories(articles, "news_desk", TREND_DESKS)


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean article length per desk, keeping spelling variants separate."""
    return series.monthly_average(read_articles(spark, data_dir))


def merge_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean article length per desk, weighting case variants equally."""
    return series.merge_case_variants(monthly_average(spark, data_dir))

"""Data quality reports and cleaning jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsdesk.analyses import consistency
from newsdesk.jobs import analyse, clean
from newsdesk.operators import duplicates, nulls
from newsdesk.operators.stats import row_count
from newsdesk.operators.timestamps import classify_dates
from newsdesk.schema import ARTICLE_COLUMNS, CORE_COLUMNS
from newsdesk.scratch import new_scratch_path
from newsdesk.sources.tables import read_articles, read_stop_words
from newsdesk.sources.warehouse import Warehouse


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per article column and for the whole table."""
    return nulls.null_profile(read_articles(spark, data_dir), ARTICLE_COLUMNS)


def null_policy_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null policy's action for each column and the number of rows it drops."""
    articles = read_articles(spark, data_dir)
    return nulls.decide_null_policy(
        articles, ARTICLE_COLUMNS, protect=CORE_COLUMNS
    ).to_frame(spark)


def period_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values per column and period to detect drops in completeness."""
    return nulls.field_completeness(
        read_articles(spark, data_dir), "period", ARTICLE_COLUMNS
    )


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids and the rows that would remain after deduplicating or purging them."""
    return duplicates.duplicate_summary(read_articles(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with conflicting values for each duplicate id."""
    return duplicates.duplicate_conflicts(read_articles(spark, data_dir))


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles, keeping the latest record per id and all rows without an id."""
    articles = read_articles(spark, data_dir).select(*CORE_COLUMNS, "web_url", "period")
    return duplicates.dedup_keep_latest(articles)


def purge_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all rows whose id occurs more than once."""
    articles = read_articles(spark, data_dir).select(*CORE_COLUMNS, "period")
    return duplicates.purge_duplicated_keys(articles)


def cast_pub_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse publication dates as UTC timestamps; flag unparseable ones, or raise if `strict`."""
    dates = classify_dates(read_articles(spark, data_dir), strict=strict)
    return dates.select("id", "period", "pub_date_text", "pub_date", "outcome")


def late_articles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each period's rows across publication months."""
    return consistency.late_articles_by_period(read_articles(spark, data_dir))


def desk_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a desk name to its most frequent spelling."""
    return consistency.desk_spelling_variants(read_articles(spark, data_dir))


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned articles table and return its core columns."""
    warehouse = Warehouse.scratch(spark)
    clean.clean_articles(warehouse, read_articles(spark, data_dir))
    return warehouse.table(clean.CLEAN_TABLE).select(*CORE_COLUMNS)


def clean_keeping_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the articles with the null policy disabled, dropping all rows with a duplicate id."""
    warehouse = Warehouse.scratch(spark)
    rules = clean.CleaningRules(max_null_share=None, dedup="purge")
    clean.clean_articles(warehouse, read_articles(spark, data_dir), rules=rules)
    return warehouse.table(clean.CLEAN_TABLE).select(*CORE_COLUMNS)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the articles and return a single-row report of what each step found and removed."""
    report = clean.clean_articles(
        Warehouse.scratch(spark), read_articles(spark, data_dir)
    )
    return report.to_frame(spark)


def clean_and_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the articles, write the four standard analyses and return their row counts."""
    results = analyse.clean_and_analyse(
        Warehouse.scratch(spark),
        new_scratch_path(spark, "analyses"),
        source=read_articles(spark, data_dir),
        stop_words=read_stop_words(spark, data_dir),
    )
    row_counts = [
        row_count(result).select(lit(name).alias("analysis"), "n_rows")
        for name, result in results.items()
    ]
    return reduce(lambda acc, df: acc.union(df), row_counts)

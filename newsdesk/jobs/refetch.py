"""Apply refetched, reconverted periods by overwriting whole months or upserting articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, isnotnull, isnull, some, when

from newsdesk.operators.duplicates import deduplicate_wide_rows
from newsdesk.operators.filters import drop_null_rows
from newsdesk.operators.periods import period_stats
from newsdesk.scratch import materialize
from newsdesk.sources.monthly import scan_articles, write_monthly_parquet
from newsdesk.sources.versioned import VersionedTable


def replace_periods(refetched: DataFrame, monthly_dir: str) -> DataFrame:
    """Overwrite the refetched periods and return each stored period's statistics and `action`.

    The `action` is replaced, added or untouched. Files of untouched periods are not rewritten.
    """
    spark = refetched.sparkSession
    stored = scan_articles(spark, monthly_dir).selectExpr("period", "true AS stored")
    periods = stored.union(refetched.selectExpr("period", "false"))
    action = when(every("stored"), "untouched").when(some("stored"), "replaced")
    actions = materialize(
        periods.groupBy("period").agg(action.otherwise("added").alias("action"))
    )
    write_monthly_parquet(refetched, monthly_dir)
    return actions.join(period_stats(scan_articles(spark, monthly_dir)), "period")


def latest_articles_table(spark: SparkSession, root: str) -> VersionedTable:
    """Open a versioned table keyed by article id."""
    return VersionedTable(spark, root, keys=["id"])


def save_latest_articles(articles: DataFrame, table: VersionedTable) -> None:
    """Overwrite the table with the latest record for each non-null id, keeping all columns."""
    table.replace(_get_latest_articles(articles))


def upsert_articles(refetched: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert refetched articles and return the table with an `action` for each row.

    The `action` is inserted, updated, kept (not refetched) or stale (refetched with an earlier
    `pub_date`, so left unchanged). Only inserted and updated rows are written.
    """
    stored = table.read().selectExpr(
        "id", "pub_date AS stored_date", "true AS is_stored"
    )
    action = (
        when(isnull("is_stored"), "inserted")
        .when(isnotnull("stored_date") & isnull("pub_date"), "stale")
        .when(col("stored_date") > col("pub_date"), "stale")
        .otherwise("updated")
    )
    joined = _get_latest_articles(refetched).join(stored, "id", "left")
    changes = materialize(joined.select(*refetched.columns, action.alias("action")))
    table.upsert(changes.filter("action != 'stale'").drop("action"))
    return (
        table.read()
        .join(changes.select("id", "action"), "id", "left")
        .fillna("kept", "action")
    )


def _get_latest_articles(articles: DataFrame) -> DataFrame:
    return deduplicate_wide_rows(drop_null_rows(articles, ["id"])).drop("copies")

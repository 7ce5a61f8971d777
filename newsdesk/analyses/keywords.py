"""The tags that editors attach to articles: subjects, persons, places and the like."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc, explode, lag

from newsdesk.functions.dates import utc_date
from newsdesk.functions.text import distinct_tags, is_complete_tag
from newsdesk.operators.groups import top_per_group
from newsdesk.operators.pagerank import weighted_pagerank
from newsdesk.operators.pairs import cooccurrence_counts
from newsdesk.operators.series import with_month
from newsdesk.operators.timestamps import filter_valid_dates
from newsdesk.scratch import materialize


def top_keywords_by_month(articles: DataFrame, k: int = 10) -> DataFrame:
    """Rank each publication month's most used tags of each kind."""
    counts = _tag_counts(with_month(articles), "month")
    top = top_per_group(
        counts, ["month", "tag_name"], [desc("article_count"), "tag_value"], k
    )
    return top.select("month", "tag_name", "rank", "tag_value", "article_count")


def keyword_coverage_runs(
    articles: DataFrame, max_silence_days: int = 7, min_articles: int = 3
) -> DataFrame:
    """Split each tag's coverage into runs that end when the tag goes unused for too long."""
    days = _tag_counts(
        filter_valid_dates(articles).withColumn("day", utc_date("pub_date")), "day"
    )
    # Counted by day first, even the most used tag has only one row per calendar day.
    history = Window.partitionBy("tag_name", "tag_value").orderBy("day")
    after_silence = datediff("day", lag("day").over(history)) > max_silence_days
    runs = days.withColumn("run", count_if(after_silence).over(history))
    return (
        runs.groupBy("tag_name", "tag_value", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("active_days"),
            F.sum("article_count").alias("article_count"),
        )
        .filter(col("article_count") >= min_articles)
        .drop("run")
    )


def keyword_cooccurrence(articles: DataFrame, min_together: int = 3) -> DataFrame:
    """Find tags that share articles, with the Jaccard index of their sets of articles."""
    pairs = _tag_pairs(articles)
    # A tag is at least as frequent as any of its pairs, so this keeps all counts that are needed.
    # With all sides read from storage, the joins broadcast by size or split a hub tag.
    frequent = materialize(pairs.filter(col("n") >= min_together))
    tags = frequent.filter("a = b")
    links = (
        frequent.filter("a < b")
        .join(tags.selectExpr("a", "n AS count_a"), "a")
        .join(tags.selectExpr("b", "n AS count_b"), "b")
    )
    return links.selectExpr(
        "a.name AS name_a",
        "a.value AS value_a",
        "b.name AS name_b",
        "b.value AS value_b",
        "n AS together",
        "count_a",
        "count_b",
        "n / (count_a + count_b - n) AS jaccard",
    )


def keyword_centrality(
    articles: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Score tags by weighted PageRank in the network of tags that share articles."""
    links = _tag_pairs(articles).filter("a < b")
    return weighted_pagerank(links, damping, tolerance).selectExpr(
        "node.name AS tag_name",
        "node.value AS tag_value",
        "neighbours",
        "strength",
        "score",
    )


def _tag_counts(articles: DataFrame, key: str) -> DataFrame:
    tags = articles.select(
        key, explode(distinct_tags(col("keywords_raw"))).alias("tag")
    )
    complete = tags.filter(is_complete_tag(col("tag"))).selectExpr(
        key, "tag.name AS tag_name", "tag.value AS tag_value"
    )
    return complete.groupBy(complete.columns).agg(count("*").alias("article_count"))


def _tag_pairs(articles: DataFrame) -> DataFrame:
    pairs = cooccurrence_counts(articles, distinct_tags(col("keywords_raw")))
    return pairs.filter(is_complete_tag(col("a")) & is_complete_tag(col("b")))

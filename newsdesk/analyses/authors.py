"""Analyses of the authors and wire services credited in bylines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from newsdesk.functions.text import byline_authors
from newsdesk.operators.components import with_components
from newsdesk.operators.pairs import cooccurrence_counts
from newsdesk.scratch import materialize


def author_output(articles: DataFrame) -> DataFrame:
    """Return each author's article count, coauthored count, mean word count and primary desk."""
    bylines = articles.withColumn("authors", byline_authors("byline_original"))
    article_authors = bylines.selectExpr(
        "news_desk",
        "word_count",
        "size(authors) > 1 AS shared",
        "explode_outer(authors) AS author",
    ).filter("author IS NOT NULL")
    author_desk_stats = article_authors.groupBy("author", "news_desk").agg(
        count("*").alias("n"),
        count_if("shared").alias("shared"),
        count("word_count").alias("measured"),
        expr("sum(double(word_count)) AS words"),
    )
    return author_desk_stats.groupBy("author").agg(
        F.sum("n").alias("article_count"),
        F.sum("shared").alias("shared_count"),
        expr("try_divide(sum(words), sum(measured)) AS avg_word_count"),
        expr(
            "min_by(news_desk, struct(news_desk IS NULL, -n, news_desk)) AS main_desk"
        ),
    )


def coauthor_groups(articles: DataFrame) -> DataFrame:
    """Return each author's coauthor count and connected component in the coauthorship graph."""
    bylines = articles.select("byline_original").distinct()
    pairs = materialize(
        cooccurrence_counts(bylines, byline_authors("byline_original")).drop("n")
    )
    endpoints = pairs.selectExpr("explode(array(a, b)) AS author", "a != b AS is_link")
    authors = endpoints.groupBy("author").agg(count_if("is_link").alias("coauthors"))
    return with_components(authors, "author", pairs)

"""Tables updated incrementally from a stream of flattened articles.

Each job has a `start_` function that writes to its output directory and a `read_` function.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsdesk import schema
from newsdesk.functions.text import STOP_WORDS
from newsdesk.operators.duplicates import deduplicate_latest
from newsdesk.operators.filters import drop_null_rows
from newsdesk.operators.series import monthly_sums, sums_to_averages
from newsdesk.operators.terms import StopWords, term_frequencies, top_terms
from newsdesk.sources.versioned import VersionedTable
from newsdesk.streaming.runtime import upsert_aggregate


def start_desk_months(
    articles: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates article and word counts by desk and publication month."""
    table = _desk_months_table(articles.sparkSession, output_dir)
    return upsert_aggregate(monthly_sums(articles), table, interval)


def read_desk_months(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each desk's monthly `article_count` and `avg_word_count`."""
    return sums_to_averages(_desk_months_table(spark, output_dir).read())


def start_desk_terms(
    articles: DataFrame,
    output_dir: str,
    interval: str | None = None,
    stop_words: StopWords = STOP_WORDS,
) -> StreamingQuery:
    """Start a query that counts headline words per desk.

    All counts are stored because any word could later enter the top k.
    """
    table = _desk_terms_table(articles.sparkSession, output_dir)
    return upsert_aggregate(
        term_frequencies(articles, stop_words=stop_words), table, interval
    )


def read_desk_top_words(spark: SparkSession, output_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` words per desk from the stored counts."""
    return top_terms(_desk_terms_table(spark, output_dir).read(), ["news_desk"], k)


def start_latest_articles(
    articles: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that keeps the latest record per non-null article id and counts its `copies`.

    The latest record per id is held in streaming state, so a micro-batch upserts only its own ids
    without reading the table.
    """
    table = _latest_articles_table(articles.sparkSession, output_dir)
    return upsert_aggregate(
        deduplicate_latest(drop_null_rows(articles, ["id"])), table, interval
    )


def read_latest_articles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest record for each article, with all columns."""
    return _latest_articles_table(spark, output_dir).read()


def _desk_months_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, ["news_desk", "month"], schema.DESK_MONTH_SUMS)


def _desk_terms_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, ["news_desk", "word"], schema.DESK_TERM)


def _latest_articles_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, ["id"], schema.LATEST_ARTICLE)

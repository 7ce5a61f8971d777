"""Intermediate results of the headline word analyses."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.functions import text
from newsdesk.operators import filters, groups, terms
from newsdesk.sources.tables import read_articles, read_stop_words


def select_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the desk and headline of articles that have both."""
    return filters.select_complete(
        read_articles(spark, data_dir), ["news_desk", "headline_main"]
    )


def groups_with_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the desks with at least 1,000 headlines."""
    return groups.groups_with_min_rows(select_complete(spark, data_dir), "news_desk")


def sample_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three of the desks with at least 1,000 headlines."""
    return groups.sample_groups(groups_with_min_rows(spark, data_dir), "news_desk")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each headline, keeping only letters and whitespace."""
    normalized = text.normalize_text("headline_main").alias("normalized")
    return read_articles(spark, data_dir).select("id", normalized)


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's tokens before short words and stop words are removed."""
    tokens = text.split_words("normalized").alias("pieces")
    return normalize_text(spark, data_dir).select("id", tokens)


def tokenize(
    spark: SparkSession, data_dir: str, column: str = "lead_paragraph"
) -> DataFrame:
    """Tokenize `column` (the lead paragraph by default), removing short words and stop words."""
    articles = read_articles(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    return terms.with_words(articles, column, stop_words).select("id", "words")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw per-desk term frequencies that the rankings are based on."""
    articles = read_articles(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    return terms.term_frequencies(articles, stop_words=stop_words)


def top_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common headline word per desk, with no minimum desk size."""
    return terms.top_term(term_frequencies(spark, data_dir))


def top_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word-cloud weights per desk, with no minimum desk size."""
    return terms.top_term_weights(term_frequencies(spark, data_dir))

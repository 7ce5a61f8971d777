"""Reports on keywords, authors and article identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.analyses import authors, consistency, keywords
from newsdesk.sources.tables import read_articles


def top_keywords_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent keywords per month and keyword type."""
    return keywords.top_keywords_by_month(read_articles(spark, data_dir))


def keyword_coverage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each keyword's coverage, splitting on gaps longer than a week."""
    return keywords.keyword_coverage_runs(read_articles(spark, data_dir))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring keyword pairs and their association strength."""
    return keywords.keyword_cooccurrence(read_articles(spark, data_dir))


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords by centrality in the co-occurrence graph."""
    return keywords.keyword_centrality(read_articles(spark, data_dir))


def author_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's output, shared bylines, article length and primary desk."""
    return authors.author_output(read_articles(spark, data_dir))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of authors linked by shared bylines."""
    return authors.coauthor_groups(read_articles(spark, data_dir))


def article_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of moved or republished articles that are linked by shared URLs."""
    return consistency.article_identity_groups(read_articles(spark, data_dir))

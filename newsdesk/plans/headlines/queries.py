"""Reports on headline words."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.analyses import headlines
from newsdesk.operators.terms import StopWords
from newsdesk.sources.tables import read_articles, read_stop_words


def top_word_per_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common headline word of each desk with at least 1,000 headlines."""
    return headlines.top_word_per_desk(*_read_inputs(spark, data_dir))


def desk_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word-cloud weights for the top 60 words of three randomly sampled large desks."""
    return headlines.desk_word_weights(*_read_inputs(spark, data_dir))


def headline_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each headline, removing short words and stop words."""
    return headlines.headline_tokens(*_read_inputs(spark, data_dir))


def desk_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline term frequencies per desk."""
    return headlines.desk_term_frequencies(*_read_inputs(spark, data_dir))


def top_words_per_desk_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five headline words per desk and month."""
    return headlines.top_words_per_desk_month(*_read_inputs(spark, data_dir))


def distinctive_desk_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each desk's ten most distinctive words relative to the other desks."""
    return headlines.distinctive_desk_words(*_read_inputs(spark, data_dir))


def rising_words_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's ten words with the largest month-over-month increase."""
    return headlines.rising_words_by_month(*_read_inputs(spark, data_dir))


def headline_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring bigrams and their association scores."""
    return headlines.headline_phrases(*_read_inputs(spark, data_dir))


def desk_vocabulary_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise headline vocabulary similarity between large desks."""
    return headlines.desk_vocabulary_similarity(*_read_inputs(spark, data_dir))


def print_headline_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per desk how much print headlines differ from web headlines."""
    return headlines.print_headline_rewrites(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, StopWords]:
    return read_articles(spark, data_dir), read_stop_words(spark, data_dir)

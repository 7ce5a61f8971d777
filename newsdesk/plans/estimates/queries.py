"""Queries for approximate aggregations and ML models."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.analyses import estimates
from newsdesk.jobs.summaries import refresh_distinct_estimates
from newsdesk.models import desk, forecast, front_page, length, topics
from newsdesk.scratch import new_scratch_path
from newsdesk.sources.tables import read_articles, read_stop_words


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each desk's article length quantiles without sorting."""
    return estimates.approx_length_quantiles(read_articles(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ids, bylines and words per period and overall, from saved sketches."""
    articles = read_articles(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    return refresh_distinct_estimates(
        articles, new_scratch_path(spark, "sketches"), stop_words
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archive's frequent headline words in bounded memory."""
    articles = read_articles(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    return estimates.approx_frequent_words(articles, stop_words)


def predict_missing_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the desk from the headline for unlabeled and held-out rows."""
    return desk.predict_missing_desk(read_articles(spark, data_dir)).rows


def predict_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the word count for unlabeled and held-out rows."""
    return length.predict_word_count(read_articles(spark, data_dir)).rows


def predict_front_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the front-page probability of each held-out print article."""
    return front_page.predict_front_page(read_articles(spark, data_dir)).rows


def forecast_desk_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast article counts five months ahead for the top ten desks, alongside actuals."""
    return forecast.forecast_desk_volume(read_articles(spark, data_dir))


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 20-topic model on headline words and assign the headlines to topics."""
    articles = read_articles(spark, data_dir).select(
        "id", "headline_main", "section_name"
    )
    words_dir = new_scratch_path(spark, "topic-words")
    return topics.headline_topics(articles, words_dir, read_stop_words(spark, data_dir))

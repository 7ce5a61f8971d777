"""Predict an article's word count from its editorial metadata."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, isnull, lit, ln

from newsdesk.models.holdout import TEST_FROM, Predictions, report, split_by_time
from newsdesk.operators.stats import summary_stats
from newsdesk.scratch import materialize

FEATURES = [
    "news_desk",
    "section_name",
    "type_of_material",
    "source",
    "multimedia_count",
]
HASH_BUCKETS = 1 << 14
RIDGE_PENALTY = 0.001
MAX_ITERATIONS = 25


def predict_word_count(
    articles: DataFrame, test_from: datetime.date = TEST_FROM
) -> Predictions:
    """Predict word counts for test rows and rows missing one, excluding zero-length media rows.

    The baseline always predicts the training set median.
    """
    eligible = articles.filter("word_count > 0 OR word_count IS NULL")
    train_df, inference_df = split_by_time(eligible, isnull("word_count"), test_from)
    median = summary_stats(train_df).first().median_words
    if median is None:
        scored_df = inference_df.withColumn("prediction", lit(None))
    else:
        scored_df = fit_log_length(train_df).transform(inference_df)

    predicted_words = exp("prediction").alias("predicted_words")
    predictions = materialize(
        scored_df.select("id", "role", "word_count", predicted_words)
    )
    errors = predictions.filter("role = 'test'").agg(
        _mean_absolute_error(predictions.predicted_words),
        _mean_absolute_error(lit(median)),
    )
    return report(predictions, "Mean absolute error", *errors.first())


def fit_log_length(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on the log of the word count.

    The log transform makes feature effects multiplicative, limits the influence of outliers,
    and guarantees a positive predicted length.
    """
    # Least squares gives the same fit on one weighted row per feature combination, so the
    # solver iterates over a small aggregate instead of the full archive.
    weighted_examples = train_df.groupBy(FEATURES).agg(
        avg(ln("word_count")).alias("label"), count("*").alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=HASH_BUCKETS,
    )
    ridge = LinearRegression(
        weightCol="weight",
        regParam=RIDGE_PENALTY,
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
    )
    return Pipeline(stages=[hasher, ridge]).fit(materialize(weighted_examples))


def _mean_absolute_error(prediction: Column) -> Column:
    return avg(F.abs(col("word_count") - prediction))

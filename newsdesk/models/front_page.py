"""Predict the probability that a printed article appears on the front page."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, floor, lit

from newsdesk.analyses.placement import IS_FRONT_PAGE
from newsdesk.models.holdout import TEST_FROM, Predictions, report, split_by_time
from newsdesk.scratch import materialize

FEATURES = [
    "news_desk",
    "section_name",
    "type_of_material",
    "source",
    "length",
    "pictures",
]
HASH_BUCKETS = 1 << 14
PRIOR_STRENGTH = 2.0
MAX_ITERATIONS = 25
TYPICAL_WORDS = 800
MIN_WORD_COUNT = 50
SCORE_BINS = 10_000


def predict_front_page(
    articles: DataFrame, test_from: datetime.date = TEST_FROM
) -> Predictions:
    """Score test-period printed articles with a logistic regression trained on earlier ones.

    The metric is ROC AUC, the probability that a front-page article scores higher than a
    non-front-page one. The random baseline is 0.5.
    """
    printed = _with_features(
        articles.filter("print_page != '' AND print_section != ''")
    )
    train_df, test_df = split_by_time(printed, lit(False), test_from)
    # Aggregate identical rows into weighted examples, so the solver iterates over a small table.
    label = expr("double(front_page) AS label")
    weighted_df = materialize(train_df.groupBy(*FEATURES, label).count())
    num_examples, positive_rate = weighted_df.selectExpr(
        "sum(count)", "sum(label * count) / sum(count)"
    ).first()

    if positive_rate in (None, 0, 1):
        scored = test_df.withColumn("score", lit(positive_rate).cast("double"))
    else:
        model = _fit(weighted_df, penalty=PRIOR_STRENGTH / num_examples)
        scored = model.transform(test_df).withColumn(
            "score", vector_to_array("probability")[1]
        )

    predictions = materialize(scored.select("id", "front_page", "score"))
    return report(
        predictions, "Area under the ROC curve", _area_under_curve(predictions), 0.5
    )


def _with_features(printed: DataFrame) -> DataFrame:
    """Add the label and the log2-scaled `length` and `pictures`, rounded to the nearest 0.5.

    A null word count defaults to `TYPICAL_WORDS`.
    """
    word_count = f"greatest(coalesce(word_count, {TYPICAL_WORDS}), {MIN_WORD_COUNT})"
    return printed.selectExpr(
        "*",
        f"{IS_FRONT_PAGE} AS front_page",
        f"rint(2 * log2({word_count} / {TYPICAL_WORDS})) / 2 AS length",
        "rint(2 * log2(greatest(multimedia_count, 0) + 1)) / 2 AS pictures",
    )


def _fit(weighted_df: DataFrame, penalty: float) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=HASH_BUCKETS
    )
    classifier = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    # Train in a new session: the fitted model is sent to tasks along with its training session,
    # and Spark cannot serialise a session in which any job has observed metrics.
    reader = weighted_df.sparkSession.newSession().read.schema(weighted_df.schema)
    return Pipeline(stages=[hasher, classifier]).fit(
        reader.parquet(*weighted_df.inputFiles())
    )


def _area_under_curve(predictions: DataFrame) -> float | None:
    """Compute ROC AUC from a histogram of scores; return None unless both classes are present."""
    bins = predictions.filter("score IS NOT NULL").groupBy(
        floor(predictions.score * SCORE_BINS)
    )
    histogram = bins.agg(
        count_if("front_page"), count_if(~predictions.front_page)
    ).collect()
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )

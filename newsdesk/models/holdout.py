"""Time-based train/test split and evaluation reporting shared by all predictive models."""

import datetime
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from newsdesk.functions.dates import utc_date
from newsdesk.operators.timestamps import cast_timestamp

log = logging.getLogger(__name__)

TEST_FROM = datetime.date(2024, 1, 1)


class Predictions(NamedTuple):
    """Predicted rows, with a test set metric for both the model and a naive baseline."""

    rows: DataFrame
    metric: str
    score: float | None
    baseline: float | None


def split_by_time(
    articles: DataFrame, is_missing: Column, test_from: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Return the training rows and the rows to score, each labelled with a `role`.

    Rows with a missing target get the role `missing`, regardless of date. The rest are `train`
    if published before `test_from` and `test` if published on or after it.
    """
    in_test_period = utc_date("pub_date") >= lit(test_from)
    role = (
        when(is_missing, "missing")
        .when(in_test_period, "test")
        .when(~in_test_period, "train")
    )
    df = cast_timestamp(articles, strict=False).withColumn("role", role)
    return df.filter("role = 'train'"), df.filter("role != 'train'")


def report(
    predictions: DataFrame, metric: str, score: float | None, baseline: float | None
) -> Predictions:
    """Log the model and baseline scores and return them with the predictions."""
    log.info(
        "%s on the test rows: %s, against %s for the baseline", metric, score, baseline
    )
    return Predictions(predictions, metric, score, baseline)

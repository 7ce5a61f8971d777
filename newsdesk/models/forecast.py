"""Forecast monthly article counts for the highest-volume desks."""

import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    posexplode,
    struct,
)

from newsdesk.analyses.volume import TOP_DESK_COUNT
from newsdesk.functions.dates import month_number
from newsdesk.operators.groups import top_groups
from newsdesk.operators.series import monthly_volume

FIRST_MONTH = datetime.date(2022, 1, 1)
RIDGE_PENALTY = 4.0


def forecast_desk_volume(
    articles: DataFrame,
    first_month: datetime.date = FIRST_MONTH,
    training_months: int = 30,
    horizon: int = 5,
    num_desks: int = TOP_DESK_COUNT,
) -> DataFrame:
    """Forecast the months after the training period, with `actual` counts and a mean `baseline`.

    Fits a trend and yearly seasonality per desk, using the square roots of the counts to limit the
    influence of an outlier month. The baseline and desk selection use only the training months.
    """
    months_since_first = month_number("month") - month_number(first_month)
    counts = monthly_volume(articles).withColumn("x", months_since_first)
    desk_series = (
        counts.filter(col("x").between(0, training_months + horizon - 1))
        .groupBy("news_desk")
        .agg(
            expr(f"sum(if(x < {training_months}, article_count, 0)) AS total"),
            map_from_entries(collect_list(struct("x", "article_count"))).alias(
                "counts"
            ),
        )
    )
    weights = lit(_forecast_weights(training_months, horizon).tolist())
    forecast_months = top_groups(
        desk_series.filter("total > 0"), "news_desk", num_desks
    ).select("*", posexplode(weights).alias("ahead", "weights"))
    terms = "transform(weights, (weight, x) -> weight * sqrt(coalesce(counts[x], 0)))"
    return forecast_months.selectExpr(
        "news_desk",
        f"add_months(DATE '{first_month.replace(day=1)}', {training_months} + ahead) AS month",
        f"coalesce(counts[{training_months} + ahead], 0) AS actual",
        f"total / {training_months} AS baseline",
        f"pow(greatest(aggregate({terms}, 0D, (root, term) -> root + term), 0), 2) AS forecast",
    )


def _forecast_weights(training_months: int, horizon: int) -> np.ndarray:
    """Return each forecast month's weights over the training months.

    Ridge predictions are linear in the observations, with weights that depend only on the
    calendar, so one small matrix can be reused for every desk.
    """
    years = np.arange(training_months + horizon) / 12
    design = np.column_stack(
        [
            np.ones_like(years),
            years,
            np.cos(2 * np.pi * years),
            np.sin(2 * np.pi * years),
        ]
    )
    x_train = design[:training_months]
    x_future = design[training_months:]
    penalty = RIDGE_PENALTY * np.diag([0, 1, 1, 1])
    return x_future @ np.linalg.solve(x_train.T @ x_train + penalty, x_train.T)

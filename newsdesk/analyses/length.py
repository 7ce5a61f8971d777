"""Article length statistics and trends by desk."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lower, regr_intercept, regr_slope, when, year

from newsdesk.functions.dates import month_number, utc_date
from newsdesk.operators import series
from newsdesk.operators.filters import filter_categories
from newsdesk.operators.stats import summary_stats
from newsdesk.operators.timestamps import filter_valid_dates

# Desks included in the length trend by default.
TREND_DESKS = (
    "arts&leisure",
    "business",
    "climate",
    "foreign",
    "national",
    "politics",
    "science",
    "sports",
)
TREND_ORIGIN = datetime.date(2022, 1, 1)


def desk_length_trend(
    articles: DataFrame, desks: Collection[str] = TREND_DESKS, weighted: bool = True
) -> DataFrame:
    """Return the monthly mean word count for the given desks, matched case-insensitively.

    If `weighted` is true, each article has equal weight. Otherwise each case variant of a desk
    name has equal weight, as in a line chart that averages its input points, and `spellings` holds
    the number of variants.
    """
    filtered = filter_categories(articles, "news_desk", desks)
    if weighted:
        return series.monthly_average(
            filtered.withColumn("news_desk", lower("news_desk"))
        )
    return series.merge_case_variants(series.monthly_average(filtered))


def desk_length_slopes(
    articles: DataFrame, origin: datetime.date = TREND_ORIGIN
) -> DataFrame:
    """Fit a linear regression of word count on months since `origin` per lowercased desk name.

    The slope and intercept are null if all of a desk's articles fall in a single month.
    """
    points = series.with_month(articles, "news_desk", "word_count").withColumn(
        "x", month_number("month") - month_number(origin)
    )
    has_multiple_months = F.min("x") < F.max("x")
    return points.groupBy(lower("news_desk").alias("news_desk")).agg(
        count("*").alias("n"),
        when(has_multiple_months, regr_slope("word_count", "x")).alias("slope"),
        when(has_multiple_months, regr_intercept("word_count", "x")).alias("intercept"),
    )


def desk_length_stats(articles: DataFrame) -> DataFrame:
    """Return word count statistics per desk and year, with exact median and 90th percentile."""
    df = filter_valid_dates(articles, "news_desk").withColumn(
        "pub_year", year(utc_date("pub_date"))
    )
    return summary_stats(
        df, keys=["news_desk", "pub_year"], quantiles={"p90_words": 0.9}
    )

"""Summary statistics of article length."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.selectExpr("count(*) AS n_rows")


def summary_stats(
    df: DataFrame,
    column: str = "word_count",
    keys: Sequence[str] = (),
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute the row count, mean, exact median, extra named quantiles and maximum per group.

    `total_articles` includes rows with a null length; the other statistics ignore them. Rows
    are pre-aggregated into a histogram, so quantiles need one counter per distinct length
    instead of a full sort of the group.
    """
    quantiles = {"median_words": 0.5, **(quantiles or {})}
    histogram = df.groupBy(*keys, col(column).alias("length")).agg(
        count("*").alias("n")
    )
    percentiles = percentile("length", list(quantiles.values()), col("n"))
    return histogram.groupBy(*keys).agg(
        expr("coalesce(sum(n), 0) AS total_articles"),
        expr(
            "sum(double(length) * n) / sum(n) FILTER (WHERE length IS NOT NULL) AS avg_words"
        ),
        *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
        F.max("length").alias("max_words"),
    )

"""Publication volume by desk over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    sequence,
    unix_date,
    weekday,
    year,
)

from newsdesk.functions.dates import month_label, month_number, utc_date, utc_hour
from newsdesk.functions.numbers import log_scale
from newsdesk.operators import series
from newsdesk.operators.groups import with_group_stats
from newsdesk.operators.timestamps import filter_valid_dates
from newsdesk.scratch import try_materialize

TOP_DESK_COUNT = 10
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def desk_volume_matrix(articles: DataFrame, desks: int = TOP_DESK_COUNT) -> DataFrame:
    """Return heatmap counts for the top desks, for every month in which any of them published."""
    grid = series.build_top_groups_grid(
        series.monthly_volume(articles), "news_desk", "month", desks
    )
    return series.order_by_group_and_month(grid).select(
        "news_desk",
        "month",
        month_label("month").alias("month_label"),
        "article_count",
        log_scale("article_count").alias("log_count"),
    )


def desk_volume_wide(articles: DataFrame, desks: int = TOP_DESK_COUNT) -> DataFrame:
    """Pivot the top desks' counts to one row per desk and year, with columns `m01` to `m12`."""
    grid = series.build_top_groups_grid(
        series.monthly_volume(articles), "news_desk", "month", desks
    )
    month_cols = [
        expr(f"sum(if(month(month) = {month}, article_count, 0)) AS m{month:02d}")
        for month in range(1, 13)
    ]
    by_year = grid.groupBy("news_desk", year("month").alias("pub_year"))
    return by_year.agg(*month_cols, F.sum("article_count").alias("year_total"))


def desk_publishing_clock(
    articles: DataFrame, desks: int = TOP_DESK_COUNT
) -> DataFrame:
    """Return the top desks' article counts for every UTC hour of the week. Weekday 1 is Monday."""
    hour_of_week = weekday(utc_date("pub_date")) * HOURS_PER_DAY + utc_hour("pub_date")
    by_hour = filter_valid_dates(articles, "news_desk").groupBy(
        "news_desk", hour_of_week.alias("slot")
    )
    counts = by_hour.agg(F.count("*").alias("article_count"))
    all_hours = sequence(lit(0), lit(HOURS_PER_WEEK - 1))
    return series.build_top_groups_grid(
        counts, "news_desk", "slot", desks, all_hours
    ).selectExpr(
        "news_desk",
        f"int(slot DIV {HOURS_PER_DAY}) + 1 AS weekday",
        f"slot % {HOURS_PER_DAY} AS hour_of_day",
        "article_count",
        "article_count / total AS share",
    )


def desk_monthly_series(articles: DataFrame) -> DataFrame:
    """Return each desk's monthly volume, mean length, volume share and MoM/YoY volume changes."""
    monthly_stats = try_materialize(
        series.sums_to_averages(series.monthly_sums(articles))
    )
    stats_with_totals = with_group_stats(
        monthly_stats,
        "month",
        spread_by="news_desk",
        month_total=(F.sum, "article_count"),
    )
    # Each desk has one row per calendar month here, so window partitions stay small.
    desk_window = Window.partitionBy("news_desk")
    count = col("article_count")

    def compute_change(months_back: int) -> Column:
        lag_window = desk_window.orderBy("number").rangeBetween(
            -months_back, -months_back
        )
        return count - coalesce(F.sum(count).over(lag_window), lit(0))

    return stats_with_totals.withColumn("number", month_number("month")).select(
        *monthly_stats.columns,
        F.sum(count).over(desk_window).alias("desk_total"),
        (count / col("month_total")).alias("month_share"),
        compute_change(1).alias("change_month"),
        compute_change(12).alias("change_year"),
    )


def desk_volume_spikes(
    articles: DataFrame,
    baseline_days: int = 28,
    factor: float = 3,
    min_articles: int = 3,
) -> DataFrame:
    """Find days on which a desk's volume was at least `factor` times its trailing daily mean.

    Each desk's first `baseline_days` days are excluded because their baseline is incomplete.
    """
    by_day = filter_valid_dates(articles, "news_desk").groupBy(
        "news_desk", utc_date("pub_date").alias("pub_day")
    )
    counts = by_day.agg(F.count("*").alias("article_count")).withColumn(
        "day", unix_date("pub_day")
    )
    window = Window.partitionBy("news_desk").orderBy("day")
    trailing_sum = F.sum("article_count").over(window.rangeBetween(-baseline_days, -1))
    daily_stats = counts.withColumns(
        {
            "recent": coalesce(trailing_sum, lit(0)),
            "age": col("day") - F.min("day").over(window),
        }
    )
    count = col("article_count")
    spikes = daily_stats.filter(
        (count >= min_articles)
        & (count * baseline_days >= col("recent") * factor)
        & (col("age") >= baseline_days)
    )
    baseline = (col("recent") / baseline_days).alias("baseline")
    return spikes.select("news_desk", "pub_day", count, baseline)

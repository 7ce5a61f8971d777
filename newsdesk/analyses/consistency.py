"""Where the articles disagree with themselves: filing months, spellings, identities, refetches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from newsdesk import schema
from newsdesk.functions.dates import month_number, period_start
from newsdesk.functions.text import normalize_name
from newsdesk.operators.components import with_components
from newsdesk.operators.duplicates import deduplicate_latest
from newsdesk.operators.filters import drop_null_rows, select_complete
from newsdesk.operators.groups import with_group_stats
from newsdesk.operators.periods import filter_matching_periods
from newsdesk.operators.series import monthly_volume
from newsdesk.scratch import materialize, try_materialize


def late_articles_by_period(articles: DataFrame) -> DataFrame:
    """Spread each period's rows over their publication months; a positive lag means filed late."""
    lag = month_number(period_start("period")) - month_number("month")
    share = col("article_count") / F.sum("article_count").over(
        Window.partitionBy("period")
    )
    return monthly_volume(articles, "period").select(
        "period",
        "month",
        lag.alias("lag_months"),
        "article_count",
        share.alias("share"),
    )


def desk_spelling_variants(articles: DataFrame) -> DataFrame:
    """Map each spelling of a desk to the most used one that differs only in case and spaces."""
    desks = select_complete(articles, ["news_desk"]).groupBy("news_desk")
    spellings = try_materialize(
        desks.agg(
            normalize_name("news_desk").alias("desk_key"),
            count("*").alias("article_count"),
        )
    )
    return with_group_stats(
        spellings,
        "desk_key",
        spread_by="news_desk",
        most_used=(F.min, expr("struct(-article_count, news_desk)")),
        key_count=(F.sum, "article_count"),
    ).selectExpr(
        *spellings.columns, "most_used.news_desk AS main_spelling", "key_count"
    )


def article_identity_groups(articles: DataFrame) -> DataFrame:
    """Group the ids that chains of shared addresses reveal to be the same story."""
    sightings = drop_null_rows(articles, ["id"]).select("id", "web_url")
    addresses = sightings.filter("web_url != ''").groupBy("web_url")
    id_ranges = addresses.agg(
        F.min("id").alias("smallest"), F.max("id").alias("largest")
    )
    # Few addresses are shared. Written down, they are broadcast by size or a hot one is split.
    shared = materialize(id_ranges.filter("smallest < largest").drop("largest"))
    # Linking each id to the smallest one at its address connects them all without forming pairs.
    links = sightings.join(shared, "web_url").select("id", "smallest").distinct()
    return with_components(sightings.select("id").distinct(), "id", links)


def refetch_changes(articles: DataFrame, refetched: DataFrame) -> DataFrame:
    """List the articles that replacing the refetched periods would add, withdraw or change."""
    keys = ["period", "id"]
    compared = [column for column in schema.CORE_COLUMNS if column != "id"]

    def latest(rows: DataFrame, side: str) -> DataFrame:
        identified = drop_null_rows(rows, ["id"]).select(*keys, *compared)
        return deduplicate_latest(identified, keys).select(
            *keys, struct(compared).alias(side)
        )

    stored = filter_matching_periods(articles, refetched)
    both = latest(stored, "old").join(latest(refetched, "new"), keys, "full")
    one_sided = when(isnull("old"), "added").when(isnull("new"), "withdrawn")
    differing = [
        when(expr(f"NOT old.{name} <=> new.{name}"), name) for name in compared
    ]
    return both.filter("NOT old <=> new").select(
        *keys,
        coalesce(one_sided, lit("changed")).alias("change"),
        when(isnull(one_sided), concat_ws(",", *differing)).alias("changed_columns"),
    )


def article_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two cleaned tables by id: each article's latest core columns and its `change`."""
    core = struct(*schema.CORE_COLUMNS)
    old = before.select("id", core.alias("old"))
    new = after.select("id", core.alias("new"))
    change = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    latest = coalesce("new", "old").alias("row")
    compared = old.join(new, "id", "full").select(latest, change.alias("change"))
    return compared.select("row.*", "change")

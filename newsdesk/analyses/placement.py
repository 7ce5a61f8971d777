"""Analyses of article sections, print placement and multimedia usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    year,
)

from newsdesk.functions.dates import utc_date
from newsdesk.operators.filters import drop_null_rows
from newsdesk.operators.timestamps import filter_valid_dates

IS_FRONT_PAGE = "print_section = 'A' AND print_page = '1'"


def section_rollup(articles: DataFrame) -> DataFrame:
    """Roll up article totals for the archive (`depth` 0), sections (1) and subsections (2)."""
    df = articles.selectExpr("section_name", "subsection_name", "word_count", "1L AS n")
    # A rollup over empty input has no grand total, so always add a zero-count placeholder row.
    df = df.unionByName(df.sparkSession.sql("SELECT 0L AS n"), allowMissingColumns=True)
    # A distinct count within the rollup would shuffle every id once for each depth.
    df = df.unionByName(_count_ids(articles), allowMissingColumns=True)
    depth = expr("2 - grouping(section_name) - grouping(subsection_name)")
    ids_at_depth = when(depth >= col("counts_from"), col("ids"))
    totals = df.rollup("section_name", "subsection_name").agg(
        depth.alias("depth"),
        F.sum("n").alias("article_count"),
        coalesce(F.sum(ids_at_depth), lit(0)).alias("distinct_ids"),
        avg("word_count").alias("avg_word_count"),
    )
    return totals.filter("article_count > 0 OR depth = 0").selectExpr(
        "depth", "* EXCEPT (depth)"
    )


def _count_ids(articles: DataFrame) -> DataFrame:
    """Count distinct `ids` by subsection and minimum applicable rollup depth (`counts_from`).

    An id's first subsection counts at every depth, its first in each additional section counts at
    depths 1 and 2, and the rest count at depth 2 only. This prevents double counting in any total.
    """
    subsections = sort_array(collect_set(struct("section_name", "subsection_name")))
    is_same_section = expr("get(places, pos - 1).section_name <=> place.section_name")
    min_depth = when(col("pos") == 0, 0).when(is_same_section, 2).otherwise(1)
    return (
        drop_null_rows(articles, ["id"])
        .groupBy("id")
        .agg(subsections.alias("places"))
        .select("places", posexplode("places").alias("pos", "place"))
        .groupBy("place", min_depth.alias("counts_from"))
        .agg(count("*").alias("ids"))
        .select("place.*", "counts_from", "ids")
    )


def print_prominence(articles: DataFrame) -> DataFrame:
    """Summarise print and front-page placement per desk and year."""
    pub_year = year(utc_date("pub_date")).alias("pub_year")
    printed_count = expr("count_if(print_page != '')")
    is_front_page = expr(IS_FRONT_PAGE)
    return (
        filter_valid_dates(articles, "news_desk")
        .groupBy("news_desk", pub_year)
        .agg(
            count("*").alias("article_count"),
            printed_count.alias("printed_count"),
            count_if(is_front_page).alias("front_count"),
            try_divide(count_if(is_front_page), printed_count).alias("front_share"),
            avg(when(is_front_page, col("word_count"))).alias("avg_front_words"),
        )
    )


def media_richness(articles: DataFrame) -> DataFrame:
    """Return media usage and mean word count with and without media, per desk and material type."""
    keys = ["news_desk", "type_of_material"]
    has_media = col("multimedia_count") > 0
    word_count = col("word_count")
    return (
        drop_null_rows(articles, keys)
        .groupBy(keys)
        .agg(
            count("*").alias("article_count"),
            (count_if(has_media) / count("*")).alias("media_share"),
            avg("multimedia_count").alias("avg_media"),
            avg(when(has_media, word_count)).alias("avg_words_with"),
            avg(when(~has_media, word_count)).alias("avg_words_without"),
        )
    )

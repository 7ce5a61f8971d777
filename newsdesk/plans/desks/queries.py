"""Reports on article volume, length and placement by news desk."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.analyses import length, placement, volume
from newsdesk.sources.tables import read_articles


def desk_volume_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data of the top ten desks' monthly counts, zero-filled and log-scaled."""
    return volume.desk_volume_matrix(read_articles(spark, data_dir))


def desk_volume_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the top ten desks' counts to a row per desk and year, with a column per month."""
    return volume.desk_volume_wide(read_articles(spark, data_dir))


def desk_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each desk's monthly article volume and length, with shares and changes over time."""
    return volume.desk_monthly_series(read_articles(spark, data_dir))


def desk_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each desk's daily volume relative to the preceding four weeks."""
    return volume.desk_volume_spikes(read_articles(spark, data_dir))


def desk_publishing_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data of the top ten desks' article volume by time of week."""
    return volume.desk_publishing_clock(read_articles(spark, data_dir))


def desk_length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean article length for the eight tracked desks."""
    return length.desk_length_trend(read_articles(spark, data_dir))


def desk_length_trend_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length trend for the eight tracked desks, weighting spelling variants equally."""
    return length.desk_length_trend(read_articles(spark, data_dir), weighted=False)


def desk_length_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope of each desk's article length trend, in words per month."""
    return length.desk_length_slopes(read_articles(spark, data_dir))


def desk_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length statistics per desk and year, with exact median and 90th percentile."""
    return length.desk_length_stats(read_articles(spark, data_dir))


def section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by section and subsection, including a grand total."""
    return placement.section_rollup(read_articles(spark, data_dir))


def print_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often articles appear in print and on the front page, per desk and year."""
    return placement.print_prominence(read_articles(spark, data_dir))


def media_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report multimedia usage per desk and material type."""
    return placement.media_richness(read_articles(spark, data_dir))

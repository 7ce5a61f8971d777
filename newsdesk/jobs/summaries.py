"""Stored aggregates that refresh incrementally after a refetch, without rescanning the archive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from newsdesk import schema
from newsdesk.analyses import estimates
from newsdesk.functions.text import STOP_WORDS
from newsdesk.operators.filters import drop_null_rows
from newsdesk.operators.periods import filter_matching_periods
from newsdesk.operators.series import monthly_sums
from newsdesk.operators.terms import StopWords, term_frequencies
from newsdesk.scratch import materialize
from newsdesk.sources.monthly import scan_periods, write_monthly_parquet
from newsdesk.sources.versioned import VersionedTable


@dataclass(frozen=True)
class PeriodCounts:
    """Partial counts, partitioned by filing period and summed on read.

    A late-arriving article counts towards a month other than its filing period, so partitioning
    by period is required for a refetch to retract exactly that period's contribution. Partitions
    are overwritten rather than adjusted, which makes refreshes idempotent. `count` aggregates
    articles into `columns` for each `period`.
    """

    spark: SparkSession
    root: str
    columns: StructType
    keys: Sequence[str]
    count: Callable[[DataFrame], DataFrame]

    @property
    def measures(self) -> list[str]:
        """The non-key columns to sum; the first is the primary measure."""
        return [name for name in self.columns.names if name not in self.keys]

    def save(self, articles: DataFrame) -> None:
        """Compute counts for the periods in `articles` and overwrite their partitions."""
        # Add a null-key row per period so its partition is overwritten even if it has no counts.
        periods = articles.select("period").distinct()
        partials = self.count(articles).unionByName(periods, allowMissingColumns=True)
        write_monthly_parquet(partials, self.root, gather=True)

    def totals(self) -> DataFrame:
        """Sum the partial counts across all stored periods."""
        return self._add_up(self._parts(), self.measures)

    def refresh(self, refetched: DataFrame) -> DataFrame:
        """Save the refetched periods and return the totals with the primary measure's `change`."""
        measure = self.measures[0]
        previous = filter_matching_periods(self._parts(), refetched)
        retractions = materialize(
            previous.select(*self.keys, (-col(measure)).alias("change"))
        )
        self.save(refetched)

        partials = self._parts()
        changes = retractions.union(
            filter_matching_periods(partials, refetched).select(*self.keys, measure)
        )
        df = partials.withColumn("change", lit(0)).unionByName(
            changes, allowMissingColumns=True
        )
        return self._add_up(df, [*self.measures, "change"]).filter(col(measure) > 0)

    def _parts(self) -> DataFrame:
        read_schema = StructType(list(self.columns)).add("period", "string")
        return drop_null_rows(
            scan_periods(self.spark, self.root, read_schema), self.keys
        )

    def _add_up(self, df: DataFrame, measures: Sequence[str]) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in measures]
        )


def desk_month_counts(spark: SparkSession, root: str) -> PeriodCounts:
    """Open the stored volume and length sums per desk and publication month."""

    def aggregate(articles: DataFrame) -> DataFrame:
        return monthly_sums(articles, ["period", "news_desk"])

    return PeriodCounts(
        spark, root, schema.DESK_MONTH_SUMS, ["news_desk", "month"], aggregate
    )


def desk_term_counts(
    spark: SparkSession, root: str, stop_words: StopWords = STOP_WORDS
) -> PeriodCounts:
    """Open the stored headline term frequencies per desk."""

    def aggregate(articles: DataFrame) -> DataFrame:
        return term_frequencies(
            articles, ["period", "news_desk"], stop_words=stop_words
        )

    return PeriodCounts(spark, root, schema.DESK_TERM, ["news_desk", "word"], aggregate)


def refresh_distinct_estimates(
    articles: DataFrame, root: str, stop_words: StopWords = STOP_WORDS
) -> DataFrame:
    """Upsert sketches for the periods in `articles` and estimate distinct counts for all periods."""
    sketches = estimates.period_sketches(articles, stop_words)
    table = VersionedTable(articles.sparkSession, root, ["period"], sketches.schema)
    table.upsert(sketches)
    return estimates.estimate_distinct_counts(table.read())

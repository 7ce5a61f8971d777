"""Clean the articles table: handle nulls, validate dates, then deduplicate."""

import json
import logging
from dataclasses import dataclass
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, stack, when

from newsdesk import schema
from newsdesk.jobs.load import ARTICLES_TABLE
from newsdesk.operators import nulls
from newsdesk.operators.duplicates import (
    DUPLICATE_FILTER_BITS,
    with_dedup_columns,
    deduplicate_wide_rows,
    key_hash,
    flag_possible_duplicates,
)
from newsdesk.operators.timestamps import (
    classify_dates,
    has_unparseable_date,
    unreadable_dates,
)
from newsdesk.scratch import try_materialize, try_materialize_per_task, scratch_scope
from newsdesk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLEAN_TABLE = "articles_clean"
REJECTED_SUFFIX = "_rejected"

# Writing a row costs several times as much as scanning it, so only materialize small subsets.
MAX_FLAGGED_FRACTION = 0.1


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for the cleaning job.

    `max_null_share` is the null policy's threshold; None disables the policy.
    `dedup` either keeps the latest row for a duplicated id or drops all rows with that id.
    `strict_dates` fails on an unparseable date instead of quarantining the row.
    """

    max_null_share: float | None = nulls.MAX_NULL_SHARE
    dedup: Literal["latest", "purge"] = "latest"
    strict_dates: bool = False

    def __post_init__(self) -> None:
        if self.max_null_share is not None and not 0 <= self.max_null_share <= 1:
            raise ValueError(
                f"max_null_share must lie in [0, 1], not {self.max_null_share}"
            )
        if self.dedup not in ("latest", "purge"):
            raise ValueError(f"dedup must be 'latest' or 'purge', not {self.dedup!r}")


DEFAULT_RULES = CleaningRules()


@dataclass(frozen=True)
class CleaningReport:
    """Summary of a cleaning run. Row counts are taken before and after deduplication."""

    decisions: list[nulls.NullDecision]
    null_cells_before: int
    null_cells_after: int
    unreadable_dates: int
    repeated_ids: int
    rows_before: int
    rows_after: int

    @property
    def rows_removed(self) -> int:
        """The number of rows removed by deduplication."""
        return self.rows_before - self.rows_after

    def to_json(self) -> str:
        """Serialize the full report to JSON."""
        return json.dumps(vars(self))

    @classmethod
    def from_json(cls, text: str) -> "CleaningReport":
        """Deserialize a report produced by `to_json`."""
        fields = json.loads(text)
        return cls(
            [nulls.NullDecision(*step) for step in fields.pop("decisions")], **fields
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the counts as a single-row DataFrame for monitoring."""
        counts = {
            name: count for name, count in vars(self).items() if name != "decisions"
        }
        row = {**counts, "rows_removed": self.rows_removed}
        return spark.createDataFrame(pa.Table.from_pylist([row]))

    def __str__(self) -> str:
        lines = [
            f"{step.column_name}: {step.action} ({step.null_count} of {step.rows_before} rows null)"
            for step in self.decisions
        ]
        lines += [
            f"Null cells: {self.null_cells_before} before, {self.null_cells_after} after",
            f"Rows set aside for unreadable dates: {self.unreadable_dates}",
            f"Repeated ids: {self.repeated_ids}",
            f"Rows: {self.rows_before} before, {self.rows_after} after, "
            f"{self.rows_removed} removed",
        ]
        return "\n".join(lines)


class _SourceCounts(NamedTuple):
    """Source row counts per null pattern and per duplicated id hash."""

    patterns: DataFrame
    repeated: DataFrame
    marked_share: float


def clean_articles(
    warehouse: Warehouse,
    source: str | DataFrame = ARTICLES_TABLE,
    target: str = CLEAN_TABLE,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleaningReport:
    """Save a cleaned copy of an articles table or DataFrame without modifying the source.

    The target contains every column that cleaning does not drop. Rows with unparseable dates are
    quarantined in `<target>_rejected` so that they can be repaired.
    """
    rejected_table = target + REJECTED_SUFFIX
    if isinstance(source, str):
        if source.lower() in (target.lower(), rejected_table.lower()):
            raise ValueError(f"cleaning would replace its own source, {source!r}")
        source = warehouse.table(source)

    with scratch_scope(source.sparkSession):
        report = _write_tables(warehouse, source, target, rejected_table, rules)
    log.info("Cleaned into %s\n%s", target, report)
    return report


def _write_tables(
    warehouse: Warehouse,
    source: DataFrame,
    target: str,
    rejected_table: str,
    rules: CleaningRules,
) -> CleaningReport:
    keep_nulls = rules.max_null_share is None
    counts = _count_source(source.select("id") if keep_nulls else source)
    filtered_df, null_policy = _remove_nulls(
        source, rules.max_null_share, counts.patterns
    )
    flagged_df = _select_flagged_rows(filtered_df, counts)
    valid_df = _drop_unparseable_dates(filtered_df)
    valid_flagged_df = _drop_unparseable_dates(flagged_df, rules.strict_dates)

    # Collect metrics during the writes so that the report needs no extra scan.
    rejected_metrics = Observation()
    dedup_metrics = Observation()
    output_metrics = Observation()
    rejected_df = unreadable_dates(flagged_df).observe(
        rejected_metrics, expr("count(*) AS n")
    )
    warehouse.rebuild_table(rejected_df, rejected_table)

    deduped_df = _deduplicate_by_id(
        valid_df, valid_flagged_df, counts.repeated, keep_nulls
    ).observe(
        dedup_metrics,
        expr("sum(copies) AS n"),
        expr("count_if(copies > 1) AS repeated"),
    )
    cleaned_df = (
        deduped_df.filter("copies = 1") if rules.dedup == "purge" else deduped_df
    ).drop("copies")
    null_count_expr = expr(nulls.count_null_cells(_article_columns(cleaned_df)))

    def check_no_nulls() -> None:
        if rules.max_null_share is not None and (
            null_count := output_metrics.get["total_null_cells"]
        ):
            raise RuntimeError(
                f"{null_count} null cells are left, so {target} was not replaced"
            )

    observed_df = cleaned_df.observe(
        output_metrics, expr("count(*) AS n"), null_count_expr
    )
    warehouse.rebuild_table(observed_df, target, check_no_nulls)

    return CleaningReport(
        decisions=null_policy.decisions,
        null_cells_before=null_policy.null_cells,
        null_cells_after=output_metrics.get["total_null_cells"],
        unreadable_dates=rejected_metrics.get["n"],
        repeated_ids=dedup_metrics.get["repeated"],
        rows_before=dedup_metrics.get["n"] or 0,
        rows_after=output_metrics.get["n"],
    )


def _article_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column in schema.ARTICLE_COLUMNS]


def _count_source(articles: DataFrame) -> _SourceCounts:
    """Count null patterns and ids in one scan, and estimate the fraction of rows to be flagged.

    Ids are counted before any filtering, which can cause false positives but no false negatives.
    """
    null_pattern = nulls.null_pattern(_article_columns(articles))
    id_hash = when(isnotnull("id"), key_hash("id"))
    # Count each article twice: by null pattern, and by id hash with an empty pattern.
    group_keys = stack(lit(2), null_pattern, expr("0L"), lit(""), id_hash).alias(
        "pattern", "hash"
    )
    group_counts = articles.select(group_keys).groupBy("pattern", "hash").count()
    counts = try_materialize(
        group_counts.filter("pattern != '' OR (hash IS NOT NULL AND count > 1)")
    )
    row_count, duplicate_row_count, duplicate_id_count = counts.selectExpr(
        "sum(if(pattern != '', count, 0))",
        "sum(if(pattern = '', count, 0))",
        "count_if(pattern = '')",
    ).first()
    return _SourceCounts(
        patterns=counts.filter("pattern != ''").drop("hash"),
        repeated=counts.filter("pattern = ''").drop("pattern"),
        marked_share=(
            duplicate_row_count / row_count + duplicate_id_count / DUPLICATE_FILTER_BITS
            if row_count
            else 0
        ),
    )


def _remove_nulls(
    articles: DataFrame, max_null_share: float | None, pattern_counts: DataFrame
) -> tuple[DataFrame, nulls.NullPolicy]:
    columns = _article_columns(articles)
    if max_null_share is None:
        null_count = nulls.total_null_cells(articles.select(columns)).first()[0]
        return articles, nulls.NullPolicy([], null_count)
    return nulls.apply_null_policy(
        articles, columns, max_null_share, schema.CORE_COLUMNS, pattern_counts
    )


def _select_flagged_rows(articles: DataFrame, counts: _SourceCounts) -> DataFrame:
    """Return a superset of the rows that have an unparseable date or may be duplicates.

    A small subset is materialized once for both checks. Otherwise each check scans the source.
    """
    if counts.marked_share > MAX_FLAGGED_FRACTION:
        return articles
    annotated_df = flag_possible_duplicates(articles, counts.repeated)
    flagged_df = annotated_df.filter(
        col("_may_repeat") | has_unparseable_date(articles)
    )
    return try_materialize_per_task(flagged_df.drop("_may_repeat"))


def _drop_unparseable_dates(articles: DataFrame, strict: bool = False) -> DataFrame:
    classified_df = classify_dates(articles, strict=strict)
    return classified_df.filter("outcome != 'unreadable'").select(articles.columns)


def _deduplicate_by_id(
    articles: DataFrame,
    flagged_df: DataFrame,
    duplicate_hashes: DataFrame,
    has_null_ids: bool,
) -> DataFrame:
    keyed_df, keyed_flagged_df = (
        df.filter(isnotnull("id")) for df in (articles, flagged_df)
    )
    deduped_df = deduplicate_wide_rows(
        keyed_df, repeated=duplicate_hashes, excerpt=keyed_flagged_df
    )
    if not has_null_ids:
        return deduped_df
    return deduped_df.unionByName(with_dedup_columns(articles.filter(isnull("id"))))

"""Null profiling and the policy for dropping rows or columns with missing values."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from newsdesk.operators.filters import drop_null_rows, quoted
from newsdesk.scratch import materialize

MAX_NULL_SHARE = 0.10
MAX_LOCAL_PATTERNS = 20_000

KEEP = "keep"
DROP_ROWS = "drop_rows"
DROP_COLUMN = "drop_column"


class NullDecision(NamedTuple):
    """The action the null policy takes for one column."""

    step: int
    column_name: str
    rows_before: int
    null_count: int
    action: str
    rows_after: int


class NullPolicy(NamedTuple):
    """The decisions for one table and its original null cell count in the checked columns."""

    decisions: list[NullDecision]
    null_cells: int

    def columns_with(self, action: str) -> list[str]:
        """Return the columns assigned the given action."""
        return [
            decision.column_name
            for decision in self.decisions
            if decision.action == action
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the decisions as a DataFrame."""
        decisions = pa.Table.from_pylist(
            [decision._asdict() for decision in self.decisions]
        )
        return spark.createDataFrame(decisions).withColumn(
            "step", col("step").cast("int")
        )


def null_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    max_null_share: float = MAX_NULL_SHARE,
) -> DataFrame:
    """Compute each column's null count and share, and the total null cell count, in one scan."""
    columns = list(columns or df.columns)
    count_exprs = ", ".join(f"count_if({quoted(column)} IS NULL)" for column in columns)
    totals = df.selectExpr("count(*) AS n_rows", f"array({count_exprs}) AS nulls")
    by_name = map_from_arrays(lit(columns), "nulls")
    per_column = totals.select("*", explode(by_name).alias("column_name", "null_count"))
    null_share = try_divide("null_count", "n_rows")
    return per_column.select(
        "column_name",
        "null_count",
        null_share.alias("null_share"),
        coalesce(null_share > max_null_share, lit(False)).alias("too_sparse"),
        expr("aggregate(nulls, 0L, (total, n) -> total + n) AS total_null_cells"),
    )


def count_null_cells(columns: Sequence[str]) -> str:
    """Build the SQL aggregate expression for `total_null_cells` over the given columns."""
    sum_expr = " + ".join(f"count_if({quoted(column)} IS NULL)" for column in columns)
    return f"{sum_expr} AS total_null_cells"


def total_null_cells(df: DataFrame) -> DataFrame:
    """Return a single row with the null cell count across all columns."""
    return df.selectExpr(count_null_cells(df.columns))


def field_completeness(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Count the null and blank values in each column, grouped by `key`."""
    count_exprs = ", ".join(
        f"struct(count_if({quoted(column)} IS NULL) AS null_count,"
        f" count_if({_is_blank(df.schema[column])}) AS blank_count)"
        for column in columns
    )
    groups = df.groupBy(key).agg(
        expr("count(*) AS n_rows"), expr(f"array({count_exprs}) AS gaps")
    )
    by_name = map_from_arrays(lit(list(columns)), "gaps")
    return groups.select(
        key, "n_rows", explode(by_name).alias("column_name", "gap")
    ).selectExpr(
        quoted(key),
        "column_name",
        "n_rows",
        "gap.*",
        "(n_rows - gap.null_count - gap.blank_count) / n_rows AS filled_share",
    )


def drop_sparse_columns(
    df: DataFrame, max_null_share: float = MAX_NULL_SHARE
) -> DataFrame:
    """Drop columns whose null share across all rows exceeds `max_null_share`."""
    sparse = null_profile(df, max_null_share=max_null_share).filter("too_sparse")
    return df.drop(*[row.column_name for row in sparse.collect()])


def null_pattern(columns: Sequence[str]) -> Column:
    """Encode a row's nulls as a `pattern` string with one digit per column: 1 if null, else 0."""
    digits = [when(isnull(quoted(column)), "1").otherwise("0") for column in columns]
    return concat(*digits).alias("pattern")


def decide_null_policy(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    max_null_share: float = MAX_NULL_SHARE,
    protect: Collection[str] = (),
    max_local_patterns: int = MAX_LOCAL_PATTERNS,
    patterns: DataFrame | None = None,
) -> NullPolicy:
    """Decide for each column in turn whether to drop the column or the rows where it is null.

    A column is dropped if it is null in more than `max_null_share` of the remaining rows, unless
    it is in `protect`, so each decision depends on the previous ones. To avoid a scan per column,
    rows are counted once per null pattern and all decisions are derived from those counts.
    Pass `patterns` to reuse a precomputed row `count` per `null_pattern`.
    """
    columns = list(columns or df.columns)
    if patterns is None:
        patterns = df.groupBy(null_pattern(columns)).count()
    count_remaining = _make_null_counter(patterns, columns, max_local_patterns)
    required_indices: list[int] = []
    row_count, null_counts = count_remaining(required_indices)
    null_cells = sum(null_counts)
    decisions = []
    for index, column in enumerate(columns):
        rows_before = row_count
        null_count = null_counts[index]
        if null_count == 0:
            action = KEEP
        elif null_count / row_count > max_null_share and column not in protect:
            action = DROP_COLUMN
        else:
            action = DROP_ROWS
            required_indices.append(index)
            row_count, null_counts = count_remaining(required_indices)
        decisions.append(
            NullDecision(index + 1, column, rows_before, null_count, action, row_count)
        )
    return NullPolicy(decisions, null_cells)


def apply_null_policy(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    max_null_share: float = MAX_NULL_SHARE,
    protect: Collection[str] = (),
    patterns: DataFrame | None = None,
) -> tuple[DataFrame, NullPolicy]:
    """Return the DataFrame with no nulls left in the checked columns, and the applied policy."""
    policy = decide_null_policy(df, columns, max_null_share, protect, patterns=patterns)
    filtered = drop_null_rows(df, policy.columns_with(DROP_ROWS))
    return filtered.drop(*policy.columns_with(DROP_COLUMN)), policy


def _make_null_counter(
    pattern_counts: DataFrame, columns: Sequence[str], max_local_patterns: int
) -> Callable[[Sequence[int]], tuple[int, list[int]]]:
    """Return a function that counts rows and nulls where the required columns are all non-null."""
    indices = range(len(columns))
    flags = [f"substr(pattern, {i + 1}, 1) = '1' AS null_{i}" for i in indices]
    patterns = pattern_counts.selectExpr(*flags, "count")
    # There are usually a few hundred patterns, but there can be up to 2 ** len(columns).
    local_patterns = patterns.limit(max_local_patterns + 1).collect()

    def count_on_driver(required_indices: Sequence[int]) -> tuple[int, list[int]]:
        remaining = [
            tuple(row)
            for row in local_patterns
            if not any(row[i] for i in required_indices)
        ]
        null_counts = [sum(row[-1] for row in remaining if row[i]) for i in indices]
        return sum(row[-1] for row in remaining), null_counts

    if len(local_patterns) <= max_local_patterns:
        return count_on_driver
    materialized_patterns = materialize(patterns)

    def count_on_cluster(required_indices: Sequence[int]) -> tuple[int, list[int]]:
        remaining = materialized_patterns.filter(
            " AND ".join(["true", *(f"NOT null_{i}" for i in required_indices)])
        )
        sum_exprs = [
            "sum(count)",
            *(f"sum(count) FILTER (WHERE null_{i})" for i in indices),
        ]
        row_count, *null_counts = (
            total or 0 for total in remaining.selectExpr(sum_exprs).first()
        )
        return row_count, null_counts

    return count_on_cluster


def _is_blank(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"trim({quoted(field.name)}) = ''"
    if isinstance(field.dataType, ArrayType):
        return f"array_size({quoted(field.name)}) = 0"
    return "false"

"""Row filters. Only null is treated as missing; `''` and NaN are regular values."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower


def quoted(column: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + column.replace("`", "``") + "`"


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    if not columns:
        return df
    return df.filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


def select_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and drop rows with a null in any of them."""
    return drop_null_rows(df, columns).select([quoted(column) for column in columns])


def filter_categories(
    df: DataFrame, column: str, allowed: Collection[str]
) -> DataFrame:
    """Keep rows whose `column` value is in `allowed`, ignoring case."""
    return df.filter(lower(column).isin([name.lower() for name in allowed]))

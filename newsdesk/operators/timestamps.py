"""Parse publication date strings into timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit, when
from pyspark.sql.types import StringType

from newsdesk.functions.dates import parse_timestamp
from newsdesk.operators.filters import drop_null_rows


class DateParseError(ValueError):
    """Raised when a strict cast encounters a string that is not an ISO-8601 timestamp."""


def has_unparseable_date(df: DataFrame, column: str = "pub_date") -> Column:
    """Return a predicate matching non-null date strings that cannot be parsed."""
    if not _is_string_column(df, column):
        return lit(False)
    return isnotnull(column) & isnull(parse_timestamp(column))


def unreadable_dates(df: DataFrame, column: str = "pub_date") -> DataFrame:
    """Return the rows whose date string is non-null but cannot be parsed."""
    return df.filter(has_unparseable_date(df, column))


def cast_timestamp(
    df: DataFrame, column: str = "pub_date", strict: bool = True
) -> DataFrame:
    """Cast an ISO-8601 string column to timestamp; a non-string column is left unchanged.

    Strict mode eagerly validates the whole column and raises before anything can be written.
    Otherwise, unparseable values become null.
    """
    if not _is_string_column(df, column):
        return df
    if strict and (invalid_row := unreadable_dates(df, column).select(column).first()):
        raise DateParseError(
            f"{column} holds {invalid_row[0]!r}, which is no ISO-8601 time"
        )
    # Spark would inline a plain projection into every filter on it and re-parse each date.
    # It does not inline generators, so a single-element explode parses each date only once.
    return df.withColumn(column, explode(array(parse_timestamp(column))))


def filter_valid_dates(
    df: DataFrame, *required: str, column: str = "pub_date"
) -> DataFrame:
    """Keep rows with a valid date and non-null required columns, casting the date to timestamp."""
    non_null = drop_null_rows(df, [column, *required])
    return cast_timestamp(non_null, column, strict=False).filter(isnotnull(column))


def classify_dates(
    df: DataFrame, column: str = "pub_date", strict: bool = False
) -> DataFrame:
    """Cast a date column; add the raw `<column>_text` and `outcome` (ok, missing or unreadable)."""
    raw_col = f"{column}_text"
    outcome = (
        when(isnull(raw_col), "missing")
        .when(isnull(column), "unreadable")
        .otherwise("ok")
    )
    parsed = cast_timestamp(df.withColumn(raw_col, col(column)), column, strict)
    return parsed.withColumn("outcome", outcome)


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)

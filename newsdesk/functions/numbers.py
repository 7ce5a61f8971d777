"""Numeric scaling, rounding and parsing for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, log1p, regexp_extract

from newsdesk.functions import ColumnOrName


def log_scale(count: ColumnOrName) -> Column:
    """Return ln(1 + count), which keeps large counts comparable and maps zero counts to 0."""
    return log1p(count)


def round_half_even(value: ColumnOrName, places: int = 0) -> Column:
    """Round to `places` decimal places using half-even (banker's) rounding."""
    return bround(value, places)


def integer_or_null(text: ColumnOrName) -> Column:
    """Parse an integer strictly; values such as `12.0`, ` 12` and `n/a` become null."""
    return regexp_extract(text, r"\A-?\d+\z", 0).try_cast("bigint")

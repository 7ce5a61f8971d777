"""Column expressions for publication timestamps, months and periods.

All calculations use epoch arithmetic in UTC, so results do not depend on the
session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_like,
    substr,
    translate,
    trunc,
    unix_seconds,
    when,
)

from newsdesk.functions import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Spark's cast accepts far more than ISO-8601, so validate the format before casting.
_ISO_8601 = r"\A(?!0000)\d{4}-\d\d-\d\d(?:T\d\d:\d\d:[0-5]\d(?:Z|[+-]\d\d:?\d\d)?)?\z"
_PERIOD = r"\A(\d{4}-\d\d)\z"
_MONTHLY_FILE = r"\A(\d{4}/\d\d)\.json\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DD[Thh:mm:ss[Z|(+|-)hhmm|(+|-)hh:mm]]`; return null for anything else.

    The time defaults to midnight and the time zone to UTC.
    """
    # The template's suffix past the input length supplies defaults for the omitted parts.
    default_suffix = substr(lit("YYYY-MM-DDT00:00:00Z"), octet_length(text) + 1)
    timestamp = concat(text, default_suffix).try_cast("timestamp_ltz")
    return when(regexp_like(text, lit(_ISO_8601)), timestamp)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def utc_hour(time: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(time), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month, as a date."""
    return trunc(utc_date(time), "month")


def month_label(date: ColumnOrName) -> Column:
    """Name a date's month in English, like `January, 2022`."""
    return date_format(date, "MMMM, yyyy")


def month_number(date: ColumnOrName | datetime.date) -> Column:
    """Return a month index that increases by one each month, including across years."""
    if isinstance(date, datetime.date):
        date = lit(date)
    return F.year(date) * 12 + F.month(date) - 1


def period_key(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a year and month as a `YYYY-MM` period key."""
    return format_string("%04d-%02d", year, month)


def period_start(period: ColumnOrName) -> Column:
    """Return the first day of a period, or null if it is not a valid `YYYY-MM`."""
    return regexp_extract(period, _PERIOD, 1).try_cast("date")


def period_from_path(path: ColumnOrName) -> Column:
    """Extract the period from a path that exactly matches `YYYY/MM.json`, or return null."""
    year_month = regexp_extract(path, _MONTHLY_FILE, 1)
    return nullif(translate(year_month, "/", "-"), lit(""))

import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsdesk import schema
from newsdesk.functions import dates
from newsdesk.operators import periods
from newsdesk.operators.timestamps import DateParseError, cast_timestamp, classify_dates
from tests.support import evaluate_column_function, make_df, collect_sorted_rows, utc

VALID_DATE_CASES = {
    "2022-01-31": "2022-01-31T00:00:00",
    "2022-01-31T23:30:00": "2022-01-31T23:30:00",
    "2022-01-31T23:30:00Z": "2022-01-31T23:30:00",
    "2022-01-31T23:30:00-0500": "2022-02-01T04:30:00",
    "2022-01-01T00:15:00+05:30": "2021-12-31T18:45:00",
    "2024-02-29T00:00:00-0030": "2024-02-29T00:30:00",
    "1851-09-18T05:00:00+0000": "1851-09-18T05:00:00",
}
INVALID_DATES = [
    "",
    "unknown",
    "2022",
    "2023-02-29",
    "0000-01-01",
    " 2022-01-31",
    "2022-01-31\n",
    "2022-01-31T24:00:00",
    "2022-01-31T23:59:60",
    "2022-01-31T23:30:00+05",
    "2022-01-31T23:30:00+0575",
    "2022-01-31 23:30:00",
    "31/01/2022 23:30",
    "２０２２-01-31",
]


def test_parse_timestamp_handles_valid_and_invalid_dates(spark):
    expected = [
        *map(datetime.datetime.fromisoformat, VALID_DATE_CASES.values()),
        *[None] * len(INVALID_DATES),
    ]
    assert (
        evaluate_column_function(
            spark, dates.parse_timestamp, [*VALID_DATE_CASES, *INVALID_DATES]
        )
        == expected
    )


@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime.datetime(1600, 1, 2), datetime.datetime(9000, 1, 1)),
            st.integers(-14 * 60, 14 * 60),
        ),
        min_size=20,
    )
)
def test_parse_timestamp_converts_any_offset_to_utc(spark, samples):
    timestamps = [
        ts.replace(
            microsecond=0, tzinfo=datetime.timezone(datetime.timedelta(minutes=offset))
        )
        for ts, offset in samples
    ]
    expected = [ts.astimezone(datetime.UTC).replace(tzinfo=None) for ts in timestamps]
    assert (
        evaluate_column_function(
            spark, dates.parse_timestamp, [ts.isoformat() for ts in timestamps]
        )
        == expected
    )


def test_calendar_fields_are_in_utc(spark):
    timestamps = [utc("2022-02-01T00:00:00"), utc("1969-12-31T23:59:59")]
    labels = evaluate_column_function(
        spark,
        lambda ts: dates.month_label(dates.month_start(ts)),
        timestamps,
        "timestamp",
    )
    assert labels == ["February, 2022", "December, 1969"]
    assert evaluate_column_function(spark, dates.utc_hour, timestamps, "timestamp") == [
        0,
        23,
    ]


def test_period_from_path_requires_full_match(spark):
    invalid_paths = [
        "2022/01.json.tmp",
        "backup/2022/01.json",
        "2022-01.json",
        "2022/1.json",
    ]
    actual = evaluate_column_function(
        spark, dates.period_from_path, ["2022/01.json", *invalid_paths]
    )
    assert actual == ["2022-01", None, None, None, None]


def test_strict_cast_rejects_invalid_dates_but_allows_nulls(spark):
    df = make_df(spark, [("2022-01-31",), (None,), ("soon",)], "pub_date string")
    assert collect_sorted_rows(classify_dates(df), "outcome") == [
        ("missing",),
        ("ok",),
        ("unreadable",),
    ]
    assert cast_timestamp(df.filter("pub_date IS DISTINCT FROM 'soon'")).count() == 2
    with pytest.raises(DateParseError, match="soon"):
        cast_timestamp(df)


def test_month_spine_ends_at_run_month_and_handles_invalid_year_ranges(spark):
    year_ranges = [(None, None), (2023, 2022), (2022, 2**31 - 1), (2**31 - 1, None)]
    feeds = make_df(
        spark,
        [
            (feed_id, None, *year_range)
            for feed_id, year_range in enumerate(year_ranges)
        ],
        schema.FEED,
    )
    spine = periods.month_spine(feeds, datetime.date(2022, 2, 1))
    assert collect_sorted_rows(spine) == [
        (0, "2022-01"),
        (0, "2022-02"),
        (2, "2022-01"),
        (2, "2022-02"),
    ]


def test_failed_periods_are_pending_unless_retry_is_disabled(spark):
    feeds = make_df(spark, [{"feed_id": 1}], schema.FEED)
    spine = periods.month_spine(feeds, datetime.date(2022, 3, 15))
    attempted = [(1, "2022-01", "success"), (1, "2022-02", "failed")]
    state = make_df(spark, attempted, "feed_id bigint, period string, status string")
    unattempted = (1, "2022-03", False)
    assert collect_sorted_rows(periods.pending_periods(spine, state)) == [
        (1, "2022-02", True),
        unattempted,
    ]
    assert collect_sorted_rows(
        periods.pending_periods(spine, state, retry_failed=False)
    ) == [unattempted]


@pytest.mark.parametrize("max_inline", [1, 2])
def test_filter_matching_periods_with_inline_filter_or_join(spark, max_inline):
    df = make_df(spark, [(1, "a"), (2, "b"), (3, "c")], "n int, period string")
    target_periods = make_df(spark, [("a",), ("c",), ("c",)], "period string")
    assert collect_sorted_rows(
        periods.filter_matching_periods(df, target_periods, max_inline)
    ) == [(1, "a"), (3, "c")]

"""Boundary tests for the analyses, with hand-computed expected results."""

import datetime
import math

import pytest

from newsdesk import schema
from newsdesk.analyses import headlines, ingest_health, keywords, length, volume
from newsdesk.functions.numbers import round_half_even
from newsdesk.operators.stats import summary_stats
from newsdesk.operators.timestamps import cast_timestamp
from newsdesk.sources.tables import read_articles
from tests.support import (
    make_articles_df,
    delivery,
    evaluate_column_function,
    make_df,
    collect_sorted_rows,
    tags,
)

JANUARY = datetime.date(2022, 1, 1)
APRIL = datetime.date(2022, 4, 1)


def make_headline_rows(desk, *texts):
    return [{"news_desk": desk, "headline_main": text} for text in texts]


def make_dated_row(day_offset, **fields):
    return {"pub_date": str(JANUARY + datetime.timedelta(day_offset)), **fields}


def test_top_word_requires_1000_headlines_and_breaks_ties_alphabetically(spark):
    rows = make_headline_rows("Enough", "zebra apple", *[""] * 999)
    rows += make_headline_rows("One short", None, *["vote"] * 999)
    rows += make_headline_rows("Only filler", *["the new year"] * 1000)
    top_words = headlines.top_word_per_desk(make_articles_df(spark, rows))
    assert collect_sorted_rows(top_words) == [("Enough", "apple", 1)]


def test_word_weights_require_three_desks_with_non_stop_words(spark):
    rows = make_headline_rows("A", "vote vote court") + make_headline_rows("B", "storm")
    rows += make_headline_rows("Only filler", "of")
    articles = make_articles_df(spark, rows)
    assert (
        collect_sorted_rows(headlines.desk_word_weights(articles, min_headlines=1))
        == []
    )
    assert collect_sorted_rows(
        headlines.desk_word_weights(articles, min_headlines=1, desks=2)
    ) == [
        ("A", "court", 1, 2, 0.5),
        ("A", "vote", 2, 1, 1.0),
        ("B", "storm", 1, 1, 1.0),
    ]


def test_volume_matrix_fills_zeros_skips_empty_months_and_sorts_by_date(spark):
    rows = [
        make_dated_row(95, news_desk="Y"),
        make_dated_row(3, news_desk="X"),
        make_dated_row(40, news_desk="Z"),
    ]
    assert volume.desk_volume_matrix(
        make_articles_df(spark, rows), desks=2
    ).collect() == [
        ("X", JANUARY, "January, 2022", 1, math.log(2)),
        ("X", APRIL, "April, 2022", 0, 0),
        ("Y", JANUARY, "January, 2022", 0, 0),
        ("Y", APRIL, "April, 2022", 1, math.log(2)),
    ]


def test_length_trend_averages_over_articles_or_desk_name_variants(spark):
    lengths = [("Business", 100), ("Business", 200), ("business", 600)]
    lengths += [("Business ", 9), ("Metro", 9)]
    articles = make_articles_df(
        spark, [make_dated_row(0, news_desk=d, word_count=n) for d, n in lengths]
    )
    assert collect_sorted_rows(length.desk_length_trend(articles)) == [
        ("business", JANUARY, 300)
    ]
    unweighted = length.desk_length_trend(articles, weighted=False)
    assert collect_sorted_rows(unweighted) == [("business", JANUARY, 2, 375)]
    assert (
        collect_sorted_rows(length.desk_length_trend(articles, desks=["Travel"])) == []
    )


def test_median_is_exact_and_rounding_is_half_even(spark):
    articles = make_articles_df(spark, [{"word_count": n} for n in (1, 2, 3, 10, None)])
    assert collect_sorted_rows(summary_stats(articles)) == [(5, 4, 2.5, 10)]
    assert evaluate_column_function(spark, round_half_even, [2.5, 3.5], "double") == [
        2,
        4,
    ]


def test_volume_spike_requires_four_weeks_of_history(spark):
    offsets_by_desk = {
        "early": [0, 27, 27, 27],
        "due": [0, 28, 28, 28],
        "quiet": [0, 29, 29, 29],
        "few": [0, 29, 29],
    }
    rows = [
        make_dated_row(day, news_desk=desk)
        for desk, offsets in offsets_by_desk.items()
        for day in offsets
    ]
    spikes = volume.desk_volume_spikes(make_articles_df(spark, rows))
    assert collect_sorted_rows(spikes, "news_desk", "baseline") == [
        ("due", 1 / 28),
        ("quiet", 0),
    ]


def test_coverage_run_allows_gaps_of_at_most_seven_days(spark):
    rows = [make_dated_row(day, keywords_raw=tags("Rain")) for day in (0, 7, 7, 15, 16)]
    runs = keywords.keyword_coverage_runs(make_articles_df(spark, rows))
    assert collect_sorted_rows(runs) == [
        ("subject", "Rain", JANUARY, datetime.date(2022, 1, 8), 2, 3)
    ]


@pytest.mark.parametrize(
    ("times", "peak"),
    [
        (["00:30", "01:30"], 1),
        (["00:30", "01:29.999999"], 2),
        (["00:00", "00:59", "01:00", "01:00", "01:58"], 4),
    ],
)
def test_peak_call_rate_uses_sliding_window_with_exclusive_end(spark, times, peak):
    calls = [
        delivery(n, "2022-01", None, f"2025-01-09T00:{time}")
        for n, time in enumerate(times)
    ]
    rates = ingest_health.peak_call_rates(make_df(spark, calls, schema.DELIVERY))
    assert collect_sorted_rows(rates) == [(1, peak)]


@pytest.mark.parametrize(
    "analysis", [volume.desk_volume_matrix, length.desk_length_trend]
)
def test_analyses_accept_string_or_timestamp_dates(spark, tiny_dir, analysis):
    articles = read_articles(spark, tiny_dir)
    assert collect_sorted_rows(
        analysis(cast_timestamp(articles, strict=False))
    ) == collect_sorted_rows(analysis(articles))

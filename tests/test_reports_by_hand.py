"""Report tests on small tables with hand-computed expected values."""

import json
import math
from datetime import date
from string import ascii_lowercase

import pytest
from pytest import approx

from newsdesk.plans.catalog import named_queries
from tests.support import (
    article,
    payload,
    raw_file,
    collect_sorted_rows,
    write_data_dir,
)

QUERIES = named_queries()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, articles=(), **tables):
        data_dir = write_data_dir(
            tmp_path, articles=articles, stop_words=[("the",)], **tables
        )
        return collect_sorted_rows(QUERIES[name](spark, data_dir))

    return run_query


def table(columns, *rows):
    return [article(**dict(zip(columns.split(), row, strict=True))) for row in rows]


def test_desk_monthly_series_counts_missing_months_as_zero(run):
    rows = table(
        "news_desk pub_date word_count",
        ("A", "2022-01-05", 0),
        ("A", "2022-02-01T00:30:00+0100", 10),
        ("A", "2022-02-05", None),
        ("A", "2023-01-05", 2**62),
        *[("", "2022-01-05", 2**62)] * 2,
        (None, "2022-01-05", 1),
        ("A", "2022-02-30", 1),
    )
    assert run("desk_monthly_series", rows) == [
        ("", date(2022, 1, 1), 2, 2.0**62, 2, 0.5, 2, 2),
        ("A", date(2022, 1, 1), 2, 5, 4, 0.5, 2, 2),
        ("A", date(2022, 2, 1), 1, None, 4, 1, -1, 1),
        ("A", date(2023, 1, 1), 1, 2.0**62, 4, 1, 1, -1),
    ]


def test_desk_length_slopes_fit_individual_rows_and_require_two_months(run):
    rows = table(
        "news_desk pub_date word_count",
        ("Arts", "2021-12-31", 0),
        ("ARTS", "2022-01-01", 30),
        ("arts", "2022-02-01", 30),
        ("arts", "2022-03-01", None),
        *[("arts ", "2022-05-01", word_count) for word_count in (1, 9)],
        ("", None, 5),
    )
    expected = [("arts", 3, approx(15), approx(20)), ("arts ", 2, None, None)]
    assert run("desk_length_slopes", rows) == expected


def test_desk_publishing_clock_uses_utc_and_breaks_ties_by_name(run):
    sunday_night = "2024-01-01T00:30:00+01:00"
    monday = "2024-01-01"
    rows = table(
        "news_desk pub_date",
        ("z", sunday_night),
        *[("z", monday)] * 3,
        ("y", "unknown"),
    )
    rows += table(
        "news_desk pub_date", *((desk, monday) for desk in ["", *"abcdefghi"])
    )
    result = run("desk_publishing_clock", rows)
    assert len(result) == 1_680 and {row[0] for row in result} == {"", *"abcdefghz"}
    nonzero_rows = [row for row in result if row[0] == "z" and row[3:] != (0, 0)]
    assert nonzero_rows == [("z", 1, 0, 3, 0.75), ("z", 7, 23, 1, 0.25)]


def test_desk_volume_wide_includes_only_years_of_top_ten_desks(run):
    rows = table(
        "news_desk pub_date",
        *[("", "2022-12-31T23:00:00-0200")] * 2,
        ("", "2023-12-01"),
    )
    rows += table("news_desk pub_date", *((desk, "2022-03-01") for desk in "abcdefghi"))
    rows += table("news_desk pub_date", ("j", "2020-01-01"))
    result = run("desk_volume_wide", rows)
    assert len(result) == 20
    assert result[:3] == [
        ("", 2022, *[0] * 12, 0),
        ("", 2023, 2, *[0] * 10, 1, 3),
        ("a", 2022, 0, 0, 1, *[0] * 9, 1),
    ]


def test_desk_spelling_variants_trim_spaces_only_and_break_ties_by_code_point(run):
    spellings = [
        "arts",
        "arts",
        "Arts ",
        "Arts ",
        " ARTS",
        "arts\t",
        "ärts",
        "",
        " ",
        " ",
        None,
    ]
    assert run("desk_spelling_variants", table("news_desk", *zip(spellings))) == [
        ("", "", 1, " ", 3),
        (" ", "", 2, " ", 3),
        (" ARTS", "arts", 1, "Arts ", 5),
        ("Arts ", "arts", 2, "Arts ", 5),
        ("arts", "arts", 2, "Arts ", 5),
        ("arts\t", "arts\t", 1, "arts\t", 1),
        ("ärts", "ärts", 1, "ärts", 1),
    ]


def test_distinctive_desk_words_require_five_occurrences(run):
    rows = table(
        "news_desk headline_main",
        ("A", "goal " * 10 + "Win! " * 5 + "rare " * 4 + "the of"),
        ("", "goal vote"),
        (None, "win win"),
    )
    assert run("distinctive_desk_words", rows) == [
        ("A", 1, "goal", 10, 1, approx((10 / 19) / (2 / 3))),
        ("A", 2, "win", 5, 0, approx((5 / 19) / (1 / 3))),
    ]


def test_rising_words_compare_against_previous_calendar_month(run):
    rows = table(
        "pub_date headline_main",
        ("2022-12-01", "flat " * 3 + "rise"),
        ("2023-01-31", "flat " * 3 + "rise " * 5 + "few few"),
        (
            "2023-03-01",
            " ".join(f"word{letter} " * 3 for letter in ascii_lowercase) + "rise " * 3,
        ),
        (None, "rise"),
    )
    march_words = ["rise", *(f"word{letter}" for letter in "abcdefghi")]
    assert run("rising_words_by_month", rows) == [
        (date(2022, 12, 1), 1, "flat", 3, 0, 4),
        (date(2023, 1, 1), 1, "rise", 5, 1, 3),
        *(
            (date(2023, 3, 1), rank, word, 3, 0, 4)
            for rank, word in enumerate(march_words, 1)
        ),
    ]


def test_headline_phrases_span_filtered_words_and_include_rare_bigrams_in_totals(run):
    headlines = (
        ["New, the York"] * 5
        + ["new deal"] * 4
        + ["old york", "echo " * 6, "new", None]
    )
    assert run("headline_phrases", table("headline_main", *zip(headlines))) == [
        ("echo", "echo", 5, approx(math.log(5 * 15 / (5 * 5)))),
        ("new", "york", 5, approx(math.log(5 * 15 / (9 * 6)))),
    ]


def test_print_headline_rewrites_exclude_pairs_without_tokens_from_mean(run):
    rows = table(
        "news_desk headline_main headline_print",
        ("A", "Storm hits coast coast", "The storm ends"),
        ("A", "Vote", "VOTE"),
        ("A", "1984", "1984"),
        ("A", "Vote", ""),
        ("A", None, "Vote"),
        ("", "?", "!"),
        (None, "Vote", "Vote"),
    )
    assert run("print_headline_rewrites", rows) == [
        ("", 1, 0, None),
        ("A", 3, 1, 0.625),
    ]


def test_print_prominence_counts_only_a1_as_front_page(run):
    pages = [
        ("A", "1", 100),
        ("A", "1", None),
        ("A", "01", 7),
        ("a", "1", 7),
        (None, "2", 7),
    ]
    rows = table(
        "news_desk pub_date print_section print_page word_count",
        *(("A", "2022-06-01", *page) for page in [*pages, ("A", "", 7)]),
        ("A", "2022-12-31T23:00:00-0100", "A", None, 7),
    )
    expected = [("A", 2022, 6, 5, 2, 0.4, 100), ("A", 2023, 1, 0, 0, None, None)]
    assert run("print_prominence", rows) == expected


def test_media_richness_averages_word_counts_with_and_without_media(run):
    rows = table(
        "news_desk type_of_material multimedia_count word_count",
        *(("A", "News", *row) for row in [(3, 100), (2, None), (0, 0), (0, 30)]),
        ("", "", 0, None),
        ("A", None, 1, 1),
    )
    expected = [("", "", 1, 0, 0, None, None), ("A", "News", 4, 0.5, 1.25, 100, 15)]
    assert run("media_richness", rows) == expected


def test_section_rollup_distinguishes_totals_from_null_and_empty_names(run):
    rows = table(
        "section_name subsection_name id word_count",
        ("World", "", "a", 10),
        ("World", None, "a", 20),
        (None, None, None, None),
    )
    assert run("section_rollup", rows) == [
        (0, None, None, 3, 1, 15),
        (1, None, None, 1, 0, None),
        (1, "World", None, 2, 1, 15),
        (2, None, None, 1, 0, None),
        (2, "World", None, 1, 1, 20),
        (2, "World", "", 1, 1, 10),
    ]


def test_section_rollup_counts_distinct_ids_at_each_level(run):
    rows = table(
        "section_name subsection_name id word_count",
        *[("World", "Asia", "a", 10)] * 2,
        ("World", "Europe", "a", 40),
        (None, "Asia", "a", None),
        (None, None, "a", None),
        (None, None, "", 30),
        ("World", "Europe", "b", None),
        *[("", None, None, 0)] * 2,
    )
    assert run("section_rollup", rows) == [
        (0, None, None, 9, 3, 15),
        (1, None, None, 3, 2, 30),
        (1, "", None, 2, 0, 0),
        (1, "World", None, 4, 2, 20),
        (2, None, None, 2, 2, 30),
        (2, None, "Asia", 1, 1, None),
        (2, "", None, 2, 0, 0),
        (2, "World", "Asia", 2, 1, 10),
        (2, "World", "Europe", 2, 2, 40),
    ]


def test_late_articles_by_period_returns_signed_lags(run):
    pub_dates = [
        "2021-11-30",
        "2022-01-15",
        "2022-01-15",
        "2022-01-31T23:00:00-0100",
        "unknown",
    ]
    rows = table(
        "period pub_date",
        *(("2022-01", pub_date) for pub_date in pub_dates),
        ("2022-13", pub_dates[1]),
    )
    assert run("late_articles_by_period", rows) == [
        ("2022-01", date(2021, 11, 1), 2, 1, 0.25),
        ("2022-01", date(2022, 1, 1), 0, 2, 0.5),
        ("2022-01", date(2022, 2, 1), -1, 1, 0.25),
        ("2022-13", date(2022, 1, 1), None, 1, 1),
    ]


def test_refetch_changes_compare_latest_records_by_parsed_timestamp(run):
    columns = "period id pub_date news_desk word_count"
    noon = "2022-01-02T12:00:00Z"
    stored = table(
        columns,
        ("2022-01", "same", noon, "A", 1),
        ("2022-01", "same", noon, "B", 2),
        ("2022-01", "same", None, "", 3),
        ("2022-01", "edited", noon, None, 1),
        ("2022-01", "gone", noon, "A", 1),
        ("2022-02", "elsewhere", noon, "A", 1),
    )
    refetched = table(
        columns,
        ("2022-01", "same", "2022-01-02T13:00:00+01:00", "A", 1),
        ("2022-01", "edited", noon, "", 2),
        ("2022-01", "new", None, None, None),
        ("2022-01", None, noon, "A", 1),
    )
    assert run("refetch_changes", stored, refetched_articles=refetched) == [
        ("2022-01", "edited", "changed", "news_desk,word_count"),
        ("2022-01", "gone", "withdrawn", None),
        ("2022-01", "new", "added", None),
    ]


def test_author_output_counts_each_author_once_per_row(run):
    rows = table(
        "byline_original news_desk word_count",
        ("By  Ann Band, BO and ann band", "b", 10),
        ("ANN BAND", "B", None),
        ("by Cy and Cy,", None, None),
        ("", "A", 1),
        (None, "A", 1),
    )
    assert run("author_output", rows) == [
        ("ann band", 2, 1, 10, "B"),
        ("bo", 1, 1, 10, "b"),
        ("cy", 1, 0, None, None),
    ]


def test_archive_coverage_gaps_span_year_boundaries_and_end_at_run_month(run):
    feeds = [
        (1, "", 2024, 2030),
        (2, "", None, None),
        (3, "", 2024, 2023),
        (4, "", 2025, 2025),
    ]
    bodies = {
        "2024/02.json": payload({}),
        "2024/03.json": payload(),
        "2024/04.json~": payload({}),
    }
    files = [raw_file(path, body) for path, body in bodies.items()]
    files += [raw_file("2025/01.json", payload({}), feed_id) for feed_id in (4, 9)]
    assert run("archive_coverage_gaps", feeds=feeds, raw_files=files) == [
        (1, "2024-01", "2024-01", 1),
        (1, "2024-03", "2025-01", 11),
        (2, "2022-01", "2024-12", 36),
    ]


def test_manifest_counter_audit_accepts_only_integers_and_exact_statuses(run):
    completed = {"2022-01": "success", "2022-02": "failed", "2022-03": "Failed"}
    valid_body = json.dumps({"completed": completed, "success": 1, "failed": 1})
    # The truncated manifest and the invalid counters are synthetic test cases.
    bodies = [
        valid_body,
        valid_body[:-1],
        '{"success": "0", "failed": 0.0}',
        '{"success": 2, "failed": 0}',
    ]
    assert run("manifest_counter_audit", manifests=list(enumerate(bodies))) == [
        (0, True, 1, 1, 1, 1, True),
        (1, False, None, None, 0, 0, False),
        (2, True, None, None, 0, 0, False),
        (3, True, 2, 0, 0, 0, False),
    ]


def test_manifest_raw_reconciliation_classifies_each_mismatch(run):
    statuses = ["success", "success", "success", "failed", "failed"]
    completed = {f"2022-0{month}": status for month, status in enumerate(statuses, 1)}
    bodies = {1: payload({}), 3: payload(), 4: payload({}), 6: payload({}), 7: ""}
    files = [raw_file(f"2022/0{month}.json", body) for month, body in bodies.items()]
    manifests = [(1, json.dumps({"completed": completed}))]
    assert run("manifest_raw_reconciliation", manifests=manifests, raw_files=files) == [
        (1, "2022-02", "success", "lost_file"),
        (1, "2022-03", "success", "damaged_file"),
        (1, "2022-04", "failed", "unrecorded_file"),
        (1, "2022-06", None, "unrecorded_file"),
        (1, "2022-07", None, "damaged_file"),
    ]

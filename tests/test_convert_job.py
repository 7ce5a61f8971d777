from pathlib import Path

import pytest

from newsdesk import schema
from newsdesk.jobs.archive import Archive, update_archive
from newsdesk.jobs.clean import CleaningRules, clean_articles
from newsdesk.jobs.convert import convert_archive, convert_landed
from newsdesk.jobs.ingest import delivered_months, ingest_changes, land_raw_files
from newsdesk.jobs.load import load_articles
from newsdesk.operators.payloads import DOCUMENTS_PER_CHUNK
from newsdesk.sources.conversion_log import conversion_failures, conversion_runs
from newsdesk.sources.monthly import scan_converted, write_monthly_parquet
from newsdesk.sources.tables import read_table
from tests.support import (
    make_articles_df,
    list_parquet_files,
    delivery,
    make_df,
    payload,
    raw_file,
    collect_sorted_rows,
    write_files,
    write_parquet,
)

# The malformed files and those outside the expected directory layout are synthetic test data.
PAYLOAD_FILES = {
    "1/2022/01.json": payload({"_id": "a", "pub_date": "2021-06-01"}, {}),
    "1/2022/02.json": payload({"_id": "whole"}, {"_id": "cut"})[:-9],
    "1/2022/03.json": "",
    "1/2022/04.json": payload({"_id": "b"}),
    "2/2022/01.json": payload({"_id": "c"}),
    "2/2022/02.json.tmp": payload({"_id": "stray"}),
    "2/backup/2022/02.json": payload({"_id": "stray"}),
    "2/3/2022/02.json": payload({"_id": "stray"}),
    "notes/2022/02.json": payload({"_id": "stray"}),
}


@pytest.fixture
def archive(spark, tmp_path):
    return Archive.at(spark, str(tmp_path / "archive"))


def test_conversion_failures_are_isolated_per_file(spark, archive, tmp_path):
    outcomes = convert_archive(
        spark, write_files(tmp_path / "json", PAYLOAD_FILES), archive.monthly_dir
    )
    assert (outcomes.succeeded, outcomes.failed) == (3, 2)
    assert collect_sorted_rows(outcomes.rows) == [
        (1, "2022-01", "success", None, 2),
        (1, "2022-02", "failed", "malformed", 0),
        (1, "2022-03", "failed", "malformed", 0),
        (1, "2022-04", "success", None, 1),
        (2, "2022-01", "success", None, 1),
    ]
    assert scan_converted(spark, archive.monthly_dir).count() == 4


def test_rerun_overwrites_only_converted_feed_periods(spark, archive, tmp_path):
    convert_archive(
        spark, write_files(tmp_path / "json", PAYLOAD_FILES), archive.monthly_dir
    )
    april_files = list_parquet_files(f"{archive.monthly_dir}/period=2022-04")
    rerun_dir = write_files(
        tmp_path / "one", {"2022/01.json": payload({"_id": "d"}), "2022/04.json": "{"}
    )
    for _ in range(2):
        outcomes = convert_archive(spark, rerun_dir, archive.monthly_dir, feed_id=1)
        assert collect_sorted_rows(outcomes.rows, "period", "rows_written") == [
            ("2022-01", 1),
            ("2022-04", 0),
        ]
        assert collect_sorted_rows(
            scan_converted(spark, archive.monthly_dir), "feed_id", "period", "id"
        ) == [
            (1, "2022-01", "d"),
            (1, "2022-04", "b"),
            (2, "2022-01", "c"),
        ]
    assert list_parquet_files(f"{archive.monthly_dir}/period=2022-04") == april_files


def test_new_feeds_are_appended_without_rewriting_partitions(spark, archive, tmp_path):
    convert_archive(
        spark, write_files(tmp_path / "json", PAYLOAD_FILES), archive.monthly_dir
    )
    april_files = list_parquet_files(f"{archive.monthly_dir}/period=2022-04")
    paths = ["2/2022/01.json", "3/2022/01.json", "3/2022/04.json"]
    new_files = dict.fromkeys(paths, payload({"_id": "e"}))
    convert_archive(
        spark, write_files(tmp_path / "more", new_files), archive.monthly_dir
    )
    assert list_parquet_files(f"{archive.monthly_dir}/period=2022-04") > april_files
    assert collect_sorted_rows(
        scan_converted(spark, archive.monthly_dir), "feed_id", "id"
    ) == [
        (1, None),
        (1, "a"),
        (1, "b"),
        (2, "e"),
        (3, "e"),
        (3, "e"),
    ]


def test_ignores_uncommitted_files_from_aborted_conversion(spark, archive, tmp_path):
    uncommitted_path = "_temporary/0/task_1_0001_m_000000/period=2022-01/part-0.parquet"
    write_parquet(
        Path(archive.monthly_dir, uncommitted_path),
        [{"feed_id": 1}],
        schema.CONVERTED_ARTICLE,
    )
    convert_archive(
        spark, write_files(tmp_path / "json", PAYLOAD_FILES), archive.monthly_dir
    )
    assert scan_converted(spark, archive.monthly_dir).count() == 4


@pytest.mark.parametrize("files", [{}, {"1/readme.txt": "no payloads here"}])
def test_empty_input_dir_is_logged_without_raising(
    spark, archive, tmp_path, caplog, files
):
    outcomes = convert_archive(
        spark, write_files(tmp_path / "json", files), archive.monthly_dir
    )
    assert (outcomes.succeeded, outcomes.failed) == (0, 0)
    assert "no monthly file" in caplog.text


def test_reload_overwrites_table(spark, archive):
    articles = make_articles_df(spark, [{"word_count": n} for n in (1, 2, 3, 10, None)])
    write_monthly_parquet(articles, archive.monthly_dir)
    for _ in range(2):
        stats = load_articles(archive.monthly_dir, archive.warehouse)
        assert collect_sorted_rows(stats) == [(1, 5, 4, 2.5, 10, 4, 2)]
    assert spark.table("newsdesk.articles").columns == schema.PARTITIONED_ARTICLE.names


def test_update_is_incremental_and_idempotent(spark, archive, tiny_dir):
    deliveries = read_table(spark, tiny_dir, "deliveries")
    first_run = update_archive(archive, deliveries.filter("archive_month <= 6"))
    second_run = update_archive(archive, deliveries)
    for run in (first_run, second_run):
        assert run.converted.succeeded == run.ingested.succeeded > 0

    def collect_tables():
        return [
            collect_sorted_rows(archive.warehouse.table(name))
            for name in ("articles", "articles_clean")
        ]

    files_before = list_parquet_files(archive.warehouse.root)
    spark.sql("DROP VIEW newsdesk.articles_clean")
    tables_before = collect_tables()
    third_run = update_archive(archive, deliveries)
    assert (third_run.ingested.succeeded, third_run.converted.succeeded) == (0, 0)
    assert third_run.cleaned == second_run.cleaned and collect_tables() == tables_before
    assert collect_sorted_rows(third_run.loaded) == collect_sorted_rows(
        second_run.loaded
    )
    assert list_parquet_files(archive.warehouse.root) == files_before
    assert (
        spark.table("newsdesk.articles_clean").count() == third_run.cleaned.rows_after
    )


def test_update_rebuilds_stale_tables_without_new_payloads(spark, archive):
    document = {"_id": "twice", "pub_date": "2022-01-05"}
    deliveries = make_df(
        spark, [delivery(1, "2022-01", payload(*[document] * 2))], schema.DELIVERY
    )
    keep_rules = CleaningRules(None)
    purge_rules = CleaningRules(None, "purge")

    def update_and_collect_ids(rules):
        update_archive(archive, deliveries, rules=rules)
        return collect_sorted_rows(archive.warehouse.table("articles_clean"), "id")

    assert update_and_collect_ids(purge_rules) == []
    assert update_and_collect_ids(keep_rules) == [("twice",)]
    clean_articles(archive.warehouse, rules=purge_rules)
    assert update_and_collect_ids(keep_rules) == [("twice",)]

    body = payload(document | {"_id": "x"})
    new_deliveries = make_df(spark, [delivery(2, "2022-02", body)], schema.DELIVERY)
    ingest_changes(
        new_deliveries,
        delivered_months(new_deliveries),
        archive.raw_dir,
        archive.ledger_dir,
    )
    convert_landed(spark, archive.raw_dir, archive.monthly_dir)
    assert update_and_collect_ids(keep_rules) == [("twice",), ("x",)]


def test_update_replaces_articles_when_payload_changes(spark, archive):
    old = delivery(1, "2022-01", payload({"_id": "old"}))
    new = delivery(2, "2022-01", payload({"_id": "new1"}, {"_id": "new2"}))
    converted_counts = []
    for deliveries in [old], [old, new], [old, new, delivery(3, "2022-01", "{")]:
        run = update_archive(archive, make_df(spark, deliveries, schema.DELIVERY))
        converted_counts.append(run.converted.succeeded)
    assert converted_counts == [1, 1, 0]
    assert collect_sorted_rows(archive.warehouse.table("articles"), "id") == [
        ("new1",),
        ("new2",),
    ]


def test_overwriting_feed_period_does_not_rewrite_other_buckets(
    spark, archive, tmp_path
):
    files = {f"{feed}/2022/01.json": payload({"_id": "old"}) for feed in range(8)}
    convert_archive(spark, write_files(tmp_path / "all", files), archive.monthly_dir)
    files_before = list_parquet_files(f"{archive.monthly_dir}/period=2022-01")
    rerun_dir = write_files(
        tmp_path / "one", {"5/2022/01.json": payload({"_id": "new"})}
    )
    convert_archive(spark, rerun_dir, archive.monthly_dir)
    files_after = list_parquet_files(f"{archive.monthly_dir}/period=2022-01")
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        4,
        4,
        3,
    )
    stored_rows = collect_sorted_rows(
        scan_converted(spark, archive.monthly_dir), "feed_id", "id"
    )
    assert stored_rows == [(feed, "new" if feed == 5 else "old") for feed in range(8)]


def test_multi_chunk_payload_is_fully_converted(spark, archive, tmp_path):
    positions = range(DOCUMENTS_PER_CHUNK + 2)
    files = {
        "1/2022/01.json": payload(*({"word_count": n} for n in positions), "no object")
    }
    convert_archive(spark, write_files(tmp_path / "json", files), archive.monthly_dir)
    stored_rows = collect_sorted_rows(
        scan_converted(spark, archive.monthly_dir), "pos", "word_count"
    )
    assert stored_rows == [*zip(positions, positions), (len(positions), None)]


def test_log_retains_failures_and_only_newer_versions_are_retried(spark, archive):
    def land_and_convert(modified_at, bodies):
        files = [
            raw_file(f"2022/0{month}.json", body, at=modified_at)
            for month, body in bodies.items()
        ]
        land_raw_files(make_df(spark, files, schema.RAW_FILE), archive.raw_dir)
        convert_landed(spark, archive.raw_dir, archive.monthly_dir)

    land_and_convert("2025-01-01", {1: "{", 2: "{}", 3: payload({}, {}), 4: payload()})
    convert_landed(spark, archive.raw_dir, archive.monthly_dir, only_new=False)
    land_and_convert("2025-01-02", {1: payload({}), 2: "[]", 3: ""})
    land_and_convert("2025-01-02", {3: payload({})})

    assert collect_sorted_rows(conversion_runs(spark, archive.monthly_dir)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 2),
    ]
    failures = conversion_failures(spark, archive.monthly_dir).drop(
        "feed_id", "modified_at"
    )
    assert collect_sorted_rows(failures) == [
        ("2022/01.json", 1, "malformed", "resolved", 0),
        ("2022/02.json", 1, "missing_response", "superseded", 0),
        ("2022/02.json", 3, "malformed", "open", 0),
        ("2022/03.json", 3, "malformed", "open", 2),
        ("2022/04.json", 1, "empty", "open", 0),
    ]

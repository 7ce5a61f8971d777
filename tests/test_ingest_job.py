import datetime
import json

import pytest

from newsdesk import schema
from newsdesk.jobs import ingest
from newsdesk.jobs.archive import Archive
from newsdesk.jobs.repair import repair_raw_zone
from newsdesk.operators.manifests import ledger_counters, ledger_manifests, ledger_state
from newsdesk.sources.ledger import import_manifests, read_ledger
from newsdesk.sources.raw_zone import read_raw, write_raw
from tests.support import (
    list_parquet_files,
    delivery,
    make_df,
    log_entry,
    payload,
    physical_plan,
    raw_file,
    collect_sorted_rows,
    utc,
)

FIRST = payload({"_id": "a", "unknown": 1})
SECOND = payload({"_id": "b"}, {"_id": "c"})
LATER_TIMESTAMP = "2025-01-12T00:00"
# The truncated February response is synthetic test data.
DELIVERIES = [
    delivery(1, "2022-01", FIRST),
    delivery(2, "2022-01", "busy", LATER_TIMESTAMP, status=429),
    delivery(3, "2022-02", FIRST),
    delivery(4, "2022-02", SECOND[:-9]),
]


@pytest.fixture
def archive(spark, tmp_path):
    return Archive.at(spark, str(tmp_path))


@pytest.fixture
def run(spark, archive):
    def ingest_first_quarter(deliveries, **options):
        report = ingest.ingest_archive(
            make_df(spark, deliveries, schema.DELIVERY),
            make_df(spark, [{"feed_id": 1}], schema.FEED),
            archive.raw_dir,
            archive.ledger_dir,
            as_of=datetime.date(2022, 3, 1),
            **options,
        )
        return collect_sorted_rows(report.drop("feed_id"))

    return ingest_first_quarter


def test_valid_payloads_are_written_unchanged_and_skipped_on_rerun(spark, archive, run):
    failures = [
        ("2022-02", "failed", 4, "malformed", 0),
        ("2022-03", "failed", None, "missing_file", 0),
    ]
    assert run(DELIVERIES) == [("2022-01", "success", 1, None, 1), *failures]
    fetched_at = datetime.datetime(2025, 1, 9)
    assert collect_sorted_rows(read_raw(spark, archive.raw_dir)) == [
        (1, "2022-01", 1, fetched_at, FIRST, 1)
    ]

    files_before_rerun = list_parquet_files(archive.raw_dir)
    assert run(DELIVERIES) == [("2022-01", "skipped", None, None, None), *failures]
    assert list_parquet_files(archive.raw_dir) == files_before_rerun
    assert collect_sorted_rows(
        ledger_counters(read_ledger(spark, archive.ledger_dir))
    ) == [(1, 1, 4)]


def test_failed_months_are_retried_and_completed_months_are_skipped(
    spark, archive, run
):
    run(DELIVERIES)
    newer_deliveries = [
        delivery(5, "2022-01", SECOND, LATER_TIMESTAMP),
        delivery(6, "2022-02", SECOND, LATER_TIMESTAMP),
    ]
    assert [row[1] for row in run(newer_deliveries, retry_failed=False)] == [
        "skipped"
    ] * 3
    assert [row[1] for row in run(newer_deliveries)] == ["skipped", "success", "failed"]
    assert collect_sorted_rows(read_raw(spark, archive.raw_dir), "delivery_id") == [
        (1,),
        (6,),
    ]


def test_ledger_is_not_updated_if_raw_write_fails(spark, archive, run, monkeypatch):
    def fail_write(*_):
        raise OSError("made-up outage")

    monkeypatch.setattr(ingest, "write_raw", fail_write)
    with pytest.raises(OSError, match="outage"):
        run(DELIVERIES)
    assert read_ledger(spark, archive.ledger_dir).isEmpty()


def test_log_merge_counts_each_entry_once_and_keeps_latest_status(spark, archive):
    manifest = {
        "completed": {"2022-01": "success", "2022-02": "success"},
        "success": 5,
        "failed": 1,
    }
    manifests = make_df(spark, [(1, json.dumps(manifest))], schema.MANIFEST)
    entries = [log_entry(9, "2022-01", "failed", LATER_TIMESTAMP)] * 2
    entries.append(log_entry(3, "2022-01", "success", LATER_TIMESTAMP, feed_id=2))
    late_entries = [log_entry(8, "2022-01", "success", LATER_TIMESTAMP)]
    for batch in (entries, entries + late_entries, entries + late_entries):
        import_manifests(manifests, archive.ledger_dir)
        ingest.merge_ingest_log(
            make_df(spark, batch, schema.LOG_ENTRY), archive.ledger_dir
        )

    ledger = read_ledger(spark, archive.ledger_dir)
    assert {
        feed_id: json.loads(body)
        for feed_id, body in collect_sorted_rows(ledger_manifests(ledger))
    } == {
        1: {
            "completed": {"2022-01": "failed", "2022-02": "success"},
            "success": 6,
            "failed": 2,
        },
        2: {"completed": {"2022-01": "success"}, "success": 1, "failed": 0},
    }
    assert collect_sorted_rows(ledger_state(ledger), "attempts") == [(0,), (1,), (2,)]


def test_read_raw_selects_latest_version_without_aggregation_and_prunes_partitions(
    spark, archive
):
    raw_schema = "feed_id bigint, period string, body string"
    for body in ("first", "second", "third"):
        rows = [
            (1, "2022-01", body),
            (1, "2022-02", body),
            (len(body), "2022-01", body),
        ]
        write_raw(make_df(spark, rows, raw_schema), archive.raw_dir)
    latest_payloads = read_raw(spark, archive.raw_dir)
    assert sorted(row.body for row in latest_payloads.collect()) == [
        "second",
        *["third"] * 3,
    ]
    assert "Aggregate" not in physical_plan(latest_payloads)

    def corrupt_partition(partition):
        """Overwrite the partition's files with invalid Parquet so that scanning them fails."""
        for file in list_parquet_files(archive.raw_dir):
            if partition in file.parts:
                file.write_text("not Parquet")

    corrupt_partition("period=2022-02")
    january_payloads = read_raw(
        spark, archive.raw_dir, make_df(spark, [(1, "2022-01")], raw_schema)
    )
    corrupt_partition("landing=1")
    assert collect_sorted_rows(january_payloads, "body") == [("third",)]


def test_month_is_refreshed_until_successfully_fetched_after_month_end(spark, archive):
    delivery_rows = [
        delivery(1, "2024-12", SECOND, "2024-12-10"),
        delivery(2, "2024-12", FIRST, "2024-12-31T23:59:59"),
        delivery(3, "2024-12", "{", "2025-01-01"),
        delivery(4, "2024-12", SECOND, "2025-01-02"),
        delivery(5, "2024-12", FIRST, "2025-01-03"),
        delivery(6, "2024-13", FIRST, "2024-12-01"),
    ]
    deliveries = make_df(spark, delivery_rows, schema.DELIVERY)
    attempts = []
    for run_date in (
        "2024-12-20",
        "2024-12-21",
        "2025-01-01",
        "2025-01-02",
        "2025-01-03",
        "2025-01-04",
    ):
        months = ingest.delivered_months(deliveries)
        result = ingest.refresh_open_months(
            deliveries, months, archive.raw_dir, archive.ledger_dir, utc(run_date)
        )
        attempts += collect_sorted_rows(result.rows, "delivery_id", "status")
    assert attempts == [(1, "success"), (2, "success"), (3, "failed"), (4, "success")]
    assert collect_sorted_rows(read_raw(spark, archive.raw_dir), "delivery_id") == [
        (4,)
    ]


def test_repair_reconciles_raw_zone_with_ledger_and_is_idempotent(spark, archive):
    completed = {f"2022-0{month}": "success" for month in (1, 3, 4)}
    manifests = make_df(
        spark, [(1, json.dumps({"completed": completed}))], schema.MANIFEST
    )
    import_manifests(manifests, archive.ledger_dir)
    files = [
        raw_file(f"2022/0{n}.json", body)
        for n, body in enumerate([FIRST, FIRST, "{"], 1)
    ]
    ingest.land_raw_files(make_df(spark, files, schema.RAW_FILE), archive.raw_dir)
    fallback_deliveries = [
        delivery(7, "2022-03", SECOND),
        delivery(8, "2022-03", "{}", LATER_TIMESTAMP),
    ]

    def run_repair():
        deliveries = make_df(spark, fallback_deliveries, schema.DELIVERY)
        actions = repair_raw_zone(deliveries, archive.raw_dir, archive.ledger_dir)
        ledger = collect_sorted_rows(read_ledger(spark, archive.ledger_dir))
        return (
            [action for *_, action in collect_sorted_rows(actions)],
            ledger,
            list_parquet_files(archive.raw_dir),
        )

    actions, *snapshot = run_repair()
    assert actions == ["kept", "adopted", "restored", "requeued"]
    state = collect_sorted_rows(
        ledger_state(read_ledger(spark, archive.ledger_dir)), "period", "status"
    )
    assert [status for _, status in state] == [
        "success",
        "success",
        "success",
        "failed",
    ]
    assert collect_sorted_rows(read_raw(spark, archive.raw_dir), "body") == [
        (FIRST,),
        (FIRST,),
        (SECOND,),
    ]
    assert run_repair() == (["kept"] * 3, *snapshot)


@pytest.mark.parametrize(
    "ingest_next",
    [ingest.ingest_months, ingest.refresh_open_months, ingest.ingest_changes],
)
def test_all_ingest_modes_retry_requeued_month(spark, archive, ingest_next):
    manifests = make_df(
        spark, [(1, '{"completed": {"2022-01": "success"}}')], schema.MANIFEST
    )
    import_manifests(manifests, archive.ledger_dir)
    deliveries = make_df(spark, DELIVERIES[:1], schema.DELIVERY)
    repair_raw_zone(deliveries.limit(0), archive.raw_dir, archive.ledger_dir)
    months = ingest.delivered_months(deliveries)
    assert (
        ingest_next(deliveries, months, archive.raw_dir, archive.ledger_dir).succeeded
        == 1
    )

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from newsdesk import filesystem, schema, scratch
from newsdesk.sources import monthly, raw_folders
from newsdesk.sources.drifted import scan_drifted_articles
from newsdesk.sources.versioned import VersionedTable
from newsdesk.sources.warehouse import Warehouse
from tests.support import (
    make_articles_df,
    list_parquet_files,
    make_df,
    payload,
    physical_plan,
    collect_sorted_rows,
)


def pairs(spark, *rows):
    return make_df(spark, list(rows), "key string, value int")


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "value", raise_error("made-up failure").cast("int")
    )


def test_upsert_replaces_rows_without_rewriting_existing_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(spark, ("a", 1), ("b", 1), ("c", 1)))
    initial_files = list_parquet_files(tmp_path)
    snapshot_df = table.read()
    table.upsert(pairs(spark, ("b", 2), ("d", 2)))
    table.upsert(pairs(spark, ("b", None), ("c", 3)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("b", None),
        ("c", 3),
        ("d", 2),
    ]
    assert "value" not in physical_plan(table.read().select("key"))
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]
    assert initial_files < list_parquet_files(tmp_path)


@pytest.mark.parametrize(("untouched", "scans"), [(0, 1), (50_000, 3)])
def test_upsert_handles_null_empty_and_duplicate_keys_at_any_base_size(
    spark, tmp_path, untouched, scans
):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    base_df = pairs(
        spark, (None, 1), (None, 1), ("", 1), ("a", 1), ("a", 1), ("b", 1), ("b", 1)
    )
    padding_df = spark.range(untouched).selectExpr("md5(string(id))", "0")
    table.replace(base_df.union(padding_df).coalesce(1))
    table.upsert(pairs(spark, (None, 2), ("", 2), ("a", 2), ("a", 2)))
    table.upsert(pairs(spark))
    table.upsert(pairs(spark, (None, 4), ("", None)))

    current_df = table.read().where("value IS DISTINCT FROM 0")
    null_key_rows = [(None, 1), (None, 1), (None, 4)]
    assert collect_sorted_rows(current_df) == [
        *null_key_rows,
        ("", None),
        ("a", 2),
        ("b", 1),
        ("b", 1),
    ]
    assert physical_plan(current_df).count("FileScan") == scans
    assert ("BroadcastHashJoin" in physical_plan(current_df)) == bool(untouched)


def test_tiered_compaction_preserves_rows_and_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], fold_every=2)
    files_by_step = {}
    for step in range(1, 8):
        table.upsert(pairs(spark, ("same", step), (f"new {step}", step)))
        files_by_step[step] = set(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == [
        *((f"new {step}", step) for step in range(1, 8)),
        ("same", 7),
    ]
    assert (table.version(), len(table.superseded_folders())) == (7, 7)
    folder_counts = [
        len({Path(file).parent for file in files}) for files in files_by_step.values()
    ]
    assert (
        folder_counts == [1, 1, 2, 1, 2, 2, 3]
        and files_by_step[4] < files_by_step[6] < files_by_step[7]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(pairs(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(with_failing_column(pairs(spark, ("a", 2))))
    assert (table.version(), collect_sorted_rows(table.read())) == (1, [("a", 1)])


def test_rebuild_table_replaces_catalog_entry(spark, tmp_path):
    root = str(tmp_path / "editor's tables")
    warehouse = Warehouse(spark, root, "rebuilds")
    warehouse.rebuild_table(pairs(spark, ("a", 1)), "things")
    warehouse.rebuild_table(
        warehouse.table("things").selectExpr("value + 1 AS other"), "things"
    )
    with pytest.raises(PySparkException):
        warehouse.rebuild_table(with_failing_column(pairs(spark, ("a", 1))), "things")
    assert collect_sorted_rows(spark.sql("SELECT other FROM rebuilds.things")) == [(2,)]
    assert collect_sorted_rows(
        Warehouse(spark, root, "unregistered").table("things")
    ) == [(2,)]
    with pytest.raises(ValueError, match="plain"):
        warehouse.table("../things")


def test_table_is_not_published_when_validation_fails(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "checked")
    warehouse.rebuild_table(pairs(spark, ("a", 1)), "things")
    with pytest.raises(ZeroDivisionError):
        warehouse.rebuild_table(pairs(spark, ("b", 2)), "things", check=lambda: 1 / 0)
    for df in warehouse.table("things"), spark.table("checked.things"):
        assert collect_sorted_rows(df) == [("a", 1)]


def test_free_replaced_deletes_only_versions_written_by_current_run(spark, tmp_path):
    Warehouse(spark, str(tmp_path), None).rebuild_table(
        pairs(spark, ("earlier run", 0)), "things"
    )
    previous_run_files = list_parquet_files(tmp_path)
    unrelated_file = tmp_path / "things" / "notes.txt"
    unrelated_file.write_text("someone else's")
    warehouse = Warehouse(spark, str(tmp_path), None)
    for step in range(3):
        warehouse.rebuild_table(pairs(spark, ("this run", step)), "things")
    assert len(warehouse.replaced_folders()) == 3
    assert [warehouse.free_replaced(), warehouse.free_replaced()] == [{"things": 2}, {}]
    (remaining_folder,) = warehouse.replaced_folders()
    assert (
        list_parquet_files(remaining_folder) == previous_run_files
        and unrelated_file.exists()
    )
    assert collect_sorted_rows(warehouse.table("things")) == [("this run", 2)]


def test_partitions_with_mixed_periods_write_one_file_per_period(spark, tmp_path):
    df = make_articles_df(spark, [{"period": f"2022-0{n % 5 + 1}"} for n in range(400)])
    monthly.write_monthly_parquet(df.repartition(16), str(tmp_path))
    assert len(list_parquet_files(tmp_path)) == 5


def test_period_overwrite_preserves_other_partitions(spark, tmp_path):
    rows = [{"id": "a"}, {"id": "b", "period": "2022-02"}]
    monthly.write_monthly_parquet(make_articles_df(spark, rows), str(tmp_path))
    february_files = list_parquet_files(tmp_path / "period=2022-02")
    monthly.write_monthly_parquet(make_articles_df(spark, [{"id": "c"}]), str(tmp_path))
    assert collect_sorted_rows(monthly.scan_articles(spark, str(tmp_path)), "id") == [
        ("b",),
        ("c",),
    ]
    assert list_parquet_files(tmp_path / "period=2022-02") == february_files


@pytest.mark.parametrize("scan", [monthly.scan_articles, scan_drifted_articles])
def test_scan_of_missing_path_returns_empty_dataframe(spark, tmp_path, scan):
    stored_df = scan(spark, str(tmp_path / "nowhere"))
    assert (stored_df.schema, stored_df.count()) == (schema.PARTITIONED_ARTICLE, 0)


def test_inferred_types_are_cast_to_declared_schema(spark, tmp_path):
    tag = {"major": "N", "name": "subject", "rank": 1.0, "value": "Rain", "extra": 1}
    files = {
        "2022-01.parquet": {"word_count": [12_000_000, None], "print_page": [3, None]},
        "2022-02.parquet": {"word_count": ["7", "n/a"], "keywords_raw": [[tag], None]},
        "2022-03.parquet": {
            "word_count": [None],
            "language": [None],
            "keywords_raw": [[]],
        },
        "period=2022-04/part.parquet": {
            "unknown": [1],
            "word_count": [5],
            "keywords_raw": [None],
        },
    }
    (tmp_path / "period=2022-04").mkdir()
    (tmp_path / "notes.txt").write_text("not a month")
    for name, columns in files.items():
        pd.DataFrame(columns).to_parquet(tmp_path / name, index=False)

    loaded_df = scan_drifted_articles(spark, str(tmp_path))
    assert loaded_df.schema.simpleString() == schema.PARTITIONED_ARTICLE.simpleString()
    assert collect_sorted_rows(
        loaded_df, "period", "word_count", "print_page", "language", "keywords_raw"
    ) == [
        ("2022-01", None, None, None, None),
        ("2022-01", 12_000_000, "3", None, None),
        ("2022-02", None, None, None, None),
        (
            "2022-02",
            7,
            None,
            None,
            [{"name": "subject", "value": "Rain", "rank": 1, "major": "N"}],
        ),
        ("2022-03", None, None, None, []),
        ("2022-04", 5, None, None, None),
    ]


def test_each_file_in_a_partition_is_read_with_its_own_schema(spark, tmp_path):
    files = {
        "period=2022-01/a.parquet": {"word_count": [12.7]},
        "period=2022-01/b.parquet": {"word_count": [3.0], "language": ["fr"]},
        "period=2022-02/a.parquet": {"word_count": [4]},
        "period=2022-02/b.parquet": {"word_count": ["5"], "language": ["de"]},
        "period=2022-02/c.parquet": {"word_count": [6.0]},
    }
    for name, columns in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pd.DataFrame(columns).to_parquet(tmp_path / name, index=False)
    loaded_df = scan_drifted_articles(spark, str(tmp_path))
    expected = [(None, None), (3, "fr"), (4, None), (5, "de"), (6, None)]
    assert collect_sorted_rows(loaded_df, "word_count", "language") == expected


def test_exported_payloads_round_trip_unchanged(spark, tmp_path):
    body = payload({"_id": "é"}) + "\r\n"
    payloads = [(1, "2022-01", body), (1, "2022-02", ""), (22, "2023-12", "é")]
    payloads_df = make_df(spark, payloads, "feed_id bigint, period string, body string")
    root = tmp_path / "7" / "raw files é"
    for _ in range(2):
        assert raw_folders.write_raw_folders(payloads_df, str(root)) == 3
    files_df = raw_folders.scan_raw_folders(spark, str(root))
    assert collect_sorted_rows(files_df, "feed_id", "file_path", "body") == [
        (feed_id, f"{period.replace('-', '/')}.json", body)
        for feed_id, period, body in payloads
    ]


def test_export_rejects_path_traversal_in_period(spark, tmp_path):
    payloads_df = make_df(
        spark, [(1, "../..-01", "{}")], "feed_id bigint, period string, body string"
    )
    with pytest.raises(PySparkException, match="not a period"):
        raw_folders.write_raw_folders(payloads_df, str(tmp_path / "raw"))


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    def write_scratch_file():
        uri = scratch.materialize(spark.range(3)).inputFiles()[0]
        return Path(urlsplit(uri).path)

    unscoped_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(urlsplit(scratch.shared_folder(spark)).path)


def test_unregistered_folder_is_not_removed(spark, tmp_path):
    filesystem.remove_registered_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"


def test_local_session_creates_and_reuses_temporary_checkpoint_dir(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert scratch.shared_folder(session) == scratch.shared_folder(session)
    assert [Path(folder).parent for folder in checkpoint_dirs[1:]] == [tmp_path]

import pandas as pd
import pytest

from newsdesk import schema
from newsdesk.cli import main
from newsdesk.jobs.archive import Archive
from newsdesk.streaming.articles import read_desk_top_words
from tests.support import (
    article,
    log_entry,
    collect_sorted_rows,
    write_data_dir,
    write_files,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_staged_run_via_export_matches_single_update(spark, tiny_dir, tmp_path, capsys):
    direct_dir, staged_dir, export_dir = (
        str(tmp_path / name) for name in ("direct", "staged", "export")
    )
    input_args = [f"{tiny_dir}/deliveries.parquet", "--as-of", "2025-01-15"]
    main(["update", direct_dir, *input_args])
    main(["ingest", staged_dir, *input_args])
    main(["export", staged_dir, export_dir])
    main(["convert", staged_dir, "--json-dir", f"{export_dir}/json"])
    main(["load", staged_dir])
    main(["clean", staged_dir])
    cleaned_dfs = [
        Archive.at(spark, root).warehouse.table("articles_clean")
        for root in (direct_dir, staged_dir)
    ]
    assert (
        collect_sorted_rows(cleaned_dfs[0]) == collect_sorted_rows(cleaned_dfs[1]) != []
    )

    main(["analyse", staged_dir, "--min-headlines", "2"])
    assert len(list(tmp_path.glob("staged/analyses/*/*"))) == 4
    assert "median_words" in capsys.readouterr().out


def test_ledger_imports_manifest_file(tmp_path, capsys):
    manifest = tmp_path / "manifest.json"
    manifest.write_text(
        '{"completed": {"2022-01": "success"},\n "success": 31, "failed": 42}'
    )
    main(["ledger", str(tmp_path), "--manifest-json", str(manifest), "--feed-id", "7"])
    assert "|7|31|42|" in capsys.readouterr().out.replace(" ", "")


def test_missing_table_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="no table was written"):
        main(["clean", str(tmp_path)])


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    rows = [article(news_desk="Metro", headline_main="Vote")]
    write_parquet(tmp_path / "inbox" / "rows.parquet", rows, schema.PARTITIONED_ARTICLE)
    main(["stream", "desk-terms", str(tmp_path / "inbox"), str(tmp_path / "terms")])
    assert collect_sorted_rows(read_desk_top_words(spark, str(tmp_path / "terms"))) == [
        ("Metro", 1, "vote", 1)
    ]


def test_queries_are_listed_shown_and_saved(spark, tiny_dir, tmp_path, capsys):
    main(["list"])
    assert "top_word_per_desk" in capsys.readouterr().out
    main(["query", "null_profile", tiny_dir])
    assert "headline_seo" in capsys.readouterr().out
    main(["query", "null_profile", tiny_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 22


def test_load_reads_external_monthly_parquet_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    pd.DataFrame({"word_count": [7, None]}).to_parquet(
        tmp_path / "old" / "2022-01.parquet"
    )
    main(["load", str(tmp_path), "--parquet-dir", str(tmp_path / "old")])
    loaded_df = Archive.at(spark, str(tmp_path)).warehouse.table("articles")
    assert collect_sorted_rows(loaded_df, "period", "word_count") == [
        ("2022-01", None),
        ("2022-01", 7),
    ]


def test_ledger_merges_log_entries(tmp_path, capsys):
    entries = [log_entry(1, "2022-01", "failed", "2025-01-01", feed_id=7)] * 2
    write_parquet(tmp_path / "log.parquet", entries, schema.LOG_ENTRY)
    main(["ledger", str(tmp_path), "--log", str(tmp_path / "log.parquet")])
    assert "|7|0|1|" in capsys.readouterr().out.replace(" ", "")


def test_convert_persists_report_of_all_failed_files(tmp_path):
    # The truncated files are synthetic test data.
    files = {f"{feed}/2022/01.json": "{" for feed in range(100)}
    main(
        ["convert", str(tmp_path), "--json-dir", write_files(tmp_path / "json", files)]
    )
    (report_path,) = tmp_path.glob("reports/conversion-failures/*")
    assert sorted(pd.read_parquet(report_path).feed_id) == list(range(100))


def test_query_respects_as_of_date(tmp_path):
    data_dir = write_data_dir(tmp_path, feeds=[(1, "", 2026, 2026)])
    output_dir = str(tmp_path / "out")
    main(
        [
            "query",
            "month_spine",
            data_dir,
            "--as-of",
            "2026-02-01",
            "--output",
            output_dir,
        ]
    )
    assert sorted(pd.read_parquet(output_dir).period) == ["2026-01", "2026-02"]


def test_replaced_lists_old_table_versions_without_deleting_them(
    spark, tmp_path, capsys
):
    for _ in range(2):
        main(["load", str(tmp_path)])
    capsys.readouterr()
    main(["replaced", str(tmp_path)])
    assert capsys.readouterr().out.split() == [
        str(min(tmp_path.glob("tables/articles/0*")))
    ]

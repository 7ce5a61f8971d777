import pytest
from pyspark.errors import AnalysisException

from newsdesk import scratch
from newsdesk.analyses import headlines, length, volume
from newsdesk.jobs.analyse import analyse_articles
from newsdesk.jobs.clean import CleaningRules, clean_articles
from newsdesk.operators.timestamps import DateParseError
from newsdesk.sources.tables import read_articles
from newsdesk.sources.warehouse import Warehouse
from tests.support import list_parquet_files, make_df, collect_sorted_rows

ARTICLE_SCHEMA = """
    id string, pub_date string, news_desk string, subsection_name string,
    headline_main string, word_count bigint, period string
"""
ARTICLE_ROWS = [
    ("a", "2022-01-02", "Metro", None, "Newer", 1, "2022-01"),
    ("a", "2022-01-01", "Metro", None, "Older", 1, "2022-01"),
    ("b", "2022-01-01", "", "Europe", "", 0, "2022-01"),
    ("b", "unknown", "Metro", None, "Unreadable", 1, "2022-01"),
    ("c", None, "Metro", None, "Undated", 1, "2022-01"),
    (None, "2022-01-01", "Metro", None, "No id", 1, "2022-01"),
    (None, "2022-01-01", "Metro", None, "No id", 1, "2022-01"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    seeded_warehouse.rebuild_table(
        make_df(spark, ARTICLE_ROWS, ARTICLE_SCHEMA), "articles"
    )
    return seeded_warehouse


def get_cleaned_headlines(warehouse):
    return [
        text
        for (text,) in collect_sorted_rows(
            warehouse.table("articles_clean"), "headline_main"
        )
    ]


def test_cleaning_writes_tables_returns_report_and_preserves_source(warehouse):
    source_rows = collect_sorted_rows(warehouse.table("articles"))
    report = clean_articles(warehouse)

    assert get_cleaned_headlines(warehouse) == ["", "Newer"]
    assert "subsection_name" not in warehouse.table("articles_clean").columns
    assert collect_sorted_rows(
        warehouse.table("articles_clean_rejected"), "pub_date"
    ) == [("unknown",)]
    assert collect_sorted_rows(warehouse.table("articles")) == source_rows

    actions = [decision.action for decision in report.decisions]
    assert actions == ["drop_rows", "drop_rows", "keep", "drop_column", "keep", "keep"]
    assert (
        report.null_cells_before,
        report.null_cells_after,
        report.unreadable_dates,
    ) == (9, 0, 1)
    assert (report.repeated_ids, report.rows_before, report.rows_after) == (1, 3, 2)
    assert "3 before, 2 after, 1 removed" in str(report)


def test_cleaning_is_idempotent(warehouse):
    clean_articles(warehouse)
    report = clean_articles(warehouse, "articles_clean", "again")
    assert collect_sorted_rows(warehouse.table("again")) == collect_sorted_rows(
        warehouse.table("articles_clean")
    )
    assert (report.null_cells_before, report.unreadable_dates, report.rows_removed) == (
        0,
        0,
        0,
    )


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (CleaningRules(max_null_share=0.75), [""]),
        (CleaningRules(dedup="purge"), [""]),
        (
            CleaningRules(max_null_share=None),
            ["", "Newer", "No id", "No id", "Undated"],
        ),
        (
            CleaningRules(max_null_share=None, dedup="purge"),
            ["", "No id", "No id", "Undated"],
        ),
    ],
)
def test_cleaning_applies_null_and_dedup_rules(warehouse, rules, kept):
    assert clean_articles(warehouse, rules=rules).rows_after == len(kept)
    assert get_cleaned_headlines(warehouse) == kept


@pytest.mark.parametrize("rows", [[], ARTICLE_ROWS[3:5]])
def test_cleaning_handles_empty_result(spark, tmp_path, rows):
    report = clean_articles(
        Warehouse(spark, str(tmp_path)), make_df(spark, rows, ARTICLE_SCHEMA)
    )
    assert (report.repeated_ids, report.rows_before, report.rows_after) == (0, 0, 0)


def make_df_with_unique_articles(spark, unique_count):
    unique_rows = [
        (str(n), "2022-01-01", "Arts", None, "Single", 1, "2022-01")
        for n in range(unique_count)
    ]
    edge_case_rows = [
        *[("d", "unknown", "Metro", None, "Rejected twice", 1, "2022-01")] * 2,
        ("e", "", "Metro", None, "Rejected alone", 1, "2022-01"),
        (None, "unknown", "Metro", None, "Rejected without id", 1, "2022-01"),
        ("f", "2022-01-01", "Metro", None, "Complete", 1, "2022-01"),
        ("f", "2022-01-02", "Metro", None, None, 1, "2022-01"),
    ]
    return make_df(
        spark, [*ARTICLE_ROWS, *edge_case_rows, *unique_rows], ARTICLE_SCHEMA
    )


@pytest.mark.parametrize(("singles", "scans"), [(500, 3), (5, 4)])
def test_cleaning_avoids_redundant_source_scans(spark, tmp_path, singles, scans):
    source_df = make_df_with_unique_articles(spark, singles)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    clean_articles(
        Warehouse(spark, str(tmp_path), None),
        source_df.mapInArrow(count_rows, source_df.schema),
    )
    assert rows_read.value == scans * source_df.count()


@pytest.mark.parametrize("singles", [500, 5])
@pytest.mark.parametrize(
    ("max_null_share", "kept", "rejected", "repeated"),
    [
        (0.1, ["", "Complete", "Newer"], [*"bdde"], 1),
        (None, [None, "", "Newer", "No id", "No id", "Undated"], [None, *"bdde"], 2),
    ],
)
def test_edge_case_handling_is_independent_of_frequency(
    spark, tmp_path, singles, max_null_share, kept, rejected, repeated
):
    warehouse = Warehouse(spark, str(tmp_path), None)
    source_df = make_df_with_unique_articles(spark, singles)
    scratch_files = list_parquet_files(
        scratch.shared_folder(spark).removeprefix("file:")
    )
    report = clean_articles(warehouse, source_df, rules=CleaningRules(max_null_share))

    assert [
        text for text in get_cleaned_headlines(warehouse) if text != "Single"
    ] == kept
    assert [
        key
        for key, *_ in collect_sorted_rows(warehouse.table("articles_clean_rejected"))
    ] == rejected
    assert (report.repeated_ids, report.rows_removed) == (repeated, repeated)
    assert (report.unreadable_dates, report.rows_after) == (
        len(rejected),
        singles + len(kept),
    )
    assert (
        list_parquet_files(scratch.shared_folder(spark).removeprefix("file:"))
        == scratch_files
    )


def test_strict_cleaning_raises_on_rare_unparseable_date(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), None)
    source_df = make_df_with_unique_articles(spark, 500)
    with pytest.raises(DateParseError):
        clean_articles(warehouse, source_df, rules=CleaningRules(strict_dates=True))
    assert not list_parquet_files(tmp_path)


def test_cleaning_does_not_require_checkpoint_dir(spark, tmp_path, monkeypatch):
    def raise_missing_checkpoint_dir(_):
        raise scratch.MissingCheckpointDirError

    monkeypatch.setattr(scratch, "shared_folder", raise_missing_checkpoint_dir)
    warehouse = Warehouse(spark, str(tmp_path), None)
    source_df = make_df_with_unique_articles(spark, 500)
    report = clean_articles(warehouse, source_df)
    assert (report.unreadable_dates, report.repeated_ids, report.rows_after) == (
        4,
        1,
        503,
    )


def test_strict_cleaning_fails_before_writing(warehouse):
    clean_articles(warehouse, rules=CleaningRules(dedup="purge"))
    with pytest.raises(DateParseError):
        clean_articles(warehouse, rules=CleaningRules(strict_dates=True))
    assert get_cleaned_headlines(warehouse) == [""]


def test_rejects_invalid_arguments(warehouse):
    with pytest.raises(ValueError, match="own source"):
        clean_articles(warehouse, "articles", "Articles")
    with pytest.raises(ValueError, match="max_null_share"):
        CleaningRules(max_null_share=10)
    with pytest.raises(ValueError, match="dedup"):
        CleaningRules(dedup="first")


def test_analyse_writes_all_results_and_fails_if_output_exists(
    spark, tiny_dir, tmp_path
):
    articles = read_articles(spark, tiny_dir)
    analyse_articles(articles, str(tmp_path), min_headlines=100)
    expected = {
        "top_word_per_desk": headlines.top_word_per_desk(articles, min_headlines=100),
        "desk_word_weights": headlines.desk_word_weights(articles, min_headlines=100),
        "desk_volume_matrix": volume.desk_volume_matrix(articles),
        "desk_length_trend": length.desk_length_trend(articles),
    }
    for name, expected_df in expected.items():
        assert (
            collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))
            == collect_sorted_rows(expected_df)
            != []
        )
    with pytest.raises(AnalysisException, match="already exists"):
        analyse_articles(articles, str(tmp_path))

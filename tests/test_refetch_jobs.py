import datetime

from newsdesk.jobs import refetch, summaries
from newsdesk.operators.series import sums_to_averages
from newsdesk.sources.monthly import write_monthly_parquet
from tests.support import make_articles_df, list_parquet_files, collect_sorted_rows


def test_replace_periods_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    existing = [
        {"id": "a"},
        {"id": "withdrawn"},
        {"id": "b", "period": "2022-02", "word_count": 7},
    ]
    write_monthly_parquet(make_articles_df(spark, existing), str(tmp_path))
    february_files = list_parquet_files(tmp_path / "period=2022-02")
    refetched = make_articles_df(
        spark, [{"id": "a"}, {"id": "a"}, {"period": "2022-03"}]
    )
    for expected_action in ("added", "replaced"):
        assert collect_sorted_rows(
            refetch.replace_periods(refetched, str(tmp_path))
        ) == [
            ("2022-01", "replaced", 2, 1, 0, 0),
            ("2022-02", "untouched", 1, 1, 7, 0),
            ("2022-03", expected_action, 1, 0, 0, 0),
        ]
    assert list_parquet_files(tmp_path / "period=2022-02") == february_files


def test_upsert_ignores_stale_records_and_is_idempotent(spark, tmp_path):
    def make_batch(snippet, **pub_dates):
        rows = [
            {"id": article_id, "pub_date": date, "snippet": snippet}
            for article_id, date in pub_dates.items()
        ]
        return make_articles_df(spark, [*rows, {}])

    old_date, new_date = "2022-01-01", "2022-01-02"
    existing = make_batch(
        "stored",
        earlier=new_date,
        equal=old_date,
        lone=old_date,
        now_dated=None,
        undated=old_date,
    )
    refetched = make_batch(
        None,
        earlier=old_date,
        equal=old_date,
        new=None,
        now_dated=old_date,
        undated="?",
    )
    table = refetch.latest_articles_table(spark, str(tmp_path))
    refetch.save_latest_articles(existing, table)
    assert collect_sorted_rows(
        refetch.upsert_articles(refetched, table), "id", "snippet", "action"
    ) == [
        ("earlier", "stored", "stale"),
        ("equal", None, "updated"),
        ("lone", "stored", "kept"),
        ("new", None, "inserted"),
        ("now_dated", None, "updated"),
        ("undated", "stored", "stale"),
    ]
    merged = collect_sorted_rows(table.read())
    refetch.upsert_articles(refetched, table)
    assert (table.read().columns, collect_sorted_rows(table.read())) == (
        existing.columns,
        merged,
    )


def test_refresh_retracts_previous_period_contributions_to_other_months(
    spark, tmp_path
):
    january_row = {"news_desk": "Metro", "pub_date": "2022-01-05"}
    existing = [
        {**january_row, "word_count": 100},
        {**january_row, "word_count": 900, "period": "2022-02"},
        {"news_desk": "Gone", "pub_date": "2022-03-01", "period": "2022-03"},
    ]
    refetched = [
        *[{**january_row, "word_count": 400, "period": "2022-02"}] * 2,
        {"period": "2022-03"},
    ]
    counts = summaries.desk_month_counts(spark, str(tmp_path))
    counts.save(make_articles_df(spark, existing))
    january_files = list_parquet_files(tmp_path / "period=2022-01")

    expected_fields = ("Metro", datetime.date(2022, 1, 1), 3)
    for expected_delta in (1, 0):
        refreshed = counts.refresh(make_articles_df(spark, refetched))
        assert collect_sorted_rows(sums_to_averages(refreshed)) == [
            (*expected_fields, expected_delta, 300)
        ]
    assert collect_sorted_rows(sums_to_averages(counts.totals())) == [
        (*expected_fields, 300)
    ]
    assert list_parquet_files(tmp_path / "period=2022-01") == january_files


def test_refresh_drops_terms_with_zero_count(spark, tmp_path):
    counts = summaries.desk_term_counts(spark, str(tmp_path))
    counts.save(
        make_articles_df(spark, [{"news_desk": "", "headline_main": "vote vote storm"}])
    )
    refetched = make_articles_df(
        spark, [{"news_desk": "", "headline_main": "vote court"}]
    )
    assert collect_sorted_rows(counts.refresh(refetched)) == [
        ("", "court", 1, 1),
        ("", "vote", 1, -1),
    ]
    assert collect_sorted_rows(counts.refresh(refetched)) == [
        ("", "court", 1, 0),
        ("", "vote", 1, 0),
    ]

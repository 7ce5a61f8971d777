import pytest

from newsdesk.operators import duplicates
from newsdesk.sources.tables import read_articles
from tests.support import make_articles_df, make_df, collect_sorted_rows, tags


@pytest.fixture(scope="module")
def copies(spark):
    rows = [
        ("a", "2022-02-01T01:00:00+0000", 0),
        ("a", "2022-01-31T23:30:00-0500", 1),
        ("b", "2022-01-05T00:00:00+0000", 2),
        ("c", "unknown", 3),
        ("c", "2022-01-06T00:00:00+0000", 5),
        ("c", "2022-01-06", 4),
        ("c", "2022-01-06", None),
        (None, None, 6),
        (None, None, 6),
    ]
    return make_df(spark, rows, "id string, pub_date string, pos int")


def test_dedup_keeps_latest_record_and_preserves_null_ids(copies):
    deduplicated = duplicates.dedup_keep_latest(copies, tiebreak=["pos"])
    assert collect_sorted_rows(deduplicated, "pos") == [(1,), (2,), (4,), (6,), (6,)]
    assert collect_sorted_rows(duplicates.dedup_report(copies, deduplicated)) == [
        (9, 5, 4)
    ]


def test_purge_removes_all_rows_with_duplicate_keys(copies):
    assert collect_sorted_rows(duplicates.purge_duplicated_keys(copies), "pos") == [
        (2,),
        (6,),
        (6,),
    ]


def test_null_ids_are_grouped_in_key_count_but_not_in_summary(copies):
    assert collect_sorted_rows(duplicates.duplicate_key_count(copies)) == [(3,)]
    assert collect_sorted_rows(duplicates.duplicate_summary(copies)) == [
        (9, 3, 5, 4, 3)
    ]


@pytest.mark.parametrize(
    "step", [duplicates.dedup_keep_latest, duplicates.purge_duplicated_keys]
)
def test_dedup_is_idempotent_and_order_independent(spark, awkward_dir, step):
    articles = read_articles(spark, awkward_dir)
    deduplicated = step(articles)
    assert (
        collect_sorted_rows(step(deduplicated))
        == collect_sorted_rows(deduplicated)
        == collect_sorted_rows(step(articles.repartition(7)))
    )


@pytest.mark.parametrize("filter_bits", [1, 100, duplicates.DUPLICATE_FILTER_BITS])
def test_wide_row_dedup_matches_standard_dedup_for_any_filter_size(
    spark, awkward_dir, filter_bits
):
    articles = read_articles(spark, awkward_dir)
    expected = duplicates.deduplicate_latest(articles)
    actual = duplicates.deduplicate_wide_rows(articles, filter_bits=filter_bits)
    assert actual.dtypes == expected.dtypes and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)


def test_conflicts_distinguish_null_from_empty_and_respect_array_order(spark):
    rows = [
        {"id": "equal"},
        {"id": "equal", "period": "2022-02"},
        {"id": "blank", "snippet": "", "keywords_raw": []},
        {"id": "blank"},
        {"id": "order", "keywords_raw": tags("x", "y")},
        {"id": "order", "keywords_raw": tags("y", "x")},
        {"id": "order", "keywords_raw": tags("y", "x")},
        {"id": "single"},
        {},
        {},
    ]
    assert collect_sorted_rows(
        duplicates.duplicate_conflicts(make_articles_df(spark, rows))
    ) == [
        ("blank", 2, 1, 2, "snippet,keywords_raw"),
        ("equal", 2, 2, 1, ""),
        ("order", 3, 1, 2, "keywords_raw"),
    ]

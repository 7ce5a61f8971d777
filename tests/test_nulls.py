import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsdesk.operators import nulls
from newsdesk.operators.filters import drop_null_rows
from newsdesk.plans.cleaning import steps
from tests.support import article, make_df, collect_sorted_rows, write_data_dir


@pytest.fixture(scope="module")
def table(spark):
    null_rows_by_column = [{0, 1}, {2, 3}, {0, 1, 4}]
    rows = [
        (k, *(None if k in null_rows else 1 for null_rows in null_rows_by_column))
        for k in range(20)
    ]
    return make_df(spark, rows, "k int, a int, b int, `c.d` int")


@pytest.mark.parametrize("max_local_patterns", [1, 100])
def test_null_policy_evaluates_each_column_on_remaining_rows(table, max_local_patterns):
    policy = nulls.decide_null_policy(table, max_local_patterns=max_local_patterns)
    assert policy.null_cells == 7
    assert policy.decisions == [
        (1, "k", 20, 0, "keep", 20),
        (2, "a", 20, 2, "drop_rows", 18),
        (3, "b", 18, 2, "drop_column", 18),
        (4, "c.d", 18, 1, "drop_rows", 17),
    ]


def test_null_policy_drops_rows_instead_of_protected_column(table):
    result, _ = nulls.apply_null_policy(table, protect=["b"])
    assert (result.columns, result.count()) == (table.columns, 15)


def test_column_sparsity_is_computed_over_all_rows(table):
    assert nulls.drop_sparse_columns(table).columns == ["k", "a", "b"]


def test_dropping_sparse_article_columns_keeps_every_row(spark, tmp_path):
    rows = [article(id="a", source="")] * 8 + [article(id="b"), article()]
    result = steps.drop_sparse_columns(spark, write_data_dir(tmp_path, articles=rows))
    assert result.columns == ["id", "keywords", "multimedia_count", "period"]
    assert collect_sorted_rows(result, "id") == [(None,), *[("a",)] * 8, ("b",)]


def test_empty_string_and_nan_are_not_treated_as_null(spark):
    df = make_df(spark, [("", float("nan")), (None, 1.0)], "text string, number double")
    assert collect_sorted_rows(drop_null_rows(df, df.columns), "text") == [("",)]


@given(st.lists(st.tuples(*[st.sampled_from([1, 2, 3, None])] * 4), min_size=12))
def test_null_policy_matches_column_by_column_reference(spark, rows):
    remaining_rows, retained_columns = rows, []
    for column in range(4):
        non_null_rows = [row for row in remaining_rows if row[column] is not None]
        if 4 * len(non_null_rows) >= 3 * len(remaining_rows):
            remaining_rows, retained_columns = non_null_rows, [
                *retained_columns,
                column,
            ]

    df = make_df(
        spark, [(*row, 0) for row in rows], "a int, b int, c int, d int, filled int"
    )
    result, _ = nulls.apply_null_policy(df, max_null_share=0.25)
    assert collect_sorted_rows(result) == sorted(
        (*(row[column] for column in retained_columns), 0) for row in remaining_rows
    )

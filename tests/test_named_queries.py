"""Compare each named query with its equivalent SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from newsdesk.plans.catalog import equivalent_sql, named_queries
from tests.support import assert_matches_sql, physical_plan

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""

    @inheritable_thread_target(spark)
    def compare(query, data_dir):
        result = query(spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython", physical_plan(result)
        )
        assert_matches_sql(result, equivalent_sql(query), data_dir)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            compare, QUERIES[name], request.getfixturevalue(tables)
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_accepts_empty_tables(spark, empty_dir, name):
    expected = [("all", 0, 0, 0, 0)] if name == "approx_distinct_counts" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected


def test_documentation_lists_every_query():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE))
    assert documented == {name: query.__doc__ for name, query in QUERIES.items()}

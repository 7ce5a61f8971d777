"""Helpers for building small tables and comparing results."""

import datetime
import json
import math
import os
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from newsdesk import schema
from newsdesk.sources.tables import TABLE_SCHEMAS


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def utc(iso_timestamp: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(iso_timestamp).replace(tzinfo=datetime.UTC)


def article(**fields) -> dict:
    """Build an article row from the given fields, leaving other nullable columns null."""
    return {"keywords": "[]", "multimedia_count": 0, "period": "2022-01", **fields}


def tags(*values: str, name: str = "subject") -> list[dict]:
    return [{"name": name, "value": value, "rank": 1, "major": "N"} for value in values]


def payload(*documents) -> str:
    return json.dumps({"notice": "made up", "response": {"docs": list(documents)}})


def delivery(
    delivery_id, period, body, at="2025-01-09T00:00", status=200, feed_id=1
) -> dict:
    year, month = map(int, period.split("-"))
    return {
        "delivery_id": delivery_id,
        "feed_id": feed_id,
        "archive_year": year,
        "archive_month": month,
        "fetched_at": utc(at),
        "http_status": status,
        "body": body,
    }


def raw_file(
    file_path: str, body: str, feed_id: int = 1, at: str = "2025-01-01"
) -> dict:
    return dict(feed_id=feed_id, file_path=file_path, modified_at=utc(at), body=body)


def log_entry(entry_id, period, status, at, feed_id=1) -> dict:
    return dict(
        entry_id=entry_id,
        feed_id=feed_id,
        period=period,
        status=status,
        logged_at=utc(at),
    )


def make_df(
    spark: SparkSession, rows: list, table_schema: str | StructType
) -> DataFrame:
    """Build a DataFrame from tuples or dicts; missing dict keys become null."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(_to_arrow_table(rows, table_schema), table_schema)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    type_name: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = make_df(
        spark, list(enumerate(values)), f"position int, value {type_name}"
    )
    return [
        result
        for _, result in collect_sorted_rows(
            input_df.select("position", function(input_df.value))
        )
    ]


def make_articles_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, [article(**row) for row in rows], schema.PARTITIONED_ARTICLE)


def write_parquet(path, rows: list, table_schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table_schema), path)


def write_files(folder: Path, contents_by_path: dict[str, str]) -> str:
    for name, text in contents_by_path.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def write_data_dir(folder, **tables: list) -> str:
    """Write one Parquet file per table; unspecified tables are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), table_schema)
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timezone-naive UTC timestamps."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def list_parquet_files(folder) -> set[Path]:
    """List the Parquet part files under a directory. Spark never reuses a file name."""
    return set(Path(folder).rglob("part-*.parquet"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert the schema and rows match DuckDB's, ignoring row order and small float errors."""
    expected = run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, False).simpleString()
    )
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action, only the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(df: DataFrame) -> int:
    """Execute a DataFrame and return its total uncompressed shuffle size in bytes."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, total_bytes = [execution.executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if (name := node.nodeName()) == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total_bytes


def _to_arrow_table(rows: list, table_schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return True, round(value, 6)
    return value is not None, repr(value) if isinstance(value, list | dict) else value


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted

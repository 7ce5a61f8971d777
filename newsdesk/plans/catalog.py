"""Discover named queries and load their equivalent SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from newsdesk import plans

Query = Callable[[SparkSession, str], DataFrame]

_INCLUDE = re.compile(r"\{\{([\w/]+)\}\}")


def named_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` and `steps` modules, keyed by name."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith((".queries", ".steps")):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module.name and not name.startswith("_"):
                    queries[name] = function
    return dict(sorted(queries.items()))


def equivalent_sql(query: Query) -> str | None:
    """Load a query's equivalent DuckDB SQL from its package, or return None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / f"{query.__name__}.sql"
    return (
        _expand_includes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_includes(sql: str) -> str:
    """Recursively replace each `{{folder/name}}` with that file's SQL as a subquery."""

    def render_subquery(match: re.Match) -> str:
        sql_file = files(plans) / f"{match[1]}.sql"
        return f"(\n{_expand_includes(sql_file.read_text(encoding='utf-8'))})"

    return _INCLUDE.sub(render_subquery, sql)

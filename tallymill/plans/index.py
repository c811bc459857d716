"""Look up the predefined queries and their equivalent SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

SUBJECT_AREAS = (
    "entities",
    "ledger",
    "registry",
    "stakes",
    "documents",
    "network",
    "text",
    "synthetic",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subject area's ``queries`` module. Each takes a session and a data path."""
    modules = [
        import_module(f"tallymill.plans.{subject_area}.queries")
        for subject_area in SUBJECT_AREAS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL over views named after the tables, or None if the query has none."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

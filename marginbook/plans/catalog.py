"""Discover predefined queries and run them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "reporting",
    "trends",
    "monitoring",
    "loading",
    "layouts",
    "maintenance",
    "quality",
    "streams",
    "analysis",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every area's ``queries`` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Run the named query against the tables in the ``source`` directory."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(
            f"no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, source)

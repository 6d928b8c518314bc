"""Test helpers for comparing results from Spark, DuckDB and plain Python."""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from marginbook.plans import loading
from marginbook.plans.sql import with_views
from marginbook.sources.schemas import SCHEMAS
from marginbook.sources.store import Store


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection


def query(folder: str | Path, statement: str) -> list[tuple]:
    """Run a DuckDB statement, which may reference the library's CTEs, and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_views(statement, loading)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sum_plan_metric(df: DataFrame, metric: str, operator_prefix: str = "") -> int:
    """Execute a DataFrame and sum a metric over operators whose names start with the prefix."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        value = node.metrics().get(metric)
        children = node.children()
        is_match = value.isDefined() and node.nodeName().startswith(operator_prefix)
        node_value = value.get().value() if is_match else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_subtree(fresh_df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    return _sum_plan_metric(df, "shuffleRecordsWritten")


def measure_shuffled_bytes(df: DataFrame) -> int:
    """Execute a DataFrame and return the total uncompressed size of its shuffle writes."""
    return _sum_plan_metric(df, "dataSize", "Exchange")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the number of Parquet rows scanned after data skipping."""
    return _sum_plan_metric(df, "numOutputRows", "Scan parquet")


def list_data_files(store: Store, table: str) -> list[Path]:
    """List a stored table's data files, sorted by name within each directory."""
    folders = [
        Path(folder.removeprefix("file:")) for folder in store.tables[table].folders
    ]
    return [file for folder in folders for file in sorted(folder.glob("part-*"))]


def read_in_file_order(store: Store, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a stored table in physical row order."""
    rows = [
        row
        for file in list_data_files(store, table)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    return [tuple(row[column] for column in columns) for row in rows]


def get_rewritten_partitions(before: Store, after: Store, table: str) -> set[str]:
    """Return the table's partitions whose directories differ between two store versions."""
    changed_folders = set(before.tables[table].folders) ^ set(
        after.tables[table].folders
    )
    return {folder.rpartition("=")[2] for folder in changed_folders}


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Sort by exact values before doubles, so floating-point error cannot misalign rows."""

    def null_safe_key(value):
        return (
            tuple(map(null_safe_key, value))
            if isinstance(value, tuple)
            else (value is None, value)
        )

    float_values = [value for value in row if isinstance(value, float)]
    exact_values = [None if isinstance(value, float) else value for value in row]
    return null_safe_key(tuple(exact_values)), float_values


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float | int | Decimal):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(_normalize_value, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert the rows are equal, ignoring order. Doubles use a 1e-9 tolerance; all else is exact."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(_normalize_value, rows), key=_row_sort_key)
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert the DataFrame's columns and rows match the SQL result over the folder's tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())

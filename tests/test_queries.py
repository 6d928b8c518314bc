"""Test each catalog query against its equivalent SQL on generated, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from marginbook.plans.catalog import all_queries
from marginbook.plans.sql import get_equivalent_sql
from tests.compare import assert_matches_sql, get_physical_plan
from tests.tables import write_ledger

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]
# Queries without equivalent SQL have dedicated tests; here they only run against empty tables.
CASES = [
    *[(name, "generated") for name in QUERIES_WITH_SQL],
    *[(name, "awkward") for name in QUERIES_WITH_SQL],
    *[(name, "empty") for name in QUERIES],
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(rows: DataFrame) -> None:
    plan = get_physical_plan(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def checked_writer(rows: DataFrame) -> DataFrameWriter:
    """Replace ``DataFrame.write`` to check write plans, which do most of a job's work."""
    assert_scalable(rows)
    return DataFrameWriter(rows)


def check(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert_scalable(result_df)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, get_equivalent_sql(QUERIES[name]), folder)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    data_dirs = {
        "generated": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": write_ledger(tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    patch = pytest.MonkeyPatch()
    patch.setattr(type(spark.range(0)), "write", property(checked_writer))
    yield {
        (case["name"], case["data"]): pool.submit(
            check, spark, case["name"], data_dirs[case["data"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)
    patch.undo()


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query(checks, name, data):
    checks[name, data].result()

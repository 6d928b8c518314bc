"""Tests for bulk loads, range partitioning, value remapping and lookups on generic tables."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginbook import Store
from marginbook.jobs import flat
from marginbook.operators.lookups import lookup_keys, lookup_pairs, lookup_row
from marginbook.operators.updates import remap_values
from marginbook.sources.files import Folder
from tests.compare import get_physical_plan, collect_sorted_rows, count_scanned_rows
from tests.tables import create_df


def test_interrupted_load_can_be_retried_idempotently(spark, target, stopping):
    flat.append_rows(spark.range(2), target, "rows", "2024-01-01T00:00")
    initial_folders = Store(spark, target).tables["rows"].folders
    with stopping():
        flat.append_rows(spark.range(2, 5), target, "rows", "2024-01-02T00:00")
    assert Store(spark, target).read("rows").count() == 2
    for timestamp_str in ("2024-01-02T00:00", "2024-01-02 00:00:00"):
        stored_df = flat.append_rows(spark.range(2, 5), target, "rows", timestamp_str)
    assert [row[1].day for row in collect_sorted_rows(stored_df)] == [1, 1, 2, 2, 2]
    assert Store(spark, target).tables["rows"].folders[:1] == initial_folders


DAYS = ["2022-12-31", "2023-01-31", "2023-02-01", "2023-02-28", "2023-03-01"]
BOUNDS = ["2023-02-01", "2023-03-01"]


@pytest.fixture
def february_only(spark, target):
    """Write a range-partitioned table and corrupt every partition except February's."""
    stored_df = flat.store_by_range(
        create_df(spark, "day date", zip(DAYS)), target, "rows", BOUNDS, "day"
    )
    assert [name for _, name in collect_sorted_rows(stored_df)] == [
        *["p202301"] * 2,
        *["p202302"] * 2,
        "pmax",
    ]
    for file in Path(target, "rows.parquet").glob("*/part-*"):
        if file.parent.name != "range_name=p202302":
            file.write_text(
                "Corrupted on purpose for this test: reading it would fail."
            )
    return target


def test_read_period_prunes_partitions_outside_period(spark, february_only):
    result_df = flat.read_period(
        spark, february_only, "rows", "2023-02-02", "2023-02-28"
    )
    assert collect_sorted_rows(result_df) == [(date(2023, 2, 28), "p202302")]
    assert re.search(
        r"PartitionFilters: \[[^]]*range_name#\d+ = p202302",
        get_physical_plan(result_df),
    )


def test_read_days_uses_dynamic_partition_pruning(spark, february_only, tmp_path):
    days = ["2023-02-01", "2023-02-01", "2023-02-14", None]
    create_df(spark, "asked date", zip(days)).write.parquet(str(tmp_path / "days"))
    result_df = flat.read_days(
        spark.read.parquet(str(tmp_path / "days")), february_only, "rows"
    )
    assert "dynamicpruningexpression(range_name" in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == [(date(2023, 2, 1), "p202302")]


def test_parquet_readers_see_each_row_once_after_failures_and_reruns(
    spark, target, stopping
):
    df = create_df(spark, "day date", zip([*DAYS, None]))
    path = f"{target}/rows.parquet"
    flat.store_by_range(df, target, "rows", BOUNDS, "day")
    with stopping():
        flat.store_by_range(df.limit(1), target, "rows", BOUNDS, "day")
    assert collect_sorted_rows(spark.read.parquet(path), "day") == collect_sorted_rows(
        df
    )
    flat.store_by_range(df, target, "rows", ["2023-01-01"], "day")
    assert collect_sorted_rows(spark.read.parquet(path), "day") == collect_sorted_rows(
        df
    )
    assert sorted(pq.read_table(path)["range_name"].to_pylist()) == [
        "p202212",
        *["pmax"] * 5,
    ]


def test_failed_staging_rename_rolls_back_to_previous_output(
    spark, target, monkeypatch
):
    df = create_df(spark, "day date", zip(DAYS))
    original_rename = Folder.rename
    flat.store_by_range(df, target, "rows", BOUNDS, "day")

    def fail_staging_rename(folder, old, new):
        if old.startswith("_draft"):
            raise InterruptedError("stopped for the test")
        original_rename(folder, old, new)

    monkeypatch.setattr(Folder, "rename", fail_staging_rename)
    with pytest.raises(InterruptedError):
        flat.store_by_range(df.limit(1), target, "rows", BOUNDS, "day")
    assert spark.read.parquet(f"{target}/rows.parquet").count() == len(DAYS)


def test_read_period_requires_range_partitioned_table(spark, target):
    with pytest.raises(LookupError, match="not a table of date ranges"):
        flat.read_period(spark, target, "rows", "2023-02-02", "2023-02-28")


def test_lookups_scan_only_matching_row_groups(spark, target):
    uncorrelated_exprs = [
        "id",
        "id * 7919 % 50021 AS number",
        "md5(string(id)) AS Code",
    ]
    df = spark.range(50_000).selectExpr(*uncorrelated_exprs)
    stored_df = flat.store_for_lookups(df, target, "rows", df.columns, group_rows=500)
    sorted_only_df = flat.store_for_lookups(
        df, target, "sorted", ["id"], group_rows=500
    )
    expected_rows = df.where("id IN (17, 25000, 49999)").collect()

    for column, dtype in df.dtypes:
        assert (
            lookup_row(stored_df, column, expected_rows[1][column]) == expected_rows[1]
        )
        keys_df = create_df(
            spark, f"key {dtype}", [(row[column],) for row in expected_rows]
        )
        result_df = lookup_keys(stored_df, column, keys_df)
        assert collect_sorted_rows(result_df, "match") == [
            (row,) for row in expected_rows
        ]
        assert 3 <= count_scanned_rows(result_df) <= 8 * 500
    assert count_scanned_rows(lookup_keys(sorted_only_df, "Code", keys_df)) > 45_000


def test_remap_values_applies_mappings_simultaneously(spark):
    df = create_df(spark, "id int, value string", enumerate(["a", "b", "c", "d", None]))
    mappings = [("a", "b"), ("a", "b"), ("b", "a"), ("c", None), (None, "x")]
    updated_rows = collect_sorted_rows(remap_values(df, "value", mappings))
    assert [value for _, value in updated_rows] == ["b", "a", None, "d", None]


def test_conflicting_mappings_raise_instead_of_duplicating_rows(spark):
    mappings_df = create_df(spark, "old bigint, new bigint", [(1, 2), (1, 3)])
    with pytest.raises(Exception, match="several new values for 1"):
        remap_values(spark.range(3), "id", mappings_df).collect()


def test_lookup_keys_flags_unmatched_keys_or_raises_in_strict_mode(spark):
    df = create_df(spark, "id int, code string", [(2, "a"), (1, "a"), (3, None)])
    keys_df = create_df(spark, "wanted string", zip(["a", "a", "b", None]))
    assert collect_sorted_rows(lookup_keys(df, "code", keys_df)) == [
        ("a", True, 2, (1, "a")),
        ("b", False, 0, None),
    ]
    assert (
        lookup_keys(df, "code", keys_df.where("wanted = 'a'"), strict=True).count() == 1
    )
    with pytest.raises(
        LookupError, match="1 keys have no match in code, for example 'b'"
    ):
        lookup_keys(df, "code", keys_df, strict=True)


def test_lookup_row_returns_match_with_lowest_id(spark):
    df = create_df(spark, "id int, code string", [(2, "a"), (1, "a")])
    assert lookup_row(df, "code", "a").id == 1
    with pytest.raises(LookupError, match="no row has code 'b'"):
        lookup_row(df, "code", "b")


def test_lookup_pairs_counts_hot_key_matches_without_join_explosion(spark):
    skewed_df = spark.range(1_000_000).selectExpr("id", "id DIV 1000000 AS code")
    assert collect_sorted_rows(
        lookup_pairs(skewed_df, skewed_df, "code", spark.range(2))
    ) == [
        (0, True, 10**12, (0, 0)),
        (1, False, 0, None),
    ]


def test_reusing_load_id_with_different_rows_raises(spark, target):
    flat.append_rows(spark.range(3), target, "rows", "2024-01-01T00:00")
    with pytest.raises(ValueError, match="committed with other rows"):
        flat.append_rows(spark.range(3, 6), target, "rows", "2024-01-01T00:00")
    stored_df = flat.append_rows(
        spark.range(3, 6), target, "rows", "2024-01-01T00:00", "second"
    )
    assert stored_df.count() == 6

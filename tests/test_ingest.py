"""Tests for ledger ingestion: the lake, JDBC extracts, incremental loads and retention tiers."""

import uuid
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marginbook import Store, open_ledger
from marginbook.jobs import maintenance
from marginbook.operators.layouts import RetentionPolicy
from marginbook.operators.profit import daily_profit
from marginbook.sources.schemas import ITEMS, LEDGER_TABLES
from tests.compare import (
    assert_rows_equal,
    list_data_files,
    get_rewritten_partitions,
    collect_sorted_rows,
)
from tests.tables import Report, read_stored_rows


def assert_same_ledger(spark, target, source, tables=LEDGER_TABLES):
    target_ledger = open_ledger(spark, target)
    source_ledger = open_ledger(spark, source)
    for table in tables:
        assert_rows_equal(
            target_ledger.table(table).select(source_ledger.table(table).columns),
            read_stored_rows(source, table),
        )


def test_purged_rows_are_counted_but_not_written(spark, source_of, target):
    amounts_by_day = {
        "2023-02-28": 1,
        "2023-02-27": 2,
        "2021-02-28": 3,
        "2021-02-27": 4,
    }
    source = source_of(
        [
            Report("cost", (1, 1), day, [amount])
            for day, amount in amounts_by_day.items()
        ]
    )
    for _ in range(2):
        tiers_df = maintenance.apply_retention(
            spark, source, target, "2024-02-29", RetentionPolicy(1, 2, 3)
        )
    retained = [("active", 1), ("archive", 2), ("backup", 3)]
    assert collect_sorted_rows(tiers_df, "tier", "total_amount") == [
        *retained,
        ("purge", 4),
    ]
    store = Store(spark, target)
    tier_tables = [
        (file.parts[-4], pq.ParquetFile(file).read())
        for file in list_data_files(store, ITEMS["cost"])
    ]
    assert [
        (tier, *table["cost_amount"].to_pylist()) for tier, table in tier_tables
    ] == retained
    assert [
        file.parts[-4] for file in list_data_files(store, "cost_daily_reports")
    ] == list(dict(retained))

    maintenance.delete_reports(spark, target, target, "target_date = '2023-02-27'")
    assert get_rewritten_partitions(store, Store(spark, target), ITEMS["cost"]) == {
        "2023-02"
    }
    assert collect_sorted_rows(open_ledger(spark, target).cost.items, "amount") == [
        (1,),
        (3,),
    ]


def execute(spark, database, statement):
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ) as connection:
        connection.createStatement().executeUpdate(statement)

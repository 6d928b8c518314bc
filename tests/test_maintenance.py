"""Tests for in-place ledger updates and incremental refreshes of derived tables."""

import pytest

from marginbook import Store, open_ledger
from marginbook.jobs import change_log, daily, maintenance
from marginbook.operators.profit import daily_profit, daily_profit_with_names
from marginbook.sources.schemas import FACT_TABLES, ITEM_CHANGES, ITEMS, SCHEMAS
from tests.compare import (
    assert_rows_equal,
    get_rewritten_partitions,
    collect_sorted_rows,
)
from tests.tables import Report, add_file, change

SALES_ITEMS = ITEMS["sales"]
# Report n is dated in month n and contains item n.
FOUR_MONTHS = [
    Report(side, (1, 1), f"2024-0{month}-01", [amount])
    for side in ("sales", "cost")
    for month, amount in enumerate([10, 20, 200_000, -5], 1)
]


@pytest.fixture
def source(source_of):
    moved_to_february = change(1, item_id=1, report_id=2, amount=11)
    ignored = change(2, 4, 99, 1)
    return source_of(
        FOUR_MONTHS, sales_item_changes=[moved_to_february, ignored, ignored]
    )


@pytest.mark.parametrize(("condition", "left"), [(None, 0), ("company_id = NULL", 4)])
def test_delete_removes_all_without_predicate_and_none_on_null(
    spark, source, target, condition, left
):
    maintenance.delete_reports(spark, source, target, condition)
    assert [Store(spark, target).read(table).count() for table in FACT_TABLES] == [
        left
    ] * 4


def test_repair_preserves_ledger_schema(spark, source, target):
    maintenance.repair_amounts(spark, source, target)
    assert Store(spark, target).read(SALES_ITEMS).schema == SCHEMAS[SALES_ITEMS]


def test_restore_always_starts_from_snapshot(spark, source, target):
    change_log.restore_items(spark, source, target, "2030-01-01 00:00:00")
    totals_df = change_log.restore_items(spark, source, target, "2020-01-01 00:00:00")
    assert set(collect_sorted_rows(totals_df, "item_count", "amount_change")) == {
        (1, 0)
    }


@pytest.mark.parametrize(
    ("item", "violation"),
    [((2, 1, "S", 1, 1, 1), "repeated ids"), ((9, 99, "S", 1, 1, 1), "unknown")],
)
def test_restore_with_integrity_violation_is_not_committed(
    spark, source_of, target, item, violation
):
    source = source_of(FOUR_MONTHS, sales_daily_report_items=[item])
    with pytest.raises(change_log.IntegrityError, match=violation):
        change_log.restore_items(spark, source, target, "2030-01-01 00:00:00")
    assert Store(spark, target).version == 0


def test_refresh_rewrites_affected_months_and_matches_rebuild(
    spark, source, target, tmp_path, stopping
):
    daily.write_daily_profit(spark, source, target)
    before = Store(spark, target)
    with stopping():
        daily.refresh_daily_profit(spark, source, target)
    changed_df = daily.refresh_daily_profit(spark, source, target)
    assert collect_sorted_rows(changed_df, "old_sales", "new_sales") == [
        (10, 0),
        (20, 31),
    ]
    assert daily.refresh_daily_profit(spark, source, target).isEmpty()

    stale_change = change(3, 1, 3, 500, hour=1)
    delete_change = change(4, 2, kind="delete")
    add_file(source, ITEM_CHANGES, [stale_change, delete_change])
    changed_df = daily.refresh_daily_profit(spark, source, target)
    assert collect_sorted_rows(changed_df, "old_sales", "new_sales") == [(31, 11)]

    store = Store(spark, target)
    rebuild_path = str(tmp_path / "rebuilt")
    assert get_rewritten_partitions(before, store, daily.DAILY_PROFIT) == {
        "2024-01",
        "2024-02",
    }
    change_log.merge_item_changes(spark, source, rebuild_path)
    expected_df = daily_profit_with_names(open_ledger(spark, rebuild_path))
    assert_rows_equal(
        store.read(daily.DAILY_PROFIT).select(expected_df.columns), expected_df
    )


def test_refresh_reapplies_changes_after_rebuild(spark, source, target):
    daily.refresh_daily_profit(spark, source, target)
    daily.write_daily_profit(spark, source, target)
    assert daily.refresh_daily_profit(spark, source, target).count() == 2


def test_refresh_skips_already_applied_changes(spark, source_of, tmp_path):
    reports = [Report("sales", (1, 1), "2024-01-01", [10])]
    source = source_of(
        reports, sales_item_changes=[change(1, item_id=1, report_id=1, amount=99)]
    )
    merged_path = str(tmp_path / "merged")
    profit_path = str(tmp_path / "profit")
    change_log.merge_item_changes(spark, source, merged_path)
    daily.write_daily_profit(spark, merged_path, profit_path)
    assert daily.refresh_daily_profit(spark, source, profit_path).isEmpty()
    assert collect_sorted_rows(
        Store(spark, profit_path).read(daily.DAILY_PROFIT), "sales_amount"
    ) == [(99,)]

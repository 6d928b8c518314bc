"""Tests for profit reports, using a small ledger with hand-computed expected results."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marginbook import Period, Store
from marginbook.jobs import daily, exports, reports
from marginbook.operators import entries, profit, reconciliation, rollups, scopes
from tests.compare import (
    assert_rows_equal,
    read_in_file_order,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.tables import Report, january

WINDOW = Period.of("2024-01-01", "2024-01-04")
LEDGER_STRATEGY = st.lists(
    st.builds(
        Report,
        st.sampled_from(["sales", "cost"]),
        st.tuples(st.integers(1, 3), st.integers(1, 2)),
        st.dates(WINDOW.start, WINDOW.end),
        st.lists(st.decimals(-(10**9), 10**9, places=3), max_size=3),
        st.sampled_from(["shipment", "storage"]),
    ),
    min_size=8,
    unique_by=lambda report: (*report[:3], report.title),
)


def test_daily_profit_includes_empty_and_one_sided_days(worked):
    assert_rows_equal(
        profit.daily_profit(worked.between(WINDOW)),
        [
            (1, 1, january(1), 150, 60, 90, 60.0),
            (1, 1, january(2), 0, 0, 0, 0.0),
            (1, 1, january(3), 0, 30, -30, 0.0),
            (1, 1, january(4), 90, 0, 90, 100.0),
            (2, 1, january(2), 0, 123, -123, 0.0),
            (2, 2, january(4), 1234.5, 0, 1234.5, 100.0),
        ],
    )


def test_fan_out_totals_when_join_key_omits_date(worked):
    legacy_df = reconciliation.compare_fan_out_profit(worked.between(WINDOW))
    actual = [row[5:7] for row in collect_sorted_rows(legacy_df)]
    assert actual == [
        (300, 180),
        (0, 90),
        (None, None),
        (180, 90),
        (0, 123),
        (1234.5, 0),
    ]


def test_title_summary_averages_over_days_with_reports(spark, worked_dir, target):
    reports.write_title_report(spark, worked_dir, target, "SHÍPMENT", with_totals=True)
    summary = Store(spark, target).read(reports.TITLE_TOTALS).first()
    assert (summary.day_count, summary.sales_amount, summary.cost_amount) == (
        5,
        1394.5,
        213,
    )
    assert (summary.sales_quantity, summary.cost_quantity, summary.avg_sales) == (
        17,
        19,
        278.9,
    )


def test_unknown_title_returns_no_rows(spark, worked_dir, target):
    assert reports.write_title_report(spark, worked_dir, target, "shipment ").isEmpty()


def test_company_rollup_includes_subtotals_and_grand_total(spark, worked_dir, target):
    exports.export_profit_csv(
        spark, worked_dir, target, today=WINDOW.end, with_totals=True
    )
    rollup_df = Store(spark, target).read("company_totals_2024-01-01_to_2024-01-04")
    actual = collect_sorted_rows(
        rollup_df, "company_id", "record_count", "sales_amount", "cost_amount"
    )
    assert actual == [(0, 6, 1474.5, 213), (1, 4, 240, 90), (2, 2, 1234.5, 123)]


def test_period_report_is_written_in_date_order_with_totals(spark, worked_dir, target):
    reports.write_period_report(spark, worked_dir, target, "2023-12-31", "2024-01-04")
    store = Store(spark, target)
    daily_rows = read_in_file_order(
        store, reports.PERIOD_DAYS, "sales_amount", "cost_amount"
    )
    assert daily_rows == [(0, 0), (150, 60), (0, 123), (0, 30), (1324.5, 0)]
    (totals,) = collect_sorted_rows(
        store.read(reports.PERIOD_TOTALS), *scopes.TOTAL_COLUMNS
    )
    assert totals == (1474.5, 213, 1261.5, pytest.approx(85.55, abs=0.005))


def test_period_report_zero_fills_scope_without_reports(spark, worked_dir, target):
    daily_df = reports.write_period_report(
        spark, worked_dir, target, WINDOW.start, WINDOW.end, 3
    )
    assert (
        collect_sorted_rows(daily_df, *profit.NAMES, "profit_amount")
        == [("Cedar", "全倉庫", 0)] * 4
    )


@pytest.mark.parametrize(
    ("arguments", "error"),
    [
        (("2024-01-05", "2024-01-04"), "after its end"),
        (("2024-1-1", "2024-01-04"), "expected a date"),
        (("2024-01-01", "2024-01-04", 9), "unknown company_id: 9"),
        (("2024-01-01", "2024-01-04", 1, 9), "unknown warehouse_base_id: 9"),
    ],
)
def test_period_report_rejects_invalid_parameters(
    spark, worked_dir, target, arguments, error
):
    with pytest.raises((ValueError, LookupError), match=error):
        reports.write_period_report(spark, worked_dir, target, *arguments)
    assert Store(spark, target).version == 0


def test_reports_are_written_in_sorted_order(spark, awkward_dir, target):
    reports.write_title_report(spark, awkward_dir, target)
    reports.write_org_usage(spark, awkward_dir, target)
    store = Store(spark, target)
    shipments = read_in_file_order(
        store, reports.TITLE_REPORT, "target_date", *profit.NAME_SORT_COLUMNS
    )
    assert shipments == sorted(
        shipments, key=lambda row: (-row[0].toordinal(), *row[1:])
    )
    orgs = read_in_file_order(store, reports.ORG_USAGE, *profit.NAME_SORT_COLUMNS)
    assert len(orgs) == 24 and orgs == sorted(orgs)


def test_daily_profit_rebuild_overwrites_table(spark, worked_dir, source_of, target):
    daily.write_daily_profit(
        spark, source_of([Report("sales", (1, 1), "2023-05-05")]), target
    )
    assert daily.write_daily_profit(spark, worked_dir, target).count() == 7
    assert Store(spark, target).tables[daily.DAILY_PROFIT].partitions == ["2024-01"]


def test_daily_profit_uses_predicate_pushdown_and_column_pruning(worked):
    plan = get_physical_plan(profit.daily_profit(worked.between(WINDOW)))
    # Three scans per side: items, the period's reports, and their IDs for the semi join on items.
    assert plan.count("FileScan") == 6 and plan.count("LeftSemi") == 2
    assert plan.count("GreaterThanOrEqual(target_date,2024-01-01)") == 4
    assert "struct<sales_daily_report_id:bigint,amount:decimal(13,3)>" in plan


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(LEDGER_STRATEGY)
def test_total_profit_is_consistent_across_reports(ledger_of, input_reports):
    ledger = ledger_of(input_reports)
    sign = {"sales": 1, "cost": -1}
    expected = sum(
        (sign[report.side] * sum(report.items) for report in input_reports), Decimal()
    )
    for report_df in (
        profit.daily_profit(ledger),
        scopes.period_report(ledger, WINDOW),
        rollups.rollup_by_company(profit.daily_profit(ledger), ledger).where(
            "company_id = 0"
        ),
    ):
        assert report_df.agg(F.sum("profit_amount")).first()[0] == expected


def test_pages_split_by_row_position_and_include_report_totals(ledger_of):
    sparse_id_items = [(item_id, 1, "S", 1, 1, 1) for item_id in (5, 900_005)]
    multi_page_items = [(item_id, 2, "S", 1, 1, 10) for item_id in (6, 7, 8, 40, 77)]
    input_reports = [Report("sales", (1, 1), january(day)) for day in (1, 2, 3)]
    book = ledger_of(
        input_reports, sales_daily_report_items=sparse_id_items + multi_page_items
    ).sales
    columns = (
        "report_id",
        "page_no",
        "page_count",
        "report_items.id",
        "item_count",
        "total_amount",
    )
    assert collect_sorted_rows(
        entries.nest_item_pages(book, page_size=2), *columns
    ) == [
        (1, 1, 1, (5, 900_005), 2, 2),
        (2, 1, 3, (6, 7), 5, 50),
        (2, 2, 3, (8, 40), 5, 50),
        (2, 3, 3, (77,), 5, 50),
        (3, 1, 1, (), 0, 0),
    ]


def test_items_are_semi_joined_for_period_or_scope_but_not_title_filter(worked):
    def uses_semi_join(ledger) -> bool:
        return "LeftSemi" in get_physical_plan(ledger.sales.likely_items)

    shipments = worked.titled("shipment")
    assert not uses_semi_join(shipments)
    assert uses_semi_join(shipments.between(WINDOW)) and uses_semi_join(
        shipments.scoped([1])
    )
    assert uses_semi_join(worked.between(WINDOW).titled("shipment"))

"""Edge-case tests for catalog queries, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from marginbook.plans.catalog import all_queries
from tests.compare import assert_rows_equal
from tests.tables import Report, change, january, make_posting, write_ledger

QUERIES = all_queries()
AMOUNT_QUANTUM = Decimal("0.001")


class Case(NamedTuple):
    """Input rows and the expected output after filtering by ``where`` and selecting ``columns``."""

    reports: Sequence[Report]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"
    tables: dict = {}


def sales(day, *items, org=(1, 1), title="shipment") -> Report:
    return Report("sales", org, day, items, title)


def cost(day, *items, org=(1, 1), title="shipment") -> Report:
    return Report("cost", org, day, items, title)


def september(day: int) -> date:
    return date(2024, 9, day)


def june_first(hour: int) -> datetime:
    return datetime(2024, 6, 1, hour)


def make_feed_row(
    posting_id,
    side="sales",
    org=(1, 1),
    day="2024-01-10",
    title="shipment",
    amount=1,
    **timestamps,
):
    posted_at, received_at = (
        timestamps.get(name, "2024-01-10 06:00:00") for name in ("posted", "received")
    )
    return (
        posting_id,
        side,
        *org,
        day,
        title,
        "S",
        1,
        1,
        amount,
        posted_at,
        received_at,
    )


CASES = {
    "size_unit_margins": Case(
        [
            sales(january(1), (None, 2, 0, 10), ("", 3, 0, 10), ("S", 0, 0, 5)),
            cost(january(2), (None, 4, 0, 20), ("", 3, 0, "10.001")),
            cost(january(2), ("S", 1, 0, 99), title="storage"),
        ],
        [(None, 2, 4, 5.0, False), ("", 3, 3, 10 / 3, True), ("S", 0, 0, None, None)],
        "size sales_quantity cost_quantity unit_price underpriced",
    ),
    "title_profit_by_month": Case(
        [
            *[
                sales(january(31), 200),
                sales(january(1), org=(2, 1)),
                cost(january(5), 50),
            ],
            cost("2024-02-01", 7, title="storage"),
        ],
        [
            ("2024-01", 1, "shipment", 2, 200, 50, 150, 75.0, 1, 1),
            ("2024-02", 1, "storage", 1, 0, 7, -7, 0.0, 0, 1),
        ],
    ),
    "period_reports_all_scopes": Case(
        [
            *[sales("2024-08-31", 1), sales(september(1), 10), sales(september(21), 1)],
            cost(september(20), 3, org=(2, 1)),
        ],
        [
            *[(0, 0, -3, 7), (1, 0, 0, 10), (2, 0, -3, -3)],
            *[(0, 1, -3, 7), (1, 1, 0, 10), (2, 1, -3, -3)],
        ],
        "company_id warehouse_base_id profit_amount running_profit",
        "target_date >= '2024-09-20'",
    ),
    "masked_profit_export": Case(
        [
            sales(january(1), 1250, 1250),
            cost(january(1), -2500),
            sales(january(2), "2499.999"),
        ],
        [
            (1, 1, january(1), "Company-1", "Warehouse-1", 3000, -3000),
            (1, 1, january(2), "Company-1", "Warehouse-1", 2000, 0),
        ],
    ),
    "quarterly_profit_subtotals": Case(
        [
            sales("2024-03-31", 10),
            cost("2024-03-31", 4, org=(1, 2)),
            sales("2024-04-01", 30),
        ],
        [
            ("2024-Q1", 2, 1, 6, 60.0),
            ("2024-Q2", 1, 1, 30, 100.0),
            ("all", 3, 2, 36, 90.0),
        ],
        "target_quarter record_count day_count profit_amount profit_margin",
        "company_id = 0 AND warehouse_base_id = 0",
    ),
    "monthly_profit_comparison": Case(
        [
            *[cost("2023-08-31", 50), sales("2024-07-01"), sales("2024-08-31", 25)],
            *[sales("2024-05-01", 5), sales(september(1), 9)],
        ],
        [
            (1, "2023-08", -50, None, None, None, None, -50),
            (1, "2024-05", 5, None, None, None, None, 5),
            (1, "2024-07", 0, None, None, None, None, 5),
            (1, "2024-08", 25, 0, -50, None, 150.0, 30),
        ],
    ),
    "nested_reports": Case(
        [
            sales("2024-08-21", 1),
            sales("2024-08-22", (None, 2, 3, 6), 4),
            cost(september(20)),
        ],
        [
            ("sales", 2, [(2, None, 2, 3, 6), (3, "S", 1, 0, 4)], 2, 10),
            ("cost", 1, [], 0, 0),
        ],
        "side report_id report_items item_count total_amount",
    ),
    "master_data_list": Case(
        [],
        [
            ("companies", 4, 1, "b ", "Same", None),
            ("companies", 30, 2, "A", "Same", None),
            ("cost_account_titles", 1, 1, "shipment", "出荷", 0),
            ("cost_account_titles", 2, 2, "storage", "保管", 1),
        ],
        where="table_name LIKE 'co%'",
        tables={"companies": [(30, "A", "Same"), (4, "b ", "Same")]},
    ),
    "org_activity_days": Case(
        [sales(january(1)), sales(january(1), 1, 2, title="storage"), cost(january(2))],
        [(1, 1, january(1), 2, 0), (1, 1, january(2), 0, 1)],
    ),
    "org_latest_days": Case(
        [sales(september(day), day) for day in (1, 3, *range(12, 22))],
        [(3, 1), *[(day, day - 10) for day in range(12, 21)]],
        "profit_amount day_no",
    ),
    "profit_anomaly_days": Case(
        [
            sales(september(day), amount, org=(company, 1))
            for day, amount in enumerate([-7000, "7000.001", *[-1349, 1349] * 6], 1)
            for company in (1, 2)
            if (company, day) != (2, 14)
        ],
        [(1, 1, september(2), 7000 + AMOUNT_QUANTUM, 0.0, 1349.0, 3.5000005)],
    ),
    "loss_streaks": Case(
        [
            *[
                cost("2023-12-31", 5),
                cost(january(1), 5),
                cost(january(2), AMOUNT_QUANTUM),
            ],
            *[cost(january(3), 0), cost(january(4), 9), cost(january(6), 9)],
        ],
        [
            (
                1,
                1,
                date(2023, 12, 31),
                january(2),
                3,
                -10 - AMOUNT_QUANTUM,
                -5,
                date(2023, 12, 31),
            )
        ],
    ),
    "top_orgs_by_month": Case(
        [
            *[sales(january(1), 5, org=org) for org in [(2, 1), (1, 2), (1, 1)]],
            *[sales(january(31), 6, org=(3, 1)), cost("2024-02-01", 1)],
        ],
        [
            ("2024-01", 1, "Cedar - North", 6),
            ("2024-01", 2, "Alder - North", 5),
            ("2024-01", 3, "Alder - South", 5),
            ("2024-02", 1, "Alder - North", -1),
        ],
        "target_month profit_rank org_label total_profit",
    ),
    "alert_episodes": Case(
        [
            sales(january(1), 35_000),
            sales(january(9), 105_000),
            sales(september(19), 34_993),
        ],
        [
            (1, 1, january(1), january(7), "WARNING", 7, 5000.0, False),
            (1, 1, january(9), january(15), "INFO", 7, 15000.0, False),
            (1, 1, september(19), september(20), "CRITICAL", 2, 4999.0, True),
        ],
    ),
    "org_week_over_week": Case(
        [
            sales(september(day), amount, org=org)
            for org, amounts in {
                (1, 1): (700, 665),
                (1, 2): (700, 658),
                (2, 1): (-700, -350),
                (2, 2): (0, 7),
                (3, 1): (7, 7),
            }.items()
            for day, amount in zip((13, 14), amounts)
        ],
        [
            (1, 1, -5.0, "flat"),
            (1, 2, -6.0, "worse"),
            (2, 1, 50.0, "improved"),
            (2, 2, None, "not_enough_data"),
            (3, 1, 0.0, "flat"),
        ],
        "company_id warehouse_base_id change_pct verdict",
        "check_date >= '2024-09-20'",
    ),
    "repair_profit_impact": Case(
        [
            sales(january(1), 100_000, 100_003, 0, -1),
            cost(january(2), -5),
            sales("2024-02-01", 1),
        ],
        [(1, "2024-01", 1, 1, 200_007, 200_005, -2)],
    ),
    "business_rule_audit": Case(
        [
            sales(
                september(20), ("S", 0, 5, 0), ("S", 2, 5, "10.001"), ("S", 1, 1, -1)
            ),
            cost(september(21)),
        ],
        [
            ("cost", "future_date", 1, None, None),
            ("sales", "amount_mismatch", 2, 10 + AMOUNT_QUANTUM, 10),
            ("sales", "amount_mismatch", 3, -1, 1),
            ("sales", "negative_amount", 3, -1, 1),
        ],
        "side rule_name record_id amount expected_amount",
    ),
    "loss_day_check": Case(
        [
            *[
                sales(january(1), 9, -4),
                cost(january(1), 5),
                cost(january(2), AMOUNT_QUANTUM),
            ],
            *[sales(january(3), -1), cost(january(3), -2), sales(january(4))],
        ],
        [
            (1, 1, january(2), 0, AMOUNT_QUANTUM, 0, 0, 1),
            (1, 1, january(3), -1, -2, 1, 1, 0),
        ],
    ),
    "amount_outliers": Case(
        [
            sales(january(1), 1_000_000, "1000000.001", 0),
            cost(january(1), -AMOUNT_QUANTUM, -AMOUNT_QUANTUM),
        ],
        [("sales", 2, "too_large"), ("cost", 1, "negative"), ("cost", 2, "negative")],
        "side item_id reason",
    ),
    "repeated_item_audit": Case(
        [
            sales(
                january(1),
                *[(size, 1, 2, 2) for size in ("", None, "s", "S", None, None)],
            ),
            *[sales(january(2), ("S", 1, 2, 2)), cost(january(1), ("S", 1, 2, 2))],
        ],
        [("sales", 2, 1, None, 1, 2, 2, 3, 4)],
    ),
    "closed_period_edits": Case(
        [],
        [("item", 5, date(2025, 2, 28), 1)],
        "record_kind record_id last_open_date days_late",
        tables={
            "cost_daily_reports": [
                (1, 1, 1, "2024-02-29", 1, "2024-03-01", "2025-02-28 23:59:59")
            ],
            "cost_daily_report_items": [
                (5, 1, "S", 1, 1, 1, "2024-03-01", "2025-03-01 00:00:00")
            ],
        },
    ),
    "one_sided_reports": Case(
        [
            sales(january(1), 9),
            cost(january(1)),
            cost(january(1), 2, 3, title="storage"),
        ],
        [("cost", 2, 1, 1, january(1), "storage", 5)],
    ),
    "missing_report_days": Case(
        [
            *[sales(january(1)), cost("2024-08-21")],
            *[sales(date(2024, 8, day)) for day in range(23, 32)],
            *[sales(september(day)) for day in (*range(1, 19), 21)],
        ],
        [
            ("sales", date(2024, 8, 22), january(1)),
            ("sales", september(19), september(18)),
            ("sales", september(20), september(18)),
        ],
        "side missing_date previous_date",
    ),
    "daily_quality_monitor": Case(
        [
            *[sales(september(12), 1), sales(september(13), 1, -1)],
            *[sales(september(13), org=(2, 1)), cost("2025-01-01", 1)],
        ],
        [(september(13), 2, 2, 1, 1, 2), (date(2025, 1, 1), 1, 1, 1, 1, 0)],
    ),
    "ledger_profile": Case(
        [
            sales("2024-08-20", 1, 2),
            sales("2024-08-21"),
            sales("2025-01-01", org=(1, 2)),
        ],
        [
            ("sales_daily_reports", 3, 2, 2, date(2024, 8, 20), date(2025, 1, 1)),
            ("sales_daily_report_items", 2, None, None, None, None),
            ("cost_daily_reports", 0, 0, 0, None, None),
            ("cost_daily_report_items", 0, None, None, None, None),
        ],
        where="table_name LIKE '%daily%'",
    ),
    "feed_quality_scorecard": Case(
        [],
        [
            ("delay", 2.0, "warning"),
            ("missing", 10.0, "error"),
            ("outliers", 0.0, "ok"),
            ("duplicates", 100 / 11, "error"),
        ],
        "metric metric_value status",
        tables={
            "ledger_postings": [
                *[make_feed_row(1, posted="2024-01-10 02:00:00", amount=1_000_000)] * 2,
                make_feed_row(2, posted="2024-01-10 09:00:00", title=None),
                *[
                    make_feed_row(posting_id, posted=None, amount=0)
                    for posting_id in range(3, 11)
                ],
            ]
        },
    ),
    # Reports are expected on Mondays and Tuesdays, 2nd to 16th: one of five (the 10th) is missing.
    "ledger_quality_scorecard": Case(
        [sales(september(2), 1, 1), sales(september(3), -1), sales(september(9), 1)]
        + [sales(september(16))],
        [
            ("missing", 20.0),
            ("outliers", 25.0),
            ("duplicates", 25.0),
            ("delay", 255 * 24.0),
        ],
        "metric metric_value",
    ),
    "feed_ledger_reconciliation": Case(
        [
            sales("2024-08-01", 5),
            sales(september(1), 5),
            sales(september(20)),
            sales("2024-07-31"),
        ],
        [
            (date(2024, 8, 1), 5, 5, 0, "equal"),
            (september(1), 5, 5 + AMOUNT_QUANTUM, -AMOUNT_QUANTUM, "different"),
            (september(2), None, 0, 0, "feed_only"),
            (september(20), 0, None, 0, "ledger_only"),
        ],
        "target_date ledger_amount feed_amount difference status",
        tables={
            "ledger_postings": [
                *[make_posting(1, "2024-08-01", 5)] * 2,
                *[
                    make_posting(2, september(1), "5.001"),
                    make_posting(3, september(2), 0),
                ],
                *[
                    make_posting(4, september(20), None),
                    make_posting(5, september(21), 1),
                ],
            ]
        },
    ),
    "late_booking_restatement": Case(
        [sales(january(31)), cost(january(1), 4), sales(september(1))],
        [(1, "2024-01", 6, 1, 20, 0, 26)],
        tables={
            "sales_daily_report_items": [
                (1, 1, "S", 1, 1, 10, "2024-02-01 09:00:00", "2024-06-01"),
                (2, 1, "S", 1, 1, 20, "2024-02-01 09:00:00.000001"),
            ]
        },
    ),
    "stream_posting_ingest": Case(
        [],
        [
            *[(1, "accepted", 2), (2, "bad_side", None), (3, "missing_value", None)],
            *[(4, "unknown_company", None), (5, "unknown_warehouse", None)],
            *[
                (6, "unknown_title", None),
                (7, "future_date", None),
                (8, "negative_amount", None),
            ],
        ],
        "posting_id verdict title_id",
        tables={
            "ledger_postings": [
                *[make_feed_row(1, side="cost", title="STÖRAGE", amount=0)] * 2,
                *[
                    make_feed_row(2, side="Sales", day=None),
                    make_feed_row(3, org=(9, None)),
                    make_feed_row(4, org=(9, 9)),
                ],
                *[make_feed_row(5, org=(1, 9)), make_feed_row(6, title="shipment ")],
                *[
                    make_feed_row(7, day="2024-01-11", amount=-1),
                    make_feed_row(8, amount=-AMOUNT_QUANTUM),
                ],
            ]
        },
    ),
    "stream_hourly_summary": Case(
        [],
        [
            (1, datetime(2024, 1, 10, 5), 1, 1, 0, 1),
            (1, datetime(2024, 1, 10, 6), 2, 1, 4, -3),
        ],
        tables={
            "ledger_postings": [
                *[
                    make_feed_row(1, posted="2024-01-10 05:59:59.999999"),
                    make_feed_row(2),
                    make_feed_row(2),
                ],
                *[
                    make_feed_row(3, side="cost", amount=4, posted=None),
                    make_feed_row(4, day=None),
                ],
            ]
        },
    ),
    "word_counts": Case(
        [],
        [("a", 3), ("A", 1), ("a,", 1), ("a\u200bb", 1)],
        tables={
            "documents": list(
                enumerate(["a\xa0a\u3000A\x85a,", " a\u200bb\ta", " ", None])
            )
        },
    ),
    "scoped_period_digest": Case(
        [sales(september(20), "1000.5"), cost(september(1), 3000, org=(2, 1))],
        [
            (0, 0, "全社", "全倉庫", "¥1,000", "¥-2,000", "-199.85%"),
            (0, 1, "全社", "North", "¥1,000", "¥-2,000", "-199.85%"),
            (1, 0, "Alder", "全倉庫", "¥1,000", "¥1,000", "100.00%"),
            (1, 1, "Alder", "North", "¥1,000", "¥1,000", "100.00%"),
        ],
        "company_id warehouse_base_id company_name warehouse_name"
        " sales_text profit_text margin_text",
    ),
    "selected_orgs_export": Case(
        [
            *[sales("2024-08-22", 90), cost(september(20), 30), sales("2024-08-21", 1)],
            *[sales(september(1), org=org) for org in [(3, 1), (2, 1), (1, 2)]],
        ],
        [
            (1, 1, "Alder", "North", 60, 2.0, 90, -30, 2, 90, 30),
            (3, 1, "Cedar", "North", 0, 0.0, 0, 0, 1, 0, 0),
        ],
    ),
    # The previous unit price is 10.001 / 2 = 5.0005 yen, which rounds to 5.001.
    "profit_change_drivers": Case(
        [
            sales("2024-07-31", (None, 2, 0, "10.001"), ("S", 1, 0, 7)),
            sales("2024-08-01", (None, 1, 0, 6), ("", 1, 0, 2)),
            *[cost("2024-07-01", ("S", 1, 0, 3)), cost("2024-08-31", ("S", 2, 0, 8))],
        ],
        [
            (1, "2024-07", 0, 14 + AMOUNT_QUANTUM, 0, 0, 0, 14 + AMOUNT_QUANTUM),
            (1, "2024-08", 14 + AMOUNT_QUANTUM, 0, -8, 1 - AMOUNT_QUANTUM, -2, -5),
        ],
    ),
    "sales_item_history": Case(
        [sales(january(1), 10, 20)],
        [
            (1, 1, None, 10, None, june_first(1)),
            (1, 2, 4, 0, june_first(2), june_first(2)),
            (1, 3, 5, 12, june_first(2), None),
            (2, 1, None, 20, None, None),
            (3, 1, 7, 30, june_first(3), june_first(12)),
        ],
        "item_id version_no change_id amount valid_from valid_to",
        tables={
            "sales_item_changes": [
                *[change(9, 1, kind="delete", hour=1), change(4, 1, 1, hour=2)],
                *[change(5, 1, 1, 12, hour=2)] * 2,
                *[
                    change(6, 2, 99, 1),
                    change(7, 3, 1, 30, hour=3),
                    change(8, 3, kind="delete"),
                ],
            ]
        },
    ),
    "daily_audit_runs": Case(
        [
            sales(september(2), ("S", 2, 500_000, 1_000_000)),
            cost("2024-08-25", ("S", 1, 1, 1)),
        ],
        [
            *[
                (1, "future_date", 2, 1),
                (1, "amount_mismatch", 2, 0),
                (1, "too_large", 2, 0),
            ],
            *[
                (1, "negative_amount", 2, 0),
                (1, "null_sales", 2, 1),
                (1, "null_costs", 2, 1),
            ],
            *[(1, "loss_day", 2, 1), (2, "loss_day", 1, 0)],
            *[
                (2, "future_date", 1, 0),
                (2, "amount_mismatch", 2, 1),
                (2, "too_large", 2, 0),
            ],
            *[
                (2, "negative_amount", 2, 1),
                (2, "null_sales", 1, 0),
                (2, "null_costs", 1, 1),
            ],
            *[(9, "loss_day", 1, 0), (10, "loss_day", 0, 0)],
        ],
        "day(run_date) check_name checked findings",
        "day(run_date) <= 2 OR day(run_date) IN (9, 10) AND check_name = 'loss_day'",
        {"sales_daily_report_items": [(7, 1, "S", 1, 1, -1, "2024-09-02 23:59:59")]},
    ),
}


def check(spark, name: str, folder) -> None:
    case = CASES[name]
    result = QUERIES[name](spark, write_ledger(folder, case.reports, **case.tables))
    assert_rows_equal(
        result.where(case.where).selectExpr(*case.columns.split()), case.expected
    )


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently, as one leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            params["name"]: pool.submit(
                check, spark, params["name"], tmp_path_factory.mktemp("case")
            )
            for params in selected_params
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(checks, name):
    checks[name].result()

"""Tests for statements, price history and cohort retention against hand-computed results."""

from datetime import date

import pytest

from marginbook import Store
from marginbook.jobs.statements import STATEMENTS, fetch_statements, issue_statements
from marginbook.operators.cohorts import compute_cohort_retention
from marginbook.operators.prices import compute_daily_prices, build_price_history
from marginbook.sources.schemas import ORG_KEY
from tests.compare import (
    assert_rows_equal,
    get_rewritten_partitions,
    collect_sorted_rows,
    count_scanned_rows,
)
from tests.tables import Report, january

TODAY = "2024-03-15"


def test_statement_has_line_numbers_and_totals(spark, source_of, target):
    reports = [
        Report("sales", (1, 2), "2024-01-01", [("S", 1, 1, 1)]),
        Report(
            "sales",
            (1, 1),
            "2024-01-02",
            [("s", 1, 5, 5), ("S", 2, 10, 20), ("S", 1, 9, 9)],
        ),
        Report("sales", (1, 1), "2024-01-31", [("S", -1, 10, -7), (None, 1, 99, 99)]),
        Report("sales", (2, 1), "2024-01-05"),
        Report("sales", (1, 1), "2024-03-01", [4]),
    ]
    issue_statements(spark, source_of(reports), target, today=TODAY)
    columns = [
        "line_no",
        "warehouse_name",
        "size",
        "price",
        "item_count",
        "quantity",
        "amount",
    ]
    lines_df = fetch_statements(spark, target, 1)
    assert [tuple(line) for line in lines_df.select(columns).collect()] == [
        (1, "North", None, 99, 1, 1, 99),
        (2, "North", "S", 9, 1, 1, 9),
        (3, "North", "S", 10, 2, 1, 13),
        (4, "North", "s", 5, 1, 1, 5),
        (5, "South", "S", 1, 1, 1, 1),
    ]
    stored_df = Store(spark, target).read(STATEMENTS)
    assert set(
        collect_sorted_rows(
            stored_df, "company_name", "target_month", "statement_total"
        )
    ) == {("Alder", "2024-01", 127)}


def test_reissuing_overwrites_only_selected_statements(spark, source_of, target):
    def make_source(items):
        company_days = [
            (company, f"2024-0{month}-01") for company in (1, 2) for month in (1, 2)
        ]
        return source_of(
            [Report("sales", (company, 1), day, items) for company, day in company_days]
        )

    def read_totals():
        stored_df = Store(spark, target).read(STATEMENTS)
        return [
            row[-1]
            for row in collect_sorted_rows(
                stored_df, "company_id", "target_month", "statement_total"
            )
        ]

    issue_statements(spark, make_source([1]), target, today=TODAY)
    store_before = Store(spark, target)
    assert (
        issue_statements(spark, make_source([2]), target, ["2024-02"], 1, TODAY).count()
        == 1
    )
    assert read_totals() == [1, 2, 1, 1]
    assert get_rewritten_partitions(store_before, Store(spark, target), STATEMENTS) == {
        "2024-02"
    }
    issue_statements(spark, source_of(), target, company_id=2, today="2024-02-29")
    assert read_totals() == [1, 2, 1]


@pytest.mark.parametrize("month", ["2024-03", "2024-13", "March"])
def test_issue_statements_rejects_incomplete_or_invalid_months(
    spark, worked_dir, target, month
):
    with pytest.raises(ValueError, match=month):
        issue_statements(spark, worked_dir, target, [month], today=TODAY)


def test_fetch_statements_skips_row_groups_of_other_companies(spark, source_of, target):
    items = [("S", 1, price, price) for price in range(50)]
    reports = [
        Report("sales", (n * 37 % 200, 1), "2024-01-01", items) for n in range(200)
    ]
    issue_statements(spark, source_of(reports), target, today=TODAY, group_rows=1000)
    assert 50 <= count_scanned_rows(fetch_statements(spark, target, 77)) <= 400


def test_price_history_merges_consecutive_equal_prices(ledger_of):
    items_by_day = {
        1: [("S", 2, 10, 0), ("S", 2, 10, 0), ("S", 3, 8, 0)],
        2: [("S", 5, 0, 0), ("S", -5, 3, 0)],
        3: [("S", 1, 10, 0), ("S", 1, 11, 0), (None, 1, 4, 0)],
        4: [("S", 1, 12, 0)],
        9: [("S", 1, 10, 0)],
    }
    reports = [
        Report("sales", (1, 1), january(day), items)
        for day, items in items_by_day.items()
    ]
    assert_rows_equal(
        build_price_history(compute_daily_prices(ledger_of(reports))).drop(
            "side", *ORG_KEY, "title_id"
        ),
        [
            (None, january(3), january(3), 1, 4, None, None, True),
            ("S", january(1), january(3), 2, 10, None, None, False),
            ("S", january(4), january(4), 1, 12, 10, 20.0, False),
            ("S", january(9), january(9), 1, 10, 12, -200 / 12, True),
        ],
    )


def test_cohort_retention_tracks_churn_and_reactivation(ledger_of):
    ledger = ledger_of(
        [
            Report("cost", (1, 1), "2023-11-30", [1000]),
            Report("sales", (1, 1), "2023-12-31", [10]),
            Report("sales", (2, 1), "2023-12-01"),
            Report("sales", (2, 1), "2024-01-01", [5]),
            Report("cost", (1, 1), "2024-01-15", [8]),
            Report("sales", (1, 1), "2024-03-01", [1]),
            Report("sales", (2, 2), "2024-04-30", [2]),
            Report("sales", (3, 1), "2024-05-01", [2]),
            Report("cost", (3, 2), "2024-01-01", [2]),
        ]
    )
    assert_rows_equal(
        compute_cohort_retention(ledger, date(2024, 4, 30)),
        [
            ("2023-12", "2023-12", 0, 2, 2, 100.0, 0, 0, 10, 10, 10),
            ("2023-12", "2024-01", 1, 2, 1, 50.0, 1, 0, 5, -3, 7),
            ("2023-12", "2024-02", 2, 2, 0, 0.0, 1, 0, 0, 0, 7),
            ("2023-12", "2024-03", 3, 2, 1, 50.0, 0, 1, 1, 1, 8),
            ("2023-12", "2024-04", 4, 2, 0, 0.0, 1, 0, 0, 0, 8),
            ("2024-04", "2024-04", 0, 1, 1, 100.0, 0, 0, 2, 2, 2),
        ],
    )

"""Generate a small edge-case dataset with many ties, boundary values and invalid records.

All names, texts and deliberately corrupted values are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

from tests.tables import make_posting, write_ledger

TODAY = date(2024, 9, 20)
COMPANY_NAMES = [
    "Twin",
    "Twin",
    "",
    ' a,"b"\\ ',
    "two\nlines\r\nand\rmore",
    # The next two names sort in this order by code point, but in reverse by UTF-16 code unit.
    "ｱ half width",
    "📦 a name of well over fifteen",
    "100% idle",
]
WAREHOUSES = [(1, "W1", "倉庫"), (2, "w2", "倉庫"), (7, "W7", "#1 Dock, East Pier")]
TITLES = {
    "sales": [(1, "shipment", "a", 0), (2, "returns", "b", 1), (3, "wrap", "c", 0)],
    "cost": [(1, "Returns", "a", 0), (2, "SHIPMENT", "b", 1), (3, "lease", "c", 0)],
}
EDGE_CASE_DAYS = (
    """2016-02-29 2017-09-19 2017-09-20 2019-09-19 2019-09-20 2023-07-31 2023-08-31
    2023-09-19 2023-09-20 2023-09-22 2023-12-31 2024-01-01 2024-06-22 2024-06-23 2024-07-01
    2024-09-21 2024-09-30 2024-10-01 2025-09-01""".split()
)
# Amounts chosen to hit thresholds and rounding ties, and to often repeat or cancel out.
AMOUNTS = (
    """0 0.4 -0.4 0.5 1.5 2.5 -2.5 123 -123 400 800 2500 -2500 10000 35000 70000 100000
    100000.001 105000 1000000 1000000.001 9999999999.999""".split()
)
SIZES = [None, "", "S", "s", "S ", "Ｓ"]
EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        " 1",
        "1\n",
        "+1",
        "1e3",
        "1.",
        ".5",
        "1,000",
        "１",
        "NaN",
        "-0",
        "007",
        "2.0",
    ],
    *[
        "0.0005",
        "-0.0005",
        "0.00049999999999999999",
        "999999.9994",
        "999999.9995",
        "9" * 3000,
    ],
    *["2147483647", "2147483648", "-2147483648", "9999999999.9995"],
]
EDGE_CASE_DATES = [
    *[
        None,
        "",
        "2024/09/21",
        "2024-09/21",
        "2024-9-3",
        "2023-02-29",
        "2024-02-29",
        "0000-00-00",
    ],
    *["2024-09-21 00:00:00", "2024-09-21\n", "2024-09-19", "2024/09/20"],
]
EDGE_CASE_CODES = [
    None,
    "",
    "SHIPMENT",
    "shípment",
    "shipment ",
    "returns",
    "lease",
    "x" * 17,
]


class _RandomGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def after(self, day: date) -> datetime:
        """Return an entry timestamp: same day, at or just after month-end close, or a year later."""
        month_close = datetime.combine(
            (day.replace(day=28) + timedelta(days=4)).replace(day=1), time(9)
        )
        noon = datetime.combine(day, time(12))
        late_timestamps = [noon + timedelta(days=days) for days in (365, 366, 367)]
        return self.mostly(
            noon, month_close, month_close + timedelta.resolution, *late_timestamps
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_reports_and_items(rng: _RandomGenerator, side: str) -> tuple[list, list]:
    recent_days = [TODAY - timedelta(days=days_ago) for days_ago in range(45)]
    reports, items = [], []
    for company_id, warehouse_id in product(range(1, 8), (1, 2)):
        density = rng.choice([0, 0.03, 0.3, 0.9])
        for day, title_id in product(
            [*recent_days, *map(date.fromisoformat, EDGE_CASE_DAYS)], (1, 2, 3)
        ):
            if rng.random() < density / title_id:
                timestamps = sorted([rng.after(day), rng.after(day)])
                reports.append(
                    (
                        len(reports) + 1,
                        company_id,
                        warehouse_id,
                        day,
                        title_id,
                        *timestamps,
                    )
                )
    if side == "cost":
        reports += [
            (9001, 99, 1, TODAY, 2),
            (9002, 1, 99, TODAY, 2),
            (9003, 1, 1, TODAY, 99),
        ]
        items.append(
            (1, 77777, "S", 1, 5, 5, "2024-09-19 00:00:00", "2024-09-19 00:00:00")
        )
    for report_id, _, _, day, *_ in reports:
        for _ in range(rng.choice([0, 1, 1, 1, 2, 4])):
            amount = Decimal(rng.choice(AMOUNTS))
            quantity = rng.mostly(1, 0, -1, 2**31 - 1)
            values = (rng.choice(SIZES), quantity, min(amount, 999999), amount)
            timestamps = sorted([rng.after(day), rng.after(day)])
            for _ in range(rng.mostly(1, 2, 3)):
                items.append(
                    (5 * 10**9 + len(items) * 1000, report_id, *values, *timestamps)
                )
    return reports, items


def _generate_postings(rng: _RandomGenerator) -> list:
    rows, current_time = [], datetime(2024, 9, 3)
    for posting_id in range(700):
        current_time += timedelta(hours=rng.choice([0, 0, 0.5, 1, 2]))
        received_at = current_time - rng.mostly(timedelta(), timedelta.resolution)
        day = current_time.date() - timedelta(days=rng.mostly(0, -1, 9, 40))
        row = (
            posting_id,
            rng.mostly(rng.choice(["sales", "cost"]), None, "Sales"),
            rng.mostly(rng.choice([1, 1, 2]), None, 99, 4),
            rng.mostly(1, None, 99, 2),
            rng.mostly(day, None),
            rng.mostly("shipment", *EDGE_CASE_CODES),
            rng.choice(SIZES[:3]),
            rng.mostly(2**31 - 1, None, -1),
            rng.mostly(0, None, 5),
            rng.mostly(rng.choice(AMOUNTS), None),
            rng.mostly(current_time - timedelta(hours=rng.choice([-1, 0, 2, 6])), None),
            received_at,
        )
        rows.append(row)
    dst_gap_posting = make_posting(1000, "2024-09-08", 1, at="2024-09-08 00:30:00")
    null_posting = (1001, *[None] * 10, "2024-10-05 00:00:00")
    far_past_posting = make_posting(1002, "0224-09-08", 1)
    far_future_posting = make_posting(1003, "9999-12-31", 1)
    return rng.with_copies(
        [*rows, dst_gap_posting, null_posting, far_past_posting, far_future_posting]
    )


def _generate_uploads(rng: _RandomGenerator) -> list:
    def make_entry():
        numeric_fields = {
            name: rng.mostly("12", *EDGE_CASE_NUMBERS)
            for name in ("quantity", "price", "amount")
        }
        return rng.mostly(
            {"size": rng.mostly("S", None, "📦" * 16, "x" * 17), **numeric_fields}, None
        )

    def make_upload(upload_id: int, entries: list | None) -> tuple:
        day = TODAY + timedelta(days=rng.randrange(-10, 30))
        return (
            upload_id,
            upload_id // 3,
            rng.mostly(rng.choice(["sales", "cost"]), None, "", "Cost"),
            rng.mostly(rng.randint(1, 4), None, -1, 0, 99),
            rng.mostly(1, None, 2, 99),
            rng.mostly(str(day), *EDGE_CASE_DATES),
            rng.mostly("shipment", *EDGE_CASE_CODES),
            entries,
            datetime(2024, 9, 21, rng.randrange(2)),
        )

    entry_lists = [
        rng.mostly([make_entry() for _ in range(rng.randrange(3))], None)
        for _ in range(400)
    ]
    entry_lists += [
        [dict.fromkeys(["quantity", "price", "amount"], text)]
        for text in EDGE_CASE_NUMBERS
    ]
    return rng.with_copies([make_upload(*args) for args in enumerate(entry_lists)])


def _generate_item_changes(rng: _RandomGenerator, reports: list, items: list) -> list:
    item_ids = [row[0] for row in rng.sample(items, 40)] + list(range(1, 15))
    rows = []
    for change_id in range(200):
        operation = rng.choice(["insert", "update", "update", "delete"])
        values = (
            rng.mostly(rng.choice(reports)[0], None, 77777),
            rng.choice(SIZES),
            *[rng.mostly(value, None) for value in (2, 3, rng.choice(AMOUNTS))],
        )
        values = [None] * len(values) if operation == "delete" else values
        changed_at = datetime(2024, 9, 23, rng.choice([11, 12, 13]))
        rows.append((change_id, rng.choice(item_ids), operation, *values, changed_at))
    return rng.with_copies(rows)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all edge-case tables. Only the cost side has orphaned foreign keys."""
    rng = _RandomGenerator(seed)
    sales = _generate_reports_and_items(rng, "sales")
    cost = _generate_reports_and_items(rng, "cost")
    days = ["2020-01-01", "2023-01-31", "2023-02-01", "2023-12-31", "2024-01-01"]
    amounts = [-1, 0, 1, 99999, 100000, 100001, 199999, 200000, 2**31 - 1]
    created_timestamps = ["2023-06-30 23:59:59.999999", "2023-07-01 00:00:00"]
    texts = [None, "", " \t\n", "a A a. a　b\xa0c\x85d", "a​b \x1cc﻿", "a A"]
    return write_ledger(
        folder,
        companies=[(id_, f"C{id_}", name) for id_, name in enumerate(COMPANY_NAMES, 1)],
        warehouse_bases=WAREHOUSES,
        sales_account_titles=TITLES["sales"],
        cost_account_titles=TITLES["cost"],
        sales_daily_reports=sales[0],
        sales_daily_report_items=sales[1],
        cost_daily_reports=cost[0],
        cost_daily_report_items=cost[1],
        ledger_postings=_generate_postings(rng),
        report_uploads=_generate_uploads(rng),
        sales_item_changes=_generate_item_changes(rng, *sales),
        user_daily_reports=[
            (id_, day, id_ % 4, amount, amount, created_at)
            for id_, (day, amount, created_at) in enumerate(
                product(days, amounts, created_timestamps)
            )
        ],
        documents=list(enumerate(texts)),
    )

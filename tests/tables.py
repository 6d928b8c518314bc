"""Helpers for writing small input tables in tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginbook.sources.schemas import ITEMS, REPORTS, SCHEMAS, TITLES

AUDIT_TIMESTAMP = "2024-01-10 06:00:00"
MASTERS = {
    "companies": [(1, "C1", "Alder"), (2, "C2", "Birch"), (3, "C3", "Cedar")],
    "warehouse_bases": [(1, "W1", "North"), (2, "W2", "South")],
    # The same account title code has different IDs in the sales and cost tables.
    "sales_account_titles": [(1, "storage", "保管", 0), (2, "shipment", "出荷", 0)],
    "cost_account_titles": [(1, "shipment", "出荷", 0), (2, "storage", "保管", 1)],
}


class Report(NamedTuple):
    """A test report. Each item is a (size, quantity, price, amount) tuple or just an amount."""

    side: str
    org: tuple[int, int]
    day: str | date
    items: Sequence = ()
    title: str = "shipment"


# Covers two items on one day, an empty report, days and orgs with only sales or only costs,
# a tie, and a date after January 4.
WORKED_EXAMPLE = [
    Report("sales", (1, 1), "2024-01-01", [("S", 10, 10, 100), ("M", 5, 10, 50)]),
    Report("sales", (1, 1), "2024-01-02"),
    Report("sales", (1, 1), "2024-01-04", [("S", 9, 10, 90)], "storage"),
    Report("sales", (2, 2), "2024-01-04", [(None, 1, 1234.5, 1234.5)]),
    Report("sales", (2, 2), "2024-01-05", [("S", 1, 10, 10)]),
    Report("cost", (1, 1), "2024-01-01", [("S", 15, 4, 60)]),
    Report("cost", (1, 1), "2024-01-03", [("S", 3, 10, 30)]),
    Report("cost", (2, 1), "2024-01-02", [("S", 1, 123, 123)]),
]


def january(day: int) -> date:
    return date(2024, 1, day)


def make_posting(
    posting_id: int, day, amount, company_id: int = 1, at: str = AUDIT_TIMESTAMP
) -> tuple:
    """Build a sales posting row for a shipment from warehouse 1."""
    return (
        posting_id,
        "sales",
        company_id,
        1,
        day,
        "shipment",
        "S",
        1,
        1,
        amount,
        at,
        at,
    )


def change(
    change_id: int, item_id: int, report_id=None, amount=None, kind="update", hour=12
) -> tuple:
    """Build a row for the item change log."""
    return (
        change_id,
        item_id,
        kind,
        report_id,
        "S",
        1,
        1,
        amount,
        datetime(2024, 6, 1, hour),
    )


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, parsing ISO dates and timestamps and filling omitted trailing timestamps."""
    arrow_schema = to_arrow_schema(schema)
    padded_rows = (
        [*row, *[AUDIT_TIMESTAMP] * (len(arrow_schema) - len(row))] for row in rows
    )
    records = [
        {f.name: _coerce_value(value, f.type) for f, value in zip(arrow_schema, row)}
        for row in padded_rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def add_file(data_dir: str | Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(SCHEMAS[table], rows), table_dir / f"part-{part_number}.parquet"
    )


def read_stored_rows(data_dir: str | Path, table: str) -> list[tuple]:
    """Read a table's rows as tuples in the format ``add_file`` accepts."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def write_ledger(
    data_dir: Path, reports: Iterable[Report] = (), **given: Iterable[Sequence]
) -> str:
    """Write all ledger tables from the reports, the rows in ``given`` and default master data."""
    tables = {name: list((MASTERS | given).get(name, ())) for name in SCHEMAS}
    for side, org, day, items, title in reports:
        report_rows = tables[REPORTS[side]]
        item_rows = tables[ITEMS[side]]
        title_id = next(row[0] for row in tables[TITLES[side]] if row[1] == title)
        report_rows.append((len(report_rows) + 1, *org, day, title_id))
        for item in items:
            values = item if isinstance(item, tuple) else ("S", 1, 0, item)
            item_rows.append((len(item_rows) + 1, len(report_rows), *values))
    for name, rows in tables.items():
        add_file(data_dir, name, rows)
    return str(data_dir)

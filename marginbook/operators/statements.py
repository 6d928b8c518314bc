"""Monthly billing statements per company, with numbered lines and a statement total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.frames import add_stage_boundary, union_by_name
from marginbook.functions.dates import month_label
from marginbook.functions.money import sum_or_zero, total
from marginbook.operators.numbering import number_rows
from marginbook.sources.ledger import MONTH, Ledger
from marginbook.sources.schemas import ORG_KEY, SALES, TITLES

STATEMENT_KEY = ["company_id", MONTH]
LINE_KEY = ["warehouse_base_id", "title_id", "size", "price"]


def build_statement_lines(ledger: Ledger) -> DataFrame:
    """Aggregate sales items into one line per company, month, warehouse, title, size and price.

    Each statement's lines are numbered from 1 in that order, null sizes first, and carry the
    statement total. Names missing from the master tables are null. Lines are numbered across
    partitions rather than in a window per statement, to avoid skew from the largest customer.
    """
    sum_exprs = [
        sum_or_zero("quantity").alias("quantity"),
        total("amount").alias("amount"),
    ]
    book = ledger.sales
    report_headers = book.reports.select(
        "report_id", *ORG_KEY, "title_id", month_label().alias(MONTH)
    )
    per_report = union_by_name(
        items.groupBy("report_id", "size", "price")
        .agg(F.count("*").alias("item_count"), *sum_exprs)
        .join(report_headers, "report_id")
        for items in book.item_parts
    )
    item_count = F.sum("item_count").alias("item_count")
    lines = per_report.groupBy(*STATEMENT_KEY, *LINE_KEY).agg(item_count, *sum_exprs)
    numbered_lines = number_rows(lines.orderBy(*STATEMENT_KEY, *LINE_KEY), "number")
    statements = numbered_lines.groupBy(*STATEMENT_KEY).agg(
        F.min("number").alias("first"), total("amount").alias("statement_total")
    )
    titles = ledger.table(TITLES[SALES]).selectExpr(
        "id AS title_id", "name AS title_name"
    )
    return (
        numbered_lines.join(add_stage_boundary(statements), STATEMENT_KEY)
        .join(ledger.companies, "company_id", "left")
        .join(ledger.warehouses, "warehouse_base_id", "left")
        .join(titles, "title_id", "left")
        .selectExpr(
            *STATEMENT_KEY,
            "int(number - first + 1) AS line_no",
            "company_name",
            "warehouse_base_id",
            "warehouse_name",
            "title_id",
            "title_name",
            "size",
            "price",
            "item_count",
            "quantity",
            "amount",
            "statement_total",
        )
    )

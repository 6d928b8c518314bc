"""Profit by account title (type of work). Pass ``ledger.titled(code)`` to filter to one title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.dates import month_label, month_start
from marginbook.functions.money import safe_divide
from marginbook.operators.entries import booked_items
from marginbook.operators.profit import (
    NAMES,
    PROFIT_COLUMNS,
    QUANTITY_COLUMNS,
    daily_profit,
    with_amount_parts,
    aggregate_profit,
    report_totals,
    sum_by_side,
    sum_sales_and_cost,
    with_org_names,
    with_profit,
)
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import ORG_KEY

SHIPMENT = "shipment"

DAILY_MEANS = {
    "avg_sales": "sales_amount",
    "avg_cost": "cost_amount",
    "avg_profit": "profit_amount",
    "avg_sales_quantity": "sales_quantity",
    "avg_cost_quantity": "cost_quantity",
}


def _sum_quantities_by_side() -> list[Column]:
    return sum_by_side("quantity", "quantity")


def _sum_quantity_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in QUANTITY_COLUMNS]


def title_report(ledger: Ledger) -> DataFrame:
    """Return amounts, margin and quantities per day and org, with org names."""
    daily = with_org_names(daily_profit(ledger, *_sum_quantities_by_side()), ledger)
    return daily.select(
        "target_date", *ORG_KEY, *NAMES, *PROFIT_COLUMNS, *QUANTITY_COLUMNS
    )


def compute_daily_title_totals(ledger: Ledger) -> DataFrame:
    """Aggregate amounts and quantities per day across all orgs."""
    return aggregate_profit(
        ledger.both_sides(report_totals), ["target_date"], *_sum_quantities_by_side()
    )


def summarize_title_report(report: DataFrame) -> DataFrame:
    """Return totals, margin and daily means for ``title_report`` or ``compute_daily_title_totals``.

    Means cover only the days present in the report. An empty report returns no rows.
    """
    sum_exprs = [*sum_sales_and_cost(), *_sum_quantity_columns()]
    totals = (
        report.groupBy("target_date")
        .agg(*sum_exprs)
        .agg(F.count("*").alias("day_count"), *sum_exprs)
    )
    means = [
        safe_divide(total_col, "day_count").alias(name)
        for name, total_col in DAILY_MEANS.items()
    ]
    summary = with_profit(totals).where("day_count > 0")
    return summary.select("day_count", *PROFIT_COLUMNS, *QUANTITY_COLUMNS, *means)


def report_totals_with_title_code(ledger: Ledger) -> DataFrame:
    """Return sales and cost report totals with the lowercase ``title_code`` used to match them."""

    def join_title_code(book: Book) -> DataFrame:
        titles = ledger.titles(book.side).withColumn(
            "title_code", F.lower("title_code")
        )
        return report_totals(book).join(titles, "title_id")

    return ledger.both_sides(join_title_code)


def compute_monthly_title_profit(ledger: Ledger) -> DataFrame:
    """Aggregate profit, quantities and company count per month, warehouse and title."""
    keys = ["warehouse_base_id", "title_code"]
    month = month_start().alias("month")
    per_company = aggregate_profit(
        report_totals_with_title_code(ledger),
        [month, *keys, "company_id"],
        *_sum_quantities_by_side(),
    )
    totals = per_company.groupBy("month", *keys).agg(
        F.count("*").alias("company_count"),
        *sum_sales_and_cost(),
        *_sum_quantity_columns(),
    )
    return with_profit(totals).select(
        month_label("month").alias("target_month"),
        *keys,
        "company_count",
        *PROFIT_COLUMNS,
        *QUANTITY_COLUMNS,
    )


def compute_unit_margins(ledger: Ledger) -> DataFrame:
    """Compute unit price and unit cost per company and parcel size, and flag prices below cost."""
    items = with_amount_parts(ledger.both_sides(booked_items))
    totals = aggregate_profit(items, ["company_id", "size"], *_sum_quantities_by_side())
    sales_quantity, cost_quantity = (
        F.when(F.col(name) > 0, F.col(name)) for name in QUANTITY_COLUMNS
    )
    return totals.select(
        "company_id",
        "size",
        *QUANTITY_COLUMNS,
        "sales_amount",
        "cost_amount",
        safe_divide("sales_amount", sales_quantity).alias("unit_price"),
        safe_divide("cost_amount", cost_quantity).alias("unit_cost"),
        (
            F.col("sales_amount") * cost_quantity
            < F.col("cost_amount") * sales_quantity
        ).alias("underpriced"),
    )

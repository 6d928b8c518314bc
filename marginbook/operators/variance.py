"""Profit variance analysis by volume, selling price and unit cost."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.dates import month_label, month_start
from marginbook.functions.money import sum_or_zero, total
from marginbook.operators.entries import booked_items
from marginbook.operators.profit import is_side
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import COST, ORG_KEY, SALES

LINE_KEY = ["side", *ORG_KEY, "title_id", "size"]


def decompose_profit_change(ledger: Ledger, before: date) -> DataFrame:
    """Decompose each company's month-over-month profit change, using dates before ``before``.

    A line is identified by side, org, title and size. If it has a positive quantity in both months,
    its current quantity is revalued at the previous month's unit amount. The difference between
    that value and the previous amount is the volume effect, and the remainder is the price or unit
    cost effect. All other lines (new, discontinued or corrected) go into ``other_effect``. The four
    effects sum exactly to the profit change.
    """
    items = ledger.where(F.col("target_date") < before).both_sides(booked_items)
    monthly = items.groupBy(*LINE_KEY, month_start().alias("month")).agg(
        F.sum("quantity").alias("quantity"), total("amount").alias("amount")
    )
    is_previous_month = F.col("age") == 1
    month_pairs = (
        monthly.withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn("month", F.add_months("month", "age"))
        .where(F.col("month") < before)
        .groupBy(*LINE_KEY, "month")
        .agg(
            sum_or_zero("quantity", is_previous_month).alias("old_quantity"),
            sum_or_zero("quantity", ~is_previous_month).alias("new_quantity"),
            total("amount", is_previous_month).alias("old"),
            total("amount", ~is_previous_month).alias("new"),
        )
    )
    old_amount = F.col("old")
    new_amount = F.col("new")
    # Use integer division on thousandths to round half away from zero with no intermediate rounding.
    doubled_numerator = "CAST(abs(old) * 2000 AS DECIMAL(27)) * new_quantity"
    thousandths = F.expr(
        f"({doubled_numerator} + old_quantity) DIV nullif(2 * old_quantity, 0)"
    )
    is_continuing = (F.col("old_quantity") > 0) & (F.col("new_quantity") > 0)
    revalued = thousandths * F.expr("if(old < 0, -0.001, 0.001)")
    sign = F.when(is_side(SALES), 1).otherwise(-1)
    return month_pairs.groupBy(
        "company_id", month_label("month").alias("target_month")
    ).agg(
        total(sign * old_amount).alias("previous_profit"),
        total(sign * new_amount).alias("profit_amount"),
        total(sign * (revalued - old_amount), is_continuing).alias("volume_effect"),
        total(new_amount - revalued, is_continuing & is_side(SALES)).alias(
            "price_effect"
        ),
        total(revalued - new_amount, is_continuing & is_side(COST)).alias(
            "unit_cost_effect"
        ),
        total(sign * (new_amount - old_amount), ~is_continuing).alias("other_effect"),
    )

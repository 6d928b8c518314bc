"""Cohort analysis of orgs by the month in which they were first billed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.dates import month_label, month_number, month_start
from marginbook.functions.money import to_money, null_to_zero, safe_divide, total
from marginbook.operators.profit import is_side, aggregate_profit, report_totals
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import ORG_KEY, SALES


def compute_cohort_retention(ledger: Ledger, until: date) -> DataFrame:
    """Compute retention, churn, reactivations and profit per cohort and month up to ``until``.

    An org is active in a month with a sales report, even an empty one, and its cohort is the first
    such month. Amounts cover all of a cohort's orgs, active or not, from that month on.
    """
    reports = ledger.where(F.col("target_date") <= until).both_sides(report_totals)
    is_active = F.bool_or(is_side(SALES)).alias("active")
    org_months = aggregate_profit(
        reports, [*ORG_KEY, month_start().alias("month")], is_active
    )

    org_window = Window.partitionBy(*ORG_KEY)
    active_month = F.when(F.col("active"), F.col("month"))
    is_retained = F.lag(active_month).over(org_window.orderBy("month")) == F.add_months(
        active_month, -1
    )
    cohort_months = (
        org_months.withColumns(
            {"cohort": F.min(active_month).over(org_window), "stayed": is_retained}
        )
        .where("month >= cohort")
        .groupBy("cohort", "month")
        .agg(
            F.count_if("active").alias("active_orgs"),
            F.count_if("stayed").alias("stayed"),
            total("sales_amount").alias("sales_amount"),
            total("profit_amount").alias("profit_amount"),
        )
    )

    cohort_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = F.first("active_orgs").over(cohort_window)
    active_orgs = F.col("active_orgs")
    reactivated_orgs = F.when(
        F.col("month") > F.col("cohort"), active_orgs - F.col("stayed")
    )
    return _fill_inactive_months(cohort_months, until).select(
        month_label("cohort").alias("cohort_month"),
        month_label("month").alias("target_month"),
        (month_number("month") - month_number("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        active_orgs,
        safe_divide(active_orgs * 100, cohort_size).alias("retention_pct"),
        null_to_zero(F.lag("active_orgs").over(cohort_window) - F.col("stayed")).alias(
            "lost_orgs"
        ),
        null_to_zero(reactivated_orgs).alias("returned_orgs"),
        "sales_amount",
        "profit_amount",
        to_money(F.sum("profit_amount").over(cohort_window)).alias("cumulative_profit"),
    )


def _fill_inactive_months(cohort_months: DataFrame, until: date) -> DataFrame:
    """Add zero-filled rows for each cohort's missing months up to ``until``."""
    next_month = F.lead("month").over(Window.partitionBy("cohort").orderBy("month"))
    gap_end = F.coalesce(month_number(next_month) - 1, month_number(F.lit(until)))
    gaps = cohort_months.withColumn("gap", gap_end - month_number("month"))
    exploded_months = gaps.withColumn("later", F.explode(F.sequence(F.lit(0), "gap")))

    def zero_fill(name: str) -> Column:
        return F.when(F.col("later") == 0, F.col(name)).otherwise(0).alias(name)

    month = F.add_months("month", F.col("later")).alias("month")
    return exploded_months.select(
        "cohort", month, *map(zero_fill, cohort_months.columns[2:])
    )

"""Rank orgs by profit, breaking ties by name and then by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions import ColumnLike
from marginbook.functions.dates import month_label, month_start
from marginbook.functions.money import safe_divide
from marginbook.functions.text import org_label
from marginbook.operators.numbering import number_rows
from marginbook.operators.profit import (
    NAME_SORT_COLUMNS,
    NAMES,
    aggregate_profit,
    report_totals,
    with_org_names,
)
from marginbook.periods import Period
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import ORG_KEY


def _profit_sort_order() -> list[ColumnLike]:
    return [F.desc("total_profit"), *NAME_SORT_COLUMNS]


def _ranked_columns() -> list[ColumnLike]:
    return ["profit_rank", *ORG_KEY, org_label().alias("org_label"), "total_profit"]


def compute_org_totals(ledger: Ledger, *extra_keys: Column) -> DataFrame:
    """Compute ``total_profit`` per org and any extra grouping keys, and add the org names."""
    totals = aggregate_profit(ledger.both_sides(report_totals), [*ORG_KEY, *extra_keys])
    return with_org_names(
        totals.withColumnRenamed("profit_amount", "total_profit"), ledger
    )


def get_top_orgs(totals: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` orgs by ``total_profit``, ranked from 1. Requires org names."""
    top_orgs = totals.orderBy(*_profit_sort_order()).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*_profit_sort_order()))
    return top_orgs.withColumn("profit_rank", rank).select(*_ranked_columns())


def get_monthly_top_orgs(ledger: Ledger, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most profitable orgs of each month.

    Spark applies the ``row_number`` limit in each task before the shuffle, so a large month is
    never sent to a single task in full.
    """
    totals = compute_org_totals(ledger, month_start().alias("month"))
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(*_profit_sort_order())
    )
    top_orgs = totals.withColumn("profit_rank", rank).where(
        F.col("profit_rank") <= top_n
    )
    return top_orgs.select(
        month_label("month").alias("target_month"), *_ranked_columns()
    )


def compute_profit_share(ledger: Ledger, period: Period) -> DataFrame:
    """Rank all orgs in a period, with their individual and cumulative share of total profit."""
    totals = compute_org_totals(ledger.between(period)).select(
        *ORG_KEY, *NAMES, "total_profit"
    )
    ranked = number_rows(
        totals.orderBy(*_profit_sort_order()),
        "profit_rank",
        running={"so_far": "total_profit"},
    )
    grand_total = ranked.agg(F.sum("total_profit")).scalar()
    return ranked.withColumn("whole", grand_total).select(
        *totals.columns,
        safe_divide("total_profit", F.lit(period.days)).alias("avg_profit"),
        "profit_rank",
        safe_divide("total_profit", "whole").alias("profit_ratio"),
        safe_divide("so_far", "whole").alias("cumulative_ratio"),
    )

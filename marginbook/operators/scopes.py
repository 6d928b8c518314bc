"""Period reports: profit for every calendar day, overall or scoped by company and warehouse."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.frames import union_by_name
from marginbook.functions.money import margin, to_money
from marginbook.operators.profit import (
    AMOUNT_COLUMNS,
    NAMES,
    AMOUNT_PART_COLUMNS,
    PROFIT_COLUMNS,
    aggregate_profit,
    report_totals,
    sum_amounts_by_side,
    with_profit,
)
from marginbook.operators.series import fill_missing_days
from marginbook.periods import Period
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY

# Sentinel id that matches all companies or warehouses, and its display names in reports.
ALL_ID = 0
ALL_COMPANIES = "全社"
ALL_WAREHOUSES = "全倉庫"

TOTAL_COLUMNS = ["total_sales", "total_cost", "total_profit", "total_margin"]


class Scope(NamedTuple):
    """A report filter on company, warehouse or both. Defaults to the whole business."""

    company_id: int = ALL_ID
    warehouse_id: int = ALL_ID


WHOLE_BUSINESS = Scope()


def get_first_scopes(ledger: Ledger) -> list[Scope]:
    """Return scopes for the lowest company id, the lowest warehouse id, and the two combined."""
    masters = union_by_name([ledger.companies, ledger.warehouses])
    company_id, warehouse_id = masters.agg(
        *[F.coalesce(F.min(id_col), F.lit(ALL_ID)) for id_col in ORG_KEY]
    ).first()
    return [
        Scope(company_id, ALL_ID),
        Scope(ALL_ID, warehouse_id),
        Scope(company_id, warehouse_id),
    ]


def period_report(
    ledger: Ledger, period: Period, scopes: Sequence[Scope] = (WHOLE_BUSINESS,)
) -> DataFrame:
    """Return one row per scope and calendar day, with the scope's period totals on every row.

    All scopes share one ledger scan. Raises ``LookupError`` if an id is not in the master tables.
    """
    scopes = sorted(set(scopes))
    if not scopes:
        raise ValueError("a period report needs at least one scope")
    exploded_scope = F.explode(_scopes_with_names(scopes, ledger)).alias("scope")
    in_any_scope = reduce(or_, [_in_scope(*map(F.lit, scope)) for scope in scopes])
    reports = ledger.between(period).where(in_any_scope).both_sides(report_totals)
    scoped = reports.select("*", exploded_scope).where(
        _in_scope(*[F.col(f"scope.{id_col}") for id_col in ORG_KEY])
    )
    date_spine = reports.sparkSession.range(1, numPartitions=1).select(exploded_scope)
    date_spine = date_spine.withColumn("target_date", F.explode(period.dates()))

    combined = union_by_name([scoped, date_spine]).select(
        "scope.*", "target_date", "side", *AMOUNT_PART_COLUMNS
    )
    scope_window = Window.partitionBy(*ORG_KEY)
    total_cols = {
        name: to_money(F.sum(amount).over(scope_window))
        for name, amount in zip(TOTAL_COLUMNS, AMOUNT_COLUMNS)
    }
    return (
        aggregate_profit(combined, [*ORG_DAY_KEY, *NAMES])
        .withColumns(total_cols)
        .withColumn("total_margin", margin("total_profit", "total_sales"))
    )


def period_totals(report: DataFrame) -> DataFrame:
    """Summarize a ``period_report`` as one row per scope with its date range and totals."""
    date_bounds = [
        F.min("target_date").alias("start_date"),
        F.max("target_date").alias("end_date"),
    ]
    totals = report.groupBy(*ORG_KEY, *NAMES, *TOTAL_COLUMNS).agg(*date_bounds)
    return totals.select(*ORG_KEY, *NAMES, "start_date", "end_date", *TOTAL_COLUMNS)


def build_all_scopes_report(ledger: Ledger, period: Period) -> DataFrame:
    """Return daily and running profit for each active org, company and warehouse, and overall."""
    reports = ledger.between(period).both_sides(report_totals)
    # The placeholder row keeps the whole-business scope in the output when the period has no data.
    placeholder = reports.sparkSession.range(1, numPartitions=1).select(
        F.lit(period.start).alias("target_date")
    )
    scoped = union_by_name([reports, placeholder])
    for column in ORG_KEY:
        scoped = scoped.withColumn(column, F.explode(F.array(column, F.lit(ALL_ID))))
    daily = (
        scoped.dropna(subset=ORG_KEY).groupBy(*ORG_DAY_KEY).agg(*sum_amounts_by_side())
    )

    running_window = Window.partitionBy(*ORG_KEY).orderBy("target_date")
    running_profit = to_money(F.sum("profit_amount").over(running_window)).alias(
        "running_profit"
    )
    filled = fill_missing_days(daily, ORG_KEY, ["sales_amount", "cost_amount"], period)
    return with_profit(filled).select(*ORG_DAY_KEY, *PROFIT_COLUMNS, running_profit)


def _in_scope(company_id: Column, warehouse_id: Column) -> Column:
    return ((company_id == ALL_ID) | (company_id == F.col("company_id"))) & (
        (warehouse_id == ALL_ID) | (warehouse_id == F.col("warehouse_base_id"))
    )


def _scopes_with_names(scopes: Sequence[Scope], ledger: Ledger) -> Column:
    """Build an array column with one struct of ids and display names per scope."""
    company_names = {ALL_ID: ALL_COMPANIES}
    warehouse_names = {ALL_ID: ALL_WAREHOUSES}
    if ids := {scope.company_id for scope in scopes} - {ALL_ID}:
        company_names.update(_lookup_names(ledger.companies, ids))
    if ids := {scope.warehouse_id for scope in scopes} - {ALL_ID}:
        warehouse_names.update(_lookup_names(ledger.warehouses, ids))
    return F.array(
        *[
            F.struct(
                F.lit(company_id).cast("bigint").alias("company_id"),
                F.lit(warehouse_id).cast("bigint").alias("warehouse_base_id"),
                F.lit(company_names[company_id]).alias("company_name"),
                F.lit(warehouse_names[warehouse_id]).alias("warehouse_name"),
            )
            for company_id, warehouse_id in scopes
        ]
    )


def _lookup_names(master_df: DataFrame, ids: Collection[int]) -> dict[int, str]:
    id_column = master_df.columns[0]
    names_by_id = dict(master_df.where(F.col(id_column).isin(*ids)).collect())
    if unknown_ids := sorted(set(ids) - set(names_by_id)):
        raise LookupError(f"unknown {id_column}: {', '.join(map(str, unknown_ids))}")
    return names_by_id

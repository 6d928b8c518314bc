"""Profit rollups and period-over-period comparisons by company, month and quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.dates import (
    month_label,
    month_number,
    month_start,
    quarter_label,
)
from marginbook.functions.money import to_money, percent_change
from marginbook.operators.profit import (
    PROFIT_COLUMNS,
    aggregate_profit,
    report_totals,
    sum_sales_and_cost,
    with_profit,
)
from marginbook.operators.scopes import ALL_ID
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import ORG_KEY

ALL_QUARTERS = "all"


def _aggregate_org_months(ledger: Ledger) -> DataFrame:
    """Aggregate amounts per org and ``month``, with a ``days`` bitmask of the reported days.

    Bitmasks merge with ``bit_or``, so distinct days are counted at every level in the same pass as
    the sums, with no extra shuffle.
    """
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("target_date")
    )
    keys = [*ORG_KEY, month_start().alias("month")]
    monthly = aggregate_profit(
        ledger.both_sides(report_totals), keys, F.bit_or(day_bit).alias("days")
    )
    return monthly.withColumn("record_count", F.bit_count("days").cast("bigint"))


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _coalesce_to_all(id_column: str) -> Column:
    return F.coalesce(id_column, F.lit(ALL_ID)).alias(id_column)


def rollup_by_company(daily: DataFrame, ledger: Ledger) -> DataFrame:
    """Sum daily profit and count rows per known company, with a grand total under company id 0."""
    company_cols = ["company_id", "company_name"]
    totals = daily.groupBy("company_id").agg(
        F.count("*").alias("record_count"), *sum_sales_and_cost()
    )
    rolled_up = (
        totals.join(ledger.companies, "company_id")
        .groupingSets([company_cols, []], *company_cols)
        .agg(_sum_column("record_count"), *sum_sales_and_cost())
    )
    return with_profit(rolled_up).select(
        _coalesce_to_all("company_id"), "company_name", "record_count", *PROFIT_COLUMNS
    )


def compute_quarterly_subtotals(ledger: Ledger) -> DataFrame:
    """Return a profit cube over company, warehouse and quarter, including all subtotals."""
    org_grouping_sets = [ORG_KEY, ORG_KEY[:1], ORG_KEY[1:], []]
    monthly_by_scope = (
        _aggregate_org_months(ledger)
        .groupingSets(
            [[*id_cols, "month"] for id_cols in org_grouping_sets], *ORG_KEY, "month"
        )
        .agg(
            _sum_column("record_count"),
            F.bit_count(F.bit_or("days")).alias("day_count"),
            *sum_sales_and_cost(),
        )
        .withColumns({id_col: _coalesce_to_all(id_col) for id_col in ORG_KEY})
        .withColumn("target_quarter", quarter_label("month"))
    )
    # Months do not overlap, so distinct day counts are additive from here on.
    keys = [*ORG_KEY, "target_quarter"]
    subtotals = monthly_by_scope.groupingSets([keys, ORG_KEY], *keys).agg(
        _sum_column("record_count"), _sum_column("day_count"), *sum_sales_and_cost()
    )
    return with_profit(subtotals).fillna({"target_quarter": ALL_QUARTERS})


def compare_monthly_profit(ledger: Ledger) -> DataFrame:
    """Return monthly profit per company with month-over-month, year-over-year and YTD figures."""
    keys = ["company_id", month_start().alias("month")]
    monthly = aggregate_profit(ledger.both_sides(report_totals), keys)
    monthly = monthly.withColumn("month_no", month_number("month"))
    month_window = Window.partitionBy("company_id").orderBy("month_no")
    ytd_window = Window.partitionBy("company_id", F.year("month")).orderBy("month_no")

    def lag_profit(months: int) -> Column:
        return F.max("profit_amount").over(month_window.rangeBetween(-months, -months))

    baseline_cols = {
        "previous_month_profit": lag_profit(1),
        "previous_year_profit": lag_profit(12),
    }
    return monthly.withColumns(baseline_cols).select(
        "company_id",
        month_label("month").alias("target_month"),
        "profit_amount",
        *baseline_cols,
        percent_change("profit_amount", "previous_month_profit").alias(
            "month_change_pct"
        ),
        percent_change("profit_amount", "previous_year_profit").alias(
            "year_change_pct"
        ),
        to_money(F.sum("profit_amount").over(ytd_window)).alias("year_to_date_profit"),
    )

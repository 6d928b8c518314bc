"""Item-to-profit aggregations shared by all reports.

Items are pre-aggregated per report before any join, so even a very large report shuffles only one
row per input split. The sales and cost sides are then unioned and grouped rather than joined, which
avoids join fan-out.

During aggregation, each amount is split into two integers: ``yen`` and ``mills`` (thousandths of a
yen). Spark sums these much faster than wide decimals, with no loss of precision, up to 9e18 yen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions import ColumnLike
from marginbook.functions.money import MONEY_TYPE, margin, sum_or_zero, total
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY, SIDES

AMOUNT_PART_COLUMNS = ["yen", "mills"]
AMOUNT_COLUMNS = ["sales_amount", "cost_amount", "profit_amount"]
PROFIT_COLUMNS = [*AMOUNT_COLUMNS, "profit_margin"]
QUANTITY_COLUMNS = ["sales_quantity", "cost_quantity"]
NAMES = ["company_name", "warehouse_name"]
# Names are not unique, so ids are used as tiebreakers.
NAME_SORT_COLUMNS = [*NAMES, *ORG_KEY]


def is_side(side: str) -> Column:
    """Return whether a row belongs to the given side."""
    return F.col("side") == side


def with_amount_parts(df: DataFrame) -> DataFrame:
    """Add ``yen`` and ``mills``, the integer part and thousandths of ``amount``."""
    # A double holds up to 15 digits exactly, and avoids the slow decimal modulo.
    fits_double = df.schema["amount"].dataType.precision <= 15
    mills_sql = (
        "rint((double(amount) - bigint(amount)) * 1000)"
        if fits_double
        else "amount % 1 * 1000"
    )
    return df.selectExpr("*", "bigint(amount) AS yen", f"bigint({mills_sql}) AS mills")


def _combine_parts_sql(yen_sql: str, mills_sql: str) -> str:
    return f"CAST(coalesce({yen_sql} + {mills_sql} * 0.001, 0) AS {MONEY_TYPE})"


def sum_amount_parts(condition: str, alias: str) -> Column:
    """Sum the amounts of the rows that match a SQL condition, or return 0 if none match.

    Requires the columns added by ``with_amount_parts``.
    """
    sums = [f"sum({part}) FILTER (WHERE {condition})" for part in AMOUNT_PART_COLUMNS]
    return F.expr(f"{_combine_parts_sql(*sums)} AS {alias}")


def sum_amounts_by_side() -> list[Column]:
    """Sum amounts into ``sales_amount`` and ``cost_amount``.

    Requires ``side`` and the columns added by ``with_amount_parts``.
    """
    return [sum_amount_parts(f"side = '{side}'", f"{side}_amount") for side in SIDES]


def sum_by_side(column: ColumnLike, suffix: str) -> list[Column]:
    """Sum an integer column into ``sales_<suffix>`` and ``cost_<suffix>``."""
    return [
        sum_or_zero(column, is_side(side)).alias(f"{side}_{suffix}") for side in SIDES
    ]


def sum_sales_and_cost() -> list[Column]:
    """Sum the existing ``sales_amount`` and ``cost_amount`` columns."""
    return [total(f"{side}_amount").alias(f"{side}_amount") for side in SIDES]


def with_profit(df: DataFrame) -> DataFrame:
    """Add ``profit_amount`` and ``profit_margin`` to rows with sales and cost amounts."""
    profit_sql = f"CAST(sales_amount - cost_amount AS {MONEY_TYPE})"
    return df.withColumns(
        {
            "profit_amount": F.expr(profit_sql),
            "profit_margin": margin(profit_sql, "sales_amount"),
        }
    )


def with_org_names(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add company and warehouse names. Orgs missing from the master tables are dropped."""
    return df.join(ledger.warehouses, "warehouse_base_id").join(
        ledger.companies, "company_id"
    )


def report_totals(book: Book, **measures: Column) -> DataFrame:
    """Return each report with its ``item_count``, ``quantity``, ``amount`` and extra ``measures``.

    All aggregates are 0 for a report without items. In the data lake, items are aggregated and
    joined within their bucket, so only the sums of the few large reports are shuffled.
    """
    # Extra measures may not be additive, so they cannot be computed separately for each part.
    item_parts = [book.likely_items] if measures else book.item_parts
    sums = {name: F.sum(name) for name in ("quantity", *AMOUNT_PART_COLUMNS)}
    measures, reports = {
        "item_count": F.count("*"),
        **sums,
        **measures,
    }, book.dealt_reports
    for i, items in enumerate(item_parts):
        per_report = (
            with_amount_parts(items).groupBy("report_id").agg(*measures.values())
        )
        per_report = per_report.toDF("report_id", *[f"{name}_{i}" for name in measures])
        # The totals have as many rows as the reports and are already co-partitioned with them,
        # so a broadcast join never helps.
        reports = reports.join(per_report.hint("merge"), "report_id", "left")
    total_exprs = {
        name: " + ".join(f"coalesce({name}_{i}, 0)" for i in range(len(item_parts)))
        for name in measures
    }
    return reports.selectExpr(
        *book.reports.columns,
        *[f"{expr} AS {name}" for name, expr in total_exprs.items()],
        f"{_combine_parts_sql(*[f'({total_exprs[part]})' for part in AMOUNT_PART_COLUMNS])} AS amount",
    )


def aggregate_profit(
    df: DataFrame, keys: Sequence[ColumnLike], *aggregates: Column
) -> DataFrame:
    """Compute sales, cost, profit and margin per key.

    Expects report totals, or other rows with the columns added by ``with_amount_parts``.
    """
    return with_profit(df.groupBy(*keys).agg(*sum_amounts_by_side(), *aggregates))


def daily_profit(ledger: Ledger, *aggregates: Column) -> DataFrame:
    """Compute profit for each org and day with a report on either side, even an empty report.

    An org-day has only a few reports, so map-side aggregation would gain nothing. Repartitioning by
    org instead lets downstream per-org windows and statistics run without another shuffle. Skew is
    not a concern: an org has at most one report per side, title and day.
    """
    reports = ledger.both_sides(report_totals).repartition(*ORG_KEY)
    return aggregate_profit(reports, ORG_DAY_KEY, *aggregates)


def daily_profit_with_names(ledger: Ledger) -> DataFrame:
    """Return ``daily_profit`` with company and warehouse names."""
    return with_org_names(daily_profit(ledger), ledger).select(
        *ORG_DAY_KEY, *NAMES, *PROFIT_COLUMNS
    )


def union_reports(ledger: Ledger) -> DataFrame:
    """Union the reports of both sides, without their items."""
    return ledger.both_sides(lambda book: book.reports)


def count_daily_reports(ledger: Ledger) -> DataFrame:
    """Count each side's reports for every org and day with a report on either side."""
    counts = [F.count_if(is_side(side)).alias(f"{side}_reports") for side in SIDES]
    return union_reports(ledger).groupBy(*ORG_DAY_KEY).agg(*counts)

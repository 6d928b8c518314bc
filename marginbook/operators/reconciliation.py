"""Reconciliation reports that explain differences between two sets of figures for the same days."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.frames import union_by_name
from marginbook.functions.dates import date_of, month_label, month_start
from marginbook.functions.money import to_money, null_to_zero, sum_or_zero
from marginbook.operators.postings import filter_countable_postings
from marginbook.operators.profit import (
    AMOUNT_PART_COLUMNS,
    daily_profit,
    with_amount_parts,
    aggregate_profit,
    report_totals,
    sum_by_side,
    sum_amount_parts,
)
from marginbook.periods import Period
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY, SIDES

# The monthly report runs this long after month end.
CLOSING_DELAY = timedelta(hours=9)
FAN_OUT_AMOUNT_TYPE = "decimal(38,3)"


def compare_fan_out_profit(ledger: Ledger) -> DataFrame:
    """Compare correct daily amounts with those of a legacy report whose join key omits the date.

    Joining sales to cost on org alone repeats each sales row for every cost row of the org, and
    vice versa, and drops the org's cost-only days. Row counts reproduce those figures without
    running the many-to-many join. A report counts as one row per item, or one row if it is empty.
    """
    daily = daily_profit(
        ledger, *sum_by_side(F.greatest("item_count", F.lit(1)), "rows")
    )
    org_window = Window.partitionBy(*ORG_KEY)
    daily = daily.withColumns(
        {
            "org_has_sales": F.sum("sales_rows").over(org_window) > 0,
            "org_cost_rows": F.greatest(F.sum("cost_rows").over(org_window), F.lit(1)),
            "org_cost": F.sum("cost_amount").over(org_window),
        }
    )
    fan_out_amounts = {
        "sales": F.col("sales_amount") * F.col("org_cost_rows"),
        "cost": F.col("org_cost") * F.col("sales_rows"),
    }
    legacy_cols = {
        f"legacy_{side}": F.when(~F.col("org_has_sales"), F.col(f"{side}_amount"))
        .when(F.col("sales_rows") > 0, amount)
        .cast(FAN_OUT_AMOUNT_TYPE)
        for side, amount in fan_out_amounts.items()
    }
    error = (
        F.col("legacy_sales") - F.col("legacy_cost") - F.col("profit_amount")
    ).cast(FAN_OUT_AMOUNT_TYPE)
    return daily.withColumns(legacy_cols).select(
        *ORG_DAY_KEY,
        "sales_amount",
        "cost_amount",
        *legacy_cols,
        error.alias("profit_error"),
    )


def reconcile_feed_with_ledger(
    postings: DataFrame, ledger: Ledger, period: Period
) -> DataFrame:
    """Return the ledger amount, feed amount, difference and match status per side, org and day."""
    keys = ["side", *ORG_DAY_KEY]
    ledger_df = ledger.between(period).both_sides(report_totals)
    feed_df = (
        filter_countable_postings(postings)
        .where(period.contains())
        .select("posting_id", *keys, "amount")
    )
    combined = union_by_name(
        [
            ledger_df.select(*keys, F.col("amount").alias("ledger_amount")),
            feed_df.distinct().select(*keys, F.col("amount").alias("feed_amount")),
        ]
    )
    ledger_amount = F.col("ledger_amount")
    feed_amount = F.col("feed_amount")
    status = (
        F.when(ledger_amount.isNull(), "feed_only")
        .when(feed_amount.isNull(), "ledger_only")
        .when(ledger_amount == feed_amount, "equal")
        .otherwise("different")
    )
    return (
        combined.groupBy(*keys)
        .agg(
            *[
                to_money(F.sum(name)).alias(name)
                for name in ("ledger_amount", "feed_amount")
            ]
        )
        .withColumns(
            {
                "difference": to_money(
                    null_to_zero(ledger_amount) - null_to_zero(feed_amount)
                ),
                "status": status,
            }
        )
    )


def compute_late_booking_impact(
    ledger: Ledger, closing_delay: timedelta = CLOSING_DELAY
) -> DataFrame:
    """Return profit at close, current profit and late-arriving item totals per company and month."""
    # The earliest month whose monthly report includes the item. Grouping by it lets items be
    # pre-aggregated before the join that supplies their report's date.
    first_counted_month = month_start(
        date_of(F.col("created_at") - closing_delay - timedelta.resolution)
    )

    def aggregate_by_booking_month(book: Book) -> DataFrame:
        grouped = with_amount_parts(book.items).groupBy(
            "report_id", first_counted_month.alias("first_counted")
        )
        item_totals = grouped.agg(
            F.count("*").alias("items"),
            *[F.sum(part).alias(part) for part in AMOUNT_PART_COLUMNS],
        )
        return book.reports.join(item_totals.hint("merge"), "report_id", "left")

    late_predicate = "first_counted > target_date"
    monthly = aggregate_profit(
        ledger.both_sides(aggregate_by_booking_month),
        ["company_id", month_start().alias("month")],
        sum_or_zero("items", F.expr(late_predicate)).alias("late_items"),
        *[
            sum_amount_parts(f"{late_predicate} AND side = '{side}'", f"late_{side}")
            for side in SIDES
        ],
    )
    profit_at_close = F.col("profit_amount") - F.col("late_sales") + F.col("late_cost")
    return monthly.select(
        "company_id",
        month_label("month").alias("target_month"),
        to_money(profit_at_close).alias("profit_at_close"),
        "late_items",
        "late_sales",
        "late_cost",
        F.col("profit_amount").alias("profit_now"),
    )

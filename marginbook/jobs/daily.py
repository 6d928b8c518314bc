"""Jobs that maintain the daily profit table per org, a base table for trends and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import materialize
from marginbook.functions.dates import month_label
from marginbook.functions.money import total
from marginbook.jobs.change_log import get_applicable_changes
from marginbook.operators.changes import apply_changes, touched_reports
from marginbook.operators.profit import (
    daily_profit,
    daily_profit_with_names,
    report_totals,
    with_profit,
)
from marginbook.sources.lake import open_ledger
from marginbook.sources.ledger import MONTH, Book
from marginbook.sources.schemas import ORG_DAY_KEY
from marginbook.sources.store import Store, TableWrite, collect_partition_values

DAILY_PROFIT = "daily_profit"


def _overwrite_daily_profit(store: Store, daily: DataFrame) -> None:
    store.commit(
        TableWrite(
            DAILY_PROFIT, daily.withColumn(MONTH, month_label()), partition_by=MONTH
        )
    )


def write_daily_profit(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish the full history of profit per org and day, with org names, partitioned by month."""
    store = Store(spark, target)
    _overwrite_daily_profit(store, daily_profit_with_names(open_ledger(spark, source)))
    return store.read(DAILY_PROFIT).drop(MONTH)


def refresh_daily_profit(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply the item change log to the daily profit table, rewriting only the changed months.

    Sales are recomputed from the items for every affected org-day, so the refresh is idempotent
    even if the stored table or the source already reflects a change. If the table does not exist
    in the target, it is first built from the source. Returns the org-days whose sales changed.
    """
    ledger = open_ledger(spark, source)
    store = Store(spark, target)
    if DAILY_PROFIT not in store:
        _overwrite_daily_profit(store, daily_profit(ledger))
    recomputed = materialize(
        _recompute_affected_sales(ledger.sales, source), "touched-sales"
    )
    stored = store.read(
        DAILY_PROFIT, collect_partition_values(recomputed, month_label())
    )
    changed = stored.join(recomputed, ORG_DAY_KEY).where("new_sales != sales_amount")

    def apply_new_sales(df: DataFrame) -> DataFrame:
        sales_exprs = {
            "old_sales": "sales_amount",
            "sales_amount": "coalesce(new_sales, sales_amount)",
        }
        return with_profit(
            df.withColumns({name: F.expr(sql) for name, sql in sales_exprs.items()})
        )

    months = collect_partition_values(changed, MONTH)
    updated = apply_new_sales(
        store.read(DAILY_PROFIT, months).join(recomputed, ORG_DAY_KEY, "left")
    )
    store.commit(
        TableWrite(DAILY_PROFIT, updated.select(stored.columns), MONTH, months)
    )
    new_profit = F.col("profit_amount").alias("new_profit")
    return apply_new_sales(changed).select(
        *ORG_DAY_KEY, "old_sales", "new_sales", "cost_amount", new_profit
    )


def _recompute_affected_sales(book: Book, source: str) -> DataFrame:
    """Compute ``new_sales`` for each org-day affected by the change log, on both ends of a move."""
    changes = get_applicable_changes(source, book)
    reports = book.reports.join(
        touched_reports(book, changes).select(ORG_DAY_KEY), ORG_DAY_KEY, "left_semi"
    )
    reports = materialize(reports, "touched-reports")
    updated_book = Book(
        book.side, reports, apply_changes(book.items, changes), narrowed=True
    )
    return (
        report_totals(updated_book)
        .groupBy(*ORG_DAY_KEY)
        .agg(total("amount").alias("new_sales"))
    )

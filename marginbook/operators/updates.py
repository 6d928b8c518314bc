"""Updates, deletes and upserts as transformations that return the table's new contents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.frames import add_stage_boundary
from marginbook.functions.dates import timestamp_ntz_lit, month_label, month_start
from marginbook.functions.money import to_money, sum_or_zero, total
from marginbook.operators.profit import is_side, aggregate_profit, report_totals
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import SALES

# The repair caps sales amounts at this value, in yen.
REPAIR_CAP = 100_000
NO_REPAIR = "none"

Pairs = DataFrame | Sequence[tuple[object, object]]


def remap_values(df: DataFrame, column: str, mapping: Pairs) -> DataFrame:
    """Replace a column's values using (old, new) pairs in one pass, so replacements do not chain.

    A null old value matches nothing. If an old value maps to several distinct new values, matching
    rows raise an error instead of being duplicated by the join.
    """
    data_type = df.schema[column].dataType.simpleString()
    if not isinstance(mapping, DataFrame):
        mapping = df.sparkSession.createDataFrame(
            mapping, f"old {data_type}, new {data_type}"
        )
    lookup = (
        mapping.toDF("_old", "_new")
        .distinct()
        .groupBy("_old")
        .agg(
            F.count("*").alias("_choices"), F.max("_new").cast(data_type).alias("_new")
        )
    )
    conflict_error = F.raise_error(F.format_string("several new values for %s", "_old"))
    remapped_value = (
        F.when(F.col("_choices") == 1, F.col("_new"))
        .when(F.col("_choices") > 1, conflict_error)
        .otherwise(F.col(column))
    )
    joined = df.join(add_stage_boundary(lookup), F.col(column) == F.col("_old"), "left")
    return joined.withColumn(column, remapped_value).select(df.columns)


def _clamped_amount(cap: int) -> Column:
    return F.greatest(F.least("amount", F.lit(cap)), F.lit(0))


def clamp_amounts(
    items: DataFrame, repair_time: datetime, cap: int = REPAIR_CAP
) -> DataFrame:
    """Clamp amounts to ``[0, cap]``, recording each row's ``old_amount`` and ``repair`` type."""
    amount = F.col("amount")
    repair_type = (
        F.when(amount > cap, "capped").when(amount < 0, "zeroed").otherwise(NO_REPAIR)
    )
    repaired_at = F.when(repair_type != NO_REPAIR, timestamp_ntz_lit(repair_time))
    return items.withColumns(
        {
            "old_amount": amount,
            "amount": _clamped_amount(cap).cast(items.schema["amount"].dataType),
            "repair": repair_type,
            "updated_at": F.coalesce(repaired_at, "updated_at"),
        }
    )


def compute_clamp_impact(ledger: Ledger, cap: int = REPAIR_CAP) -> DataFrame:
    """Compute how clamping sales amounts would change profit for each affected company and month."""
    amount, is_sales = F.col("amount"), is_side(SALES)
    reports = ledger.both_sides(
        lambda book: report_totals(
            book,
            capped=F.count_if(amount > cap),
            zeroed=F.count_if(amount < 0),
            change=F.sum(
                F.when(~amount.between(0, cap), _clamped_amount(cap) - amount)
            ),
        )
    )
    monthly = aggregate_profit(
        reports,
        ["company_id", month_start().alias("month")],
        sum_or_zero("capped", is_sales).alias("capped_items"),
        sum_or_zero("zeroed", is_sales).alias("zeroed_items"),
        total("change", is_sales).alias("profit_change"),
    )
    return monthly.where("capped_items + zeroed_items > 0").select(
        "company_id",
        month_label("month").alias("target_month"),
        "capped_items",
        "zeroed_items",
        F.col("profit_amount").alias("profit_before"),
        to_money(F.col("profit_amount") + F.col("profit_change")).alias("profit_after"),
        "profit_change",
    )


def split_book(book: Book, condition: Column | None = None) -> tuple[Book, Book]:
    """Split a book into the reports that match ``condition``, with their items, and the remainder.

    Omitting the condition matches everything. As in SQL, a condition that evaluates to null does not match.
    """
    if condition is None:
        return book, Book(book.side, book.reports.limit(0), book.items.limit(0))
    matched_reports = book.reports.where(condition)
    unmatched_reports = book.reports.where(~F.coalesce(condition, F.lit(False)))
    return (
        Book(
            book.side,
            matched_reports,
            book.items.join(matched_reports, "report_id", "left_semi"),
        ),
        Book(
            book.side,
            unmatched_reports,
            book.items.join(matched_reports, "report_id", "left_anti"),
        ),
    )


def overlay(book: Book, newer: Book) -> Book:
    """Upsert the reports of ``newer`` into ``book`` by ``report_id``, replacing their items too."""
    upsert_ids = newer.reports.select("report_id")

    def upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return target_df.join(upsert_ids, "report_id", "left_anti").unionByName(
            source_df.select(target_df.columns)
        )

    return Book(
        book.side, upsert(book.reports, newer.reports), upsert(book.items, newer.items)
    )

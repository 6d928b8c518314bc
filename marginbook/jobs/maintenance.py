"""Delete, repair, retention and compaction jobs for the ledger at ``target``.

A target without ledger tables starts as a shallow clone of ``source``. A target that has them,
such as the lake, is updated in place, and only the affected partitions are written.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.money import sum_or_zero, total
from marginbook.operators import updates
from marginbook.operators.entries import booked_items
from marginbook.operators.layouts import DEFAULT_RETENTION, RetentionPolicy
from marginbook.operators.profit import report_totals
from marginbook.periods import DateLike, MomentLike, date_or_today, datetime_or_now
from marginbook.sources.lake import LedgerStore, open_ledger
from marginbook.sources.ledger import MONTH, Book
from marginbook.sources.schemas import FACT_TABLES, MASTER_TABLES, SALES, SIDES


def delete_reports(
    spark: SparkSession, source: str, target: str, condition: Column | str | None = None
) -> DataFrame:
    """Delete the reports matching ``condition``, or all if it is ``None``, and their items.

    The condition is a Column or SQL expression over ``schemas.REPORT_SCHEMA``. Returns the deleted
    and remaining counts and the remaining amount per side and company.
    """
    condition = F.expr(condition) if isinstance(condition, str) else condition
    store = LedgerStore(spark, target).start_from(source)
    reports = store.ledger().both_sides(report_totals)
    affected_partitions = None
    if condition is not None:
        affected_partitions = store.touched_by(
            store.ledger().both_sides(lambda book: book.reports.where(condition))
        )
    before = store.ledger(affected_partitions)
    retained_books = [
        updates.split_book(before.book(side), condition)[1] for side in SIDES
    ]
    store.commit(*store.writing(*retained_books, partitions=affected_partitions))

    is_deleted = (
        F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    )
    is_retained = ~is_deleted
    return reports.groupBy("side", "company_id").agg(
        F.count_if(is_deleted).alias("reports_deleted"),
        sum_or_zero("item_count", is_deleted).alias("items_deleted"),
        F.count_if(is_retained).alias("reports_left"),
        sum_or_zero("item_count", is_retained).alias("items_left"),
        total("amount", is_retained).alias("amount_left"),
    )


def repair_amounts(
    spark: SparkSession,
    source: str,
    target: str,
    cap: int = updates.REPAIR_CAP,
    repair_time: MomentLike | None = None,
) -> DataFrame:
    """Clamp sales amounts to ``[0, cap]``. Returns all items with their old and new amounts."""
    store = LedgerStore(spark, target).start_from(source)
    repair_time = datetime_or_now(repair_time)
    full_book = store.ledger().sales
    affected_partitions = store.touched_by(
        booked_items(full_book).where(~F.col("amount").between(0, cap))
    )
    book = store.ledger(affected_partitions).sales
    repaired = Book(
        SALES, book.reports, updates.clamp_amounts(book.items, repair_time, cap)
    )
    store.commit(store.writing_items(repaired, affected_partitions))
    return updates.clamp_amounts(full_book.items, repair_time, cap)


def apply_retention(
    spark: SparkSession,
    source: str,
    target: str,
    today: DateLike | None = None,
    policy: RetentionPolicy = DEFAULT_RETENTION,
) -> DataFrame:
    """Write reports and items to one directory per retention tier and return counts per tier.

    Rows older than the last tier are counted but not written. Each tier is partitioned by month, so
    the result can be read as a regular lake. A month that is updated later moves out of its tier's
    directory until this job runs again.
    """
    ledger = open_ledger(spark, source)
    tier = policy.tier_of(date_or_today(today))
    store = LedgerStore(spark, target, layout=MONTH).start_from(source, MASTER_TABLES)
    store.withdraw(*FACT_TABLES)
    for tier_name in policy._fields:
        tier_books = map(ledger.where(tier == tier_name).book, SIDES)
        books = [
            Book(book.side, book.reports, booked_items(book)) for book in tier_books
        ]
        store.stage(
            *[
                replace(write, shelf=tier_name)
                for write in store.writing(*books, append=True)
            ]
        )
    store.commit()
    return (
        ledger.both_sides(report_totals)
        .groupBy("side", tier.alias("tier"))
        .agg(
            F.count("*").alias("report_count"),
            F.sum("item_count").alias("item_count"),
            total("amount").alias("total_amount"),
            F.min("target_date").alias("first_date"),
            F.max("target_date").alias("last_date"),
        )
    )


def compact_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Compact the small files left by appends and streaming writes, preserving bucketing."""
    store = LedgerStore(spark, target)
    return store.commit(store.compacting(table)).read(table)

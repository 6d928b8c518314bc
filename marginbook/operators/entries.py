"""Join reports with their items, as flat rows or nested records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.frames import repartition_if_large, union_by_name
from marginbook.functions.money import to_money, null_to_zero, total
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import BUSINESS_KEY, ORG_DAY_KEY

REPORT_HEADER_COLUMNS = ["report_id", *BUSINESS_KEY]
ITEM_VALUE_COLUMNS = ["size", "quantity", "price", "amount"]


def booked_items(book: Book) -> DataFrame:
    """Join each item with its report's business key, dropping orphaned items.

    This is an inner join because adaptive query execution can split a skewed report across tasks on
    either side of one, but not on the nullable side of an outer join.
    """
    headers = book.reports.select(REPORT_HEADER_COLUMNS)
    return union_by_name(items.join(headers, "report_id") for items in book.item_parts)


def _flatten_book(book: Book) -> DataFrame:
    """Return items joined with their reports, plus a row with null item columns per empty report."""
    reports = book.dealt_reports
    empty_reports = reports.select(REPORT_HEADER_COLUMNS)
    for items in book.item_parts:
        # The optimizer would push an anti join below the repartition of the reports.
        nonempty_ids = (
            items.select("report_id").distinct().withColumn("filled", F.lit(True))
        )
        empty_reports = (
            empty_reports.join(nonempty_ids, "report_id", "left")
            .where("filled IS NULL")
            .drop("filled")
        )
    if reports is not book.reports:
        # With co-partitioned union inputs, a later groupBy would prevent splitting a skewed report.
        empty_reports = repartition_if_large(empty_reports)
    return union_by_name([booked_items(book), empty_reports])


def flatten_ledger(ledger: Ledger) -> DataFrame:
    """Return one row per item of either side, plus one with null item columns per empty report."""

    def flatten_with_title_code(book: Book) -> DataFrame:
        df = _flatten_book(book).join(ledger.titles(book.side), "title_id", "left")
        return df.select(
            "report_id", "item_id", *ORG_DAY_KEY, "title_code", *ITEM_VALUE_COLUMNS
        )

    return ledger.both_sides(flatten_with_title_code).withColumnRenamed(
        "price", "unit_price"
    )


def nest_items(book: Book) -> DataFrame:
    """Return one record per report with its items sorted by id, their count and their total.

    A record has to fit in one task's memory. ``nest_item_pages`` has no such limit.
    """
    totals = F.count("item_id").alias("item_count"), total("amount").alias(
        "total_amount"
    )
    return (
        _flatten_book(book)
        .groupBy(REPORT_HEADER_COLUMNS)
        .agg(_collect_report_items(), *totals)
    )


def nest_item_pages(book: Book, page_size: int = 100_000) -> DataFrame:
    """Like ``nest_items``, but paginate each report into records of at most ``page_size`` items.

    Every record has a 1-based ``page_no`` and the report's ``page_count``. ``item_count`` and
    ``total_amount`` always refer to the whole report.

    Items are ranked within bounded blocks of ids and then offset by the item count of the preceding
    blocks, so even a very large report is never processed by a single task.
    """
    if page_size < 1:
        raise ValueError(f"a page needs room for at least one item, got {page_size}")
    block = F.expr(f"item_id DIV {page_size}").alias("block")
    report_window = Window.partitionBy("report_id")
    block_stats = (
        book.likely_items.groupBy("report_id", block)
        .agg(F.count("*").alias("held"), F.sum("amount").alias("amount"))
        .select(
            "report_id",
            "block",
            (F.sum("held").over(report_window.orderBy("block")) - F.col("held")).alias(
                "before"
            ),
            F.sum("held").over(report_window).alias("item_count"),
            F.sum("amount").over(report_window).alias("total_amount"),
        )
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("report_id", "block").orderBy("item_id")
    )
    return (
        _flatten_book(book)
        .select("*", block)
        .join(block_stats, ["report_id", "block"], "left")
        .withColumn("position", null_to_zero("before") + rank_in_block - 1)
        .groupBy(
            *REPORT_HEADER_COLUMNS,
            F.expr(f"position DIV {page_size} + 1").alias("page_no"),
            F.expr(f"coalesce(item_count - 1, 0) DIV {page_size} + 1").alias(
                "page_count"
            ),
            null_to_zero("item_count").alias("item_count"),
            to_money(null_to_zero("total_amount")).alias("total_amount"),
        )
        .agg(_collect_report_items())
    )


def _collect_report_items() -> Column:
    item_id = F.col("item_id")
    item = F.when(
        item_id.isNotNull(), F.struct(item_id.alias("id"), *ITEM_VALUE_COLUMNS)
    )
    return F.sort_array(F.collect_list(item)).alias("report_items")

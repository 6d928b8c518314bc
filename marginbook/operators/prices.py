"""Derive a price list from booked items, since the ledger does not store one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.frames import union_by_name
from marginbook.functions.money import percent_change
from marginbook.operators.entries import REPORT_HEADER_COLUMNS
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import ORG_KEY

PRICE_KEY = ["side", *ORG_KEY, "title_id", "size"]


def compute_daily_prices(ledger: Ledger) -> DataFrame:
    """Return the ``unit_price`` with the most units booked per side, org, title, size and day.

    Only items with a positive quantity and price are included. Ties resolve to the lowest price.
    """

    def sum_units_by_price(book: Book) -> DataFrame:
        return union_by_name(
            items.where("quantity > 0 AND price > 0")
            .groupBy("report_id", "size", "price")
            .agg(F.sum("quantity").alias("units"))
            .join(book.reports.select(REPORT_HEADER_COLUMNS), "report_id")
            for items in book.item_parts
        )

    daily_key = [*PRICE_KEY, "target_date"]
    return (
        ledger.both_sides(sum_units_by_price)
        .groupBy(*daily_key, "price")
        .agg(F.sum("units").alias("units"))
        .groupBy(*daily_key)
        .agg(F.min(F.struct(-F.col("units"), "price"))["price"].alias("unit_price"))
    )


def build_price_history(daily_prices: DataFrame) -> DataFrame:
    """Collapse the output of ``compute_daily_prices`` into runs of the same price.

    Each run includes its percent change from the previous run. Days without a price do not end a
    run, and returning to an earlier price starts a new one. Each price key has at most one row per
    day, so window partitions are bounded by the number of days.
    """
    date_window = Window.partitionBy(*PRICE_KEY).orderBy("target_date")
    run_window = Window.partitionBy(*PRICE_KEY).orderBy("run")
    previous_price = F.lag("unit_price").over(run_window)
    return (
        daily_prices.withColumn(
            "changed", F.col("unit_price") != F.lag("unit_price").over(date_window)
        )
        .withColumn("run", F.count_if("changed").over(date_window))
        .groupBy(*PRICE_KEY, "run", "unit_price")
        .agg(
            F.min("target_date").alias("first_date"),
            F.max("target_date").alias("last_date"),
            F.count("*").alias("day_count"),
        )
        .select(
            *PRICE_KEY,
            "first_date",
            "last_date",
            "day_count",
            "unit_price",
            previous_price.alias("previous_price"),
            percent_change("unit_price", previous_price).alias("change_pct"),
            F.lead("run").over(run_window).isNull().alias("is_latest"),
        )
    )

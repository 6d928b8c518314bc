"""Synthetic reports and items for every combination of master data, for demos and load tests."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.frames import broadcast_if_small
from marginbook.functions.dates import timestamp_ntz_lit
from marginbook.operators.masters import list_master_rows, count_master_rows
from marginbook.periods import Period
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import (
    AMOUNT,
    BUSINESS_KEY,
    COMPANIES,
    COST,
    ITEM_SCHEMA,
    PRICE,
    REPORT_SCHEMA,
    SALES,
    SIDES,
    TITLES,
    WAREHOUSES,
)

# Value ranges for sample reports. Bounds are inclusive; prices are in hundredths of a yen.
SIZES = ["S", "M", "L", "XL"]
ITEM_COUNT_RANGE = (2, 4)
QUANTITY_RANGE = (10, 109)
PRICE_RANGES = {SALES: (1000, 5999), COST: (500, 3499)}

REPORTS_PER_TASK = 2_000_000


def build_report_grids(ledger: Ledger, period: Period) -> dict[str, DataFrame]:
    """Build the Cartesian product of companies, warehouses, titles and days for each side.

    The zero-based ``serial`` follows the master tables' id order, so it is independent of partitioning.
    """
    row_counts = count_master_rows(ledger)
    master_rows = list_master_rows(ledger, row_counts)
    parallelism = master_rows.sparkSession.sparkContext.defaultParallelism

    def get_indexed_ids(table: str, id_col: str, index_col: str) -> DataFrame:
        df = master_rows.where(F.col("table_name") == table)
        return df.selectExpr(f"id AS {id_col}", f"list_no - 1 AS {index_col}")

    def build_grid(side: str) -> DataFrame:
        dimensions = {"warehouse_base_id": WAREHOUSES, "title_id": TITLES[side]}
        grid_size = period.days * math.prod(
            row_counts[table] for table in (COMPANIES, *dimensions.values())
        )
        # Repartition before exploding, while there is still only one row per company to shuffle.
        num_partitions = max(parallelism, math.ceil(grid_size / REPORTS_PER_TASK))
        df = get_indexed_ids(COMPANIES, "company_id", "serial").repartition(
            num_partitions, "company_id"
        )
        for id_col, table in dimensions.items():
            row_count = row_counts[table]
            df = (
                df.withColumn(
                    "place", F.explode(F.sequence(F.lit(0), F.lit(row_count - 1)))
                )
                .join(
                    broadcast_if_small(
                        get_indexed_ids(table, id_col, "place"), row_count
                    ),
                    "place",
                )
                .withColumn("serial", F.col("serial") * row_count + F.col("place"))
            )
        with_dates = df.withColumn("target_date", F.explode(period.dates()))
        serial = F.col("serial") * period.days + period.position()
        return with_dates.select(*BUSINESS_KEY, serial.alias("serial"))

    return {side: build_grid(side) for side in SIDES}


def generate_sample_book(
    grid: DataFrame,
    side: str,
    seed: int,
    load_time: datetime,
    last_report_id: int,
    last_item_id: int,
) -> Book:
    """Generate one report per grid row with randomly priced items, using ids above the given ones.

    Random values are hashes of the seed and the business key, so task retries are deterministic.
    """

    def seeded_randint(salt: str, bounds: tuple[int, int], *extra_cols: str) -> Column:
        low, high = bounds
        hashed = F.xxhash64(F.lit(f"{seed}/{side}/{salt}"), *BUSINESS_KEY, *extra_cols)
        return (F.pmod(hashed, F.lit(high - low + 1)) + low).cast("int")

    load_ts = timestamp_ntz_lit(load_time)
    reports = grid.withColumns(
        {
            "report_id": F.col("serial") + last_report_id + 1,
            "created_at": load_ts,
            "updated_at": load_ts,
        }
    )
    sizes = F.slice(F.lit(SIZES), 1, seeded_randint("items", ITEM_COUNT_RANGE))
    items = reports.select("*", F.posexplode(sizes).alias("line", "size")).withColumns(
        {
            "item_id": F.col("serial") * len(SIZES) + F.col("line") + last_item_id + 1,
            "quantity": seeded_randint("quantity", QUANTITY_RANGE, "line"),
            "price": (
                seeded_randint("price", PRICE_RANGES[side], "line") * F.expr("0.01")
            ).cast(PRICE),
        }
    )
    items = items.withColumn(
        "amount", (F.col("quantity") * F.col("price")).cast(AMOUNT)
    )
    return Book(
        side,
        reports.select(REPORT_SCHEMA.names),
        items.select(*ITEM_SCHEMA.names, "target_date"),
    )

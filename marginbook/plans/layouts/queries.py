"""Queries that write read-optimized table layouts and read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import materialize, new_scratch_path
from marginbook.functions.dates import date_of
from marginbook.jobs import flat
from marginbook.operators import entries, lookups, profit
from marginbook.periods import Period
from marginbook.plans.loading.queries import RANGE_BOUNDS
from marginbook.sources.lake import open_ledger
from marginbook.sources.schemas import ITEM_CHANGES, USER_REPORTS
from marginbook.sources.tables import read_table

YEAR_END_SEASON = Period.of("2023-11-16", "2024-01-15")
TOP_CUSTOMER_COUNT = 3
TOP_CORRECTION_COUNT = 20
# A user report is late if it was created more than this many days after its target date.
LATE_ARRIVAL_DAYS = 14


def largest_correction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales items for key lookups and fetch the 20 with the highest change log amounts."""
    items = open_ledger(spark, data_dir).sales.items.drop("created_at", "updated_at")
    output_path = new_scratch_path(spark, "indexed-items")
    stored_items = flat.store_for_lookups(
        items, output_path, "sales_items", ["report_id", "item_id"]
    )
    changes = read_table(spark, data_dir, ITEM_CHANGES)
    max_amounts = changes.groupBy("item_id").agg(F.max("amount").alias("amount"))
    top_items = max_amounts.orderBy(F.desc("amount"), "item_id").limit(
        TOP_CORRECTION_COUNT
    )
    keys = materialize(top_items.select("item_id"), "corrected-items")
    results = lookups.lookup_keys(stored_items, "item_id", keys, id_column="item_id")
    return results.select("lookup_key", "found", "match.*").drop("item_id")


def _create_range_partitioned_store(spark: SparkSession, data_dir: str) -> str:
    reports = read_table(spark, data_dir, USER_REPORTS)
    output_path = new_scratch_path(spark, "ranged-rows")
    flat.store_by_range(reports, output_path, USER_REPORTS, RANGE_BOUNDS)
    return output_path


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy("target_date", flat.RANGE_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("amount").alias("total_amount"),
    )


def dated_rows_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition user reports and aggregate the year-end season from its three partitions."""
    store_path = _create_range_partitioned_store(spark, data_dir)
    season = YEAR_END_SEASON
    return _aggregate_by_day(
        flat.read_period(spark, store_path, USER_REPORTS, season.start, season.end)
    )


def dated_rows_restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition user reports and recompute totals for dates with late-arriving rows."""
    is_late = F.datediff(date_of("created"), "target_date") > LATE_ARRIVAL_DAYS
    late_dates = (
        read_table(spark, data_dir, USER_REPORTS).where(is_late).select("target_date")
    )
    return _aggregate_by_day(
        flat.read_days(
            late_dates, _create_range_partitioned_store(spark, data_dir), USER_REPORTS
        )
    )

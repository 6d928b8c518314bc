"""Table maintenance: lookups, updates, deletes, restores and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import new_scratch_path
from marginbook.jobs import change_log, daily, flat, maintenance
from marginbook.operators import lookups, updates
from marginbook.operators.entries import ITEM_VALUE_COLUMNS
from marginbook.plans.defaults import LAST_WEEK, SNAPSHOT_TIME, TODAY
from marginbook.sources.lake import open_ledger
from marginbook.sources.schemas import ITEM_CHANGES, UPLOADS, USER_REPORTS
from marginbook.sources.tables import read_table

RESTORE_TIMESTAMP = "2024-09-23 12:00:00"
# The bulk update adds this offset to every positive amount smaller than the offset.
AMOUNT_SHIFT = 100_000


def batch_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the sales item count and first item for each report in the change log."""
    keys = read_table(spark, data_dir, ITEM_CHANGES).select("sales_daily_report_id")
    items = open_ledger(spark, data_dir).sales.items.select(
        "report_id", "item_id", *ITEM_VALUE_COLUMNS
    )
    results = lookups.lookup_keys(items, "report_id", keys, id_column="item_id")
    return results.select("*", "match.*").drop("match", "report_id")


def batch_join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the sales/cost report pair count and first cost report per company with uploads."""
    ledger = open_ledger(spark, data_dir)
    keys = read_table(spark, data_dir, UPLOADS).select("company_id")
    cost_reports = ledger.cost.reports.drop("created_at", "updated_at")
    results = lookups.lookup_pairs(
        ledger.sales.reports, cost_reports, "company_id", keys, "report_id"
    )
    return results.selectExpr(
        "lookup_key",
        "found",
        "pair_count",
        "match.report_id AS cost_report_id",
        "match.warehouse_base_id",
        "match.target_date",
        "match.title_id AS cost_account_title_id",
    )


def bulk_value_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update user report amounts from a value mapping, then revert with the inverse mapping."""
    reports = read_table(spark, data_dir, USER_REPORTS)
    output_path = new_scratch_path(spark, "updated-values")
    mapping = spark.range(1, AMOUNT_SHIFT).selectExpr(
        "id AS old", f"id + {AMOUNT_SHIFT} AS new"
    )
    with_old_amount = reports.withColumn("old_amount", F.col("amount"))
    updated = flat.update_values(
        with_old_amount, output_path, "updated", "amount", mapping
    )
    with_new_amount = updated.withColumn("new_amount", F.col("amount"))
    restored = flat.update_values(
        with_new_amount, output_path, "restored", "amount", mapping.select("new", "old")
    )
    return restored.withColumn("restored_amount", F.col("amount")).drop(
        "amount", "created"
    )


def ledger_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the last week's reports and items, and count deleted and remaining rows."""
    output_path = new_scratch_path(spark, "deleted-week")
    return maintenance.delete_reports(
        spark, data_dir, output_path, LAST_WEEK.contains()
    )


def item_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change log into the sales items and write the result."""
    return change_log.merge_item_changes(
        spark, data_dir, new_scratch_path(spark, "merged-items")
    )


def point_in_time_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore sales items to a point in time from the change log and return totals per report."""
    output_path = new_scratch_path(spark, "restored-items")
    return change_log.restore_items(spark, data_dir, output_path, RESTORE_TIMESTAMP)


def incremental_profit_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily profit table, refresh it from the change log and return the changed rows."""
    return daily.refresh_daily_profit(
        spark, data_dir, new_scratch_path(spark, "refreshed-profit")
    )


def amount_clamp_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales items with large amounts capped and negative amounts set to zero."""
    output_path = new_scratch_path(spark, "repaired-items")
    items = maintenance.repair_amounts(
        spark, data_dir, output_path, repair_time=SNAPSHOT_TIME
    )
    value_columns = [
        "size",
        "quantity",
        "price",
        "old_amount",
        "amount",
        "repair",
        "updated_at",
    ]
    return items.selectExpr(
        "item_id AS id", "report_id AS sales_daily_report_id", *value_columns
    )


def repair_profit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how ``amount_clamp_repair`` would change each company's monthly profit."""
    return updates.compute_clamp_impact(open_ledger(spark, data_dir))


def retention_tiering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ledger into active, archive and backup tiers, and count rows due for purging."""
    return maintenance.apply_retention(
        spark, data_dir, new_scratch_path(spark, "tiers"), TODAY
    )


def sales_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each sales item with its validity interval (SCD Type 2)."""
    return change_log.write_item_history(
        spark, data_dir, new_scratch_path(spark, "item-history")
    )

"""Data ingestion into the lake and the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import new_scratch_path
from marginbook.functions.dates import timestamp_ntz_lit
from marginbook.jobs import flat, loading, nightly
from marginbook.plans.defaults import TODAY
from marginbook.sources.schemas import ITEM_CHANGES, UPLOADS, USER_REPORTS
from marginbook.sources.tables import read_table

# Load timestamps and range partition bounds (one per month of 2023) for the daily user reports.
FIRST_LOAD = "2023-07-01 00:00:00"
SECOND_LOAD = "2024-03-01 00:00:00"
RANGE_BOUNDS = [*(date(2023, month, 1) for month in range(2, 13)), date(2024, 1, 1)]


def sample_week_populate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an empty ledger with a week of sample reports for all master records; summarize each."""
    return loading.populate_sample_week(
        spark, data_dir, new_scratch_path(spark, "sample-week"), TODAY
    )


def upload_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each uploaded line to the ledger schema and list its violations."""
    return loading.conform_uploads(
        spark, data_dir, new_scratch_path(spark, "conformed-uploads")
    )


def upload_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads atomically per batch and side, and return a summary of each batch."""
    return loading.load_uploads(
        spark, data_dir, new_scratch_path(spark, "loaded-uploads")
    )


def upload_replace_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid uploads into the ledger and return the resulting reports."""
    return loading.merge_uploads(
        spark, data_dir, new_scratch_path(spark, "merged-uploads")
    )


def nightly_ledger_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and uploads to one ledger and return profit before and after each step."""
    changes, uploads = (
        read_table(spark, data_dir, table) for table in (ITEM_CHANGES, UPLOADS)
    )
    return nightly.run_nightly(
        spark, data_dir, changes, uploads, new_scratch_path(spark, "nightly")
    )


def posting_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full postings feed into a new ledger and return its items."""
    return loading.close_postings(
        spark, data_dir, new_scratch_path(spark, "closed-days")
    )


def dated_rows_bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the daily user reports in two incremental loads, split by creation time."""
    reports = read_table(spark, data_dir, USER_REPORTS)
    output_path = new_scratch_path(spark, "appended-rows")
    in_first_load = F.col("created") < timestamp_ntz_lit(FIRST_LOAD)
    flat.append_rows(
        reports.where(in_first_load), output_path, USER_REPORTS, FIRST_LOAD
    )
    return flat.append_rows(
        reports.where(~in_first_load), output_path, USER_REPORTS, SECOND_LOAD
    )


def dated_rows_range_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the daily user reports by date range and summarize each partition."""
    reports = read_table(spark, data_dir, USER_REPORTS)
    output_path = new_scratch_path(spark, "ranged-rows")
    partitioned = flat.store_by_range(reports, output_path, USER_REPORTS, RANGE_BOUNDS)
    return partitioned.groupBy(flat.RANGE_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("target_date").alias("first_date"),
        F.max("target_date").alias("last_date"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("amount").alias("total_amount"),
    )

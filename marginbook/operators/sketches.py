"""Approximate aggregations using mergeable sketches: one pass, with a bounded shuffle size."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.dates import month_label, month_start
from marginbook.operators.entries import booked_items
from marginbook.operators.profit import union_reports
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import ORG_KEY

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# HyperLogLog with 2**14 registers has a standard error of 0.8 percent.
SKETCH_BITS = 14


def estimate_amount_quantiles(ledger: Ledger, accuracy: int = 5_000) -> DataFrame:
    """Estimate item amount quantiles per side, title and month, within ``1/accuracy`` rank error."""
    estimates = F.percentile_approx("amount", list(QUANTILES.values()), accuracy)
    monthly = (
        ledger.both_sides(booked_items)
        .groupBy("side", "title_id", month_start().alias("month"))
        .agg(F.count("*").alias("item_count"), estimates.alias("estimates"))
    )
    return monthly.select(
        "side",
        "title_id",
        month_label("month").alias("target_month"),
        "item_count",
        *[
            F.col("estimates")[index].alias(name)
            for index, name in enumerate(QUANTILES)
        ],
    )


def active_orgs(ledger: Ledger, until: date, days: int = 30) -> DataFrame:
    """Count reports and estimate distinct companies and orgs over a trailing ``days``-day window.

    Returns one row per reported day. HyperLogLog sketches are built once per day and merged per window.
    """
    daily_sketches = (
        union_reports(ledger)
        .where(F.col("target_date") <= until)
        .groupBy("target_date")
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg("company_id", SKETCH_BITS).alias("companies"),
            F.hll_sketch_agg(F.xxhash64(*ORG_KEY), SKETCH_BITS).alias("orgs"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    )
    rolling_counts = daily_sketches.groupBy(
        F.date_add("target_date", "age").alias("target_date")
    ).agg(
        F.sum("reports").alias("report_count"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("active_companies"),
        F.hll_sketch_estimate(F.hll_union_agg("orgs")).alias("active_orgs"),
        F.min("age").alias("days_since_report"),
    )
    return rolling_counts.where("days_since_report = 0").drop("days_since_report")


def find_heavy_hitter_companies(
    postings: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find companies with about ``min_share`` or more of a warehouse's rows, including duplicates.

    A frequent-items sketch bounds each count's error to a quarter of ``min_share``, so every
    company at or above ``min_share`` is returned, and none below half of it.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, got {min_share}")
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("company_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        postings.dropna(subset=ORG_KEY)
        .groupBy("warehouse_base_id")
        .agg(F.count("*").alias("warehouse_rows"), top_k.alias("frequent"))
        .select("*", F.inline("frequent").alias("company_id", "estimated_rows"))
        .where(F.col("estimated_rows") >= F.col("warehouse_rows") * min_share * 0.75)
        .select("warehouse_base_id", "company_id", "warehouse_rows", "estimated_rows")
    )

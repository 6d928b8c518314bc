"""Hourly business-wide alert levels, computed from the postings received as of each hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.dates import DAYS_PER_WEEK, date_of, hour_start
from marginbook.functions.grades import (
    DEFAULT_THRESHOLDS,
    QUALITY_LIMITS,
    AlertThresholds,
    alert_level,
)
from marginbook.functions.money import to_money, null_to_zero, safe_divide
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY

NO_DATA = "NO_DATA"
MAX_FEED_IDLE_HOURS = QUALITY_LIMITS["delay"].warning


def seen_from(received_column: str = "received_at") -> Column:
    """Round the arrival time up to the hour, when the row first becomes visible to a check."""
    return hour_start(
        F.col(received_column) + F.lit(timedelta(hours=1, microseconds=-1))
    )


def grade_hours(
    checks: DataFrame,
    profit_deltas: DataFrame,
    arrivals: DataFrame,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the trailing 7-day alert level and ``feed_silent`` flag per hourly ``check_time``.

    ``profit_deltas`` holds increments to each org-day's ``profit_amount``, and ``arrivals`` holds
    any feed rows. Both need a ``seen_from`` column. Every org with a posting contributes seven
    days, with missing days counted as 0. A check that finds no orgs is ``NO_DATA``.
    """
    running_window = Window.partitionBy(*ORG_DAY_KEY).orderBy("seen_from")
    # Rows per org are bounded by the calendar, so one shuffle by org serves all but the last step.
    profit_versions = (
        profit_deltas.repartition(*ORG_KEY)
        .groupBy(*ORG_DAY_KEY, "seen_from")
        .agg(F.sum("profit_amount").alias("added"))
        .select(
            *ORG_DAY_KEY,
            "seen_from",
            F.lead("seen_from").over(running_window).alias("revised_at"),
            to_money(F.sum("added").over(running_window)).alias("profit"),
        )
    )
    check_date = date_of("check_time")
    lookback_dates = checks.withColumn(
        "target_date",
        F.explode(F.sequence(F.date_sub(check_date, DAYS_PER_WEEK - 1), check_date)),
    )
    org_stats = (
        profit_versions.join(F.broadcast(lookback_dates), "target_date")
        .where(
            "seen_from <= check_time AND (revised_at IS NULL OR check_time < revised_at)"
        )
        .groupBy(*ORG_KEY, "check_time")
        .agg(
            F.sum("profit").alias("total"),
            F.least(F.min("profit"), F.when(F.count("*") < DAYS_PER_WEEK, 0)).alias(
                "lowest"
            ),
        )
    )
    business_stats = org_stats.groupBy("check_time").agg(
        F.count("*").alias("orgs"),
        F.sum("total").alias("total"),
        F.min("lowest").alias("lowest"),
    )

    covered_hours = [
        F.col("seen_from") + F.lit(timedelta(hours=offset))
        for offset in range(MAX_FEED_IDLE_HOURS)
    ]
    active_feed_hours = arrivals.select(
        F.explode(F.array(*covered_hours)).alias("check_time")
    ).distinct()
    org_days = F.col("orgs") * DAYS_PER_WEEK
    level = F.when(org_days > 0, alert_level("total", org_days, "lowest", thresholds))
    return (
        checks.join(business_stats, "check_time", "left")
        .join(active_feed_hours.withColumn("lively", F.lit(True)), "check_time", "left")
        .select(
            "check_time",
            null_to_zero("orgs").alias("org_count"),
            safe_divide("total", org_days).alias("avg_profit"),
            to_money("lowest").alias("min_profit"),
            level.otherwise(NO_DATA).alias("alert_level"),
            F.isnull("lively").alias("feed_silent"),
        )
    )

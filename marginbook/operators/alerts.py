"""Alert levels over trailing windows of profit, per org and for the business as a whole.

All functions take daily profit: one row per org and reported day. Days without a row count as 0.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.frames import union_by_name
from marginbook.functions.dates import DAYS_PER_WEEK
from marginbook.functions.grades import (
    DEFAULT_THRESHOLDS,
    NORMAL,
    AlertThresholds,
    alert_level,
    classify_change,
)
from marginbook.functions.money import (
    to_money,
    null_to_zero,
    percent_change,
    safe_divide,
    sum_or_zero,
    total,
)
from marginbook.operators.series import (
    group_consecutive_days,
    extend_days,
    streak_aggregates,
    trailing_window,
)
from marginbook.periods import Period
from marginbook.sources.schemas import ORG_KEY

GRADE_COLUMNS = ["avg_profit", "min_profit", "alert_level"]
MONDAY = 0


def compute_org_alerts(
    daily: DataFrame, until: date, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each org's alert level for days up to ``until`` with data in their 7-day window."""
    week_window = trailing_window(ORG_KEY, DAYS_PER_WEEK)
    zero_if_missing_days = F.when(F.count("*").over(week_window) < DAYS_PER_WEEK, 0)
    weekly_stats = extend_days(
        daily, ORG_KEY, ["profit_amount"], DAYS_PER_WEEK, until
    ).select(
        *ORG_KEY,
        F.col("target_date").alias("check_date"),
        F.sum("profit_amount").over(week_window).alias("total"),
        F.least(F.min("profit_amount").over(week_window), zero_if_missing_days).alias(
            "min_profit"
        ),
    )
    return weekly_stats.select(
        *ORG_KEY,
        "check_date",
        safe_divide("total", F.lit(DAYS_PER_WEEK)).alias("avg_profit"),
        "min_profit",
        alert_level("total", F.lit(DAYS_PER_WEEK), "min_profit", thresholds).alias(
            "alert_level"
        ),
    )


def compute_alert_episodes(alerts: DataFrame, today: date) -> DataFrame:
    """Group ``compute_org_alerts`` rows into streaks of days at the same non-NORMAL level."""
    raised_alerts = alerts.where(F.col("alert_level") != NORMAL)
    episodes = group_consecutive_days(
        raised_alerts, [*ORG_KEY, "alert_level"], "check_date"
    ).agg(
        *streak_aggregates("check_date"), F.min("avg_profit").alias("lowest_avg_profit")
    )
    is_ongoing = (F.col("end_date") == today).alias("ongoing")
    return episodes.select(
        *ORG_KEY,
        "start_date",
        "end_date",
        "alert_level",
        "day_count",
        "lowest_avg_profit",
        is_ongoing,
    )


def compute_week_over_week(daily: DataFrame, until: date) -> DataFrame:
    """Compare each org's last seven days with the prior seven, whenever either window has data."""
    weekly_totals = extend_days(
        daily, ORG_KEY, ["profit_amount"], 2 * DAYS_PER_WEEK, until
    ).select(
        *ORG_KEY,
        F.col("target_date").alias("check_date"),
        F.sum("profit_amount")
        .over(trailing_window(ORG_KEY, DAYS_PER_WEEK))
        .alias("current"),
        null_to_zero(
            F.sum("profit_amount").over(
                trailing_window(ORG_KEY, DAYS_PER_WEEK, back=DAYS_PER_WEEK)
            )
        ).alias("previous"),
    )
    return weekly_totals.select(
        *ORG_KEY,
        "check_date",
        safe_divide("current", F.lit(DAYS_PER_WEEK)).alias("current_avg"),
        safe_divide("previous", F.lit(DAYS_PER_WEEK)).alias("previous_avg"),
        percent_change("current", "previous").alias("change_pct"),
        classify_change("current", "previous").alias("verdict"),
    )


def compute_business_window_stats(
    daily: DataFrame, window_lengths: Collection[int]
) -> DataFrame:
    """Aggregate profit across orgs over the ``period_days`` days ending on each ``check_date``.

    An org with any row in a window contributes every day of that window. Each org is counted once,
    via its latest row in the window, and a row stays the latest until the org's next row enters.
    This allows pre-aggregating by day, so only those few aggregates are exploded for each window.
    """
    next_date = F.lead("target_date").over(
        Window.partitionBy(*ORG_KEY).orderBy("target_date")
    )
    days_as_latest = F.least(
        F.datediff(next_date, "target_date"), F.lit(max(window_lengths))
    )
    daily_stats = (
        daily.withColumn("days_as_last", days_as_latest)
        .groupBy("target_date", "days_as_last")
        .agg(
            F.count("*").alias("orgs"),
            F.sum("profit_amount").alias("profit"),
            F.max("profit_amount").alias("highest"),
            F.min("profit_amount").alias("lowest"),
        )
        .withColumn("period_days", F.explode(F.lit(sorted(set(window_lengths)))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("period_days") - 1)))
    )
    org_count = sum_or_zero("orgs", F.col("age") < F.col("days_as_last"))
    org_days = org_count * F.col("period_days")
    zero_if_missing_days = F.when(F.sum("orgs") < org_days, 0)
    return daily_stats.groupBy(
        F.date_add("target_date", "age").alias("check_date"), "period_days"
    ).agg(
        org_count.alias("org_count"),
        org_days.alias("org_days"),
        total("profit").alias("total_profit"),
        safe_divide(F.sum("profit"), org_days).alias("avg_profit"),
        F.greatest(F.max("highest"), zero_if_missing_days).alias("max_profit"),
        F.least(F.min("lowest"), zero_if_missing_days).alias("min_profit"),
    )


def compute_business_alerts(
    daily: DataFrame, until: date, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the overall alert level for days up to ``until`` with data in their 7-day window."""
    weekly_stats = compute_business_window_stats(
        daily.where(F.col("target_date") <= until), [DAYS_PER_WEEK]
    )
    level = alert_level("total_profit", F.col("org_days"), "min_profit", thresholds)
    alerts = weekly_stats.where(F.col("check_date") <= until).withColumn(
        "alert_level", level
    )
    return alerts.select("check_date", "org_count", *GRADE_COLUMNS)


def weekly_comparison(daily: DataFrame, period: Period) -> DataFrame:
    """Compare mean profit per org-day for the week ending on each Monday with the prior week."""
    weekly_stats = compute_business_window_stats(daily, [DAYS_PER_WEEK]).withColumn(
        "back", F.explode(F.lit([0, DAYS_PER_WEEK]))
    )
    weekly_stats = weekly_stats.withColumn("run_date", F.date_add("check_date", "back"))
    calendar = daily.sparkSession.range(1, numPartitions=1).select(
        F.explode(period.dates()).alias("run_date")
    )
    is_run_date = period.contains("run_date") & (F.weekday("run_date") == MONDAY)

    def build_week_aggregates(prefix: str, offset_days: int) -> list[Column]:
        metrics = {"total": "total_profit", "avg": "avg_profit", "orgs": "org_count"}
        return [
            F.max(F.when(F.col("back") == offset_days, F.col(column))).alias(
                f"{prefix}_{metric}"
            )
            for metric, column in metrics.items()
        ]

    by_monday = (
        union_by_name([weekly_stats, calendar]).where(is_run_date).groupBy("run_date")
    )
    # Cross-multiply so that the two means are compared without rounding error.
    current = F.col("current_total") * F.col("previous_orgs")
    previous = F.col("previous_total") * F.col("current_orgs")
    return by_monday.agg(
        *build_week_aggregates("current", 0),
        *build_week_aggregates("previous", DAYS_PER_WEEK),
    ).select(
        "run_date",
        F.weekofyear("run_date").alias("iso_week"),
        to_money(null_to_zero("current_total")).alias("current_total"),
        "current_avg",
        "previous_avg",
        percent_change(current, previous).alias("change_pct"),
        classify_change(current, previous).alias("verdict"),
    )


def run_summaries(
    daily: DataFrame,
    runs: Collection[tuple[date, int]],
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return a business-wide summary and status for each (run date, number of days) in ``runs``."""
    run_structs = [
        F.struct(F.lit(run_date).alias("run_date"), F.lit(days).alias("period_days"))
        for run_date, days in runs
    ]
    runs_df = daily.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*run_structs))
    )
    window_stats = compute_business_window_stats(daily, {days for _, days in runs})
    window_stats = window_stats.withColumnRenamed("check_date", "run_date")
    status = (
        F.when(F.col("org_count").isNull(), "no_data")
        .when(
            F.col("total_profit") < F.col("org_days") * thresholds.warning_mean,
            "warning",
        )
        .otherwise("success")
    )
    return runs_df.join(window_stats, runs_df.columns, "left").select(
        *runs_df.columns,
        null_to_zero("org_count").alias("org_count"),
        "total_profit",
        "avg_profit",
        "max_profit",
        "min_profit",
        status.alias("status"),
    )

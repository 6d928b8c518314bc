"""Alerts, comparisons and digests for the notification outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import new_scratch_path
from marginbook.functions.wording import RUN_TIME
from marginbook.jobs import notifications
from marginbook.operators import alerts
from marginbook.operators.notifications import explode_message_fields
from marginbook.operators.profit import daily_profit
from marginbook.operators.scopes import WHOLE_BUSINESS, get_first_scopes
from marginbook.plans.defaults import DAILY_HISTORY, MONTH_TO_DATE, THIS_QUARTER, TODAY
from marginbook.sources.lake import open_ledger


def trend_digest_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the 30-day trend digest and return the metrics in the queued message."""
    output_path = new_scratch_path(spark, "trend-digest")
    message = notifications.queue_trend_digest(spark, data_dir, output_path, TODAY)
    return explode_message_fields(message).where(F.col("title") != RUN_TIME)


def period_digest_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a month-to-date digest for each org and return its text content."""
    output_path = new_scratch_path(spark, "period-digests")
    return notifications.queue_period_digests(
        spark, data_dir, output_path, MONTH_TO_DATE.start, TODAY
    )


def scheduled_summary_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill this quarter's workday and monthly summaries."""
    output_path = new_scratch_path(spark, "summaries")
    return notifications.run_due_summaries(
        spark, data_dir, output_path, THIS_QUARTER.start, TODAY
    )


def weekly_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a business-wide week-over-week comparison for each Monday."""
    output_path = new_scratch_path(spark, "weekly-comparison")
    return notifications.compare_weeks(
        spark, data_dir, output_path, DAILY_HISTORY.start, TODAY
    )


def profit_alert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the business-wide seven-day alert level for each day and queue any alerts."""
    return notifications.check_profit_alerts(
        spark, data_dir, new_scratch_path(spark, "alerts"), TODAY
    )


def org_profit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day alert level per org and day."""
    return alerts.compute_org_alerts(daily_profit(open_ledger(spark, data_dir)), TODAY)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each org's daily alerts into episodes, so each episode needs only one notification."""
    return alerts.compute_alert_episodes(org_profit_alerts(spark, data_dir), TODAY)


def org_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the seven-day mean profit with that of the previous seven days, per org and day."""
    return alerts.compute_week_over_week(
        daily_profit(open_ledger(spark, data_dir)), TODAY
    )


def scoped_period_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a month-to-date digest for each scope.

    The scopes are the whole business, the first company, the first warehouse, and that company and
    warehouse combined.
    """
    scopes = [WHOLE_BUSINESS, *get_first_scopes(open_ledger(spark, data_dir))]
    output_path = new_scratch_path(spark, "scoped-digests")
    start = MONTH_TO_DATE.start
    return notifications.queue_scoped_digests(
        spark, data_dir, output_path, start, TODAY, scopes
    )

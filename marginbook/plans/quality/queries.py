"""Data quality audits, scorecards and reconciliations."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import new_scratch_path
from marginbook.jobs.audits import run_daily_audits
from marginbook.operators import audits, quality, reconciliation
from marginbook.operators.profit import daily_profit
from marginbook.plans.defaults import (
    FEED_HISTORY,
    LAST_30_DAYS,
    MONTH_TO_DATE,
    SNAPSHOT_TIME,
    TODAY,
)
from marginbook.sources.lake import open_ledger
from marginbook.sources.schemas import ITEM_CHANGES, LEDGER_TABLES, POSTINGS, UPLOADS
from marginbook.sources.tables import read_table


def _load_ledger_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    ledger = open_ledger(spark, data_dir)
    return {name: ledger.table(name) for name in LEDGER_TABLES}


def _load_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw_tables = {
        name: read_table(spark, data_dir, name)
        for name in (POSTINGS, UPLOADS, ITEM_CHANGES)
    }
    return _load_ledger_tables(spark, data_dir) | raw_tables


def business_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated reports, negative amounts, and amounts not equal to quantity * price."""
    return open_ledger(spark, data_dir).both_sides(
        partial(audits.broken_rules, today=TODAY)
    )


def loss_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find org-days with negative sales, negative cost or a loss."""
    return audits.loss_days(daily_profit(open_ledger(spark, data_dir)))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales and cost items whose amount is negative or exceeds one million yen."""
    return open_ledger(spark, data_dir).both_sides(audits.abnormal_items)


def repeated_item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate items and the amount by which they would overstate their report."""
    return open_ledger(spark, data_dir).both_sides(audits.repeated_items)


def closed_period_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports and items written more than a year after their business day."""
    return open_ledger(spark, data_dir).both_sides(audits.edits_after_close)


def one_sided_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales reports with no matching cost report, and vice versa."""
    return audits.find_unmatched_reports(open_ledger(spark, data_dir))


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates in the last 30 days with no report for an active org and title."""
    return audits.find_missing_days(open_ledger(spark, data_dir), LAST_30_DAYS)


def daily_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and missing sides per date, starting seven days ago.

    The date filter has no upper bound, so mistyped future dates are included.
    """
    is_recent = F.col("target_date") >= TODAY - timedelta(days=7)
    return quality.compute_daily_quality(open_ledger(spark, data_dir).where(is_recent))


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ledger: table sizes, plus recent rows, orgs and date range for the reports."""
    return quality.profile_tables(
        open_ledger(spark, data_dir), TODAY - timedelta(days=30)
    )


def feed_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's incoming postings on latency, missing values, outliers and duplicates."""
    return quality.build_feed_scorecard(read_table(spark, data_dir, POSTINGS))


def ledger_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each side of the ledger on freshness, missing days, outliers and duplicate items."""
    return quality.build_ledger_scorecard(
        open_ledger(spark, data_dir), LAST_30_DAYS, SNAPSHOT_TIME
    )


def feed_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed amounts with ledger amounts per side, org and day."""
    postings = read_table(spark, data_dir, POSTINGS)
    return reconciliation.reconcile_feed_with_ledger(
        postings, open_ledger(spark, data_dir), FEED_HISTORY
    )


def legacy_fanout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare this month's correct amounts with legacy ones inflated by sales/cost join fan-out."""
    return reconciliation.compare_fan_out_profit(
        open_ledger(spark, data_dir).between(MONTH_TO_DATE)
    )


def late_booking_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how items booked after the monthly report changed each company's completed months."""
    completed_months = open_ledger(spark, data_dir).where(
        F.col("target_date") < MONTH_TO_DATE.start
    )
    return reconciliation.compute_late_booking_impact(completed_months)


def daily_audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily audits as of each day this month, and count rows checked and issues found."""
    output_path = new_scratch_path(spark, "daily-audits")
    return run_daily_audits(spark, data_dir, output_path, MONTH_TO_DATE.start, TODAY)

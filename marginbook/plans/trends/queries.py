"""Daily time series, trend statistics and rankings per org."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import new_scratch_path
from marginbook.jobs import exports, reports
from marginbook.operators import ranking, series, trends
from marginbook.operators.profit import PROFIT_COLUMNS, daily_profit
from marginbook.plans.defaults import LAST_30_DAYS, LAST_90_DAYS, LAST_YEAR, TODAY
from marginbook.sources.lake import open_ledger
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY


def profit_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each org's zero-filled 30-day series with its total, mean, and min and max by date."""
    return reports.write_trend_report(
        spark, data_dir, new_scratch_path(spark, "trend-report"), TODAY
    )


def trend_overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the last 30 days across all orgs: total, mean per org-day, best and worst day."""
    ledger = open_ledger(spark, data_dir)
    return trends.compute_overall_stats(
        trends.trend_stats(trends.build_org_series(ledger, LAST_30_DAYS), ledger)
    )


def trend_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each org's 30-day series and statistics as a JSON document, and read them back."""
    output_path = new_scratch_path(spark, "json-export")
    return exports.export_trend_json(
        spark, data_dir, output_path, LAST_30_DAYS.start, LAST_30_DAYS.end
    )


def trend_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each org's last 30 days to coordinates and markers on a chart of 60 by 15 cells."""
    series_df = trends.build_org_series(open_ledger(spark, data_dir), LAST_30_DAYS)
    return trends.compute_chart_points(series_df, LAST_30_DAYS)


def org_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year of gap-filled daily profit for every org active during that year."""
    return trends.build_org_series(open_ledger(spark, data_dir), LAST_YEAR)


def org_latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each org's ten most recent days with a report, with no lookback limit."""
    daily_df = daily_profit(
        open_ledger(spark, data_dir).where(F.col("target_date") <= TODAY)
    )
    return series.get_latest_days(daily_df, ORG_KEY, 10).select(
        *ORG_DAY_KEY, "day_no", *PROFIT_COLUMNS
    )


def profit_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each org's daily profit over the last 90 days."""
    daily_df = daily_profit(open_ledger(spark, data_dir).between(LAST_90_DAYS))
    return trends.fit_trend(daily_df, LAST_90_DAYS)


def profit_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days in the last 90 whose profit is an outlier for their org."""
    return trends.find_anomalous_days(
        daily_profit(open_ledger(spark, data_dir).between(LAST_90_DAYS))
    )


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each org's streaks of two or more consecutive days with a loss."""
    return trends.find_loss_streaks(daily_profit(open_ledger(spark, data_dir)))


def org_profit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orgs by profit over the last 30 days, with their share and cumulative share."""
    return ranking.compute_profit_share(open_ledger(spark, data_dir), LAST_30_DAYS)


def top_profit_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most profitable orgs over the last 30 days."""
    return ranking.get_top_orgs(
        ranking.compute_org_totals(open_ledger(spark, data_dir).between(LAST_30_DAYS))
    )


def top_orgs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most profitable orgs for each month."""
    return ranking.get_monthly_top_orgs(open_ledger(spark, data_dir))

"""Approximate aggregations, forecasting and clustering."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from marginbook.frames import new_scratch_path
from marginbook.functions.dates import DAYS_PER_WEEK
from marginbook.jobs import forecasts
from marginbook.models import costs, limits, sales, segments
from marginbook.operators import sketches, words
from marginbook.periods import Period
from marginbook.plans.defaults import LAST_30_DAYS, LAST_YEAR, MONTH_TO_DATE, TODAY
from marginbook.sources.lake import open_ledger
from marginbook.sources.schemas import DOCUMENTS, POSTINGS
from marginbook.sources.tables import read_table


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of item amounts per title and month."""
    return sketches.estimate_amount_quantiles(open_ledger(spark, data_dir))


def approx_active_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 30-day count of active companies and orgs for each report date."""
    return sketches.active_orgs(open_ledger(spark, data_dir), TODAY)


def approx_busiest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: companies with roughly 1% or more of a warehouse's postings."""
    return sketches.find_heavy_hitter_companies(read_table(spark, data_dir, POSTINGS))


def adaptive_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item amount thresholds per warehouse and title by iterative three-sigma clipping."""
    return limits.compute_sigma_clipped_limits(open_ledger(spark, data_dir))


def smoothed_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day sales for each recently active org.

    Uses exponential smoothing over up to a year of daily sales.
    """
    return sales.forecast_exponential_smoothing(
        open_ledger(spark, data_dir), LAST_YEAR, LAST_30_DAYS
    )


def sales_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weekday sales model with the last two weeks held out, then forecast those weeks."""
    train_end = TODAY - timedelta(weeks=2)
    return forecasts.train_sales_model(
        spark, data_dir, new_scratch_path(spark, "sales-model"), train_end
    )


def missing_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate this month's daily cost from sales and compare it with the cost booked so far."""
    return costs.estimate_costs(open_ledger(spark, data_dir), MONTH_TO_DATE)


def org_rhythm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orgs into four segments by day-of-week sales share over the last 13 weeks."""
    return segments.cluster_by_weekday_shares(
        open_ledger(spark, data_dir), Period.last_days(TODAY, 13 * DAYS_PER_WEEK)
    )


def item_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train per-company item profiles and compute an anomaly score for every item."""
    model_path = new_scratch_path(spark, "item-profiles")
    forecasts.train_item_profiles(spark, data_dir, model_path)
    return forecasts.score_ledger_items(spark, data_dir, model_path)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents table."""
    return words.count_words(read_table(spark, data_dir, DOCUMENTS))

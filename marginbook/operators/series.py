"""Helpers for daily time series with at most one row per key and date.

Series length is bounded by the number of days, so per-key window partitions stay small at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from marginbook.periods import Period

DATE_COLUMN = "target_date"


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], period: Period
) -> DataFrame:
    """Fill date gaps so that every series present in the period has a row for each day.

    Added rows have 0 in all ``measures`` and ``is_filled`` set to true. Each row is exploded over
    the gap that follows it, which avoids a join to a calendar table.
    """
    date_window = Window.partitionBy(*keys).orderBy(DATE_COLUMN)
    start = F.when(
        F.lag(DATE_COLUMN).over(date_window).isNull(), F.lit(period.start)
    ).otherwise(F.col(DATE_COLUMN))
    end = F.coalesce(
        F.date_sub(F.lead(DATE_COLUMN).over(date_window), 1), F.lit(period.end)
    )
    return _explode_date_range(df.where(period.contains()), keys, measures, start, end)


def extend_days(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], days: int, until: date
) -> DataFrame:
    """Zero-fill missing dates up to ``until`` whose trailing ``days``-day window contains data."""
    date_window = Window.partitionBy(*keys).orderBy(DATE_COLUMN)
    day_before_next = F.date_sub(F.lead(DATE_COLUMN).over(date_window), 1)
    end = F.least(day_before_next, F.date_add(DATE_COLUMN, days - 1), F.lit(until))
    return _explode_date_range(
        df.where(F.col(DATE_COLUMN) <= until), keys, measures, F.col(DATE_COLUMN), end
    )


def _explode_date_range(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    start: Column,
    end: Column,
) -> DataFrame:
    date_ranges = df.select(
        *keys, DATE_COLUMN, *measures, start.alias("first"), end.alias("last")
    )
    is_filled = F.col("day") != F.col(DATE_COLUMN)
    return date_ranges.withColumn("day", F.explode(F.sequence("first", "last"))).select(
        *keys,
        F.col("day").alias(DATE_COLUMN),
        *[F.when(is_filled, 0).otherwise(F.col(name)).alias(name) for name in measures],
        is_filled.alias("is_filled"),
    )


def trailing_window(keys: Sequence[str], days: int, back: int = 0) -> WindowSpec:
    """Return a range window of ``days`` calendar days ending ``back`` days before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(DATE_COLUMN))
        .rangeBetween(1 - days - back, -back)
    )


def group_consecutive_days(
    df: DataFrame, keys: Sequence[str], date_col: str = DATE_COLUMN
) -> GroupedData:
    """Group rows into streaks of consecutive calendar days per key."""
    # Gaps and islands: date minus row number is constant within a streak, so it identifies the streak.
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return df.withColumn("run", F.date_sub(date_col, row_num)).groupBy(*keys, "run")


def streak_aggregates(date_col: str = DATE_COLUMN) -> list[Column]:
    """Return aggregate expressions for a streak's ``start_date``, ``end_date`` and ``day_count``."""
    return [
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
        F.count("*").cast("int").alias("day_count"),
    ]


def get_latest_days(df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the latest ``count`` rows per series, numbered from 1 in ``day_no``, oldest first."""
    series_window = Window.partitionBy(*keys)
    recency_rank = F.row_number().over(series_window.orderBy(F.desc(DATE_COLUMN)))
    latest = df.withColumn("age", recency_rank).where(F.col("age") <= count)
    return latest.withColumn(
        "day_no", F.row_number().over(series_window.orderBy(DATE_COLUMN))
    ).drop("age")


def with_median(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the per-series median of a decimal column. Unlike Spark's ``median``, it stays exact."""
    ordered_window = Window.partitionBy(*keys).orderBy(column)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_middle_row = (
        F.abs(
            F.row_number().over(ordered_window) * 2 - F.count("*").over(full_window) - 1
        )
        <= 1
    )
    with_middle_values = df.withColumn(output_col, F.when(is_middle_row, F.col(column)))
    median = (
        F.min(output_col).over(full_window) + F.max(output_col).over(full_window)
    ) * Decimal("0.5")
    return with_middle_values.withColumn(output_col, median)

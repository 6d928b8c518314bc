"""Daily profit trends per org: statistics, charts, regression, anomalies and loss streaks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import to_money, safe_divide, total
from marginbook.operators.profit import (
    AMOUNT_COLUMNS,
    NAME_SORT_COLUMNS,
    NAMES,
    daily_profit,
    with_org_names,
)
from marginbook.operators.series import (
    group_consecutive_days,
    fill_missing_days,
    streak_aggregates,
    with_median,
)
from marginbook.periods import Period
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY

MIN_MAX_COLUMNS = ["max_profit", "max_date", "min_profit", "min_date"]
STATS_COLUMNS = ["days_count", "total_profit", "avg_profit", *MIN_MAX_COLUMNS]
# The same statistics, in the field order of exported documents.
DOCUMENT_STATS_COLUMNS = [
    "max_profit",
    "min_profit",
    "avg_profit",
    "total_profit",
    "max_date",
    "min_date",
    "days_count",
]

# Chart markers for positive, zero and negative profit.
GAIN, ZERO, LOSS = "●", "○", "▼"
# Y-axis padding as a fraction of the data range, and the axis limit in yen for an all-zero series.
AXIS_PADDING = Decimal("0.1")
DEFAULT_AXIS_LIMIT = 100

# Scale factor and recommended threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MAD_SCALE = Decimal("0.6745")
ANOMALY_THRESHOLD = Decimal("3.5")


def build_org_series(ledger: Ledger, period: Period) -> DataFrame:
    """Build a zero-filled daily profit series for each org with a report in the period."""
    return fill_missing_days(
        daily_profit(ledger.between(period)), ORG_KEY, AMOUNT_COLUMNS, period
    )


def _series_stats() -> list[Column]:
    profit = F.col("profit_amount")
    return [
        F.count("*").cast("int").alias("days_count"),
        total(profit).alias("total_profit"),
        safe_divide(F.sum(profit), F.count("*")).alias("avg_profit"),
        F.max(profit).alias("max_profit"),
        F.min_by("target_date", F.struct(-profit, "target_date")).alias("max_date"),
        F.min(profit).alias("min_profit"),
        F.min_by("target_date", F.struct(profit, "target_date")).alias("min_date"),
    ]


def trend_stats(series: DataFrame, ledger: Ledger) -> DataFrame:
    """Return each org's names and total, mean, max and min profit, with the first date of each extreme."""
    stats = series.groupBy(*ORG_KEY).agg(*_series_stats())
    return with_org_names(stats, ledger).select(*ORG_KEY, *NAMES, *STATS_COLUMNS)


def build_trend_documents(series: DataFrame, ledger: Ledger) -> DataFrame:
    """Build one row per org with its names, a date-sorted ``data`` array and a ``stats`` struct."""
    daily_records = F.sort_array(
        F.collect_list(F.struct("target_date", *AMOUNT_COLUMNS))
    ).alias("data")
    per_org = with_org_names(
        series.groupBy(*ORG_KEY).agg(daily_records, *_series_stats()), ledger
    )
    return per_org.select(
        *ORG_KEY, *NAMES, "data", F.struct(*DOCUMENT_STATS_COLUMNS).alias("stats")
    )


def compute_overall_stats(stats: DataFrame) -> DataFrame:
    """Aggregate ``trend_stats`` into one row, or no rows if there are no orgs.

    The mean is per org and day. Ties for max or min profit are broken by org name order.
    """
    return stats.agg(
        F.count("*").alias("org_count"),
        total("total_profit").alias("total_profit"),
        safe_divide(F.sum("total_profit"), F.sum("days_count")).alias("avg_profit"),
        F.max("max_profit").alias("max_profit"),
        F.min_by("max_date", F.struct(-F.col("max_profit"), *NAME_SORT_COLUMNS)).alias(
            "max_date"
        ),
        F.min("min_profit").alias("min_profit"),
        F.min_by("min_date", F.struct("min_profit", *NAME_SORT_COLUMNS)).alias(
            "min_date"
        ),
    ).where("org_count > 0")


def compute_chart_points(
    series: DataFrame, period: Period, width: int = 60, height: int = 15
) -> DataFrame:
    """Compute chart coordinates for each day of a gap-filled series, scaled per org; row 0 is the top."""
    if width < 1 or height < 1:
        raise ValueError(f"a chart needs a positive size, got {width} by {height}")
    profit = F.col("profit_amount")
    org_window = Window.partitionBy(*ORG_KEY)
    low, high = F.col("low"), F.col("high")
    padding = (
        F.when(high > low, (high - low) * AXIS_PADDING)
        .when(high != 0, F.abs(high) * AXIS_PADDING)
        .otherwise(DEFAULT_AXIS_LIMIT)
    )
    profit_bounds = {
        "low": F.min(profit).over(org_window),
        "high": F.max(profit).over(org_window),
    }
    axis_bounds = {"axis_low": low - padding, "axis_high": high + padding}
    axis_bounds = {
        name: bound.cast("decimal(25,4)") for name, bound in axis_bounds.items()
    }

    def to_cell_index(offset: Column, span: Column, num_cells: int) -> Column:
        return F.call_function("div", offset * (num_cells - 1), span).cast("int")

    axis_high = F.col("axis_high")
    axis_low = F.col("axis_low")
    last_day_index = period.days - 1
    x_pos = (
        to_cell_index(period.position(), F.lit(last_day_index), width)
        if last_day_index
        else F.lit(width // 2)
    )
    return (
        series.withColumns(profit_bounds)
        .withColumns(axis_bounds)
        .select(
            *ORG_DAY_KEY,
            profit,
            *axis_bounds,
            x_pos.alias("x_pos"),
            to_cell_index(axis_high - profit, axis_high - axis_low, height).alias(
                "y_pos"
            ),
            F.when(profit > 0, GAIN)
            .when(profit < 0, LOSS)
            .otherwise(ZERO)
            .alias("symbol"),
        )
    )


def fit_trend(daily: DataFrame, period: Period) -> DataFrame:
    """Fit a least-squares regression of profit on day index per org, treating missing days as 0.

    Zero-profit days add nothing to the regression sums, so no gap filling is needed. The sums are
    exact, so a flat series has a slope of exactly zero.
    """
    num_days = period.days
    profit = F.col("profit_amount")
    # Centre the day index on the period's midpoint, doubled so that it stays an integer.
    centred_day = period.position() * 2 - (num_days - 1)
    day_sum_of_squares = (num_days**3 - num_days) // 3
    regression_sums = (
        daily.where(period.contains())
        .groupBy(*ORG_KEY)
        .agg(
            total(profit).alias("level"),
            F.sum(profit * centred_day).alias("tilt"),
            F.sum(profit * profit).alias("squares"),
        )
    )
    sum_xy = F.col("tilt")
    slope = F.coalesce(safe_divide(sum_xy * 2, F.lit(day_sum_of_squares)), F.lit(0.0))
    total_sum_of_squares = (
        F.col("squares") * num_days - F.col("level") * F.col("level")
    ).cast("double") / num_days
    return regression_sums.select(
        *ORG_KEY,
        slope.alias("slope"),
        (safe_divide("level", F.lit(num_days)) - slope * (num_days - 1) / 2).alias(
            "intercept"
        ),
        safe_divide(F.pow(sum_xy, 2), total_sum_of_squares * day_sum_of_squares).alias(
            "r_squared"
        ),
        F.when(sum_xy > 0, "rising")
        .when(sum_xy < 0, "falling")
        .otherwise("flat")
        .alias("direction"),
    )


def find_anomalous_days(
    daily: DataFrame, min_days: int = 14, threshold: Decimal = ANOMALY_THRESHOLD
) -> DataFrame:
    """Find days whose profit has an absolute modified z-score above ``threshold`` within their org.

    Orgs with fewer than ``min_days`` days or a median absolute deviation (MAD) of zero are skipped.
    """
    df = daily.select(*ORG_DAY_KEY, "profit_amount")
    df = df.withColumn("day_count", F.count("*").over(Window.partitionBy(*ORG_KEY)))
    df = df.where(F.col("day_count") >= min_days)
    median_df = with_median(df, ORG_KEY, "profit_amount", "median")
    deviation = F.col("profit_amount") - F.col("median")
    mad_df = with_median(
        median_df.withColumn("distance", F.abs(deviation)), ORG_KEY, "distance", "mad"
    )
    mad = F.col("mad")
    return mad_df.where(
        (mad > 0) & (F.col("distance") * MAD_SCALE > mad * threshold)
    ).select(
        *ORG_DAY_KEY,
        "profit_amount",
        F.col("median").cast("double").alias("median_profit"),
        mad.cast("double").alias("mad"),
        safe_divide(deviation * MAD_SCALE, mad).alias("score"),
    )


def find_loss_streaks(daily: DataFrame, min_days: int = 2) -> DataFrame:
    """Find each org's streaks of at least ``min_days`` consecutive calendar days with negative profit."""
    profit = F.col("profit_amount")
    streaks = group_consecutive_days(daily.where(profit < 0), ORG_KEY).agg(
        *streak_aggregates(),
        to_money(F.sum(profit)).alias("total_profit"),
        F.min(profit).alias("worst_profit"),
        F.min_by("target_date", F.struct(profit, "target_date")).alias("worst_date"),
    )
    return streaks.where(F.col("day_count") >= min_days).drop("run")

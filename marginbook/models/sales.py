"""Forecast daily sales per org."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.dates import DAYS_PER_WEEK
from marginbook.functions.money import to_money, null_to_zero, safe_divide, total
from marginbook.operators.profit import report_totals
from marginbook.operators.series import extend_days
from marginbook.periods import Period
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY

SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Relative tolerance within which sums of squared errors (SSE) are treated as tied.
TIE_TOLERANCE = 1e-9


def daily_sales(ledger: Ledger, period: Period) -> DataFrame:
    """Return ``sales_amount`` for each org-day in the period that has a sales report."""
    reports = report_totals(ledger.between(period).sales).repartition(*ORG_KEY)
    return reports.groupBy(*ORG_DAY_KEY).agg(total("amount").alias("sales_amount"))


def _build_active_series(ledger: Ledger, history: Period, active: Period) -> DataFrame:
    """Return gap-filled sales from each org's first day in ``history``, for orgs seen in ``active``."""
    last_day = F.max("target_date").over(Window.partitionBy(*ORG_KEY))
    daily = daily_sales(ledger, history).withColumn("last_day", last_day)
    daily = daily.where(active.contains("last_day"))
    return extend_days(daily, ORG_KEY, ["sales_amount"], history.days, history.end)


def forecast_exponential_smoothing(
    ledger: Ledger,
    history: Period,
    active: Period,
    alphas: Sequence[float] = SMOOTHING_WEIGHTS,
) -> DataFrame:
    """Forecast next-day sales by exponential smoothing, using the best-fitting alpha for each org.

    Smoothing is a recurrence, so it runs as a fold over each org's array of at most
    ``history.days`` values. Ties are broken by the smallest alpha.
    """
    dated_sales = F.struct(
        "target_date", F.col("sales_amount").cast("double").alias("sales")
    )
    series = _build_active_series(ledger, history, active).groupBy(*ORG_KEY)
    series = series.agg(
        F.sort_array(F.collect_list(dated_sales))["sales"].alias("sales")
    )

    def fit(alpha: Column) -> Column:
        def make_state(level: Column, sse: Column) -> Column:
            return F.struct(
                alpha.alias("alpha"), level.alias("level"), sse.alias("squares")
            )

        def update_state(acc: Column, sales: Column) -> Column:
            error = sales - acc["level"]
            return make_state(
                acc["level"] + alpha * error, acc["squares"] + error * error
            )

        return F.aggregate(
            "sales", make_state(F.col("sales")[0], F.lit(0.0)), update_state
        )

    fits = series.select(
        *ORG_KEY,
        F.size("sales").alias("day_count"),
        F.transform(F.lit(list(alphas)), fit).alias("fits"),
    )
    sse_threshold = F.array_min("fits.squares") * (1 + TIE_TOLERANCE)
    best_fit = F.array_min(
        F.filter("fits", lambda candidate: candidate["squares"] <= sse_threshold)
    )
    return fits.withColumn("best", best_fit).select(
        *ORG_KEY,
        "day_count",
        "best.alpha",
        F.col("best.level").alias("forecast_sales"),
        F.sqrt(safe_divide("best.squares", F.col("day_count") - 1)).alias("rmse"),
    )


def fit_weekday_model(
    ledger: Ledger, last_day: date, history_weeks: int = 8, active_weeks: int = 4
) -> DataFrame:
    """Fit median sales per weekday for each recently active org, using data up to ``last_day``.

    The median minimizes absolute error, is robust to mistyped amounts, and is 0 for a weekday on
    which the org usually has no sales. Days before an org's first report are not counted as zero
    sales, and a weekday with no data falls back to the org's overall median. ``baseline_sales`` is
    the mean over the active weeks and serves as the benchmark for the model.
    """
    active = Period.last_days(last_day, active_weeks * DAYS_PER_WEEK)
    history = Period.last_days(
        last_day, max(history_weeks, active_weeks) * DAYS_PER_WEEK
    )
    sales = F.col("sales_amount").cast("double")
    recent_mean = safe_divide(
        total("sales_amount", active.contains()), F.lit(active.days)
    )

    def median_sales(weekday: int) -> Column:
        weekday_median = F.median(F.when(F.weekday("target_date") == weekday, sales))
        return F.greatest(F.coalesce(weekday_median, F.median(sales)), F.lit(0.0))

    return (
        _build_active_series(ledger, history, active)
        .groupBy(*ORG_KEY)
        .agg(
            F.array(*map(median_sales, range(DAYS_PER_WEEK))).alias("weekday_sales"),
            recent_mean.alias("baseline_sales"),
        )
    )


def predict_sales(model: DataFrame, period: Period) -> DataFrame:
    """Return daily ``predicted_sales`` and ``baseline_sales`` for every org in a weekday model."""
    predicted = F.get("weekday_sales", F.weekday("target_date")).alias(
        "predicted_sales"
    )
    org_days = model.withColumn("target_date", F.explode(period.dates()))
    return org_days.select(*ORG_DAY_KEY, "baseline_sales", predicted)


def with_actual_sales(forecast: DataFrame, ledger: Ledger, period: Period) -> DataFrame:
    """Join each day's booked sales to the forecast as ``actual_sales``, defaulting to 0."""
    return forecast.join(daily_sales(ledger, period), ORG_DAY_KEY, "left").select(
        *ORG_DAY_KEY,
        to_money(null_to_zero("sales_amount")).alias("actual_sales"),
        "baseline_sales",
        "predicted_sales",
    )


def compute_forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and the baseline, and their ratio."""

    def mae(column: str) -> Column:
        return F.avg(F.abs(F.col(column) - F.col("actual_sales")))

    return backtest.agg(
        F.count("*").alias("org_days"),
        mae("predicted_sales").alias("model_error"),
        mae("baseline_sales").alias("baseline_error"),
        safe_divide(mae("predicted_sales"), mae("baseline_sales")).alias(
            "relative_error"
        ),
    )

"""Jobs that train and persist models, and use them for inference without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.models import anomalies, sales
from marginbook.operators.entries import booked_items
from marginbook.periods import DateLike, Period, as_date
from marginbook.sources.lake import open_ledger
from marginbook.sources.store import Store, TableWrite, overwrite_table

SALES_MODEL = "sales_model"
SALES_BACKTEST = "sales_backtest"
SALES_ERRORS = "sales_errors"
ITEM_PROFILES = "item_profiles"


def train_sales_model(
    spark: SparkSession,
    source: str,
    target: str,
    last_day: DateLike,
    test_days: int = 14,
) -> DataFrame:
    """Train the daily sales model on data up to ``last_day`` and backtest it on the following days.

    Publishes the model, the backtest, and the error metrics of the model and the baseline.
    """
    ledger = open_ledger(spark, source)
    store = Store(spark, target)
    test_period = Period.last_days(last_day, 1).following(test_days)
    store.stage(
        TableWrite(SALES_MODEL, sales.fit_weekday_model(ledger, as_date(last_day)))
    )
    forecast = sales.predict_sales(store.read(SALES_MODEL), test_period)
    store.stage(
        TableWrite(
            SALES_BACKTEST, sales.with_actual_sales(forecast, ledger, test_period)
        )
    )
    backtest = store.read(SALES_BACKTEST)
    store.commit(TableWrite(SALES_ERRORS, sales.compute_forecast_errors(backtest)))
    return backtest


def forecast_sales(
    spark: SparkSession, target: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Forecast a period's daily sales with the model stored at ``target``."""
    return sales.predict_sales(
        Store(spark, target).read(SALES_MODEL), Period.of(start, end)
    )


def train_item_profiles(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Fit and publish baseline item profiles per side, title, company and size."""
    items = open_ledger(spark, source).both_sides(booked_items)
    return overwrite_table(anomalies.fit_item_profiles(items), target, ITEM_PROFILES)


def score_ledger_items(
    spark: SparkSession,
    source: str,
    target: str,
    cutoff: float = anomalies.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score every ledger item for anomalies against the profiles stored at ``target``."""
    items = open_ledger(spark, source).both_sides(booked_items)
    return anomalies.score_items(
        items, Store(spark, target).read(ITEM_PROFILES), cutoff
    )

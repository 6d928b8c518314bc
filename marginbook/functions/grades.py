"""Business thresholds and the expressions that classify metrics against them.

Means are classified by comparing the total with the threshold times the count. Avoiding division
ensures that a mean exactly on a threshold is always classified the same way.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions import ColumnLike, as_column

NORMAL = "NORMAL"
# An item amount above this many yen is reported as abnormal.
ABNORMAL_AMOUNT = 1_000_000
# A weekly mean that falls by more than this percentage is classified as "worse".
DECLINE_THRESHOLD_PERCENT = 5


class AlertThresholds(NamedTuple):
    """Profit alert thresholds, in yen per org per day."""

    critical_mean: int | Decimal = 5_000
    warning_mean: int | Decimal = 15_000
    daily_minimum: int | Decimal = 10_000


DEFAULT_THRESHOLDS = AlertThresholds()


class QualityLimits(NamedTuple):
    """Warning and error thresholds for a data quality metric."""

    warning: int | Decimal
    error: int | Decimal


# Delay is in hours; the other metrics are percentages.
QUALITY_LIMITS = {
    "delay": QualityLimits(2, 6),
    "missing": QualityLimits(5, 10),
    "outliers": QualityLimits(1, 5),
    "duplicates": QualityLimits(Decimal("0.1"), 1),
}


def alert_level(
    total_profit: ColumnLike,
    org_days: Column,
    min_profit: ColumnLike,
    thresholds: AlertThresholds,
) -> Column:
    """Return CRITICAL or WARNING for low mean profit, INFO for a low daily minimum, else NORMAL."""
    total_profit = as_column(total_profit)
    return (
        F.when(total_profit < org_days * thresholds.critical_mean, "CRITICAL")
        .when(total_profit < org_days * thresholds.warning_mean, "WARNING")
        .when(as_column(min_profit) < thresholds.daily_minimum, "INFO")
        .otherwise(NORMAL)
    )


def classify_change(current: ColumnLike, baseline: ColumnLike) -> Column:
    """Return improved, flat or worse; not_enough_data if a value is null or the baseline is 0."""
    current = as_column(current)
    baseline = as_column(baseline)
    return (
        F.when(
            current.isNull() | baseline.isNull() | (baseline == 0), "not_enough_data"
        )
        .when(current > baseline, "improved")
        .when(
            (baseline - current) * 100 > F.abs(baseline) * DECLINE_THRESHOLD_PERCENT,
            "worse",
        )
        .otherwise("flat")
    )


def quality_status(
    numerator: Column, denominator: Column, thresholds: QualityLimits
) -> Column:
    """Classify ``numerator / denominator`` as ok, warning or error, or unknown if undefined."""
    return (
        F.when(numerator.isNull() | (denominator == 0), "unknown")
        .when(numerator >= denominator * thresholds.error, "error")
        .when(numerator >= denominator * thresholds.warning, "warning")
        .otherwise("ok")
    )


def is_abnormal(amount: ColumnLike = "amount", limit: int = ABNORMAL_AMOUNT) -> Column:
    """Return whether an amount is negative or above ``limit``. Supports predicate pushdown."""
    return (as_column(amount) < 0) | (as_column(amount) > limit)


def abnormal_reason(amount: ColumnLike = "amount") -> Column:
    """Return the reason code for an amount already flagged as abnormal."""
    return F.when(as_column(amount) < 0, "negative").otherwise("too_large")

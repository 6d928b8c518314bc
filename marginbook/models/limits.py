"""Compute outlier limits by sigma clipping: drop outliers, recompute the statistics, and repeat.

The retained amounts always form an interval, so each group's state is just two bounds and three
exact sums. All groups are processed in the same pass. Each pass scans the amount counts once and
updates the sums incrementally by subtracting the newly dropped amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marginbook.frames import materialize, union_by_name
from marginbook.functions.money import safe_divide
from marginbook.operators.entries import booked_items
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import AMOUNT

GROUP_KEY = ["side", "warehouse_base_id", "title_id"]
SUM_TYPES = {"kept": "bigint", "total": "decimal(30,3)", "squares": "decimal(38,6)"}
# Allow for floating-point rounding error, so that an amount exactly on a limit is kept.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-14


def compute_sigma_clipped_limits(
    ledger: Ledger, num_sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Return the clipped mean, standard deviation and upper limit per side, warehouse and title.

    Each pass permanently drops amounts more than ``num_sigmas`` standard deviations from the mean.
    The ``rounds`` column counts the passes that dropped at least one amount.
    """
    if num_sigmas < 1:
        raise ValueError("less than one deviation could drop every amount")
    counts = ledger.both_sides(booked_items).groupBy(*GROUP_KEY, "amount").count()
    counts = materialize(counts, "amount-counts")
    initial_state = (
        _sum_contributions(counts, sign=1)
        .groupBy(*GROUP_KEY)
        .agg(
            *_sum_aggregates(),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
            F.sum("kept").alias("items"),
            F.lit(0).alias("passes"),
        )
    )
    state = materialize(initial_state, "clipping")
    for pass_number in range(1, max_passes + 1):
        observation = Observation()
        changed_count = F.count_if(F.col("passes") == pass_number).alias("dropping")
        clipped = _run_clipping_pass(state, counts, num_sigmas, pass_number).observe(
            observation, changed_count
        )
        state = materialize(clipped, "clipping")
        if not observation.get.get("dropping"):
            break

    mean = F.col("centre") + F.col("drift")
    return _with_mean_and_stddev(state).select(
        *GROUP_KEY,
        F.col("passes").alias("rounds"),
        F.col("kept").alias("kept_items"),
        (F.col("items") - F.col("kept")).alias("dropped_items"),
        mean.alias("mean_amount"),
        F.col("stddev").alias("stddev_amount"),
        (mean + F.col("stddev") * num_sigmas).alias("upper_limit"),
    )


def _sum_contributions(counts: DataFrame, sign: int) -> DataFrame:
    """Return each amount's signed contribution to its group's count, sum and sum of squares."""
    weight = f"{sign} * `count`"
    return counts.selectExpr(
        *GROUP_KEY,
        "amount",
        f"{weight} AS kept",
        f"{weight} * amount AS total",
        f"{weight} * (amount * amount) AS squares",
    )


def _sum_aggregates() -> list[Column]:
    return [
        F.sum(name).cast(data_type).alias(name) for name, data_type in SUM_TYPES.items()
    ]


def _with_mean_and_stddev(state: DataFrame) -> DataFrame:
    """Add ``stddev`` and the mean, split into a rounded amount (``centre``) and a residual (``drift``).

    The sum of squares is centered in exact decimal arithmetic before it is cast to double, which
    avoids catastrophic cancellation for large, nearly equal amounts.
    """
    count = F.col("kept")
    total = F.col("total")
    center = F.col("centre")
    centered_squares = F.col("squares") - center * (total * 2 - center * count)
    variance = safe_divide(centered_squares, count) - F.pow("drift", 2)
    return (
        state.withColumn("centre", (total / count).cast(AMOUNT))
        .withColumn("drift", safe_divide(total - center * count, count))
        .withColumn("stddev", F.sqrt(F.greatest(variance, F.lit(0.0))))
    )


def _run_clipping_pass(
    state: DataFrame, counts: DataFrame, num_sigmas: float, pass_number: int
) -> DataFrame:
    """Return the state after one pass. Groups that dropped nothing in the previous pass have converged."""
    half_width = F.col("stddev") * (num_sigmas * ROUNDING_TOLERANCE_FACTOR)
    scale = F.lit(AMOUNT.scale)
    lower_offset = F.ceil((F.col("drift") - half_width).cast("decimal(30,12)"), scale)
    upper_offset = F.floor((F.col("drift") + half_width).cast("decimal(30,12)"), scale)
    narrowed = _with_mean_and_stddev(state).select(
        *state.columns,
        F.greatest("low", F.col("centre") + lower_offset).cast(AMOUNT).alias("new_low"),
        F.least("high", F.col("centre") + upper_offset).cast(AMOUNT).alias("new_high"),
    )
    dropped = counts.join(
        narrowed.where(F.col("passes") == pass_number - 1), GROUP_KEY
    ).where("amount BETWEEN low AND high AND amount NOT BETWEEN new_low AND new_high")
    return (
        union_by_name([narrowed, _sum_contributions(dropped, sign=-1)])
        .groupBy(*GROUP_KEY)
        .agg(
            *_sum_aggregates(),
            F.max("new_low").alias("low"),
            F.max("new_high").alias("high"),
            F.max("items").alias("items"),
            (F.max("passes") + (F.count("amount") > 0).cast("int")).alias("passes"),
        )
    )

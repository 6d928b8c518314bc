"""Cluster orgs by the distribution of their sales across weekdays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.frames import run_concurrently, materialize
from marginbook.functions.dates import WEEKDAYS
from marginbook.functions.money import safe_divide, total
from marginbook.models.sales import daily_sales
from marginbook.periods import Period
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import ORG_KEY

SHARE_COLUMNS = [f"share_{weekday}" for weekday in WEEKDAYS]


def weekday_shares(ledger: Ledger, period: Period) -> DataFrame:
    """Return each weekday's share of an org's sales, using only days with positive sales."""
    weekday = F.weekday("target_date")
    total_sales = F.sum("sales_amount")
    shares = [
        safe_divide(total("sales_amount", weekday == index), total_sales).alias(name)
        for index, name in enumerate(SHARE_COLUMNS)
    ]
    return (
        daily_sales(ledger, period)
        .where("sales_amount > 0")
        .groupBy(*ORG_KEY)
        .agg(*shares)
    )


def cluster_by_weekday_shares(
    ledger: Ledger,
    period: Period,
    num_segments: int = 4,
    seeds: Sequence[int] = range(4),
) -> DataFrame:
    """Return each org's weekday shares and its ``segment``, assigned by distributed k-means.

    K-means can converge to a poor local optimum, so it runs once per seed and the model with the
    lowest training cost is used.
    """
    shares = materialize(weekday_shares(ledger, period), "weekday-shares")
    # K-means needs at least two distinct points to initialize.
    if shares.select(SHARE_COLUMNS).distinct().limit(2).count() < 2:
        return shares.withColumn("segment", F.lit(0))
    features_df = shares.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="segment")
        for seed in seeds
    ]
    models = run_concurrently(
        features_df.sparkSession,
        lambda estimator: estimator.fit(features_df),
        estimators,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")

"""Score items by how far their price, quantity and amount deviate from their peer group.

Values are compared on a log scale because data entry errors are multiplicative: an extra digit
should score the same on a cheap parcel as on an expensive one. Profiles use quantiles, so they are
robust to those errors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.checks import first_matching_name, all_matching_names
from marginbook.functions.money import null_to_zero
from marginbook.operators.entries import ITEM_VALUE_COLUMNS
from marginbook.sources.schemas import BUSINESS_KEY

TITLE_KEY = ["side", "title_id"]
PEER_GROUP_KEY = [*TITLE_KEY, "company_id", "size"]
# Grouping keys for each profile level, from coarsest to finest.
PROFILE_LEVELS = {
    "title": TITLE_KEY,
    "size": [*TITLE_KEY, "size"],
    "company": PEER_GROUP_KEY,
}
# Minimum spread per measure, on the natural log scale. Without it, a tariff that never varied
# would make every small change an anomaly.
MIN_SPREADS = {"price": 0.25, "quantity": 0.6, "amount": 0.6}
# The interdecile range (P10 to P90) of a normal distribution, in standard deviations.
INTERDECILE_RANGE_SIGMAS = 2.563
# Weight of the parent level's profile when used as a prior, as an equivalent number of items.
PRIOR_ITEMS = 4
ANOMALY_THRESHOLD = 4.0


def _signed_log1p(value: Column) -> Column:
    """Apply a sign-preserving ``log1p``, which is defined for zero and negative values."""
    value = value.cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def _signed_expm1(log_value: Column) -> Column:
    return F.signum(log_value) * F.expm1(F.abs(log_value))


def fit_item_profiles(items: DataFrame) -> DataFrame:
    """Compute each measure's median (``usual``) and log ``spread`` per group at every ``level``.

    The levels are nested: side and title, then size, then company.
    """
    deciles = [
        F.percentile_approx(F.col(name).cast("double"), [0.1, 0.5, 0.9], 200).alias(
            name
        )
        for name in MIN_SPREADS
    ]
    level_conditions = {
        "title": F.grouping("size") == 1,
        "size": F.grouping("company_id") == 1,
    }
    level = first_matching_name({**level_conditions, "company": F.lit(True)}).alias(
        "level"
    )
    groups = items.groupingSets(list(PROFILE_LEVELS.values()), *PEER_GROUP_KEY).agg(
        level, F.count("*").alias("peers"), *deciles
    )

    def summarize_measure(name: str) -> Column:
        p10, median, p90 = (F.col(name)[index] for index in range(3))
        spread = (_signed_log1p(p90) - _signed_log1p(p10)) / INTERDECILE_RANGE_SIGMAS
        spread = F.greatest(spread, F.lit(MIN_SPREADS[name]))
        return F.struct(median.alias("usual"), spread.alias("spread")).alias(name)

    profile = F.struct("peers", *map(summarize_measure, MIN_SPREADS)).alias("profile")
    return groups.select("level", *PEER_GROUP_KEY, profile)


def _with_profile(df: DataFrame, profiles: DataFrame, level: str) -> DataFrame:
    """Add ``<level>_profile`` with a left join that is null-safe on ``size``."""
    key_aliases = {name: f"peer_{name}" for name in PROFILE_LEVELS[level]}
    level_profiles = profiles.where(F.col("level") == level).select(
        *key_aliases, "profile"
    )
    join_conditions = [
        F.expr(f"{name} {'<=>' if name == 'size' else '='} {key_aliases[name]}")
        for name in key_aliases
    ]
    level_profiles = level_profiles.toDF(*key_aliases.values(), f"{level}_profile")
    return df.join(level_profiles, join_conditions, "left").drop(*key_aliases.values())


def score_items(
    items: DataFrame, profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each item with a robust z-score per measure, computed on the log scale.

    ``anomaly_score`` is the largest absolute score, and ``reasons`` lists the measures that exceed
    ``threshold``. The profile for the item's company and size is shrunk toward the coarser levels,
    and its weight grows with ``peers``, the number of items it was fitted on. Items whose title has
    no profile get null scores.
    """
    # The finest level is the one that can grow too large to broadcast. Join it first, so the items
    # are shuffled only once, and before any profile columns are added.
    joined = items
    for level in reversed(PROFILE_LEVELS):
        joined = _with_profile(joined, profiles, level)

    def blend_levels(get_estimate: Callable[[Column], Column]) -> Column:
        coarsest, *finer_profiles = (
            F.col(f"{level}_profile") for level in PROFILE_LEVELS
        )
        value = get_estimate(coarsest)
        for profile in finer_profiles:
            peer_count = null_to_zero(profile["peers"])
            weighted_sum = (
                null_to_zero(get_estimate(profile)) * peer_count + value * PRIOR_ITEMS
            )
            value = weighted_sum / (peer_count + PRIOR_ITEMS)
        return value

    log_medians = {
        name: blend_levels(lambda profile: _signed_log1p(profile[name]["usual"]))
        for name in MIN_SPREADS
    }
    spreads = {
        name: blend_levels(lambda profile: profile[name]["spread"])
        for name in MIN_SPREADS
    }
    scores = {
        f"{name}_score": (_signed_log1p(F.col(name)) - log_medians[name])
        / spreads[name]
        for name in log_medians
    }
    abs_scores = {name: F.abs(f"{name}_score") for name in MIN_SPREADS}
    reasons = all_matching_names(
        {name: score > threshold for name, score in abs_scores.items()}
    )
    return joined.withColumns(scores).select(
        "side",
        "item_id",
        "report_id",
        *BUSINESS_KEY,
        *ITEM_VALUE_COLUMNS,
        null_to_zero("company_profile.peers").alias("peers"),
        *[
            _signed_expm1(log_medians[name]).alias(f"usual_{name}")
            for name in MIN_SPREADS
        ],
        *scores,
        F.greatest(*abs_scores.values()).alias("anomaly_score"),
        (reasons != "").alias("is_unusual"),
        reasons.alias("reasons"),
    )

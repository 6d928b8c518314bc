"""Look up rows by any column, for one value or for many in a single pass.

Small key sets are pushed down to the scan as a filter. In a lake, or in a table laid out for
lookups, this skips nearly all row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marginbook.frames import build_pushdown_filter, prefilter_by_keys
from marginbook.functions.money import null_to_zero

LOOKUP_KEY = "lookup_key"


def lookup_row(
    table: DataFrame, column: str, value: object, id_column: str = "id"
) -> Row:
    """Return the lowest-id row whose ``column`` equals ``value``, or raise ``LookupError``."""
    row = table.where(F.col(column) == value).orderBy(id_column).first()
    if row is None:
        raise LookupError(f"no row has {column} {value!r}")
    return row


def _distinct_keys(keys: DataFrame) -> DataFrame:
    return keys.toDF(LOOKUP_KEY).dropna().distinct()


def _aggregate_matches(
    table: DataFrame, column: str, keys: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per requested key in the table, possibly with a few false positives.

    Rows are filtered and partially aggregated map-side, which avoids shuffling non-matching rows or
    every row of a hot key.
    """
    if (pushdown_filter := build_pushdown_filter(keys, column)) is not None:
        candidates = table.where(pushdown_filter)
    else:
        candidates = prefilter_by_keys(table, keys.toDF(column), column)
    return candidates.groupBy(F.col(column).alias(LOOKUP_KEY)).agg(*aggregates)


def lookup_keys(
    table: DataFrame,
    column: str,
    keys: DataFrame,
    id_column: str = "id",
    strict: bool = False,
) -> DataFrame:
    """Look up each distinct, non-null value of the one-column ``keys`` in a table's column.

    Returns ``lookup_key``, ``found``, ``match_count`` and, in the struct ``match``, the matching
    row with the lowest id. With ``strict``, any unmatched key raises ``LookupError``.
    """
    keys = _distinct_keys(keys)
    first_match = F.min_by(F.struct(*table.columns), id_column).alias("match")
    matches = _aggregate_matches(
        table, column, keys, F.count("*").alias("match_count"), first_match
    )
    result = keys.join(matches, LOOKUP_KEY, "left").select(
        LOOKUP_KEY,
        F.col("match_count").isNotNull().alias("found"),
        null_to_zero("match_count").alias("match_count"),
        "match",
    )
    return _require_all_found(result, column) if strict else result


def lookup_pairs(
    left: DataFrame,
    right: DataFrame,
    column: str,
    keys: DataFrame,
    id_column: str = "id",
    strict: bool = False,
) -> DataFrame:
    """For each key, count the rows of the tables' join on ``column`` and get the first right row.

    Returns ``lookup_key``, ``found``, ``pair_count`` and ``match``. Each table is counted
    separately, so the join is never materialized.
    """
    left_counts = _aggregate_matches(
        left, column, _distinct_keys(keys), F.count("*").alias("left_count")
    )
    joined_counts = lookup_keys(right, column, keys, id_column).join(
        left_counts, LOOKUP_KEY, "left"
    )
    pair_count = null_to_zero("left_count") * F.col("match_count")
    result = joined_counts.select(
        LOOKUP_KEY,
        (pair_count > 0).alias("found"),
        pair_count.alias("pair_count"),
        F.when(pair_count > 0, F.col("match")).alias("match"),
    )
    return _require_all_found(result, column) if strict else result


def _require_all_found(result: DataFrame, column: str) -> DataFrame:
    missing_count, example_key = (
        result.where("NOT found").agg(F.count("*"), F.min(LOOKUP_KEY)).first()
    )
    if missing_count:
        raise LookupError(
            f"{missing_count} keys have no match in {column}, for example {example_key!r}"
        )
    return result

"""Strict validation and casting of manually entered values to the ledger's column types.

Nothing is trimmed or inferred: ``" 12"``, ``"1e3"`` and ``"2024-9-3"`` are all invalid, although
a plain cast would accept them.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions import ColumnLike, as_column

# Anchor with \A and \z, because ^ and $ would accept a trailing newline.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z"


class CheckedColumn(NamedTuple):
    """A parsed ``value`` and a non-null ``broken`` flag. Invalid values are flagged and nulled."""

    value: Column
    broken: Column


def _check_not_null(value: Column) -> CheckedColumn:
    return CheckedColumn(value, value.isNull())


def _parse_number(text: Column, data_type: str) -> Column:
    pattern = DECIMAL_PATTERN if data_type.startswith("decimal") else INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def check_number(value: ColumnLike, data_type: str) -> CheckedColumn:
    """Validate a number that fits ``data_type`` when rounded half away from zero. Null becomes 0."""
    return _check_not_null(
        _parse_number(
            F.coalesce(as_column(value).cast("string"), F.lit("0")), data_type
        )
    )


def check_id(value: ColumnLike) -> CheckedColumn:
    """Validate a required, non-negative integer."""
    number = _parse_number(as_column(value).cast("string"), "bigint")
    return _check_not_null(F.when(number >= 0, number))


def check_date(value: ColumnLike) -> CheckedColumn:
    """Validate a required calendar date in ``yyyy-MM-dd`` or ``yyyy/MM/dd`` format."""
    text = as_column(value).cast("string")
    iso_date = F.translate(text, "/", "-")
    return _check_not_null(F.when(text.rlike(DATE_PATTERN), iso_date.try_cast("date")))


def check_text(
    value: ColumnLike, max_length: int, required: bool = True
) -> CheckedColumn:
    """Validate a string of at most ``max_length`` characters."""
    text = as_column(value)
    is_invalid = F.coalesce(F.length(text) > max_length, F.lit(required))
    return CheckedColumn(F.when(~is_invalid, text), is_invalid)


def check_time(value: ColumnLike, default: Column) -> CheckedColumn:
    """Validate a local timestamp. Null becomes ``default``."""
    raw_value = as_column(value)
    return _check_not_null(
        F.when(raw_value.isNull(), default).otherwise(
            raw_value.try_cast("timestamp_ntz")
        )
    )


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of all true conditions, or an empty string."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )

"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions import ColumnLike, as_column
from marginbook.periods import MomentLike, parse_local_datetime

SECONDS_PER_HOUR = 3600
DAYS_PER_WEEK = 7
# Ordered to match Spark's ``weekday``, where Monday is 0.
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
# Inclusive range of dates that get their own partition.
PARTITION_DATE_RANGE = (date(2010, 1, 1), date(2059, 12, 31))


def timestamp_ntz_lit(value: MomentLike) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return F.lit(parse_local_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_of(timestamp: ColumnLike) -> Column:
    """Return the calendar date of a local timestamp."""
    return as_column(timestamp).cast("date")


def to_partition_date(day: ColumnLike) -> Column:
    """Clamp an unvalidated date to ``PARTITION_DATE_RANGE`` for use as a partition value.

    Out-of-range dates, such as mistyped years, then end up in at most two partitions.
    """
    min_date, max_date = map(F.lit, PARTITION_DATE_RANGE)
    return F.least(F.greatest(as_column(day), min_date), max_date)


def hour_start(timestamp: ColumnLike) -> Column:
    """Truncate a local timestamp to the hour, even within a DST gap in the session time zone."""
    midnight = date_of(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact number of seconds between two local timestamps."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def month_start(day: ColumnLike = "target_date") -> Column:
    """Truncate a date to the first of its month, a cheaper grouping key than the month label."""
    return F.trunc(day, "month")


def month_label(day: ColumnLike = "target_date") -> Column:
    """Format a date's month, e.g. ``2024-09``."""
    return F.date_format(day, "yyyy-MM")


def month_number(day: ColumnLike) -> Column:
    """Return a sequential month index, for window frames measured in calendar months."""
    return F.year(day) * 12 + F.month(day)


def quarter_label(day: ColumnLike) -> Column:
    """Format a date's calendar quarter, e.g. ``2024-Q3``."""
    return F.date_format(day, "yyyy-'Q'Q")

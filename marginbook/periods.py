"""Date and time parameters. Business days are plain dates, so time zones do not affect them."""

from __future__ import annotations

import re
from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = date | str
MomentLike = datetime | str
# Either a callable that returns the current local time, or a fixed timestamp.
Clock = Callable[[], MomentLike] | MomentLike


def as_date(value: DateLike) -> date:
    """Convert a date, datetime or ``yyyy-MM-dd`` string to a date, or raise ``ValueError``."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise ValueError(f"expected a date like 2024-09-20, got {value!r}")
    return date.fromisoformat(value)


def date_or_today(value: DateLike | None) -> date:
    """Return the given date, defaulting to today."""
    return date.today() if value is None else as_date(value)


def parse_local_datetime(value: MomentLike) -> datetime:
    """Parse a datetime or ISO string. Ledger times are local, so time zones are rejected."""
    parsed = value if isinstance(value, datetime) else datetime.fromisoformat(value)
    if parsed.tzinfo is not None:
        raise ValueError(f"expected a local time without zone, got {value!r}")
    return parsed


def datetime_or_now(value: MomentLike | None) -> datetime:
    """Return the given datetime, defaulting to the current time truncated to seconds.

    The value is resolved once, so task retries see the same timestamp.
    """
    return (
        datetime.now().replace(microsecond=0)
        if value is None
        else parse_local_datetime(value)
    )


def get_current_time(clock: Clock | None) -> datetime:
    """Return the time from ``clock``, defaulting to the system time truncated to seconds."""
    return datetime_or_now(clock() if callable(clock) else clock)


@dataclass(frozen=True)
class Period:
    """An inclusive range of business days."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end {self.end}"
            )

    @classmethod
    def of(cls, start: DateLike, end: DateLike) -> Period:
        """Create a period from ``start`` to ``end``."""
        return cls(as_date(start), as_date(end))

    @classmethod
    def of_month(cls, month: str) -> Period:
        """Create a period covering a calendar month, such as ``2024-09``."""
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
            raise ValueError(f"expected a month like 2024-09, got {month!r}")
        start = as_date(f"{month}-01")
        return cls(start, start.replace(day=monthrange(start.year, start.month)[1]))

    @classmethod
    def last_days(cls, today: DateLike | None, days: int) -> Period:
        """Create a period of ``days`` days ending on ``today``."""
        if days < 1:
            raise ValueError(f"a period needs at least one day, got {days}")
        end = date_or_today(today)
        return cls(end - timedelta(days=days - 1), end)

    @classmethod
    def month_to_date(cls, today: DateLike | None) -> Period:
        """Create a period from the first of the month to ``today``."""
        end = date_or_today(today)
        return cls(end.replace(day=1), end)

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    def following(self, days: int) -> Period:
        """Return the period of ``days`` days immediately after this one."""
        return Period.last_days(self.end + timedelta(days=days), days)

    def contains(self, column: str = "target_date") -> Column:
        """Return a date range predicate that Spark can push down to the scan."""
        return F.col(column).between(self.start, self.end)

    def dates(self) -> Column:
        """Return the period's dates as an array column, in ascending order."""
        return F.sequence(F.lit(self.start), F.lit(self.end))

    def position(self, column: str = "target_date") -> Column:
        """Return a date column's zero-based day offset from the start of the period."""
        return F.datediff(column, F.lit(self.start))

"""Date-based rules for range partitioning and retention tiers."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions.checks import first_matching_name
from marginbook.periods import DateLike, Period, as_date

MAX_RANGE_NAME = "pmax"
PURGE = "purge"


class DateRanges:
    """Named date ranges, defined by their exclusive upper bounds.

    The first range has no lower bound and ``pmax`` has no upper bound. A range is named after its
    last month, like ``p202301``, or after its last day if it ends mid-month.
    """

    def __init__(self, bounds: Iterable[DateLike]) -> None:
        self.bounds = [as_date(bound) for bound in bounds]
        if self.bounds != sorted(set(self.bounds)):
            raise ValueError("range bounds must be strictly increasing")
        self.names = [*map(self._name, self.bounds), MAX_RANGE_NAME]

    @staticmethod
    def _name(bound: date) -> str:
        return (bound - timedelta(days=1)).strftime(
            "p%Y%m" if bound.day == 1 else "p%Y%m%d"
        )

    def name_of(self, column: str = "target_date") -> Column:
        """Return the name of the range that contains each row's date."""
        range_conditions = {
            name: F.col(column) < bound for name, bound in zip(self.names, self.bounds)
        }
        return first_matching_name({**range_conditions, MAX_RANGE_NAME: F.lit(True)})

    def overlapping(self, period: Period) -> list[str]:
        """Return the names of the ranges that overlap the period."""
        first_index, last_index = (
            bisect_right(self.bounds, day) for day in (period.start, period.end)
        )
        return self.names[first_index : last_index + 1]


class RetentionPolicy(NamedTuple):
    """Maximum age, in years, of a business day's data in each storage tier."""

    active: int = 1
    archive: int = 5
    backup: int = 7

    def tier_of(self, today: date, column: str = "target_date") -> Column:
        """Return the tier for each row's date. Future dates are active; expired ones get ``purge``."""
        tier_conditions = {
            tier: F.col(column) >= F.add_months(F.lit(today), -12 * years)
            for tier, years in self._asdict().items()
        }
        return first_matching_name({**tier_conditions, PURGE: F.lit(True)})


DEFAULT_RETENTION = RetentionPolicy()

"""Tests for date parameters and date ranges."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marginbook.jobs.notifications import get_scheduled_runs
from marginbook.operators.layouts import DateRanges
from marginbook.periods import Period, as_date, parse_local_datetime

DATES = st.dates(date(2000, 1, 1), date(2040, 1, 1))


@pytest.mark.parametrize(
    "text", ["2024-9-3", "20240903", "2024/09/03", "2023-02-29", "", None]
)
def test_malformed_dates_are_rejected(text):
    with pytest.raises(ValueError):
        as_date(text)


def test_empty_period_is_rejected():
    with pytest.raises(ValueError, match="after its end"):
        Period.of("2024-01-02", "2024-01-01")
    with pytest.raises(ValueError, match="at least one day"):
        Period.last_days("2024-01-02", 0)


def test_relative_periods_include_today():
    assert Period.last_days("2024-03-01", 30) == Period.of("2024-02-01", "2024-03-01")
    assert Period.month_to_date(datetime(2024, 3, 5, 23)) == Period.of(
        "2024-03-01", "2024-03-05"
    )


def test_timezone_aware_timestamps_are_rejected():
    with pytest.raises(ValueError, match="without zone"):
        parse_local_datetime("2024-01-01T00:00:00+09:00")


@given(DATES, st.integers(1, 400))
def test_following_period_starts_on_next_day(today, days):
    next_period = Period.last_days(today, 3).following(days)
    assert (next_period.start, next_period.days) == (today + timedelta(days=1), days)


def test_runs_are_scheduled_on_weekdays_and_first_of_month():
    names = [
        run.name for run in get_scheduled_runs(Period.of("2024-06-28", "2024-07-01"))
    ]
    assert names == ["2024-06-28/7", "2024-07-01/7", "2024-07-01/30"]


def test_range_upper_bounds_are_exclusive():
    ranges = DateRanges(["2023-02-01", "2023-02-15", "2023-03-01"])
    assert ranges.names == ["p202301", "p20230214", "p202302", "pmax"]
    assert ranges.overlapping(Period.of("2020-01-01", "2023-01-31")) == ["p202301"]
    assert ranges.overlapping(Period.of("2023-02-15", "2023-03-01")) == [
        "p202302",
        "pmax",
    ]
    with pytest.raises(ValueError, match="increasing"):
        DateRanges(["2023-02-01", "2023-02-01"])

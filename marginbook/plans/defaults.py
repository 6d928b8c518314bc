"""Default dates and periods for the predefined queries."""

from datetime import date, datetime, time, timedelta

from marginbook.periods import Period

TODAY = date(2024, 9, 20)
# The ledger tables are exported at 06:00 on the morning after the business day.
SNAPSHOT_TIME = datetime.combine(TODAY + timedelta(days=1), time(6))

LAST_WEEK = Period.last_days(TODAY, 7)
LAST_30_DAYS = Period.last_days(TODAY, 30)
LAST_90_DAYS = Period.last_days(TODAY, 90)
LAST_YEAR = Period.last_days(TODAY, 365)
MONTH_TO_DATE = Period.month_to_date(TODAY)
LAST_MONTH_END = MONTH_TO_DATE.start - timedelta(days=1)
THIS_QUARTER = Period.of("2024-07-01", "2024-09-30")

# The periods covered by daily reporting and by the live feed, respectively.
DAILY_HISTORY = Period.of("2023-07-01", TODAY)
FEED_HISTORY = Period.of("2024-08-01", TODAY)

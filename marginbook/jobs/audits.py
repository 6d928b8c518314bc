"""Daily data quality audits of the ledger, for today or as a backfill."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators.audits import count_check_results, run_daily_checks
from marginbook.periods import DateLike, Period, date_or_today
from marginbook.sources.lake import open_ledger
from marginbook.sources.store import Store, TableWrite

AUDIT_COUNTS = "audit_counts"
AUDIT_FINDINGS = "audit_findings"


def run_daily_audits(
    spark: SparkSession,
    source: str,
    target: str,
    first: DateLike | None = None,
    last: DateLike | None = None,
    look_back: int = 7,
) -> DataFrame:
    """Audit the ledger as of each day from ``first`` to ``last``; both default to today.

    Overwrites each run date's partition with its check counts and its failing reports, items and
    org-days. Returns the counts for these run dates.
    """
    run_period = Period(date_or_today(first), date_or_today(last))
    if look_back < 0:
        raise ValueError(f"cannot look back {look_back} days")
    checks_df = run_daily_checks(open_ledger(spark, source), run_period, look_back)
    run_dates = [
        str(run_period.start + timedelta(days=offset))
        for offset in range(run_period.days)
    ]
    store = Store(spark, target).commit(
        TableWrite(
            AUDIT_COUNTS,
            count_check_results(checks_df, run_period),
            "run_date",
            run_dates,
        ),
        TableWrite(
            AUDIT_FINDINGS,
            checks_df.where("failed").drop("failed"),
            "run_date",
            run_dates,
        ),
    )
    return store.read(AUDIT_COUNTS, run_dates)

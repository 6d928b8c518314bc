"""Jobs that enqueue messages in the target's outbox. Reruns never enqueue duplicates."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import cached
from marginbook.functions.dates import DAYS_PER_WEEK
from marginbook.functions.grades import DEFAULT_THRESHOLDS, NORMAL, AlertThresholds
from marginbook.operators import alerts, notifications
from marginbook.operators.profit import daily_profit, with_org_names
from marginbook.operators.scopes import ALL_ID, Scope, period_report
from marginbook.operators.trends import build_org_series, trend_stats
from marginbook.periods import (
    DateLike,
    MomentLike,
    Period,
    date_or_today,
    datetime_or_now,
)
from marginbook.sources.lake import open_ledger
from marginbook.sources.ledger import Ledger
from marginbook.sources.outbox import OUTBOX, build_outbox_write
from marginbook.sources.store import Store, TableWrite

PERIOD_DIGESTS = "period_digests"
ALERT_LOG = "alert_log"
WEEKLY_COMPARISONS = "weekly_comparisons"
RUN_SUMMARIES = "run_summaries"
FINISHED_RUNS = "finished_runs"

WORKDAYS = 5
MONTHLY_DAYS = 30

logger = logging.getLogger(__name__)


@contextmanager
def announcing_failure(
    spark: SparkSession, target: str, subject: str
) -> Iterator[Store]:
    """Yield the target store. On failure, enqueue an error notification and re-raise."""
    try:
        yield Store(spark, target)
    except Exception as error:
        # Reopen the store so that writes staged by the failed job are not committed too.
        store = Store(spark, target)
        error_df = notifications.build_error_message(
            spark, subject, error, datetime.now()
        )
        store.commit(build_outbox_write(store, error_df))
        raise


def queue_trend_digest(
    spark: SparkSession,
    source: str,
    target: str,
    today: DateLike | None = None,
    days: int = 30,
    run_time: MomentLike | None = None,
) -> DataFrame:
    """Enqueue a digest of overall profit stats and the top three orgs for the last ``days`` days."""
    period = Period.last_days(today, days)
    run_time = datetime_or_now(run_time)
    message_key = notifications.trend_digest_key(period)
    with announcing_failure(spark, target, message_key) as store:
        ledger = open_ledger(spark, source)
        with cached(trend_stats(build_org_series(ledger, period), ledger)) as stats_df:
            store.commit(
                build_outbox_write(
                    store, notifications.trend_digest(stats_df, period, run_time)
                )
            )
    return store.read(OUTBOX).where(F.col("message_key") == message_key)


def queue_period_digests(
    spark: SparkSession, source: str, target: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Enqueue one digest per org with its period totals and its last ten days."""
    period = Period.of(start, end)
    ledger = open_ledger(spark, source)
    return _queue_digests(
        with_org_names(build_org_series(ledger, period), ledger), target, period
    )


def queue_scoped_digest(
    spark: SparkSession,
    source: str,
    target: str,
    start: DateLike,
    end: DateLike,
    company_id: int = ALL_ID,
    warehouse_id: int = ALL_ID,
) -> DataFrame:
    """Enqueue a period digest, optionally filtered by company, warehouse or both.

    An id of 0 selects all. An unknown id raises ``LookupError`` before anything is enqueued.
    """
    return queue_scoped_digests(
        spark, source, target, start, end, [Scope(company_id, warehouse_id)]
    )


def queue_scoped_digests(
    spark: SparkSession,
    source: str,
    target: str,
    start: DateLike,
    end: DateLike,
    scopes: Sequence[Scope],
) -> DataFrame:
    """Enqueue one digest per scope with its period totals and its last ten days."""
    period = Period.of(start, end)
    return _queue_digests(
        period_report(open_ledger(spark, source), period, scopes), target, period
    )


def _queue_digests(series_df: DataFrame, target: str, period: Period) -> DataFrame:
    rendered_df = notifications.period_digests(series_df, period)
    store = Store(series_df.sparkSession, target).stage(
        TableWrite(PERIOD_DIGESTS, rendered_df)
    )
    digests_df = store.read(PERIOD_DIGESTS)
    store.commit(
        build_outbox_write(
            store, notifications.build_period_messages(digests_df, period)
        )
    )
    return digests_df


def check_profit_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    today: DateLike | None = None,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Log each day's business-wide seven-day profit alert level and enqueue triggered alerts."""
    today = date_or_today(today)
    with announcing_failure(spark, target, f"alert/{today}") as store:
        checks_df = alerts.compute_business_alerts(
            daily_profit(open_ledger(spark, source)), today, thresholds
        )
        alert_log_df = store.stage(TableWrite(ALERT_LOG, checks_df)).read(ALERT_LOG)
        triggered_df = alert_log_df.where(F.col("alert_level") != NORMAL)
        messages_df = notifications.build_alert_messages(
            triggered_df, ["check_date", "alert_level"], thresholds
        )
        store.commit(build_outbox_write(store, messages_df))
    return alert_log_df


def compare_weeks(
    spark: SparkSession, source: str, target: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Enqueue a week-over-week comparison for each Monday in the period."""
    period = Period.of(start, end)
    lookback_period = Period.last_days(period.end, period.days + 2 * DAYS_PER_WEEK)
    daily_df = daily_profit(open_ledger(spark, source).between(lookback_period))
    weekly_df = alerts.weekly_comparison(daily_df, period)
    store = Store(spark, target).stage(TableWrite(WEEKLY_COMPARISONS, weekly_df))
    comparisons_df = store.read(WEEKLY_COMPARISONS)
    store.commit(
        build_outbox_write(store, notifications.build_weekly_messages(comparisons_df))
    )
    return comparisons_df


class Run(NamedTuple):
    """A summary run covering the ``days`` days that end on ``run_date``."""

    run_date: date
    days: int

    @property
    def name(self) -> str:
        """The run identifier used in progress tracking and error notifications."""
        return f"{self.run_date}/{self.days}"


def get_scheduled_runs(period: Period) -> list[Run]:
    """Return a seven-day run for each workday and a thirty-day run for the first of each month."""
    runs = []
    for day in (period.start + timedelta(days=offset) for offset in range(period.days)):
        if day.weekday() < WORKDAYS:
            runs.append(Run(day, DAYS_PER_WEEK))
        if day.day == 1:
            runs.append(Run(day, MONTHLY_DAYS))
    return runs


def run_due_summaries(
    spark: SparkSession,
    source: str,
    target: str,
    start: DateLike,
    end: DateLike,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backfill the workday and monthly summaries due in a period and enqueue a message for each.

    Completed runs are skipped, and pending runs are batched into one pass over the ledger. If the
    batch fails, the runs before the first failing run are still committed. An error notification
    is enqueued for the failing run and its exception is re-raised.
    """
    period = Period.of(start, end)
    ledger = open_ledger(spark, source)

    def backfill(runs: Sequence[Run]) -> None:
        """Commit the runs as one batch. On failure, bisect the batch to isolate the failing run."""
        if len(runs) == 1:
            with announcing_failure(spark, target, runs[0].name) as store:
                _commit_runs(store, ledger, runs, thresholds)
            return
        try:
            _commit_runs(Store(spark, target), ledger, runs, thresholds)
        except Exception as error:
            logger.warning("retrying %d runs in halves after: %s", len(runs), error)
            backfill(runs[: len(runs) // 2])
            backfill(runs[len(runs) // 2 :])

    finished = set(Store(spark, target).notes.get(FINISHED_RUNS, ()))
    if pending := [
        run for run in get_scheduled_runs(period) if run.name not in finished
    ]:
        backfill(pending)
    elif not finished:
        # No run has ever been due, so there is no table to read the schema from.
        return _build_run_summaries(
            ledger, [Run(period.end, DAYS_PER_WEEK)], thresholds
        ).limit(0)
    return Store(spark, target).read(RUN_SUMMARIES).where(period.contains("run_date"))


def _build_run_summaries(
    ledger: Ledger, runs: Sequence[Run], thresholds: AlertThresholds
) -> DataFrame:
    lookback_period = Period(
        min(Period.last_days(*run).start for run in runs), runs[-1].run_date
    )
    return alerts.run_summaries(
        daily_profit(ledger.between(lookback_period)), runs, thresholds
    )


def _commit_runs(
    store: Store, ledger: Ledger, runs: Sequence[Run], thresholds: AlertThresholds
) -> None:
    store.notes.setdefault(FINISHED_RUNS, []).extend(run.name for run in runs)
    with cached(_build_run_summaries(ledger, runs, thresholds)) as summaries_df:
        store.commit(
            store.appending_new(
                RUN_SUMMARIES, summaries_df, ["run_date", "period_days"]
            ),
            build_outbox_write(store, notifications.build_run_messages(summaries_df)),
        )

"""Tests for time-driven monitors, which run whether or not the feed has new data."""

import os
import time
from datetime import datetime

import pytest

from marginbook import Store
from marginbook.functions.grades import AlertThresholds
from marginbook.sources.outbox import OUTBOX
from marginbook.sources.schemas import POSTINGS
from marginbook.streaming.alerts import CURRENT_ALERT_LEVELS, start_alert_monitor
from marginbook.streaming.clock import ALERT_LOG, Schedule, start_clock_alerts
from marginbook.streaming.runner import TriggerConfig
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.tables import add_file, january, make_posting

INTERVAL_TRIGGER = TriggerConfig(interval="200 milliseconds")
ALERT_THRESHOLDS = AlertThresholds(critical_mean=10, warning_mean=20, daily_minimum=5)
MORNING_SCHEDULE = Schedule(first_hour=9, last_hour=14)


def monday(hour):
    return datetime(2024, 1, 8, hour)


def cost(*args, **kwargs):
    posting_id, _, *rest = make_posting(*args, **kwargs)
    return (posting_id, "cost", *rest)


FEED = [
    make_posting(1, "2024-01-01", 999, at="2024-01-08 07:00:00"),
    make_posting(2, "2024-01-08", 69, at="2024-01-08 10:00:00"),
    make_posting(3, "2024-01-02", 1, at="2024-01-08 10:00:00.000001"),
    *[
        make_posting(day + 1, january(day), 14, at="2024-01-08 11:30:00")
        for day in range(3, 8)
    ],
    cost(9, "2024-01-02", -4, at="2024-01-08 13:00:00"),
    make_posting(10, "2024-01-09", 5, company_id=2, at="2024-01-08 13:00:00"),
    make_posting(11, None, None, at="2024-01-09 08:00:00"),
]
EXPECTED_ALERT_LOG = [
    (monday(9), 0, None, None, "NO_DATA", True),
    (monday(10), 1, 69 / 7, 0, "CRITICAL", False),
    (monday(11), 1, 10.0, 0, "WARNING", False),
    (monday(12), 1, 20.0, 1, "INFO", False),
    *[(monday(hour), 1, 144 / 7, 5, "NORMAL", False) for hour in (13, 14)],
    (datetime(2024, 1, 9, 9), 2, 144 / 14, 0, "WARNING", False),
    (datetime(2024, 1, 9, 10), 2, 144 / 14, 0, "WARNING", True),
]


def await_batches(query, count):
    """Wait until ``count`` more micro-batches have completed."""

    def get_last_batch_id():
        assert query.isActive, query.exception()
        return query.lastProgress["batchId"] if query.lastProgress else -1

    target_batch_id = get_last_batch_id() + count
    deadline = time.monotonic() + 180
    while get_last_batch_id() < target_batch_id:
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_missed_checks_are_backfilled_exactly_once_as_of_scheduled_time(
    spark, source_of, target, stopping, monkeypatch
):
    # The latest postings are in the oldest file; duplicates arrive later in a separate file.
    source = source_of(ledger_postings=FEED[3:])
    original_commit = Store.commit
    os.utime(f"{source}/{POSTINGS}.parquet/part-0.parquet", (0, time.time() - 60))
    add_file(source, POSTINGS, FEED[:3])

    def run_monitor(now):
        settings = (
            MORNING_SCHEDULE,
            now,
            ALERT_THRESHOLDS,
            TriggerConfig(files_per_batch=1),
        )
        start_clock_alerts(
            spark, source, target, "2024-01-06", None, *settings
        ).awaitTermination()

    def commit_then_fail(store, *writes):
        original_commit(store, *writes)
        raise InterruptedError("stopped before the checkpoint")

    run_monitor("2024-01-08 11:59:59")
    assert_rows_equal(Store(spark, target).read(ALERT_LOG), EXPECTED_ALERT_LOG[:3])
    add_file(source, POSTINGS, FEED[1:5])
    with stopping():
        run_monitor("2024-01-08 12:00:00")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="before the checkpoint"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        run_monitor("2024-01-08 13:00:00")
    run_monitor("2024-01-09 10:00:00")

    store = Store(spark, target)
    assert_rows_equal(store.read(ALERT_LOG), EXPECTED_ALERT_LOG)
    alert_keys = [
        f"alert/{row[0]}"
        for row in EXPECTED_ALERT_LOG
        if row[4] not in ("NO_DATA", "NORMAL")
    ]
    delay_keys = [f"delay/{row[0]}" for row in EXPECTED_ALERT_LOG if row[5]]
    assert_rows_equal(
        store.read(OUTBOX).select("message_key"), zip(alert_keys + delay_keys)
    )


def test_running_monitor_performs_scheduled_check_on_empty_feed(
    spark, source_of, target
):
    now = [monday(8)]
    query = start_clock_alerts(
        spark, source_of(), target, clock=lambda: now[0], pace=INTERVAL_TRIGGER
    )
    try:
        await_batches(query, 2)
        assert ALERT_LOG not in Store(spark, target)
        now[0] = monday(9)
        await_batches(query, 4)
    finally:
        query.stop()
    store = Store(spark, target)
    assert (
        collect_sorted_rows(store.read(ALERT_LOG)) == EXPECTED_ALERT_LOG[:1]
        and store.version == 2
    )
    assert [
        "データ遅延" in payload
        for _, payload in collect_sorted_rows(store.read(OUTBOX))
    ] == [True]


def test_running_monitor_evaluates_new_day_once_while_feed_is_idle(
    spark, source_of, target
):
    source = source_of(
        ledger_postings=[make_posting(day, january(day), 16_000) for day in range(1, 8)]
    )
    today = [january(7)]
    query = start_alert_monitor(
        spark, source, target, lambda: today[0], pace=INTERVAL_TRIGGER
    )
    try:
        await_batches(query, 2)
        today[0] = january(8)
        await_batches(query, 4)
    finally:
        query.stop()
    store = Store(spark, target)
    alert_levels = collect_sorted_rows(
        store.read(CURRENT_ALERT_LEVELS), "check_date", "alert_level"
    )
    assert alert_levels[-2:] == [(january(7), "NORMAL"), (january(8), "WARNING")]
    assert store.read(OUTBOX).where("message_key LIKE '%/2024-01-08/%'").count() == 1
    assert store.version == 2


@pytest.mark.parametrize(
    "schedule", [Schedule(10, 9), Schedule(9, 24), Schedule(9, 9, "monday")]
)
def test_rejects_invalid_schedule(spark, worked_dir, target, schedule):
    with pytest.raises(ValueError):
        start_clock_alerts(spark, worked_dir, target, schedule=schedule)

"""Run business-wide alert checks on a wall-clock schedule, even while the feed is idle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.frames import cached, union_by_name
from marginbook.functions.dates import (
    DAYS_PER_WEEK,
    WEEKDAYS,
    date_of,
    to_partition_date,
    timestamp_ntz_lit,
)
from marginbook.functions.grades import DEFAULT_THRESHOLDS, NORMAL, AlertThresholds
from marginbook.functions.money import total
from marginbook.operators.hourly_checks import (
    NO_DATA,
    MAX_FEED_IDLE_HOURS,
    grade_hours,
    seen_from,
)
from marginbook.operators.notifications import (
    build_alert_messages,
    build_delay_messages,
)
from marginbook.operators.postings import signed_amount
from marginbook.periods import (
    Clock,
    DateLike,
    Period,
    as_date,
    parse_local_datetime,
    get_current_time,
)
from marginbook.sources.outbox import OUTBOX
from marginbook.sources.schemas import ORG_DAY_KEY, POSTINGS, SCHEMAS
from marginbook.sources.store import Store, TableWrite
from marginbook.sources.tables import read_table, stream_table
from marginbook.streaming.profit import deduplicate_valid_postings
from marginbook.streaming.runner import (
    AVAILABLE_NOW,
    PARTITION_COLUMN,
    TriggerConfig,
    commit_batch,
    with_partition_column,
    start_stateful_stream,
    with_heartbeat,
)

ALERT_LOG = "alert_log"
HOURLY_POSTED = "hourly_posted"
DELIVERIES = "deliveries"
NEXT_CHECK = "next_check"
HOUR = timedelta(hours=1)


class Schedule(NamedTuple):
    """An hourly schedule from ``first_hour`` to ``last_hour`` inclusive, on the given weekdays."""

    first_hour: int = 9
    last_hour: int = 17
    weekdays: str = "mon,tue,wed,thu,fri"

    def validate(self) -> None:
        """Raise ``ValueError`` if the hour range or a weekday name is invalid."""
        if not 0 <= self.first_hour <= self.last_hour <= 23:
            raise ValueError(f"no hours lie from {self.first_hour} to {self.last_hour}")
        if invalid_weekdays := set(self.weekdays.split(",")) - set(WEEKDAYS):
            raise ValueError(
                f"not among {', '.join(WEEKDAYS)}: {sorted(invalid_weekdays)}"
            )

    def between(self, start: datetime, end: datetime) -> list[datetime]:
        """Return the check times from ``start``, which must be on the hour, to ``end`` inclusive."""
        hours = (start + offset * HOUR for offset in range((end - start) // HOUR + 1))
        return [
            hour
            for hour in hours
            if self.first_hour <= hour.hour <= self.last_hour
            and WEEKDAYS[hour.weekday()] in self.weekdays
        ]


BUSINESS_HOURS = Schedule()


def start_clock_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    first_day: DateLike | None = None,
    last_day: DateLike | None = None,
    schedule: Schedule = BUSINESS_HOURS,
    clock: Clock | None = None,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Evaluate business-wide seven-day profit at every scheduled hour, even if no data arrives.

    Checks run from ``first_day`` (default: today) to ``last_day`` (default: no end). Each runs once,
    in the first batch after ``clock`` reaches its check time, and covers the postings received up
    to that time. A check is deferred while unprocessed files contain such postings, so a restart
    backfills missed checks with the results they would have had. A posting delivered after a check
    has run only affects later checks.

    Every check is appended to the alert log. The outbox gets one message for each check whose level
    is not NORMAL or NO_DATA, and one for each check with nothing received in the previous two hours.
    """
    schedule.validate()
    start_time = datetime.combine(
        as_date(first_day or get_current_time(clock)), time.min
    )
    end_time = datetime.combine(as_date(last_day or date.max), time.max)

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        has_staged_writes = _stage_hourly_profit(batch_df, store)
        next_check_time = parse_local_datetime(
            store.notes.setdefault(NEXT_CHECK, str(start_time))
        )
        due_checks = schedule.between(
            next_check_time, min(get_current_time(clock), end_time)
        )
        if due_checks := due_checks and _filter_ready_checks(due_checks, store, source):
            _stage_alert_checks(due_checks, store, thresholds)
            store.notes[NEXT_CHECK] = str(due_checks[-1] + HOUR)
        if has_staged_writes or due_checks:
            commit_batch(store)

    postings_df = stream_table(spark, source, POSTINGS, pace.files_per_batch)
    postings_df = postings_df.withColumn("seen_from", seen_from())
    deliveries_df = postings_df.select(F.input_file_name().alias("file"), "seen_from")
    stream_df = union_by_name(
        [
            deduplicate_valid_postings(postings_df, [*ORG_DAY_KEY, "seen_from"]),
            deliveries_df,
        ]
    )
    return start_stateful_stream(with_heartbeat(stream_df), target, process_batch, pace)


def _stage_hourly_profit(batch_df: DataFrame, store: Store) -> bool:
    """Stage a batch's hourly profit per org-day and its file names. Return True if writes were staged."""
    profit = total(signed_amount()).alias("profit_amount")
    with cached(
        batch_df.groupBy("file", *ORG_DAY_KEY, "seen_from").agg(profit)
    ) as totals_df:
        if DELIVERIES in store and totals_df.isEmpty():
            return False
        # Postings that arrive a week or more late fall outside every check's lookback window.
        is_within_lookback = (
            F.datediff(date_of("seen_from"), "target_date") < DAYS_PER_WEEK
        )
        files_df = (
            totals_df.select("file", "seen_from")
            .dropna(subset="file")
            .hint("rebalance")
        )
        store.stage(
            TableWrite(
                HOURLY_POSTED,
                with_partition_column(totals_df.where(is_within_lookback).drop("file")),
                PARTITION_COLUMN,
                append=True,
            ),
            TableWrite(DELIVERIES, files_df, append=True),
        )
    return True


def _filter_ready_checks(
    due_checks: Sequence[datetime], store: Store, source: str
) -> list[datetime]:
    """Return the checks that precede the earliest ``received_at`` in any unprocessed file.

    Only file names are collected to the driver, where Spark's file source already tracks them.
    """
    file_rows = store.read(DELIVERIES).select("file").distinct().collect()
    processed_paths = {urlsplit(uri).path for (uri,) in file_rows}
    source_files = read_table(store.spark, source, POSTINGS).inputFiles()
    if not (
        pending_files := [
            unquote(uri)
            for uri in source_files
            if urlsplit(uri).path not in processed_paths
        ]
    ):
        return list(due_checks)
    pending_df = store.spark.read.schema(SCHEMAS[POSTINGS]).parquet(*pending_files)
    cutoff_offset = pending_df.agg(
        F.min("received_at") - timestamp_ntz_lit(due_checks[0])
    ).first()[0]
    return [
        check
        for check in due_checks
        if cutoff_offset is None or check - due_checks[0] < cutoff_offset
    ]


def _stage_alert_checks(
    due_checks: Sequence[datetime], store: Store, thresholds: AlertThresholds
) -> None:
    check_times = F.split(F.lit(",".join(map(str, due_checks))), ",").cast(
        "array<timestamp_ntz>"
    )
    checks_df = store.spark.range(1, numPartitions=1).select(
        F.explode(check_times).alias("check_time")
    )
    lookback = Period(
        due_checks[0].date() - timedelta(days=DAYS_PER_WEEK - 1), due_checks[-1].date()
    )
    partition_filter = F.col(PARTITION_COLUMN).between(
        to_partition_date(F.lit(lookback.start)), to_partition_date(F.lit(lookback.end))
    )
    is_recent = F.col("seen_from") > timestamp_ntz_lit(
        due_checks[0] - MAX_FEED_IDLE_HOURS * HOUR
    )
    hourly_profit_df = store.read(HOURLY_POSTED).where(
        partition_filter & lookback.contains()
    )
    results_df = grade_hours(
        checks_df, hourly_profit_df, store.read(DELIVERIES).where(is_recent), thresholds
    )
    with cached(results_df) as log_df:
        alerts_df = log_df.where(~F.col("alert_level").isin(NORMAL, NO_DATA))
        messages_df = build_alert_messages(
            alerts_df, ["check_time"], thresholds
        ).unionByName(
            build_delay_messages(log_df.where("feed_silent"), MAX_FEED_IDLE_HOURS)
        )
        store.stage(
            TableWrite(ALERT_LOG, log_df, append=True),
            TableWrite(OUTBOX, messages_df, append=True),
        )

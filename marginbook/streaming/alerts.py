"""Update each org's seven-day profit alert level when new postings arrive or a new day begins.

Postings are deduplicated in Spark's state store. Each batch appends its profit delta per org-day to
the target, so it never rereads earlier postings or rewrites earlier profit.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.frames import cached, union_by_name
from marginbook.functions.dates import DAYS_PER_WEEK, date_of
from marginbook.functions.grades import DEFAULT_THRESHOLDS, NORMAL, AlertThresholds
from marginbook.functions.money import total
from marginbook.operators.alerts import compute_org_alerts
from marginbook.operators.notifications import build_alert_messages
from marginbook.operators.postings import signed_amount
from marginbook.periods import DateLike, as_date, date_or_today
from marginbook.sources.outbox import OUTBOX
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY, POSTINGS
from marginbook.sources.store import Store, TableWrite, collect_partition_values
from marginbook.sources.tables import stream_table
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

POSTED_PROFIT = "posted_profit"
CURRENT_ALERT_LEVELS = "current_grades"
RAISED_ALERTS = "raised_alerts"
ORG_CHECK_KEY = [*ORG_KEY, "check_date"]


def start_alert_monitor(
    spark: SparkSession,
    source: str,
    target: str,
    today: DateLike | Callable[[], DateLike] | None = None,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each org's seven-day alert levels, and queue a message whenever a level changes.

    Days are evaluated up to ``today``: a date, a callable returning one, or by default the system
    date. A posting triggers re-evaluation of its own day and the next six. A heartbeat evaluates
    each new day once for all orgs, even if the feed is idle. An unevaluated check counts as NORMAL.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        def build_alert_writes(changed_df: DataFrame) -> list[TableWrite]:
            transitions_df = changed_df.where(
                F.col("alert_level") != F.coalesce("previous_level", F.lit(NORMAL))
            )
            # Add the revision to the message key so that a recurring level produces a new message.
            transitions_df = transitions_df.withColumn(
                "revision", F.lit(store.version + 1)
            )
            messages_df = build_alert_messages(
                transitions_df, [*ORG_CHECK_KEY, "revision"], thresholds
            )
            return [TableWrite(OUTBOX, messages_df, append=True)]

        as_of_date = date_or_today(today() if callable(today) else today)
        with cached(batch_df.groupBy(*ORG_DAY_KEY).agg(_profit_sum_expr())) as gains:
            if (
                store.notes.get("graded_until", "") < str(as_of_date)
                or not gains.isEmpty()
            ):
                _update_alert_levels(
                    gains, store, as_of_date, thresholds, build_alert_writes
                )

    postings_df = stream_table(spark, source, POSTINGS, pace.files_per_batch)
    return start_stateful_stream(
        with_heartbeat(deduplicate_valid_postings(postings_df, ORG_DAY_KEY)),
        target,
        process_batch,
        pace,
    )


def start_weekly_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    last_check: DateLike | None = None,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Monitor a feed that is delivered weekly, and log and queue each newly raised alert.

    Time advances with the feed. A batch ends on the Sunday on or after its latest ``received_at``.
    Days are evaluated up to that date, or up to ``last_check`` (default: today) if that is earlier.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        max_received_at = F.max("received_at").alias("received_at")
        week_end = F.next_day(F.date_sub(date_of(max_received_at), 1), "Sunday")
        with cached(
            batch_df.groupBy(*ORG_DAY_KEY).agg(_profit_sum_expr(), max_received_at)
        ) as totals_df:
            if batch_end := totals_df.agg(week_end).first()[0]:
                process_week(
                    totals_df.dropna(subset=ORG_DAY_KEY).drop("received_at"),
                    store,
                    batch_end,
                )

    def process_week(gains: DataFrame, store: Store, batch_end: date) -> None:
        def build_alert_writes(changed_df: DataFrame) -> list[TableWrite]:
            alerts_df = changed_df.where(F.col("alert_level") != NORMAL).select(
                F.lit(batch_end).alias("batch_end"),
                *ORG_CHECK_KEY,
                "alert_level",
                "previous_level",
                "avg_profit",
                "min_profit",
            )
            messages_df = build_alert_messages(
                alerts_df, [*ORG_CHECK_KEY, "batch_end"], thresholds
            )
            return [
                TableWrite(RAISED_ALERTS, alerts_df, append=True),
                TableWrite(OUTBOX, messages_df, append=True),
            ]

        _update_alert_levels(
            gains,
            store,
            min(batch_end, date_or_today(last_check)),
            thresholds,
            build_alert_writes,
        )

    postings_df = stream_table(spark, source, POSTINGS, pace.files_per_batch)
    # Every received posting advances time, including duplicate and invalid ones.
    stream_df = union_by_name(
        [
            deduplicate_valid_postings(postings_df, ORG_DAY_KEY),
            postings_df.select("received_at"),
        ]
    )
    return start_stateful_stream(
        stream_df, target, process_batch, pace, often_resumed=True
    )


def _profit_sum_expr() -> Column:
    return total(signed_amount()).alias("profit_amount")


def _sum_profit_by_org_day(gains: DataFrame) -> DataFrame:
    """Aggregate profit deltas to one row per org-day, preserving the input's column order."""
    totals_df = gains.groupBy(*ORG_DAY_KEY, PARTITION_COLUMN).agg(
        total("profit_amount").alias("profit_amount")
    )
    return totals_df.select(gains.columns)


def _update_alert_levels(
    gains: DataFrame,
    store: Store,
    today: date,
    thresholds: AlertThresholds,
    build_alert_writes: Callable[[DataFrame], list[TableWrite]],
) -> None:
    """Append the profit deltas in ``gains``, evaluate affected and newly due checks, and commit.

    ``build_alert_writes`` receives the rows whose ``alert_level`` differs from ``previous_level``.
    """
    previous_end_date = as_date(store.notes.get("graded_until", today))
    end_date = max(today, previous_end_date)
    store.notes["graded_until"] = str(end_date)

    def expand_dates(
        dates_df: DataFrame, start_offset: int, end_offset: int
    ) -> DataFrame:
        date_range = F.sequence(
            F.date_add("target_date", start_offset),
            F.date_add("target_date", end_offset),
        )
        return dates_df.select(F.explode(date_range).alias("target_date")).where(
            F.col("target_date") <= end_date
        )

    store.stage(
        TableWrite(
            POSTED_PROFIT, with_partition_column(gains), PARTITION_COLUMN, append=True
        )
    )
    posted_dates_df = (
        gains.select("target_date").where(F.col("target_date") <= end_date).distinct()
    )
    new_date = F.date_add(
        F.lit(previous_end_date + timedelta(days=1)), F.col("id").cast("int")
    )
    new_dates_df = store.spark.range((end_date - previous_end_date).days).select(
        new_date.alias("target_date")
    )
    check_dates_df = union_by_name(
        [expand_dates(posted_dates_df, 0, DAYS_PER_WEEK - 1), new_dates_df]
    )
    check_partitions = collect_partition_values(
        with_partition_column(check_dates_df), PARTITION_COLUMN
    )

    lookback_partitions = collect_partition_values(
        with_partition_column(expand_dates(check_dates_df, 1 - DAYS_PER_WEEK, 0)),
        PARTITION_COLUMN,
    )
    profit_df = store.read(POSTED_PROFIT, lookback_partitions)
    if end_date == previous_end_date:
        profit_df = profit_df.join(
            gains.select(*ORG_KEY).distinct(), ORG_KEY, "left_semi"
        )
    # Repartition by org so that the aggregation and the window functions share one shuffle.
    daily_profit_df = _sum_profit_by_org_day(profit_df.repartition(*ORG_KEY))
    is_due = F.col("check_date") == F.col("due_date")
    due_checks_df = compute_org_alerts(daily_profit_df, end_date, thresholds).join(
        check_dates_df.toDF("due_date"), is_due, "semi"
    )
    with cached(with_partition_column(due_checks_df, "check_date")) as levels_df:
        existing_df = (
            store.read(CURRENT_ALERT_LEVELS, check_partitions)
            if CURRENT_ALERT_LEVELS in store
            else levels_df.limit(0)
        )
        previous_levels_df = existing_df.select(
            *ORG_CHECK_KEY, F.col("alert_level").alias("previous_level")
        )
        changed_df = levels_df.join(previous_levels_df, ORG_CHECK_KEY, "left").where(
            "alert_level IS DISTINCT FROM previous_level"
        )
        levels_upsert = store.upserting(
            CURRENT_ALERT_LEVELS,
            levels_df,
            ORG_CHECK_KEY,
            PARTITION_COLUMN,
            check_partitions,
        )
        commit_batch(
            store,
            levels_upsert,
            *build_alert_writes(changed_df),
            condense={POSTED_PROFIT: _sum_profit_by_org_day},
        )

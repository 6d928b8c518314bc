"""Streaming jobs that ingest postings, flag outliers and detect gaps in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.frames import cached, union_by_name
from marginbook.functions.dates import date_of, month_label
from marginbook.functions.grades import ABNORMAL_AMOUNT, is_abnormal
from marginbook.operators import postings
from marginbook.operators.masters import find_unknown_companies
from marginbook.operators.notifications import build_outlier_messages
from marginbook.sources.lake import open_ledger
from marginbook.sources.outbox import OUTBOX
from marginbook.sources.schemas import POSTINGS
from marginbook.sources.store import Store, TableWrite, collect_partition_values
from marginbook.sources.tables import stream_table
from marginbook.streaming.runner import (
    AVAILABLE_NOW,
    PARTITION_COLUMN,
    TriggerConfig,
    commit_batch,
    with_partition_column,
    start_stream,
    start_stateful_stream,
)

ACCEPTED_POSTINGS = "accepted_postings"
QUARANTINED_POSTINGS = "quarantined_postings"
OUTLIER_NOTICES = "outlier_notices"
ARRIVAL_HOURS = "arrival_hours"
ACTIVE_MONTHS = "active_months"
FEED_GAPS = "silences"
ARRIVAL_MONTH = "arrival_month"


def start_posting_ingest(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate postings, store valid ones by business day, and quarantine the rest with a verdict.

    Master tables are reloaded from the source for every batch, but a posting is never revalidated.
    Deduplication uses the state store, so it does not scan stored postings. Each batch's unknown
    companies are computed first and broadcast, which avoids skew from high-volume companies.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        ledger = open_ledger(store.spark, source)
        partition_columns = {
            ACCEPTED_POSTINGS: PARTITION_COLUMN,
            QUARANTINED_POSTINGS: ARRIVAL_MONTH,
        }
        with cached(batch) as batch_df, cached(
            find_unknown_companies(batch_df, ledger)
        ) as unknown_companies:
            dated_df = with_partition_column(batch_df).withColumn(
                ARRIVAL_MONTH, month_label(date_of("received_at"))
            )
            validated_df = postings.validate_postings(
                dated_df, ledger, strangers=unknown_companies
            )
            is_accepted = F.col("verdict") == postings.ACCEPTED
            outputs = {
                ACCEPTED_POSTINGS: validated_df.where(is_accepted).drop(ARRIVAL_MONTH),
                QUARANTINED_POSTINGS: validated_df.where(~is_accepted).drop(
                    PARTITION_COLUMN
                ),
            }
            writes = [
                TableWrite(name, df, partition_columns[name], append=True)
                for name, df in outputs.items()
            ]
            commit_batch(store, *writes)

    stream_df = stream_table(spark, source, POSTINGS, pace.files_per_batch)
    return start_stateful_stream(
        stream_df.dropDuplicates(["posting_id"]), target, process_batch, pace
    )


def start_outlier_notices(
    spark: SparkSession,
    source: str,
    target: str,
    limit: int = ABNORMAL_AMOUNT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Record a notice and queue a message for each posting with a negative or excessive amount.

    Filtering precedes deduplication, so only outliers are shuffled and have their IDs kept in state.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        ledger = open_ledger(store.spark, source)
        notices_df = postings.outlier_notices(batch, ledger, limit)
        dated_df = notices_df.withColumn(
            ARRIVAL_MONTH, month_label(date_of("received_at"))
        )
        with cached(dated_df) as cached_notices:
            commit_batch(
                store,
                TableWrite(OUTLIER_NOTICES, cached_notices, ARRIVAL_MONTH, append=True),
                TableWrite(OUTBOX, build_outlier_messages(cached_notices), append=True),
            )

    stream_df = stream_table(spark, source, POSTINGS, pace.files_per_batch)
    outliers_df = stream_df.where(is_abnormal(limit=limit)).dropDuplicates(
        ["posting_id"]
    )
    return start_stateful_stream(outliers_df, target, process_batch, pace)


def start_silence_watch(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a table of gaps of two hours or more in each company's posting arrivals.

    A late posting shortens, splits or removes the gap it falls into.
    """
    return start_stream(spark, source, POSTINGS, target, _update_feed_gaps, pace)


def _update_feed_gaps(batch: DataFrame, store: Store) -> None:
    month = month_label(date_of("hour_start")).alias(ARRIVAL_MONTH)

    def add_previous_arrival_and_month(hours_df: DataFrame) -> DataFrame:
        return postings.with_previous_arrival(hours_df).select("*", month)

    batch_hours = postings.arrival_hours(batch)
    active_months = batch_hours.select("company_id", month).distinct()
    if ARRIVAL_HOURS in store:
        month_ranges = active_months.groupBy("company_id").agg(
            F.min(ARRIVAL_MONTH).alias("first"), F.max(ARRIVAL_MONTH).alias("last")
        )
        candidate_hours = store.read(
            ARRIVAL_HOURS, _get_affected_months(month_ranges, store.read(ACTIVE_MONTHS))
        )
        existing_hours = candidate_hours.join(month_ranges, "company_id", "left_semi")
        merged_hours = add_previous_arrival_and_month(
            postings.merge_arrival_hours(union_by_name([batch_hours, existing_hours]))
        )
        # Earlier months are only needed to look up the previous arrival; their rows cannot change.
        affected_hours = merged_hours.join(month_ranges, "company_id").where(
            (F.col(ARRIVAL_MONTH) >= F.col("first"))
            & F.coalesce(
                month_label(date_of("previous_arrival")) <= F.col("last"), F.lit(True)
            )
        )
        updated_hours = affected_hours.select(existing_hours.columns).subtract(
            existing_hours
        )
    else:
        updated_hours = add_previous_arrival_and_month(batch_hours)
    with cached(updated_hours) as hours_df:
        months = collect_partition_values(hours_df, ARRIVAL_MONTH)
        store.stage(
            store.upserting(
                ARRIVAL_HOURS,
                hours_df,
                postings.COMPANY_HOUR_KEY,
                ARRIVAL_MONTH,
                months,
            ),
            store.appending_new(ACTIVE_MONTHS, active_months, active_months.columns),
        )
    gaps_df = postings.silences(store.read(ARRIVAL_HOURS, months))
    gaps_df = gaps_df.withColumn(ARRIVAL_MONTH, month_label(date_of("silence_end")))
    commit_batch(store, TableWrite(FEED_GAPS, gaps_df, ARRIVAL_MONTH, months))


def _get_affected_months(
    month_ranges: DataFrame, active_months: DataFrame
) -> list[str]:
    """Return each company's active months from ``first`` to ``last``, plus the nearest on each side."""
    month = F.col(ARRIVAL_MONTH)
    months_by_company = (
        active_months.join(month_ranges, "company_id")
        .groupBy("company_id")
        .agg(
            F.collect_set(
                F.when(month.between(F.col("first"), F.col("last")), month)
            ).alias("within"),
            F.max(F.when(month < F.col("first"), month)).alias("before"),
            F.min(F.when(month > F.col("last"), month)).alias("after"),
        )
    )
    months = F.explode(F.concat("within", F.array("before", "after"))).alias(
        ARRIVAL_MONTH
    )
    return collect_partition_values(months_by_company.select(months), ARRIVAL_MONTH)

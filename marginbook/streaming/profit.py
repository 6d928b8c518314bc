"""Streaming profit aggregations over the posting feed, per org-day and per warehouse-hour.

Spark's state store holds every posting ID and running total, and a batch looks up only its own
keys. Updated totals are appended to the target as a new revision, so a batch neither reads nor
rewrites the affected date partitions. Readers select the latest revision of each key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.functions.dates import date_of, to_partition_date
from marginbook.operators.postings import (
    WAREHOUSE_HOUR_KEY,
    filter_countable_postings,
    compute_posting_totals,
    posting_hour,
)
from marginbook.operators.profit import with_profit
from marginbook.periods import DateLike, as_date
from marginbook.sources.schemas import ORG_DAY_KEY, POSTINGS
from marginbook.sources.store import Store, TableWrite
from marginbook.sources.tables import stream_table
from marginbook.streaming.runner import (
    AVAILABLE_NOW,
    PARTITION_COLUMN,
    TriggerConfig,
    commit_batch,
    start_stateful_stream,
)


class TotalsTable(NamedTuple):
    """A table of versioned totals, partitioned by the date of its last key column."""

    table: str
    key: Sequence[str]

    def start(
        self, postings_df: DataFrame, target: str, pace: TriggerConfig
    ) -> StreamingQuery:
        """Start a query that updates the table from a stream of postings."""

        def process_batch(updated_totals: DataFrame, store: Store) -> None:
            partition_date = to_partition_date(date_of(self.key[-1]))
            revisions_df = updated_totals.withColumns(
                {"revision": F.lit(store.version + 1), PARTITION_COLUMN: partition_date}
            )
            write = TableWrite(self.table, revisions_df, PARTITION_COLUMN, append=True)
            commit_batch(store, write, condense={self.table: self.latest})

        totals_df = compute_posting_totals(
            deduplicate_valid_postings(postings_df, self.key), self.key
        )
        return start_stateful_stream(
            with_profit(totals_df), target, process_batch, pace
        )

    def latest(self, revisions_df: DataFrame) -> DataFrame:
        """Return the latest revision of each key."""
        latest_row = F.max_by(F.struct(*revisions_df.columns), "revision").alias("last")
        return revisions_df.groupBy(*self.key).agg(latest_row).select("last.*")

    def read(
        self, spark: SparkSession, target: str, since: DateLike | None
    ) -> DataFrame:
        """Read the current totals. If ``since`` is given, prune partitions and rows before it."""
        revisions_df = Store(spark, target).read(self.table)
        if since is not None:
            start_date = F.lit(as_date(since))
            revisions_df = revisions_df.where(
                F.col(PARTITION_COLUMN) >= to_partition_date(start_date)
            )
            revisions_df = revisions_df.where(date_of(self.key[-1]) >= start_date)
        return self.latest(revisions_df).drop("revision", PARTITION_COLUMN)


DAILY_TOTALS = TotalsTable("daily_revisions", ORG_DAY_KEY)
HOURLY_TOTALS = TotalsTable("hourly_revisions", WAREHOUSE_HOUR_KEY)


def deduplicate_valid_postings(
    postings_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the ID, side, amount and key columns of countable postings, deduplicated by ID.

    No watermark is set, so duplicates are dropped however late they arrive.
    """
    valid_df = filter_countable_postings(postings_df).select(
        "posting_id", "side", "amount", *key_columns
    )
    return valid_df.dropDuplicates(["posting_id"])


def start_daily_profit(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain profit per org and business day. A late posting updates the day it belongs to."""
    postings_df = stream_table(spark, source, POSTINGS, pace.files_per_batch)
    return DAILY_TOTALS.start(postings_df, target, pace)


def read_daily_profit(
    spark: SparkSession, target: str, since: DateLike | None = None
) -> DataFrame:
    """Read the current profit per org and business day from the daily profit stream's target."""
    return DAILY_TOTALS.read(spark, target, since)


def start_hourly_summary(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain profit per warehouse and clock hour. A late posting updates the hour it belongs to."""
    postings_df = stream_table(spark, source, POSTINGS, pace.files_per_batch)
    return HOURLY_TOTALS.start(
        postings_df.withColumn("hour_start", posting_hour()), target, pace
    )


def read_hourly_summary(
    spark: SparkSession, target: str, since: DateLike | None = None
) -> DataFrame:
    """Read the current profit per warehouse and clock hour from the hourly stream's target."""
    return HOURLY_TOTALS.read(spark, target, since)

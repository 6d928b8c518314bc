"""Queries that run the streaming jobs until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marginbook.frames import union_by_name, new_scratch_path
from marginbook.plans.defaults import FEED_HISTORY, THIS_QUARTER, TODAY
from marginbook.sources.ledger import MONTH
from marginbook.sources.schemas import ORG_DAY_KEY
from marginbook.sources.store import Store
from marginbook.streaming import alerts, clock, feed, items, profit
from marginbook.streaming.runner import PARTITION_COLUMN

StreamStarter = Callable[..., StreamingQuery]


def _run_stream_to_target(
    start: StreamStarter, spark: SparkSession, data_dir: str, **options: object
) -> str:
    output_path = new_scratch_path(spark, start.__name__.removeprefix("start_"))
    start(spark, data_dir, output_path, **options).awaitTermination()
    return output_path


def _run_stream_to_store(
    start: StreamStarter, spark: SparkSession, data_dir: str, **options: object
) -> Store:
    return Store(spark, _run_stream_to_target(start, spark, data_dir, **options))


def stream_posting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the deduplicated postings with their validation results."""
    store = _run_stream_to_store(feed.start_posting_ingest, spark, data_dir)
    postings_df = union_by_name(
        map(store.read, (feed.ACCEPTED_POSTINGS, feed.QUARANTINED_POSTINGS))
    )
    return postings_df.select(
        "posting_id", "verdict", "side", *ORG_DAY_KEY, "title_id", "amount"
    )


def stream_daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into profit per org and day."""
    return profit.read_daily_profit(
        spark, _run_stream_to_target(profit.start_daily_profit, spark, data_dir)
    )


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into profit per warehouse and hour."""
    output_path = _run_stream_to_target(profit.start_hourly_summary, spark, data_dir)
    return profit.read_hourly_summary(spark, output_path).drop("profit_margin")


def stream_alert_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current seven-day alert level per org and day, computed from the feed."""
    store = _run_stream_to_store(
        alerts.start_alert_monitor, spark, data_dir, today=TODAY
    )
    return store.read(alerts.CURRENT_ALERT_LEVELS).drop(PARTITION_COLUMN)


def stream_clock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's overall seven-day alert level per business hour, through quarter end."""
    time_options = {
        "first_day": FEED_HISTORY.start,
        "clock": f"{THIS_QUARTER.end} 23:59:59",
    }
    return _run_stream_to_store(
        clock.start_clock_alerts, spark, data_dir, **time_options
    ).read(clock.ALERT_LOG)


def stream_outlier_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notice per posting whose amount is negative or exceeds one million yen."""
    notices_df = _run_stream_to_store(feed.start_outlier_notices, spark, data_dir).read(
        feed.OUTLIER_NOTICES
    )
    return notices_df.drop(feed.ARRIVAL_MONTH)


def stream_feed_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of two hours or more between a company's consecutive postings."""
    gaps_df = _run_stream_to_store(feed.start_silence_watch, spark, data_dir).read(
        feed.FEED_GAPS
    )
    return gaps_df.drop(feed.ARRIVAL_MONTH)


def stream_item_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the item change log and return item and sales totals per org and day."""
    return (
        _run_stream_to_store(items.start_item_upsert, spark, data_dir)
        .read(items.DAILY_SALES)
        .drop(MONTH)
    )

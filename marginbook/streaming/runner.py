"""Shared streaming utilities for starting queries, managing state and committing batches."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marginbook.frames import SHUFFLE_PARTITIONS_CONF, union_by_name
from marginbook.functions.dates import to_partition_date
from marginbook.sources.files import Folder
from marginbook.sources.store import Store, TableWrite
from marginbook.sources.tables import stream_table

BatchHandler = Callable[[DataFrame, Store], None]
Compactors = Mapping[str, Callable[[DataFrame], DataFrame]]


class TriggerConfig(NamedTuple):
    """Trigger and batch size settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available files and terminates. ``files_per_batch`` limits the micro-batch size.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()
COMPACTION_INTERVAL = 4
# Partition column for tables partitioned by a date from the feed.
PARTITION_COLUMN = "filed_under"
CHECKPOINT_DIR = "_checkpoint"
CHECKPOINT_COMMITS_DIR = f"{CHECKPOINT_DIR}/commits"
LAST_BATCH = "last_batch"
CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# Keep state on executor disks rather than on the heap, and upload only its changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    CHANGELOG_SETTING: "true",
    # Let AQE choose the partition count of DataFrames cached by a batch handler.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# A stateful query pins these settings. Its handlers run batch jobs, so they get the caller's values.
BATCH_HANDLER_SETTINGS = ("spark.sql.adaptive.enabled", SHUFFLE_PARTITIONS_CONF)
MIN_STATE_PARTITIONS = 24

_stream_start_lock = threading.Lock()


def start_stream(
    spark: SparkSession,
    source: str,
    table: str,
    target: str,
    batch_handler: BatchHandler,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each batch of a table and the target store.

    The checkpoint is stored under the target, so each stream needs its own target.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        batch_handler(batch, Store(batch.sparkSession, target))

    return _start_query(
        stream_table(spark, source, table, trigger_config.files_per_batch),
        target,
        process_batch,
        trigger_config,
    )


def start_stateful_stream(
    stream_df: DataFrame,
    target: str,
    batch_handler: BatchHandler,
    trigger_config: TriggerConfig,
    often_resumed: bool = False,
) -> StreamingQuery:
    """Like ``start_stream``, but for stateful queries. The handler must consume its entire batch.

    A replayed batch runs against the previous state version, so its rows appear new. To keep writes
    idempotent, the store records the last committed batch ID, and a replay only updates the state.

    Every restart opens each state partition and replays its changelog. To reduce that cost,
    ``often_resumed`` uploads state snapshots instead of a changelog and limits the number of state
    partitions to roughly the cluster's core count at first start.
    """
    spark = stream_df.sparkSession
    folder = Folder(spark, target)
    has_state = LAST_BATCH in Store(spark, target).notes
    if has_state and not folder.has(CHECKPOINT_DIR):
        raise ValueError(
            f"{target} has lost its checkpoint; start the stream with a new target"
        )
    if (
        not has_state
        and folder.has(CHECKPOINT_COMMITS_DIR)
        and folder.names(CHECKPOINT_COMMITS_DIR)
    ):
        raise ValueError(
            f"{target} was filled by a stream without state; choose a new target"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, target)
        if batch_id <= store.notes.get(LAST_BATCH, -1):
            batch.write.save(format="noop", mode="append")
        else:
            store.notes[LAST_BATCH] = batch_id
            with _override_settings(batch.sparkSession, handler_settings):
                batch_handler(batch, store)

    # A query copies the session config on start. State store settings made by the caller are kept.
    with _stream_start_lock:
        handler_settings = {
            name: spark.conf.get(name) for name in BATCH_HANDLER_SETTINGS
        }
        unset_keys = [
            name for name in STATE_STORE_SETTINGS if spark.conf.get(name, None) is None
        ]
        settings = {name: STATE_STORE_SETTINGS[name] for name in unset_keys}
        if often_resumed:
            max_partitions = max(
                spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
            )
            settings[SHUFFLE_PARTITIONS_CONF] = str(
                min(max_partitions, int(handler_settings[SHUFFLE_PARTITIONS_CONF]))
            )
            settings.pop(CHANGELOG_SETTING, None)
        with _override_settings(spark, settings):
            return _start_query(stream_df, target, process_batch, trigger_config)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _start_query(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    return writer.start(checkpointLocation=f"{target}/{CHECKPOINT_DIR}")


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add a heartbeat source so that every trigger runs a batch, even without new data.

    The heartbeat is a rate source whose offset always advances and whose rows are filtered out.
    Unlike keyed state timers, it also fires before the first row arrives.
    """
    rate_reader = stream_df.sparkSession.readStream.format("rate-micro-batch")
    return union_by_name(
        [
            stream_df,
            rate_reader.load(rowsPerBatch=1, numPartitions=1)
            .where("value < 0")
            .select(),
        ]
    )


def commit_batch(
    store: Store, *writes: TableWrite, condense: Compactors | None = None
) -> None:
    """Commit a batch's writes and periodically compact the appended directories.

    Compaction is tiered: every 4th commit merges the appends of the last 4, every 16th those of the
    last 16, and so on. Both the directory count per partition and the rewrites per row therefore
    grow logarithmically. ``condense`` maps a table name to a function that reduces its compacted
    rows to a smaller, equivalent set.
    """
    store.stage(*writes)
    version, version_span = store.version + 1, 1
    while version % (version_span * COMPACTION_INTERVAL) == 0:
        version_span *= COMPACTION_INTERVAL
    compactions = [
        store.compacting(table, version - version_span + 1)
        for table in store.tables
        if version_span > 1
    ]
    pending_writes = {
        compaction.table: compaction
        for compaction in compactions
        if compaction.replacing
    }
    for table, compactor in (condense or {}).items():
        if table in pending_writes:
            pending_writes[table] = replace(
                pending_writes[table], rows=compactor(pending_writes[table].rows)
            )
    store.commit(*pending_writes.values())


def with_partition_column(df: DataFrame, date_column: str = "target_date") -> DataFrame:
    """Add the partition column derived from ``date_column``, leaving that column unchanged."""
    return df.withColumn(PARTITION_COLUMN, to_partition_date(date_column))

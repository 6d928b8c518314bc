"""DataFrame helpers for unions, join tuning, materialization, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_BROADCAST_ROWS = 200_000
MAX_LISTED_VALUES, MAX_LISTED_BYTES = 500, 16_000
# These types round-trip through Python without changing value.
IN_FILTER_TYPES = ("tinyint", "smallint", "int", "bigint", "string")

Item = TypeVar("Item")
Result = TypeVar("Result")

# One entry per active work_area. Each holds its scratch directory, assigned lazily on first use.
_scratch_dir_stack: list[list[str]] = []
_temp_dir_lock = threading.Lock()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def anti_join_large(
    rows: DataFrame, large_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key is not in the much larger ``large_df``.

    A plain anti join would shuffle all of ``large_df``. When ``rows`` is small, a semi join lets
    Spark filter ``large_df`` first without shuffling it.
    """
    matched_df = large_df.select(*join_keys).join(
        rows.select(*join_keys), list(join_keys), "left_semi"
    )
    return rows.join(matched_df, list(join_keys), "left_anti").select(rows.columns)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def build_pushdown_filter(values_df: DataFrame, column: str) -> Column | None:
    """Build an IN filter for predicate pushdown from the values of a single-column DataFrame.

    Returns ``None`` if the type is unsupported or there are too many values. A DataFrame with a
    large size estimate is not read at all.
    """
    [(_, data_type)] = values_df.dtypes
    if (
        data_type not in IN_FILTER_TYPES
        or _estimated_bytes(values_df) > MAX_LISTED_BYTES
    ):
        return None
    values = [value for (value,) in values_df.distinct().take(MAX_LISTED_VALUES + 1)]
    return F.col(column).isin(values) if len(values) <= MAX_LISTED_VALUES else None


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without a shuffle or false negatives.

    Use this before a shuffle whose output a later join would mostly discard. The keys are broadcast
    directly if their estimated size is within the broadcast threshold. Otherwise they are broadcast
    as a fixed-size Bloom filter, whose false positive rate grows once there are millions of keys.
    """
    return split_by_prefilter(rows, keys_df, key)[0]


def split_by_prefilter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that ``prefilter_by_keys`` keeps and those it drops, shuffling neither."""
    filter_df = keys_df.select(key)
    join_condition = key
    if (
        _estimated_bytes(filter_df)
        > rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        if filter_df.dtypes != rows.select(key).dtypes:
            # Skip the Bloom filter: equal values of different types hash differently.
            return rows, rows.limit(0)
        word_index = F.expr(f"pmod(xxhash64({key}), {MAX_BROADCAST_ROWS})")
        bitmask = F.expr(
            " | ".join(f"shiftleft(1L, hash({key}, {seed}))" for seed in range(3))
        )
        filter_df = filter_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        join_condition = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bitmask) == bitmask
        )
    filter_df = F.broadcast(filter_df)
    return rows.join(filter_df, join_condition, "left_semi"), rows.join(
        filter_df, join_condition, "left_anti"
    )


@contextmanager
def work_area(spark: SparkSession) -> Iterator[None]:
    """Put a ``with`` block's scratch data under one new directory, and delete it on exit.

    Commit or write results inside the block, since DataFrames returned by jobs may read from that
    directory. It is shared by all threads in the process, so wrap all concurrent work in one block.
    """
    _scratch_dir_stack.append([])
    try:
        yield
    finally:
        for scratch_dir in _scratch_dir_stack.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the innermost ``work_area``, or else a ``new_checkpoint_path``."""
    if not _scratch_dir_stack:
        return new_checkpoint_path(spark, prefix)
    with _temp_dir_lock:
        if not (current_scope := _scratch_dir_stack[-1]):
            current_scope.append(new_checkpoint_path(spark, "run"))
    return _unique_path(current_scope[0], prefix)


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that all executors share.

    Only a session that runs in one process may leave that setting unset; it then gets a temporary
    folder. The session's own settings are never changed.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return _unique_path(checkpoint_dir or _local_temp_dir(), prefix)


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="marginbook-")).as_uri()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, pins nondeterministic values
    across retries, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is small; else let Spark plan."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def add_stage_boundary(rows: DataFrame) -> DataFrame:
    """Force a stage boundary after an aggregation, before it is joined back to its input.

    Adaptive query execution (AQE) then sees the aggregate's actual size, and either broadcasts it
    or splits the other side's skewed partitions. It can do neither while the join and the
    aggregation share a stage.
    """
    return rows.hint("rebalance")


def is_large(rows: DataFrame) -> bool:
    """Return whether the estimated size exceeds half of AQE's advisory partition size."""
    spark = rows.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return 2 * _estimated_bytes(rows) > parse_bytes(
        spark.conf.get(ADVISORY_PARTITION_SIZE_CONF)
    )


def repartition_if_large(rows: DataFrame, *keys: str) -> DataFrame:
    """Make a large join or aggregation on a nearly unique key use all shuffle partitions.

    AQE coalesces partitions by compressed size. Ids compress so well that one task would have to
    sort or hash ten million of them. An explicit partition count is never coalesced, and also
    applies to the other side of a join. It disables skew splitting too, so aggregate that side
    first.
    """
    if not is_large(rows):
        return rows
    return rows.repartition(
        int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF)), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame inside a ``with`` block. Lost cache blocks are recomputed from lineage.

    The cache is populated eagerly so that downstream plans have accurate size statistics.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that none waits on another's stragglers."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

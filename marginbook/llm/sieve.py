"""Filter out index entries with unique keys before they become Spark rows.

A corpus index has hundreds of entries per document, and nearly all keys occur once. Entries are
therefore shuffled in packed binary blocks of thousands, and only those that may have a duplicate
key are unpacked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marginbook.llm.arrays import to_binary_array, mix64
from marginbook.llm.tasks import Batches, map_arrow_batches

ENTRIES_PER_BUCKET = 250_000
BUCKETS_PER_TASK = 8
ENTRIES_PER_CHUNK = 500_000
# A key with more entries than this in one chunk is salted across all buckets.
FREQUENT_KEY_THRESHOLD = 16
NUMPY_TYPES = {"long": np.int64, "int": np.int32, "boolean": np.bool_}

Entries = Mapping[str, np.ndarray]


def find_duplicate_key_entries(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[Entries]],
    schema: str,
    expected: int,
) -> DataFrame:
    """Return the entries with duplicate keys, plus a few false positives.

    ``extract_entries`` converts a batch of rows to the columns of ``schema``, which must include a
    hash column named ``key``. If it includes ``id``, only entries with different ids count as
    duplicates. If it includes ``primary``, a key also needs an entry with that flag set.
    ``expected`` is the estimated number of entries and is only used to size the tasks.

    Frequent keys bypass the filter and are salted across all tasks to avoid skew.
    """
    fields = [
        (name, NUMPY_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    record_dtype = np.dtype([*fields, ("frequent", np.bool_)])
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(4 * parallelism, math.ceil(expected / ENTRIES_PER_BUCKET))

    def pack_entries(batches: Batches) -> Batches:
        entry_batches = (
            entry_batch for batch in batches for entry_batch in extract_entries(batch)
        )
        for entries in _chunk_entries(entry_batches, record_dtype):
            yield _pack_by_bucket(entries, num_buckets)

    def filter_bucket(packed_table: pa.Table) -> pa.Table:
        entries = _filter_duplicate_keys(
            np.frombuffer(b"".join(packed_table["entries"].to_pylist()), record_dtype)
        )
        return pa.table(
            {name: np.ascontiguousarray(entries[name]) for name, _ in fields}
        )

    packed_df = map_arrow_batches(df, pack_entries, "bucket int, entries binary")
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, math.ceil(num_buckets / BUCKETS_PER_TASK))
    # Assign buckets round-robin. Hash partitioning so few values would load the tasks unevenly.
    return (
        packed_df.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(filter_bucket, schema)
    )


def _chunk_entries(
    entry_batches: Iterable[Entries], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield non-empty record arrays of about ``ENTRIES_PER_CHUNK`` entries each."""
    buffer = bytearray()
    for entry_batch in entry_batches:
        entries = np.zeros(len(entry_batch["key"]), record_dtype)
        for name, values in entry_batch.items():
            entries[name] = values
        buffer += entries.tobytes()
        if len(buffer) >= ENTRIES_PER_CHUNK * record_dtype.itemsize:
            yield np.frombuffer(buffer, record_dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, record_dtype)


def _pack_by_bucket(entries: np.ndarray, buckets: int) -> pa.RecordBatch:
    partition_keys = entries["key"].astype(np.uint64)
    frequent_indices = np.flatnonzero(
        _occurs_more_than(partition_keys, FREQUENT_KEY_THRESHOLD)
    )
    entries["frequent"][frequent_indices] = True
    # Leave one entry per frequent key unsalted, so the key's other entries in its original bucket
    # also pass the filter.
    salted_indices = np.delete(
        frequent_indices,
        np.unique(partition_keys[frequent_indices], return_index=True)[1],
    )
    partition_keys[salted_indices] += mix64(salted_indices)
    bucket_ids = (partition_keys % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int32)
    bounds = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1))
    packed_entries = to_binary_array(entries.take(order), bounds)
    return pa.record_batch(
        {"bucket": bucket_ids[bounds[:-1]], "entries": packed_entries}
    )


def _occurs_more_than(keys: np.ndarray, threshold: int) -> np.ndarray:
    sorted_keys = np.sort(keys)
    frequent_keys = np.unique(
        sorted_keys[threshold:][sorted_keys[threshold:] == sorted_keys[:-threshold]]
    )
    if not len(frequent_keys):
        return np.zeros(len(keys), bool)
    return frequent_keys.take(frequent_keys.searchsorted(keys), mode="clip") == keys


def _filter_duplicate_keys(entries: np.ndarray) -> np.ndarray:
    entries = entries.take(np.argsort(entries["key"]))
    keys = entries["key"]
    field_names = entries.dtype.names
    group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    group_sizes = np.diff(group_starts, append=len(keys))
    keep_group = group_sizes > 1
    if "id" in field_names:
        has_different_id = entries["id"] != np.repeat(
            entries["id"][group_starts], group_sizes
        )
        keep_group &= np.logical_or.reduceat(has_different_id, group_starts)
    if "primary" in field_names:
        keep_group &= np.logical_or.reduceat(entries["primary"], group_starts)
    keep_group |= np.logical_or.reduceat(entries["frequent"], group_starts)
    return entries.take(np.flatnonzero(np.repeat(keep_group, group_sizes)))

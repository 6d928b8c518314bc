"""Helpers for running vectorized code in Spark tasks and materializing intermediate results."""

from __future__ import annotations

import ctypes
import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import new_checkpoint_path, new_scratch_path
from marginbook.llm.words import TextBatch, iter_text_chunks
from marginbook.sources.files import Folder

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Batches are held off-heap, with one copy in the JVM and one in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

Batches = Iterator[pa.RecordBatch]

_lock = threading.Lock()
_shipped_to: set[str] = set()
_stage_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "tables that a step has made"
)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so executors can import it without having it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    with _lock:
        # If the library runs from an archive, it was already distributed at job submission.
        if spark.sparkContext.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder = Folder(spark, new_checkpoint_path(spark, "library"))
        folder.create_bytes("marginbook-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/marginbook-tasks.zip")
        _shipped_to.add(spark.sparkContext.applicationId)


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as a stream of Arrow batches."""

    def map_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def _release_memory() -> None:
    """Return unused memory to the OS, since reused workers would otherwise retain their peak."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def map_text_column(
    spark: SparkSession,
    func: Callable[[TextBatch], pa.Array],
    text_col: Column,
    data_type: str,
) -> Column:
    """Return a column that applies ``func`` to chunks of whole texts, giving one value per text."""

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_chunks(texts)])

    ship_library(spark)
    # Marking the UDF nondeterministic stops the optimizer from re-evaluating it for a filter.
    return F.arrow_udf(map_chunks, data_type).asNondeterministic()(text_col)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files, and read it back.

    Later steps then survive executor loss, and a job holds one step's shuffle files at a time.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, label)
    with step_settings(spark):
        df.write.parquet(scratch_path)
    _stage_tables.get([]).append((spark, scratch_path))
    return spark.read.schema(df.schema).parquet(scratch_path)


def settled(step: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate tables it materialized.

    These are safe to delete: they are new, randomly named directories that only ``materialize`` has
    written and nothing else references.
    """
    intermediate_tables: list[tuple[SparkSession, str]] = []
    context_token = _stage_tables.set(intermediate_tables)
    try:
        try:
            result_df = step()
        finally:
            _stage_tables.reset(context_token)
        return materialize(result_df, label)
    finally:
        for spark, scratch_path in intermediate_tables:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STEP_SETTINGS``, skipping keys already set on the session."""
    conf = spark.conf
    with _lock:
        unset_keys = [key for key in STEP_SETTINGS if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, STEP_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            conf.unset(key)

"""Skew-tolerant row numbering within each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.llm.tasks import materialize

# Number of low bits in a monotonically increasing id that hold the row index within a partition.
ROW_INDEX_BITS = 33


def with_positions(sorted_df: DataFrame, key: str) -> DataFrame:
    """Add ``position``, the zero-based row number within each key, and ``width``, the key's count.

    Every partition must be sorted by the key, which may be null. Rows are numbered within their
    partition and then offset by the key's row count in earlier partitions, so a hot key is never
    shuffled to a single task. The ids are materialized first so task retries cannot change them.
    """
    rows = materialize(
        sorted_df.withColumn("serial", F.monotonically_increasing_id()), "numbered"
    )
    segment_key = F.struct(
        F.shiftright("serial", ROW_INDEX_BITS).alias("partition"), key
    ).alias("stretch")
    segments = rows.groupBy(segment_key).agg(
        F.min("serial").alias("first"), F.count("*").alias("held")
    )
    key_window = Window.partitionBy(F.col("stretch")[key])
    preceding_count = F.sum("held").over(key_window.orderBy("first")) - F.col("held")
    offsets = segments.select(
        "stretch",
        (preceding_count - F.col("first")).alias("shift"),
        F.sum("held").over(key_window).alias("width"),
    )
    return (
        rows.select("*", segment_key)
        .join(materialize(offsets, "shifts"), "stretch")
        .select(
            *sorted_df.columns,
            (F.col("serial") + F.col("shift")).alias("position"),
            "width",
        )
    )

"""Global row numbers and running totals without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.frames import materialize


def number_rows(
    df: DataFrame, output_col: str, running: Mapping[str, str] | None = None
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the current row order.

    Sort ``df`` first if the order matters. ``running`` maps new running-total columns to their
    non-null source columns; each total includes the current row.

    Rows are numbered within each partition, then offset by the preceding partitions; only one row
    of totals per partition is collected to the driver. Row positions are materialized first, so a
    retried task cannot assign different numbers.
    """
    running = running or {}
    position_cols = {
        "_block": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(position_cols), "numbering")
    partition_totals = indexed.groupBy("_block").agg(
        F.count("*").alias(output_col),
        *[F.sum(running[column]).alias(column) for column in running],
    )
    totals_by_id = {row["_block"]: row for row in partition_totals.collect()}

    def partition_offset(column: str) -> Column:
        totals = [
            totals_by_id[i][column] if i in totals_by_id else 0
            for i in range(max(totals_by_id, default=0))
        ]
        # A single string literal keeps query planning cheap even with many thousands of partitions.
        offsets = F.split(F.lit(",".join(map(str, accumulate(totals, initial=0)))), ",")
        return F.get(offsets, F.col("_block")).cast(
            partition_totals.schema[column].dataType
        )

    # The lower 33 bits of monotonically_increasing_id hold the row's index within its partition.
    row_number = partition_offset(output_col) + F.col("_serial") % 2**33 + 1
    window = Window.partitionBy("_block").orderBy("_serial")
    running_totals = [
        (partition_offset(name) + F.sum(running[name]).over(window)).alias(name)
        for name in running
    ]
    return indexed.select(*df.columns, row_number.alias(output_col), *running_totals)

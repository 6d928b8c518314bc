"""Jobs for flat, dated tables outside the ledger. They accept any DataFrame."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginbook.functions.dates import timestamp_ntz_lit
from marginbook.operators.layouts import DateRanges
from marginbook.operators.updates import Pairs, remap_values
from marginbook.periods import DateLike, MomentLike, Period, parse_local_datetime
from marginbook.sources.exports import delivery
from marginbook.sources.files import Folder
from marginbook.sources.skipping import ROWS_PER_ROW_GROUP, data_skipping_options
from marginbook.sources.store import Store, TableWrite, overwrite_table
from marginbook.sources.tables import table_path

RANGE_COLUMN = "range_name"
# Sidecar file with the range bounds. Parquet readers skip it because of the leading underscore.
LAYOUT_FILE = "_ranges.json"


def append_rows(
    rows: DataFrame,
    target: str,
    table: str,
    load_time: MomentLike,
    load_id: str | None = None,
) -> DataFrame:
    """Append rows with a ``loaded_at`` timestamp and return the full table.

    ``load_id`` is the idempotency key and defaults to the load time. Rerunning a committed load is
    a no-op if the rows are the same, and raises ``ValueError`` if they differ.
    """
    store = Store(rows.sparkSession, target)
    load_key = load_id or str(parse_local_datetime(load_time))
    load_checksums = store.notes.setdefault("load_checksums", {}).setdefault(table, {})
    row_hash = F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"})).cast(
        "decimal(28,0)"
    )
    checksum = "/".join(map(str, rows.agg(F.count("*"), F.sum(row_hash)).first()))
    if load_key not in load_checksums:
        load_checksums[load_key] = checksum
        store.commit(
            TableWrite(
                table,
                rows.withColumn("loaded_at", timestamp_ntz_lit(load_time)),
                append=True,
            )
        )
    elif load_checksums[load_key] != checksum:
        raise ValueError(
            f"load {load_key} was committed with other rows; give this one its own id"
        )
    return store.read(table)


def store_by_range(
    rows: DataFrame,
    target: str,
    table: str,
    bounds: Sequence[DateLike],
    column: str = "target_date",
) -> DataFrame:
    """Write rows as plain Parquet, partitioned by date range.

    ``bounds`` are the exclusive upper bounds of the ranges. Any reader can discover the ranges as
    partitions of ``<target>/<table>.parquet``. Rerunning the job does not duplicate rows.
    """
    spark = rows.sparkSession
    ranges = DateRanges(bounds)
    with_range = rows.withColumn(RANGE_COLUMN, ranges.name_of(column))
    layout = {
        "column": column,
        "bounds": ranges.bounds,
        "schema": with_range.schema.jsonValue(),
    }
    with delivery(spark, target, f"{table}.parquet") as staging_path:
        sorted_rows = with_range.hint("rebalance", RANGE_COLUMN).sortWithinPartitions(
            RANGE_COLUMN, column
        )
        sorted_rows.write.parquet(staging_path, partitionBy=RANGE_COLUMN)
        Folder(spark, staging_path).create_text(
            LAYOUT_FILE, json.dumps(layout, default=str)
        )
    return _read_ranged_table(spark, target, table)[0]


def _read_ranged_table(
    spark: SparkSession, target: str, table: str
) -> tuple[DataFrame, DateRanges, str]:
    """Return a range-partitioned table's rows, date ranges and date column name."""
    path = table_path(target, table)
    if not (folder := Folder(spark, path)).has(LAYOUT_FILE):
        raise LookupError(f"{path} is not a table of date ranges")
    layout = json.loads(folder.read_text(LAYOUT_FILE))
    rows = spark.read.schema(StructType.fromJson(layout["schema"])).parquet(path)
    return rows, DateRanges(layout["bounds"]), layout["column"]


def read_period(
    spark: SparkSession, target: str, table: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Read a period's rows from a ``store_by_range`` table, using partition pruning."""
    (rows, ranges, column), period = _read_ranged_table(
        spark, target, table
    ), Period.of(start, end)
    return rows.where(
        F.col(RANGE_COLUMN).isin(ranges.overlapping(period)) & period.contains(column)
    )


def read_days(days: DataFrame, target: str, table: str) -> DataFrame:
    """Read the rows of a ``store_by_range`` table whose date is in the single-column ``days``.

    ``days`` can be the result of any query. Spark evaluates it first and skips the other ranges
    through dynamic partition pruning. Distinct dates are few enough to broadcast safely.
    """
    rows, ranges, column = _read_ranged_table(days.sparkSession, target, table)
    # Dynamic partition pruning requires a filter other than a null check on this side of the join.
    distinct_days = days.toDF(column).where(F.dayofmonth(column) > 0).distinct()
    lookup_keys = F.broadcast(
        distinct_days.withColumn(RANGE_COLUMN, ranges.name_of(column))
    )
    return rows.join(lookup_keys, [RANGE_COLUMN, column], "left_semi").select(
        rows.columns
    )


def store_for_lookups(
    rows: DataFrame,
    target: str,
    table: str,
    columns: Sequence[str],
    group_rows: int = ROWS_PER_ROW_GROUP,
) -> DataFrame:
    """Write rows as plain Parquet optimized for point lookups on any of ``columns``.

    ``<target>/<table>.parquet`` is sorted by the first column, and the others get Bloom filters. A
    lookup reads the row groups that contain its value, plus about 1% of the rest (false positives).
    """
    if not columns:
        raise ValueError("name at least one column to look values up in")
    # The last sort key acts as a salt, so a skewed value can be spread over several tasks.
    sorted_rows = rows.withColumn("_origin", F.spark_partition_id()).orderBy(
        *columns, "_origin"
    )
    options = data_skipping_options(group_rows, columns[1:])
    with delivery(rows.sparkSession, target, f"{table}.parquet") as staging_path:
        sorted_rows.drop("_origin").write.options(**options).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path(target, table))


def update_values(
    rows: DataFrame, target: str, table: str, column: str, pairs: Pairs
) -> DataFrame:
    """Remap a column's values using (old, new) pairs and overwrite the table with the result."""
    return overwrite_table(remap_values(rows, column, pairs), target, table)

"""Row counts and min/max statistics from Parquet footers, without scanning the data.

Spark only pushes these aggregates down to the footers with its DataSource V2 Parquet reader, which
other scans should not use. The files are therefore read in a separate session, leaving the
caller's configuration unchanged.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import union_by_name
from marginbook.sources.store import WRITE_PREFIX, TableSnapshot

PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class ParquetFooterReader:
    """Reads Parquet table statistics. Footers are read on executors, so it scales to many files."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    @cached_property
    def _sibling(self) -> SparkSession:
        pushdown_session = self._spark.newSession()
        inherited_conf = pushdown_session.conf.getAll
        for key, value in (self._spark.conf.getAll | PUSHDOWN_SETTINGS).items():
            if inherited_conf.get(key) != value:
                pushdown_session.conf.set(key, value)
        return pushdown_session

    def figures(self, table: TableSnapshot, *columns: str) -> DataFrame:
        """Return ``row_count`` and the columns' ``min_`` and ``max_`` per non-empty ``partition``.

        The columns must be non-null. ``partition`` is a string, or null for an unpartitioned table.
        Spark looks up footer min/max statistics by column position, so files written outside a
        store are scanned for these values instead.
        """
        agg_specs = {"row_count": (F.count("*"), F.sum)}
        for name in columns:
            agg_specs |= {
                f"min_{name}": (F.min(name), F.min),
                f"max_{name}": (F.max(name), F.max),
            }
        is_store_managed = all(WRITE_PREFIX in folder for folder in table.folders)
        scan_session = self._sibling if is_store_managed or not columns else self._spark

        def aggregate_scan(df: DataFrame) -> DataFrame:
            # Aggregate pushdown only applies when grouping by all partition columns.
            partition_columns = [WRITE_PREFIX.rstrip("="), table.partition_by]
            grouped = df.groupBy(
                *[name for name in partition_columns if name in df.columns]
            )
            return grouped.agg(
                *[agg_expr.alias(name) for name, (agg_expr, _) in agg_specs.items()]
            )

        # A union uses its first DataFrame's session, so start with an empty one from the caller's.
        empty_df = self._spark.range(0).where("false").select()
        partition_col = F.col(table.partition_by) if table.partition_by else F.lit(None)
        return (
            union_by_name([empty_df, *map(aggregate_scan, table.scans(scan_session))])
            .groupBy(partition_col.cast("string").alias("partition"))
            .agg(
                *[
                    merge_fn(name).alias(name)
                    for name, (_, merge_fn) in agg_specs.items()
                ]
            )
            .where("row_count > 0")
        )

"""Read and update a ledger in place.

A ledger is either a plain folder of ``<table>.parquet`` or a store. In a store, reports and items
are unpartitioned or partitioned by month or day. When partitioned, items are denormalized with
their report's org and date, stored in the report's partition, and sorted by org like the reports.

A lake is a partitioned store that also buckets reports and items by report id, so that they join
without a shuffle. One task reads an entire bucket. To avoid skew, the items of very large reports
are therefore stored unbucketed, where any number of tasks can aggregate them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import run_concurrently, materialize, union_by_name
from marginbook.functions.dates import month_label
from marginbook.functions.money import sum_or_zero
from marginbook.sources.buckets import (
    bucketed_folder_name,
    buckets_in,
    read_bucketed_table,
    write_bucketed_table,
)
from marginbook.sources.database import Database
from marginbook.sources.footers import ParquetFooterReader
from marginbook.sources.ledger import IN_BUCKET, MONTH, Book, Ledger, to_stored_columns
from marginbook.sources.schemas import (
    FACT_TABLES,
    ITEM_SCHEMA,
    ITEMS,
    LEDGER_TABLES,
    ORG_DAY_KEY,
    REPORTS,
    SALES,
    SCHEMAS,
    stored_column_name,
)
from marginbook.sources.skipping import ROWS_PER_ROW_GROUP, data_skipping_options
from marginbook.sources.store import (
    Store,
    TableSnapshot,
    TableWrite,
    collect_partition_values,
)
from marginbook.sources.tables import SchemaError, table_path, validate_columns

DATE_COLUMN = "target_date"
# Partition value for rows without a month: master data and orphaned items.
NULL_MONTH = "none"
LAYOUT_METADATA_KEY = "filing"
ITEMS_PER_BUCKET = 8_000_000
# A task streams its bucket's items, but holds the reports and their totals in memory.
REPORTS_PER_BUCKET = 1_000_000
# Spark allows at most 100,000 buckets.
FEWEST_BUCKETS, MOST_BUCKETS = 4, 2**16


class StorageLayout(NamedTuple):
    """Physical layout settings for a lake's reports and items. They do not affect query results.

    ``buckets`` is also the number of join tasks; by default it scales with the ledger's size.
    A smaller row group size (``group_rows``) improves data skipping for selective reads. If a
    report has more than ``long_report`` items, they are stored unbucketed.
    """

    buckets: int | None = None
    group_rows: int = ROWS_PER_ROW_GROUP
    long_report: int = ITEMS_PER_BUCKET // 8

    def sized_for(self, item_count: int, report_count: int = 0) -> StorageLayout:
        """Return a copy with the bucket count resolved, by default to a power of two."""
        if self.buckets is not None and self.buckets < 1:
            raise ValueError(f"a lake needs at least one bucket, got {self.buckets}")
        full_buckets = max(
            item_count // ITEMS_PER_BUCKET, report_count // REPORTS_PER_BUCKET
        )
        required_buckets = 1 << full_buckets.bit_length()
        return self._replace(
            buckets=self.buckets
            or min(max(required_buckets, FEWEST_BUCKETS), MOST_BUCKETS)
        )


DEFAULT_STORAGE_LAYOUT = StorageLayout()


def locate_ledger_tables(spark: SparkSession, source: str) -> dict[str, TableSnapshot]:
    """Resolve the locations of the ledger tables in a plain folder or a store."""
    return _resolve_tables(Store(spark, source), source)


def _resolve_tables(store: Store, source: str) -> dict[str, TableSnapshot]:
    if store.version:
        return {
            name: table for name, table in store.tables.items() if name in LEDGER_TABLES
        }
    return {
        name: TableSnapshot(SCHEMAS[name], [table_path(source, name)])
        for name in LEDGER_TABLES
    }


class _ParquetLedger(Ledger):
    """A Parquet-backed ledger, with optional partition pruning of reports and items."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, TableSnapshot],
        partitions: Collection[str] | None = None,
    ) -> None:
        super().__init__(self._open)
        self._spark = spark
        self._tables = tables
        self._partitions = partitions
        self._footers = ParquetFooterReader(spark)

    def row_count(self, name: str) -> DataFrame:
        """Return a single-row DataFrame with the table's ``row_count`` from its Parquet footers."""
        partition_stats_df = self._footers.figures(self._located(name))
        return partition_stats_df.agg(sum_or_zero("row_count").alias("row_count"))

    def _located(self, name: str) -> TableSnapshot:
        if name not in self._tables:
            raise LookupError(f"the store holds no ledger table {name}")
        return self._tables[name].only(
            self._partitions if name in FACT_TABLES else None
        )

    def _open(self, name: str) -> DataFrame:
        table = self._located(name)
        if not (num_buckets := max(map(buckets_in, table.folders), default=0)):
            return table.read(self._spark)
        bucketed_folders = [
            folder for folder in table.folders if buckets_in(folder) == num_buckets
        ]
        scans = {
            True: read_bucketed_table(
                self._spark,
                table,
                bucketed_folders,
                stored_column_name(name, "report_id"),
            )
        }
        if other_folders := [
            folder for folder in table.folders if buckets_in(folder) != num_buckets
        ]:
            scans[False] = replace(table, folders=other_folders).read(self._spark)
        if name in REPORTS.values():
            return union_by_name(scans.values())
        return union_by_name(
            df.withColumn(IN_BUCKET, F.lit(is_bucketed))
            for is_bucketed, df in scans.items()
        )


def open_ledger(spark: SparkSession, source: str) -> Ledger:
    """Open a ledger from a plain folder, a store or a JDBC URL, using the declared schemas."""
    if str(source).startswith("jdbc:"):
        return Database(source).ledger(spark)
    return _ParquetLedger(spark, locate_ledger_tables(spark, source))


def validate_ledger_columns(spark: SparkSession, source: str) -> None:
    """Raise ``SchemaError`` unless a folder or store has all ledger tables, columns and types."""
    tables = locate_ledger_tables(spark, source)

    def validate_table(name: str) -> None:
        try:
            table = tables[name]
            if table.partition_by:
                actual_schema = table.read(spark).schema
            else:
                actual_schema = spark.read.parquet(
                    *table.folders, mergeSchema=True
                ).schema
        except (KeyError, AnalysisException) as exc:
            raise SchemaError(f"{name} cannot be read in {source}") from exc
        validate_columns(name, actual_schema)

    run_concurrently(spark, validate_table, LEDGER_TABLES)


class LedgerStore(Store):
    """A store that holds a ledger and preserves its layout when reports or items are written."""

    def __init__(
        self, spark: SparkSession, root: str, layout: str | None = None
    ) -> None:
        """Open the store.

        ``layout`` is the partition column (``MONTH``, ``DATE_COLUMN``, or ``None`` for
        unpartitioned). It only applies until the store has a reports table.
        """
        super().__init__(spark, root)
        self._first_layout = layout

    def start_from(
        self, source: str, tables: Iterable[str] = LEDGER_TABLES
    ) -> LedgerStore:
        """Shallow-clone any missing tables from the source, referencing its files without copying.

        This lets a job write changes to a read-only ledger into a new target, or update a store in
        place. A store cloned from a lake inherits its storage layout.
        """
        if missing_tables := [name for name in tables if name not in self]:
            source_store = Store(self.spark, source)
            source_tables = _resolve_tables(source_store, source)
            self.tables = {
                **self.tables,
                **{name: source_tables[name] for name in missing_tables},
            }
            if LAYOUT_METADATA_KEY in source_store.notes:
                self.notes[LAYOUT_METADATA_KEY] = source_store.notes[
                    LAYOUT_METADATA_KEY
                ]
        return self

    @property
    def filing(self) -> StorageLayout:
        """The storage layout for partitioned reports and items. Only a lake is bucketed."""
        return StorageLayout(**self.notes.get(LAYOUT_METADATA_KEY, {}))

    @filing.setter
    def filing(self, storage_layout: StorageLayout) -> None:
        self.notes[LAYOUT_METADATA_KEY] = storage_layout._asdict()

    @property
    def layout(self) -> str | None:
        """The partition column of reports and items."""
        reports_table = self.tables.get(REPORTS[SALES])
        layout = reports_table.partition_by if reports_table else self._first_layout
        if layout not in (None, MONTH, DATE_COLUMN):
            raise ValueError(
                f"a ledger stored by {layout} is read-only; ingest it to change it"
            )
        return layout

    def ledger(self, partitions: Collection[str] | None = None) -> Ledger:
        """Return the ledger including staged changes, optionally limited to some partitions."""
        return _ParquetLedger(self.spark, self.tables, partitions)

    def touched_by(self, df: DataFrame) -> list[str] | None:
        """Return the partitions of the rows' ``target_date``s; ``None`` (all) if unpartitioned."""
        return collect_partition_values(df, self._partition()) if self.layout else None

    def highest_ids(self) -> dict[str, int]:
        """Return the maximum id of each report and item table, or 0 if it is empty or missing."""
        max_ids = dict.fromkeys(FACT_TABLES, 0)
        footer_reader = ParquetFooterReader(self.spark)
        if existing_tables := [name for name in FACT_TABLES if name in self]:
            stats_by_table = {
                name: footer_reader.figures(self.tables[name], "id")
                for name in existing_tables
            }
            max_id_dfs = [
                stats_by_table[name].selectExpr(f"'{name}' AS t", "max(max_id)")
                for name in existing_tables
            ]
            max_ids.update(union_by_name(max_id_dfs).dropna().collect())
        return max_ids

    def writing(
        self,
        *books: Book,
        partitions: Collection[str] | None = None,
        append: bool = False,
    ) -> list[TableWrite]:
        """Build the writes that append the books or overwrite some or all partitions with them."""
        report_writes = [
            self._writing(REPORTS[b.side], b.reports, partitions, append) for b in books
        ]
        return report_writes + [
            self.writing_items(book, partitions, append) for book in books
        ]

    def writing_items(
        self,
        book: Book,
        partitions: Collection[str] | None = None,
        append: bool = False,
    ) -> TableWrite:
        """Build the write for a book's items only, skipping the join if they have org and date."""
        items_df = book.items
        if self.layout and not set(ORG_DAY_KEY) <= set(items_df.columns):
            report_keys_df = book.reports.select("report_id", *ORG_DAY_KEY)
            items_df = items_df.select(ITEM_SCHEMA.names).join(
                report_keys_df, "report_id", "left"
            )
        return self._writing(ITEMS[book.side], items_df, partitions, append)

    def _partition(self) -> Column:
        return (
            F.coalesce(month_label(), F.lit(NULL_MONTH))
            if self.layout == MONTH
            else F.col(DATE_COLUMN)
        )

    def _writing(
        self,
        table: str,
        df: DataFrame,
        partitions: Collection[str] | None,
        append: bool,
    ) -> TableWrite:
        columns = to_stored_columns(table)
        if self.layout:
            layout_columns = {name: F.col(name) for name in ORG_DAY_KEY} | {
                self.layout: self._partition()
            }
            schema_columns = SCHEMAS[table].names
            columns += [
                expr.alias(name)
                for name, expr in layout_columns.items()
                if name not in schema_columns
            ]
        df = df.select(*columns)
        if table in self:
            df = df.select(
                *[F.col(f.name).cast(f.dataType) for f in self.tables[table].schema]
            )
        return TableWrite(table, df, self.layout, partitions, append)

    def _save(self, write: TableWrite) -> list[str]:
        if write.table not in FACT_TABLES or not write.partition_by:
            return super()._save(write)
        if self.filing.buckets:
            write = write.pooled()
        report_key = stored_column_name(write.table, "report_id")
        storage_layout = self.filing
        df = write.rows
        data_columns = set(df.columns) - {write.partition_by}
        sort_columns = [
            name for name in (*ORG_DAY_KEY, report_key) if name in data_columns
        ]
        write = replace(
            write,
            order=sort_columns,
            options=data_skipping_options(storage_layout.group_rows, ["id"]),
        )
        if not storage_layout.buckets:
            return super()._save(write)

        unbucketed_folders = []
        if write.table in ITEMS.values():
            skewed_counts_df = (
                df.groupBy(report_key)
                .count()
                .where(F.col("count") > storage_layout.long_report)
            )
            skewed_keys_df = materialize(
                skewed_counts_df.select(F.col(report_key).alias("long_report")),
                "long-reports",
            )
            if not skewed_keys_df.isEmpty():
                is_skewed = F.col(report_key).eqNullSafe(F.col("long_report"))
                unbucketed_folders = super()._save(
                    replace(write, rows=df.join(skewed_keys_df, is_skewed, "left_semi"))
                )
                write = replace(
                    write, rows=df.join(skewed_keys_df, is_skewed, "left_anti")
                )
        location = bucketed_folder_name(
            self._new_location(write), storage_layout.buckets
        )
        write_bucketed_table(write, location, report_key, storage_layout.buckets)
        return self._partitions_at(location) + unbucketed_folders

"""A versioned table store with atomic multi-table commits.

Plain Parquet has no transactions: an interrupted overwrite leaves neither the old table nor the
new one, and reports cannot be updated atomically with their items. Jobs therefore write new folders
with Spark's standard writers and then commit a small JSON manifest that lists each table's current
folders. Readers use the latest manifest. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginbook.frames import run_concurrently, is_large, anti_join_large, union_by_name
from marginbook.functions import ColumnLike, as_column
from marginbook.sources.files import Folder

COMMITS_DIR = "_commits"
WRITE_PREFIX = "write="
# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store after this one opened it. It is safe to retry."""


def collect_partition_values(df: DataFrame, column: ColumnLike) -> list[str]:
    """Collect distinct partition values. Use for low-cardinality columns such as day or month."""
    values = df.select(as_column(column).cast("string")).distinct().collect()
    return sorted(NULL_PARTITION if value is None else value for (value,) in values)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_version(folder: str) -> int:
    """Return the version that wrote a folder, or 0 if it was not written by a store."""
    _, separator, suffix = folder.rpartition(f"/{WRITE_PREFIX}v")
    return int(suffix.partition("-")[0]) if separator else 0


@dataclass(frozen=True)
class TableSnapshot:
    """Schema and folders of one table version. Partitioned tables list each partition's folders."""

    schema: StructType
    folders: Sequence[str]
    partition_by: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def partitions(self) -> list[str]:
        """The partition values of all non-empty partitions."""
        return (
            sorted(set(map(_parse_partition_value, self.folders)))
            if self.partition_by
            else []
        )

    def only(self, partitions: Collection[str] | None) -> TableSnapshot:
        """Return a snapshot pruned to the given partitions. ``None`` means all."""
        if partitions is None:
            return self
        return replace(
            self,
            folders=[
                f for f in self.folders if _parse_partition_value(f) in partitions
            ],
        )

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        scans = self.only(partitions).scans(spark)
        return (
            union_by_name(scans).select(self.schema.names)
            if self.partition_by
            else scans[0]
        )

    def scans(self, spark: SparkSession) -> list[DataFrame]:
        """Return one file scan per base path, including all discovered partition columns."""
        folders_by_base_path = defaultdict(list)
        for folder in self.folders:
            base_path = (
                folder.rpartition(WRITE_PREFIX)[0] if self.partition_by else None
            )
            folders_by_base_path[base_path].append(folder)

        def load(base_path: str | None, folders: list[str]) -> DataFrame:
            reader = (
                spark.read.format(self.format)
                .schema(self.schema)
                .options(**self.options)
            )
            return (
                reader if base_path is None else reader.option("basePath", base_path)
            ).load(folders)

        return [load(*group) for group in folders_by_base_path.items()] or [
            load(None, [])
        ]


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table.

    ``rows`` overwrite the whole table, unless ``append`` is set or ``partitions`` limits the
    overwrite to those partitions. An append can supersede the folders listed in ``replacing``.
    ``shelf`` is a subfolder that separates these files from the rest of the table.
    ``order`` is the sort order within each file of a partition. ``carried`` holds existing rows to
    rewrite along with the new ones. They stay in the same partitions, so they need no shuffle.
    """

    table: str
    rows: DataFrame
    partition_by: str | None = None
    partitions: Collection[str] | None = None
    append: bool = False
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    replacing: Collection[str] = ()
    shelf: str = ""
    order: Sequence[str] = ()
    carried: DataFrame | None = None

    def pooled(self) -> TableWrite:
        """Return an equivalent write with ``carried`` unioned into ``rows``."""
        if self.carried is None:
            return self
        return replace(self, rows=self.rows.unionByName(self.carried), carried=None)


class Store:
    """The tables under one root folder, as of the latest commit or an earlier ``version``.

    ``notes`` holds job progress metadata. It is committed atomically with the tables, so recorded
    progress can never be ahead of the data.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.version = self._newest_version() if version is None else version
        self.tables: dict[str, TableSnapshot] = {}
        self.notes: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(
                self._folder.read_text(self._commit_file(self.version))
            )
            self.tables = {
                name: self._decoded(entry) for name, entry in manifest["tables"].items()
            }
            self.notes = manifest["notes"]

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, including any writes staged by this instance."""
        return self._table(table).read(self.spark, partitions)

    def withdraw(self, *tables: str) -> Self:
        """Drop tables from the next commit. Their files are retained for earlier versions."""
        self.tables = {
            name: snapshot
            for name, snapshot in self.tables.items()
            if name not in tables
        }
        return self

    def stage(self, *writes: TableWrite) -> Self:
        """Execute the writes. They are visible only to this instance until it commits."""
        snapshots = run_concurrently(self.spark, self._write, writes)
        self.tables = {
            **self.tables,
            **dict(zip((write.table for write in writes), snapshots)),
        }
        return self

    def commit(self, *writes: TableWrite) -> Self:
        """Execute the writes and commit them atomically with all staged writes and ``notes``."""
        self.stage(*writes)
        entries = {
            name: self._encoded(snapshot) for name, snapshot in self.tables.items()
        }
        manifest = json.dumps({"tables": entries, "notes": self.notes})
        try:
            self._folder.create_text(self._commit_file(self.version + 1), manifest)
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self._folder.uri} changed during the job"
            ) from exc
        self.version += 1
        return self

    def appending_new(
        self, table: str, df: DataFrame, key_columns: Sequence[str]
    ) -> TableWrite:
        """Build an idempotent append of the rows whose key is not already in the table."""
        if table in self:
            df = anti_join_large(df, self.read(table), key_columns)
        return TableWrite(table, df, append=True)

    def upserting(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        partition_by: str,
        partitions: Collection[str],
    ) -> TableWrite:
        """Build a write that upserts rows by key, rewriting only the given ``partitions``."""
        if table in self:
            unchanged_df = self.read(table, partitions).join(
                df, list(key_columns), "left_anti"
            )
            df = df.unionByName(unchanged_df)
        return TableWrite(table, df, partition_by, partitions)

    def compacting(self, table: str, min_version: int = 0) -> TableWrite:
        """Build a write that compacts the folders written at or after ``min_version``.

        Each partition is compacted separately. ``replacing`` is empty if there is nothing to compact.
        """
        snapshot = self._table(table)
        folders_by_partition = defaultdict(list)
        for folder in snapshot.folders:
            if _parse_version(folder) >= min_version:
                folders_by_partition[
                    snapshot.partition_by and _parse_partition_value(folder)
                ].append(folder)
        folders_to_compact = [
            folder
            for group in folders_by_partition.values()
            if len(group) > 1
            for folder in group
        ]
        df = replace(snapshot, folders=folders_to_compact).read(self.spark)
        return TableWrite(
            table,
            df if snapshot.partition_by else df.hint("rebalance"),
            snapshot.partition_by,
            append=True,
            format=snapshot.format,
            options=snapshot.options,
            replacing=folders_to_compact,
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders under the store's root that only earlier versions reference."""

        def referenced_folders(store: Store) -> set[str]:
            return {
                folder
                for snapshot in store.tables.values()
                for folder in snapshot.folders
            }

        root = self._folder.uri
        earlier_folders = [
            referenced_folders(Store(self.spark, root, version))
            for version in range(1, self.version)
        ]
        unreferenced = set().union(*earlier_folders) - referenced_folders(self)
        return sorted(
            folder for folder in unreferenced if folder.startswith(f"{root}/")
        )

    def _table(self, table: str) -> TableSnapshot:
        if table not in self:
            raise LookupError(f"no table {table} in {self._folder.uri}")
        return self.tables[table]

    def _write(self, write: TableWrite) -> TableSnapshot:
        retained_folders = self._kept_folders(write)
        new_folders = self._save(write)
        if write.partitions is not None:
            if unexpected_partitions := set(
                map(_parse_partition_value, new_folders)
            ) - set(write.partitions):
                raise ValueError(
                    f"{write.table}: rows outside the replaced partitions: {unexpected_partitions}"
                )
        return TableSnapshot(
            write.rows.schema,
            retained_folders + new_folders,
            write.partition_by,
            write.format,
            write.options,
        )

    def _save(self, write: TableWrite) -> list[str]:
        if write.carried is not None and not (
            write.partition_by and is_large(write.carried)
        ):
            write = write.pooled()
        location = self._new_location(write)
        df = write.rows
        if write.partition_by:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", write.partition_by)
            if write.carried is not None:
                df = df.unionByName(write.carried)
            df = df.sortWithinPartitions(write.partition_by, *write.order)
        writer = df.write.options(**write.options)
        writer.save(location, write.format, partitionBy=write.partition_by)
        return self._partitions_at(location) if write.partition_by else [location]

    def _new_location(self, write: TableWrite) -> str:
        base_path = f"{self._folder.uri}/{write.table}/{write.shelf}".rstrip("/")
        return f"{base_path}/{WRITE_PREFIX}v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _partitions_at(self, location: str) -> list[str]:
        names = self._folder.names(location.removeprefix(f"{self._folder.uri}/"))
        return [f"{location}/{name}" for name in names if "=" in name]

    def _kept_folders(self, write: TableWrite) -> list[str]:
        snapshot = self.tables.get(write.table)
        if snapshot is None or not (write.append or write.partitions is not None):
            return []
        existing_layout = (snapshot.schema.simpleString(), snapshot.partition_by)
        incoming_layout = (write.rows.schema.simpleString(), write.partition_by)
        if existing_layout != incoming_layout:
            raise ValueError(
                f"{write.table} is stored as {existing_layout}, not {incoming_layout}"
            )
        replaced = {*(write.partitions or ()), *write.replacing}
        return [
            folder
            for folder in snapshot.folders
            if not replaced & {folder, _parse_partition_value(folder)}
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    @staticmethod
    def _commit_file(version: int) -> str:
        return f"{COMMITS_DIR}/{version:012d}.json"

    # Folders under the root are serialized as relative paths, so the store can be copied elsewhere.
    def _encoded(self, table: TableSnapshot) -> dict[str, Any]:
        folders = [
            _rebase_path(folder, f"{self._folder.uri}/", "./")
            for folder in table.folders
        ]
        return {**vars(table), "schema": table.schema.jsonValue(), "folders": folders}

    def _decoded(self, entry: dict[str, Any]) -> TableSnapshot:
        folders = [
            _rebase_path(folder, "./", f"{self._folder.uri}/")
            for folder in entry["folders"]
        ]
        schema = StructType.fromJson(entry["schema"])
        return TableSnapshot(**{**entry, "schema": schema, "folders": folders})


def _rebase_path(folder: str, old_root: str, new_root: str) -> str:
    return (
        new_root + folder.removeprefix(old_root)
        if folder.startswith(old_root)
        else folder
    )


def overwrite_table(df: DataFrame, target: str, table: str) -> DataFrame:
    """Overwrite one table in the store at ``target`` and return the committed table."""
    return Store(df.sparkSession, target).commit(TableWrite(table, df)).read(table)

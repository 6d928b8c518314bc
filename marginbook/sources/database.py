"""JDBC access to a ledger in a relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import union_by_name
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import ITEMS, LEDGER_TABLES, SCHEMAS, stored_column_name


class TableFingerprint(NamedTuple):
    """Aggregates used to detect inserts, updates and deletes in a table."""

    row_count: int
    first_id: int | None
    last_id: int | None
    last_write: str | None
    total_amount: Decimal | None


def _fingerprint_sql_exprs(table: str) -> list[str]:
    """Return SQL expressions for a table's index and fingerprint, valid in Spark and databases."""
    amount_expr = (
        stored_column_name(table, "amount") if table in ITEMS.values() else "0"
    )
    return [
        f"{LEDGER_TABLES.index(table)} AS table_no",
        "COUNT(*) AS row_total",
        "MIN(id) AS first_id",
        "MAX(id) AS last_id",
        "MAX(updated_at) AS last_write",
        f"SUM(CAST({amount_expr} AS DECIMAL(28, 3))) AS total_amount",
    ]


def _collect_fingerprints(fingerprints_df: DataFrame) -> dict[str, TableFingerprint]:
    column_types = ["int", "bigint", "bigint", "bigint", "string", "decimal(28,3)"]
    typed_df = fingerprints_df.select(
        *[
            F.col(name).cast(dtype)
            for name, dtype in zip(fingerprints_df.columns, column_types)
        ]
    )
    return {
        LEDGER_TABLES[table_index]: TableFingerprint(*values)
        for table_index, *values in typed_df.collect()
    }


def compute_ledger_fingerprints(ledger: Ledger) -> dict[str, TableFingerprint]:
    """Compute the fingerprint of each ledger table in Spark."""
    return _collect_fingerprints(
        union_by_name(
            ledger.table(table).selectExpr(*_fingerprint_sql_exprs(table))
            for table in LEDGER_TABLES
        )
    )


@dataclass(frozen=True)
class Database:
    """A JDBC URL, extra options such as credentials, and the number of connections per table."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def state(self, spark: SparkSession) -> dict[str, TableFingerprint]:
        """Fingerprint all ledger tables in one statement, so they share a consistent snapshot."""
        statement = " UNION ALL ".join(
            f"SELECT {', '.join(_fingerprint_sql_exprs(table))} FROM {table}"
            for table in LEDGER_TABLES
        )
        return _collect_fingerprints(self._reader(spark).load(query=statement))

    def read(
        self, spark: SparkSession, table: str, first_id: int | None, last_id: int | None
    ) -> DataFrame:
        """Read a table up to ``last_id`` in parallel id ranges and cast it to the declared schema.

        A value that does not fit its declared type fails the read under Spark's default ANSI mode.
        """
        df = self._reader(spark).load(
            dbtable=table,
            partitionColumn="id",
            lowerBound=first_id or 0,
            upperBound=last_id or 0,
            numPartitions=self.connections,
        )
        typed_columns = [
            F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]
        ]
        return df.where(F.col("id") <= last_id).select(typed_columns)

    def ledger(self, spark: SparkSession) -> Ledger:
        """Return the live ledger, for reports that need no snapshot. Filters are pushed down."""

        def read_table(table: str) -> DataFrame:
            bounds_query = (
                f"SELECT MIN(id) AS first_id, MAX(id) AS last_id FROM {table}"
            )
            return self.read(
                spark, table, *self._reader(spark).load(query=bounds_query).first()
            )

        return Ledger(read_table)

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches, in one transaction per connection.

        A task retried after its commit inserts duplicates unless the table has a unique key.
        """
        writer = df.write.format("jdbc").options(
            batchsize=10_000, numPartitions=self.connections
        )
        writer.options(**self.options).mode("append").save(url=self.url, dbtable=table)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(
            preferTimestampNTZ=True, fetchsize=10_000
        )
        return reader.options(**self.options, url=self.url)

"""Spark bucketed tables, hash-distributed on one column so that joins on it avoid a shuffle.

The files are plain Parquet, and Spark only gets bucketing metadata from its catalog. The bucket
count is therefore encoded in the folder name, and the folders are registered as an external table
at read time. Dropping such a table never deletes files, and the session's in-memory catalog is
sufficient.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.sources.store import TableSnapshot, TableWrite

CATALOG_PREFIX = "marginbook_"


def bucketed_folder_name(folder: str, num_buckets: int) -> str:
    """Return the folder name with a suffix that encodes the bucket count of its partitions."""
    return f"{folder}-{num_buckets}buckets"


def buckets_in(partition_folder: str) -> int:
    """Parse the bucket count from a partition's path, or return 0 if it is not bucketed."""
    match = re.search(r"-(\d+)buckets/[^/]+$", partition_folder)
    return int(match[1]) if match else 0


def write_bucketed_table(
    write: TableWrite, location: str, bucket_key: str, num_buckets: int
) -> None:
    """Write a partitioned, bucketed and sorted table to a new location.

    Rows are rebalanced so that one task writes each bucket of a partition as a single file.
    Adaptive query execution splits a bucket into several files only if it is large.
    """
    bucket_id = F.pmod(F.hash(bucket_key), F.lit(num_buckets))
    rebalanced_df = write.rows.withColumn("_bucket", bucket_id).hint(
        "rebalance", write.partition_by, "_bucket"
    )
    writer = (
        rebalanced_df.drop("_bucket")
        .write.bucketBy(num_buckets, bucket_key)
        .sortBy(*write.order)
    )
    table_name = f"{CATALOG_PREFIX}{uuid.uuid4().hex}"
    try:
        writer.options(**write.options, path=location).saveAsTable(
            table_name, "parquet", partitionBy=write.partition_by
        )
    finally:
        rebalanced_df.sparkSession.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_bucketed_table(
    spark: SparkSession, table: TableSnapshot, folders: Sequence[str], bucket_key: str
) -> DataFrame:
    """Read the given partition folders of a table, which must all have the same bucket count.

    Folders are immutable, so the catalog table is named by a hash of their paths and reused by
    later reads.
    """
    table_name = (
        CATALOG_PREFIX + hashlib.sha256("\n".join(folders).encode()).hexdigest()[:32]
    )
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in table.schema
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, folder_no int) USING parquet"
        f" PARTITIONED BY ({table.partition_by}, folder_no)"
        f" CLUSTERED BY ({bucket_key}) INTO {buckets_in(folders[0])} BUCKETS"
        f" LOCATION {_quote_sql_string(folders[0].rpartition('/')[0])}"
    )
    partition_specs = [
        f"PARTITION ({table.partition_by} = {_quote_sql_string(folder.rpartition('=')[2])}, folder_no = {index})"
        f" LOCATION {_quote_sql_string(folder)}"
        for index, folder in enumerate(folders)
    ]
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}")
    return spark.table(table_name).select(table.schema.names)


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"

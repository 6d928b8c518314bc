"""Read and validate tables stored in a plain folder as ``<table>.parquet`` files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginbook.sources.schemas import NULLABLE_COLUMN, SCHEMAS


class SchemaError(ValueError):
    """A source table does not match its declared schema."""


def table_path(folder: str, table: str) -> str:
    """Return the path of a table within a plain folder."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema, without schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving files, with its declared schema."""
    # By default, Spark ignores files that are more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source needs a glob pattern to read a single file; this one also matches a directory.
    return reader.parquet(table_path(folder, f"{{{table}}}"))


def validate_columns(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column of ``table`` is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def validate_table_schema(spark: SparkSession, folder: str, table: str) -> None:
    """Raise ``SchemaError`` unless a ledger table's files have every declared column and type.

    Reading with an explicit schema hides missing columns, because Spark fills them with nulls. This
    validates the files' merged schema instead, then checks for nulls in case only some files lack a
    column. Parquet's null count statistics answer that check without scanning rows.
    """
    validate_columns(
        table, spark.read.parquet(table_path(folder, table), mergeSchema=True).schema
    )
    df = read_table(spark, folder, table)
    required_columns = [name for name in df.columns if name != NULLABLE_COLUMN]
    if invalid_row := df.where(
        " OR ".join(f"{name} IS NULL" for name in required_columns)
    ).first():
        errors = [
            f"some rows lack {name}"
            for name in required_columns
            if invalid_row[name] is None
        ]
        raise SchemaError(f"{table}: {'; '.join(errors)}")

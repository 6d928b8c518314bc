"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so they cannot collide with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``results``, overwriting columns of the same name."""
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns |= {name: result.alias(name) for name, result in results.items()}
    return df.select(*columns.values())


def document_key() -> Column:
    """Build the ``document`` key column, used to identify and sort documents.

    Ids sort in ascending order with nulls last. Rows that share an id are ordered by text hash, and
    count as the same document if their texts are also equal.
    """
    fields = (
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("variant"),
    )
    return F.struct(*fields).alias("document")


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row instead of at every downstream reference."""
    return F.explode(F.array(value))


def is_finite(vector: Column) -> Column:
    """Return true if every element of the array is finite, otherwise false or null."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))

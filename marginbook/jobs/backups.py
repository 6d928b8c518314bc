"""Reconcile a backup or replica against the live ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import materialize, union_by_name
from marginbook.functions.money import sum_or_zero
from marginbook.operators.copies import block_checks, find_row_differences
from marginbook.sources.lake import open_ledger, validate_ledger_columns
from marginbook.sources.schemas import LEDGER_TABLES, SCHEMAS
from marginbook.sources.store import Store, TableWrite

DIFFERENCES = "differences"
TABLE_VERDICTS = "table_verdicts"


def verify_backup(
    spark: SparkSession,
    source: str,
    backup: str,
    target: str,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Compare a backup with the source and report every missing, extra or mismatched row.

    Each input may be a plain directory, a store or a lake, and neither is modified. A missing table
    or column, or a type mismatch, raises an error. Columns in ``ignore`` are skipped in all tables.
    Writes the differences to ``target``, with a per-table summary of both row counts and whether
    the tables match.
    """
    ignorable_columns = {
        name for table in LEDGER_TABLES for name in SCHEMAS[table].names
    } - {"id"}
    if invalid_columns := set(ignore) - ignorable_columns:
        raise ValueError(f"cannot ignore {', '.join(sorted(invalid_columns))}")
    for path in (source, backup):
        validate_ledger_columns(spark, path)
    ledgers = open_ledger(spark, source), open_ledger(spark, backup)

    block_checks_df = materialize(block_checks(*ledgers, ignore), "block-checks")
    # Materialize mismatched blocks separately so Spark knows their size and broadcasts a small set.
    mismatched_blocks_df = materialize(
        block_checks_df.where("NOT agree").select("table_name", "block"),
        "suspect-blocks",
    )
    differences_df = find_row_differences(*ledgers, mismatched_blocks_df, ignore)
    store = Store(spark, target).stage(TableWrite(DIFFERENCES, differences_df))

    table_names_df = spark.range(1).select(
        F.explode(F.lit(list(LEDGER_TABLES))).alias("table_name")
    )
    summary_df = (
        union_by_name([table_names_df, block_checks_df, store.read(DIFFERENCES)])
        .groupBy("table_name")
        .agg(
            sum_or_zero("live_rows").alias("live_rows"),
            sum_or_zero("backup_rows").alias("backup_rows"),
            F.count("difference").alias("differing_rows"),
            (F.count("difference") == 0).alias("agree"),
        )
    )
    return store.commit(TableWrite(TABLE_VERDICTS, summary_df)).read(DIFFERENCES)

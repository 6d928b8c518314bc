"""Find the rows that differ between two copies of the ledger, without shuffling matching rows.

Each copy is first aggregated map-side into a row count and a 64-bit checksum per block of ids. Only
the rows of mismatched blocks are then shuffled and compared column by column.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.frames import union_by_name
from marginbook.functions.money import null_to_zero
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import (
    AMOUNT,
    ITEMS,
    LEDGER_TABLES,
    SCHEMAS,
    stored_column_name,
)

BLOCK_BITS = 8


def _columns_to_compare(table: str, ignored_columns: Collection[str]) -> list[str]:
    return sorted(set(SCHEMAS[table].names) - {"id", *ignored_columns})


def _union_live_and_backup(live: Ledger, backup: Ledger, table: str) -> DataFrame:
    block = null_to_zero(F.shiftright("id", BLOCK_BITS)).alias("block")
    return union_by_name(
        ledger.table(table).select(
            *SCHEMAS[table].names, block, F.lit(is_live).alias("live")
        )
        for is_live, ledger in ((True, live), (False, backup))
    )


def block_checks(
    live: Ledger, backup: Ledger, ignored_columns: Collection[str] = ()
) -> DataFrame:
    """Return both row counts per table and ``block`` of ids, and whether checksums ``agree``."""

    def hash_rows(table: str) -> DataFrame:
        # xxhash64 skips nulls, so hash an explicit null flag with each value.
        hash_inputs = [
            F.struct(F.isnull(name), name)
            for name in ("id", *_columns_to_compare(table, ignored_columns))
        ]
        return _union_live_and_backup(live, backup, table).select(
            F.lit(table).alias("table_name"),
            "block",
            "live",
            F.xxhash64(*hash_inputs).alias("hash"),
        )

    def sums_match(value: Column) -> Column:
        return F.sum(F.when(F.col("live"), value).otherwise(-value)) == 0

    high_bits = F.shiftright("hash", 32)
    low_bits = F.col("hash").bitwiseAND(2**32 - 1)
    return (
        union_by_name(map(hash_rows, LEDGER_TABLES))
        .groupBy("table_name", "block")
        .agg(
            F.count_if("live").alias("live_rows"),
            F.count_if(~F.col("live")).alias("backup_rows"),
            (sums_match(F.lit(1)) & sums_match(high_bits) & sums_match(low_bits)).alias(
                "agree"
            ),
        )
    )


def find_row_differences(
    live: Ledger,
    backup: Ledger,
    blocks: DataFrame,
    ignored_columns: Collection[str] = (),
) -> DataFrame:
    """Return the ids whose rows differ, within the given ``table_name`` and ``block`` pairs.

    The ``difference`` is ``missing`` from the backup, ``extra`` in it, or ``changed`` in the listed
    ``differing_columns``. An id present in both copies with different row counts is also changed.
    """

    def diff_table(table: str) -> DataFrame:
        candidate_blocks = blocks.where(F.col("table_name") == table).select("block")
        columns = _columns_to_compare(table, ignored_columns)
        is_live = F.col("live")
        has_amount = table in ITEMS.values()
        amount = (
            F.col(stored_column_name(table, "amount"))
            if has_amount
            else F.lit(None).cast(AMOUNT)
        )

        def summarize_rows(condition: Column) -> Column:
            row = F.when(
                condition, F.struct(*columns) if columns else F.struct(F.lit(0))
            )
            min_max = F.min(row).alias("first"), F.max(row).alias("last")
            return F.struct(F.count(row).alias("rows"), *min_max)

        def column_differs(name: str) -> Column:
            return F.expr(
                f"NOT (here.first.{name} <=> there.first.{name}"
                f" AND here.last.{name} <=> there.last.{name})"
            )

        diff_type = F.when(F.col("there.rows") == 0, "missing").when(
            F.col("here.rows") == 0, "extra"
        )
        differing_columns = F.array(
            *[
                F.when(diff_type.isNull() & column_differs(name), name)
                for name in columns
            ]
        )
        return (
            _union_live_and_backup(live, backup, table)
            .join(candidate_blocks, "block", "left_semi")
            .groupBy("id")
            .agg(
                summarize_rows(is_live).alias("here"),
                summarize_rows(~is_live).alias("there"),
                F.min(F.when(~is_live, amount)).alias("backup_amount"),
                F.min(F.when(is_live, amount)).alias("live_amount"),
            )
            .where("here != there")
            .select(
                F.lit(table).alias("table_name"),
                "id",
                diff_type.otherwise("changed").alias("difference"),
                F.array_compact(differing_columns.cast("array<string>")).alias(
                    "differing_columns"
                ),
                "backup_amount",
                "live_amount",
            )
        )

    return union_by_name(map(diff_table, LEDGER_TABLES))

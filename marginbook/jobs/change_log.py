"""Jobs that apply the source's sales item change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import materialize, union_by_name
from marginbook.functions.dates import timestamp_ntz_lit
from marginbook.functions.money import to_money
from marginbook.operators import changes
from marginbook.operators.constraints import duplicate_keys, orphan_rows
from marginbook.operators.profit import report_totals
from marginbook.periods import MomentLike
from marginbook.sources.lake import LedgerStore, open_ledger
from marginbook.sources.ledger import Book
from marginbook.sources.schemas import (
    ITEM_CHANGES,
    ITEMS,
    LEDGER_TABLES,
    REPORTS,
    SALES,
    SCHEMAS,
)
from marginbook.sources.store import TableWrite, overwrite_table
from marginbook.sources.tables import read_table

IGNORED_CHANGES = "ignored_changes"
ITEM_HISTORY = "item_history"


class IntegrityError(ValueError):
    """Raised when a key or referential integrity violation prevents publishing a table."""


def merge_item_changes(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge the change log into the sales items and quarantine invalid changes."""
    store = LedgerStore(spark, target).start_from(source)
    full_book = store.ledger().sales
    validated = changes.validate_changes(
        read_table(spark, source, ITEM_CHANGES), full_book.reports
    )
    validated = materialize(validated, "screened-changes")
    valid_changes = changes.filter_valid_changes(validated)

    affected_partitions = store.touched_by(
        changes.touched_reports(full_book, valid_changes)
    )
    book = store.ledger(affected_partitions).sales
    merged = Book(SALES, book.reports, changes.apply_changes(book.items, valid_changes))
    quarantine_write = TableWrite(
        IGNORED_CHANGES, changes.filter_rejected_changes(validated)
    )
    store.commit(store.writing_items(merged, affected_partitions), quarantine_write)
    return store.read(ITEMS[SALES]).select(SCHEMAS[ITEMS[SALES]].names)


def restore_items(
    spark: SparkSession, source: str, target: str, moment: MomentLike
) -> DataFrame:
    """Publish the source ledger with sales items restored to a point in time from the change log.

    The restored items are checked for duplicate ids and orphaned report references before commit.
    Returns each sales report's restored totals and its amount difference from the snapshot.
    """
    store = LedgerStore(spark, target).withdraw(*LEDGER_TABLES).start_from(source)
    snapshot = store.ledger().sales
    valid_changes = get_applicable_changes(source, snapshot).where(
        F.col("changed_at") <= timestamp_ntz_lit(moment)
    )
    items = changes.apply_changes(snapshot.items, valid_changes)
    store.stage(store.writing_items(Book(SALES, snapshot.reports, items)))

    restored = store.ledger().sales.items
    report_ids = restored.select("report_id").distinct()
    checks = {
        "repeated ids": duplicate_keys(restored, ["item_id"]),
        "unknown reports": orphan_rows(
            report_ids, "report_id", store.read(REPORTS[SALES])
        ),
    }
    violations = union_by_name(
        df.select(F.lit(name).alias("violation")) for name, df in checks.items()
    )
    if counts := dict(violations.groupBy("violation").count().collect()):
        raise IntegrityError(f"the restored items were not published: {counts}")
    store.commit()

    snapshot_amounts = snapshot.items.select(
        "report_id", F.col("amount").alias("earlier")
    )
    combined = Book(
        SALES, snapshot.reports, union_by_name([restored, snapshot_amounts])
    )
    return report_totals(
        combined, item_count=F.count("item_id"), earlier=F.sum("earlier")
    ).select(
        "report_id",
        "item_count",
        F.col("quantity").alias("total_quantity"),
        F.col("amount").alias("total_amount"),
        to_money(F.col("amount") - F.col("earlier")).alias("amount_change"),
    )


def write_item_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish the version history of every sales item as an audit trail of corrections."""
    book = open_ledger(spark, source).sales
    history = changes.item_history(book.items, get_applicable_changes(source, book))
    return overwrite_table(history, target, ITEM_HISTORY)


def get_applicable_changes(source: str, book: Book) -> DataFrame:
    """Return the changes in the source's change log that are valid for ``book``."""
    change_log = read_table(book.items.sparkSession, source, ITEM_CHANGES)
    return materialize(
        changes.filter_valid_changes(
            changes.validate_changes(change_log, book.reports)
        ),
        "changes",
    )

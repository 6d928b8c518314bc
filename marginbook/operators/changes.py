"""Apply a change data capture (CDC) log of inserts, updates and deletes to the sales items.

Only an item's latest change applies, ordered by ``changed_at`` and then ``change_id``. It is
selected with a max aggregate, so duplicates, arrival order and batching do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.frames import add_stage_boundary, union_by_name
from marginbook.functions.money import null_to_zero
from marginbook.operators.numbering import number_rows
from marginbook.sources.ledger import Book
from marginbook.sources.schemas import ITEM_SCHEMA

DELETE = "delete"
NUMERIC_COLUMNS = ["quantity", "price", "amount"]


def validate_changes(changes: DataFrame, reports: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for valid changes. Non-deletes require a known report."""
    changes = changes.withColumnRenamed("sales_daily_report_id", "report_id")
    known_reports = reports.select("report_id", F.lit(True).alias("known"))
    reason = (
        F.when((F.col("change_kind") == DELETE) | F.col("known"), None)
        .when(F.col("report_id").isNull(), "missing_report")
        .otherwise("unknown_report")
    )
    return changes.join(known_reports, "report_id", "left").select(
        *changes.columns, reason.alias("reason")
    )


def filter_valid_changes(validated_changes: DataFrame) -> DataFrame:
    """Return the changes that passed validation."""
    return validated_changes.where("reason IS NULL").drop("reason")


def filter_rejected_changes(validated_changes: DataFrame) -> DataFrame:
    """Return the changes that failed validation, deduplicated."""
    return validated_changes.where("reason IS NOT NULL").distinct()


def get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return each changed item's state after its latest valid change, with a ``deleted`` flag."""
    version = F.struct(
        F.col("changed_at").alias("updated_at"),
        "change_id",
        (F.col("change_kind") == DELETE).alias("deleted"),
        "report_id",
        "size",
        *[
            null_to_zero(name).cast(ITEM_SCHEMA[name].dataType).alias(name)
            for name in NUMERIC_COLUMNS
        ],
    )
    latest_versions = changes.groupBy("item_id").agg(
        F.max(version).alias("version"), F.min("changed_at").alias("created_at")
    )
    return latest_versions.select("item_id", "created_at", "version.*")


def touched_reports(book: Book, changes: DataFrame) -> DataFrame:
    """Return the reports that changed items belong to before or after the changes."""
    existing_items = book.items.join(
        changes.select("item_id").distinct(), "item_id", "left_semi"
    )
    report_ids = union_by_name(
        df.select("report_id") for df in (existing_items, changes)
    ).distinct()
    return book.reports.join(report_ids, "report_id", "left_semi")


def apply_changes(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge valid changes into the items. Existing items keep their ``created_at``.

    The items are joined only with the changed ids, so a log that is small enough to broadcast is
    applied without shuffling them.
    """
    changed_ids = changes.select("item_id").distinct()
    creation_times = items.join(changed_ids, "item_id", "left_semi").select(
        "item_id", F.col("created_at").alias("first_written")
    )
    upserts = (
        get_latest_versions(changes)
        .where("NOT deleted")
        .join(creation_times, "item_id", "left")
        .withColumn("created_at", F.coalesce("first_written", "created_at"))
    )
    return items.join(changed_ids, "item_id", "left_anti").unionByName(
        upserts.select(items.columns)
    )


def item_history(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from valid changes: every item version and its validity range.

    An item's original row is its first version, and has no ``change_id`` or ``valid_from``. A
    delete closes a version without opening a new one. Events are numbered across tasks rather than
    in a per-item window, so an item with very many changes does not cause skew.
    """
    value_columns = ["report_id", "size", *NUMERIC_COLUMNS]
    original_items = items.select("item_id", *value_columns)
    changed_ids = changes.select("item_id").distinct()
    events = union_by_name(
        [original_items.join(changed_ids, "item_id", "left_semi"), changes.distinct()]
    )
    events = events.withColumn(
        "opens", (~F.col("change_kind").eqNullSafe(DELETE)).cast("int")
    )
    sorted_events = events.orderBy(
        "item_id", F.asc_nulls_first("changed_at"), "change_id"
    )
    numbered_events = number_rows(
        sorted_events, "event_no", running={"opened": "opens"}
    )

    version_offsets = numbered_events.groupBy("item_id").agg(
        F.expr("min(opened - opens) AS opened_before")
    )
    next_events = numbered_events.selectExpr(
        "item_id", "event_no - 1 AS event_no", "changed_at AS valid_to"
    )
    versions = (
        numbered_events.where("opens = 1")
        .join(next_events, ["item_id", "event_no"], "left")
        .join(add_stage_boundary(version_offsets), "item_id")
    )
    return union_by_name(
        [versions, original_items.join(changed_ids, "item_id", "left_anti")]
    ).select(
        "item_id",
        F.expr("int(coalesce(opened - opened_before, 1)) AS version_no"),
        "change_id",
        F.col("report_id").alias("sales_daily_report_id"),
        "size",
        *[
            null_to_zero(name).cast(ITEM_SCHEMA[name].dataType).alias(name)
            for name in NUMERIC_COLUMNS
        ],
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )

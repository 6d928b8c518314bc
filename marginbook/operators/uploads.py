"""Validate uploaded reports and convert them to ledger reports and items."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.frames import add_stage_boundary, union_by_name
from marginbook.functions.checks import (
    CheckedColumn,
    check_date,
    check_id,
    check_number,
    check_text,
    first_matching_name,
    all_matching_names,
)
from marginbook.functions.dates import timestamp_ntz_lit
from marginbook.functions.money import null_to_zero, sum_or_zero
from marginbook.operators.changes import NUMERIC_COLUMNS
from marginbook.operators.constraints import conform
from marginbook.operators.masters import (
    has_invalid_side,
    unknown_reference_checks,
    with_references,
)
from marginbook.operators.numbering import number_rows
from marginbook.operators.profit import union_reports, is_side
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import (
    BUSINESS_KEY,
    MAX_CODE_LENGTH,
    ITEM_SCHEMA,
    ORG_KEY,
    ORG_DAY_KEY,
    REPORT_SCHEMA,
    MAX_SIZE_LENGTH,
)

MALFORMED = "malformed"
ORPHAN = "orphan"
DUPLICATE = "duplicate"
REPORT_KEY = ["side", *BUSINESS_KEY]
BATCH_SIDE_KEY = ["batch_id", "side"]


def _check_entry(entry: Column) -> dict[str, CheckedColumn]:
    numeric_checks = {
        name: check_number(entry[name], ITEM_SCHEMA[name].dataType.simpleString())
        for name in NUMERIC_COLUMNS
    }
    return {
        "size": check_text(entry["size"], MAX_SIZE_LENGTH, required=False),
        **numeric_checks,
    }


def parse_upload_lines(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads and explode them into one typed row per entry.

    Each row includes its ``violations`` and the raw text in ``original``. ``line_no`` is 1-based.
    An upload without entries produces a single row with ``line_no`` 0 and null entry columns.
    """
    lines = uploads.distinct().select(
        "*", F.posexplode_outer("entries").alias("position", "entry")
    )
    has_entry = F.col("position").isNotNull()
    checks = {
        **{name: check_id(name) for name in ORG_KEY},
        "target_date": check_date("target_date"),
        "title_code": check_text("title_code", MAX_CODE_LENGTH),
        **{
            name: CheckedColumn(
                F.when(has_entry, check.value), has_entry & check.broken
            )
            for name, check in _check_entry(F.col("entry")).items()
        },
    }
    line_no = null_to_zero(F.col("position") + 1).alias("line_no")
    original = F.struct("side", *ORG_DAY_KEY, "title_code", "entry.*").alias("original")
    return conform(lines, checks, "upload_id", line_no, original)


def validate_uploads(uploads: DataFrame, ledger: Ledger) -> DataFrame:
    """Deduplicate uploads and validate their format and master data references.

    Parses ``target_date`` and adds ``title_id``, ``entry_count``, ``fault`` and ``reasons``.
    ``fault`` is ``malformed`` or ``orphan``, in that order of precedence, or null if valid. The raw
    date string is kept in ``date_text``, and a null side becomes an empty string.
    """

    def is_invalid_entry(entry: Column) -> Column:
        return F.greatest(*[check.broken for check in _check_entry(entry).values()])

    parsed = uploads.distinct().withColumns(
        {
            "side": F.coalesce("side", F.lit("")),
            "date_text": F.col("target_date"),
            "target_date": check_date("target_date").value,
            "entry_count": null_to_zero(F.array_size("entries")),
            "bad_entry": F.coalesce(
                F.exists("entries", is_invalid_entry), F.lit(False)
            ),
        }
    )
    format_checks = {
        "bad_side": has_invalid_side(),
        "bad_date": F.col("target_date").isNull(),
        "bad_entry": F.col("bad_entry"),
    }
    reference_checks = unknown_reference_checks()
    faults = {
        MALFORMED: F.greatest(*format_checks.values()),
        ORPHAN: F.greatest(*reference_checks.values()),
    }
    return with_references(parsed, ledger).select(
        *uploads.columns,
        "date_text",
        "entry_count",
        "title_id",
        first_matching_name(faults).alias("fault"),
        all_matching_names({**format_checks, **reference_checks}).alias("reasons"),
    )


def find_existing_reports(uploads: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the ledger reports that match a validated upload on side and business key."""
    return union_reports(ledger).join(
        uploads.select(*REPORT_KEY).distinct(), REPORT_KEY, "left_semi"
    )


def validate_batches(uploads: DataFrame, ledger: Ledger) -> DataFrame:
    """Flag duplicate keys in the output of ``validate_uploads`` and accept or reject each batch.

    A valid upload is marked ``duplicate`` if its key is already in the ledger or is shared with
    another valid upload. ``accepted`` is true if no upload on that side of the batch has a fault.
    """
    valid = uploads.where("fault IS NULL")
    report_keys = union_by_name(
        df.select(*REPORT_KEY) for df in (valid, find_existing_reports(valid, ledger))
    )
    duplicate_keys = report_keys.groupBy(*REPORT_KEY).count().where("count > 1")
    duplicate_fault = F.when(
        F.col("fault").isNull() & F.col("count").isNotNull(), DUPLICATE
    )
    flagged = uploads.join(
        add_stage_boundary(duplicate_keys), REPORT_KEY, "left"
    ).withColumns(
        {name: F.coalesce(duplicate_fault, name) for name in ("fault", "reasons")}
    )
    batches = flagged.groupBy(*BATCH_SIDE_KEY).agg(
        (F.count("fault") == 0).alias("accepted")
    )
    return flagged.join(add_stage_boundary(batches), BATCH_SIDE_KEY).select(
        *uploads.columns, "accepted"
    )


def summarize_batches(validated_uploads: DataFrame) -> DataFrame:
    """Count uploads, faults, and loaded reports and items per batch and side."""
    fault = F.col("fault")
    accepted = F.col("accepted")
    return validated_uploads.groupBy(*BATCH_SIDE_KEY).agg(
        F.count("*").alias("uploads"),
        F.count_if(fault == MALFORMED).alias("malformed"),
        F.count_if(fault == ORPHAN).alias("orphans"),
        F.count_if(fault == DUPLICATE).alias("duplicates"),
        F.bool_and(accepted).alias("accepted"),
        F.count_if(accepted).alias("reports_loaded"),
        sum_or_zero("entry_count", accepted).alias("items_loaded"),
    )


def get_latest_uploads(valid_uploads: DataFrame) -> DataFrame:
    """Return the latest upload per side and business key, breaking ties by highest upload ID."""
    upload = F.max_by(
        F.struct("entries", "entry_count"), F.struct("received_at", "upload_id")
    )
    latest = valid_uploads.groupBy(*REPORT_KEY).agg(upload.alias("upload"))
    return latest.select(*REPORT_KEY, "upload.*")


def assign_ids(uploads: DataFrame, last_report_id: int, last_item_id: int) -> DataFrame:
    """Assign each upload a new ``report_id`` and the ``first_item_id`` of its entries."""
    numbered = number_rows(uploads, "number", running={"entries_so_far": "entry_count"})
    item_offset = F.col("entries_so_far") - F.col("entry_count")
    return numbered.select(
        *uploads.columns,
        (F.col("number") + last_report_id).alias("report_id"),
        (item_offset + last_item_id + 1).alias("first_item_id"),
    )


def build_book_from_uploads(
    uploads_with_ids: DataFrame, side: str, load_time: datetime
) -> Book:
    """Convert one side's uploads from ``assign_ids`` to reports and items.

    Timestamps are set to ``load_time``, except that a report keeps its upload's ``created_at``
    if present.
    """
    load_ts = timestamp_ntz_lit(load_time)
    uploads = uploads_with_ids.where(is_side(side)).withColumn("updated_at", load_ts)
    created_at = (
        F.coalesce("created_at", load_ts)
        if "created_at" in uploads.columns
        else load_ts
    )
    entries = uploads.select("*", F.posexplode("entries").alias("position", "entry"))
    items = entries.select(
        (F.col("first_item_id") + F.col("position")).alias("item_id"),
        "report_id",
        *[
            check.value.alias(name)
            for name, check in _check_entry(F.col("entry")).items()
        ],
        load_ts.alias("created_at"),
        "updated_at",
    )
    return Book(
        side,
        uploads.withColumn("created_at", created_at).select(REPORT_SCHEMA.names),
        items,
    )

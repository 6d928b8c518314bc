"""Jobs that load new reports and items into the ledger at ``target``.

A target without ledger tables starts as a shallow clone of ``source``. A target that has them,
such as the lake, is updated in place, and only the affected partitions are written.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import cached, materialize, union_by_name
from marginbook.functions.dates import DAYS_PER_WEEK, timestamp_ntz_lit
from marginbook.operators import postings, samples, updates, uploads
from marginbook.operators.profit import union_reports, report_totals
from marginbook.periods import DateLike, MomentLike, Period, as_date, datetime_or_now
from marginbook.sources.lake import DATE_COLUMN, LedgerStore
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import (
    BUSINESS_KEY,
    ITEMS,
    MASTER_TABLES,
    POSTINGS,
    PRICE,
    REPORTS,
    SALES,
    SIDES,
    UPLOADS,
)
from marginbook.sources.store import Store, TableWrite, collect_partition_values
from marginbook.sources.tables import read_table

CONFORMING_LINES = "conforming_lines"
QUARANTINED_LINES = "quarantined_lines"
UPLOAD_LOG = "upload_log"
REJECTED_UPLOADS = "rejected_uploads"
INVALID_UPLOADS = "invalid_uploads"
INVALID_POSTINGS = "invalid_postings"
OVERFLOWING_ITEMS = "overflowing_items"
CLOSED_DAYS = "closed_days"


class AlreadyLoadedError(ValueError):
    """Raised when the target already contains reports for the dates being loaded."""


def populate_sample_week(
    spark: SparkSession,
    source: str,
    target: str,
    today: DateLike | None = None,
    seed: int = 0,
    load_time: MomentLike | None = None,
) -> DataFrame:
    """Populate the last seven days with sample reports for every company, warehouse and title.

    A new target inherits only the source's master tables. Returns a summary of each new report.
    """
    week, load_time = Period.last_days(today, DAYS_PER_WEEK), datetime_or_now(load_time)
    store = LedgerStore(spark, target).start_from(source, MASTER_TABLES)
    existing = store.ledger().between(week)
    if any(
        table in store and not existing.table(table).isEmpty()
        for table in REPORTS.values()
    ):
        raise AlreadyLoadedError(
            f"the target already has reports from {week.start} to {week.end}"
        )

    max_ids = store.highest_ids()
    books = [
        samples.generate_sample_book(
            grid, side, seed, load_time, max_ids[REPORTS[side]], max_ids[ITEMS[side]]
        )
        for side, grid in samples.build_report_grids(store.ledger(), week).items()
    ]
    store.commit(*store.writing(*books, append=True))
    return _sample_overview(store.ledger().between(week))


def _sample_overview(ledger: Ledger) -> DataFrame:
    def summarize_book(book: Book) -> DataFrame:
        totals = report_totals(book, min_price=F.min("price"), max_price=F.max("price"))
        return totals.join(ledger.titles(book.side), "title_id").select(
            *BUSINESS_KEY,
            "title_code",
            "report_id",
            "item_count",
            F.col("quantity").alias("total_quantity"),
            F.col("min_price").cast(PRICE),
            F.col("max_price").cast(PRICE),
            F.col("amount").alias("total_amount"),
        )

    return ledger.both_sides(summarize_book)


def conform_uploads(
    spark: SparkSession, source: str, target: str, load_time: MomentLike | None = None
) -> DataFrame:
    """Cast uploaded lines to the ledger's types and quarantine invalid ones with their raw text."""
    store = Store(spark, target)
    loaded_at = timestamp_ntz_lit(datetime_or_now(load_time))
    with cached(
        uploads.parse_upload_lines(read_table(spark, source, UPLOADS))
    ) as lines:
        conforming = lines.where("violations = ''").drop("original")
        store.commit(
            TableWrite(CONFORMING_LINES, conforming.withColumn("loaded_at", loaded_at)),
            TableWrite(QUARANTINED_LINES, lines.where("violations != ''")),
        )
    stored = union_by_name(map(store.read, (CONFORMING_LINES, QUARANTINED_LINES)))
    return stored.drop("original", "loaded_at")


def _get_max_ids(store: LedgerStore) -> list[int]:
    """Return the maximum report id and the maximum item id across both sides."""
    max_ids = store.highest_ids()
    return [max(map(max_ids.get, tables.values())) for tables in (REPORTS, ITEMS)]


def load_uploads(
    spark: SparkSession, source: str, target: str, load_time: MomentLike | None = None
) -> DataFrame:
    """Append uploaded reports to the ledger. Any validation error rejects that side of the batch.

    Every decision is logged in the same commit as the load, and logged uploads are skipped, so
    reruns are idempotent. Returns the outcome for each side of each batch.
    """
    store, load_time = LedgerStore(spark, target).start_from(source), datetime_or_now(
        load_time
    )
    ledger = store.ledger()
    pending = read_table(spark, source, UPLOADS)
    if UPLOAD_LOG in store:
        pending = pending.join(store.read(UPLOAD_LOG), "upload_id", "left_anti")
    validated = materialize(
        uploads.validate_uploads(pending, ledger), "screened-uploads"
    )
    batch_validated = materialize(
        uploads.validate_batches(validated, ledger), "vetted-uploads"
    )

    with_ids = uploads.assign_ids(
        batch_validated.where("accepted"), *_get_max_ids(store)
    )
    books = [
        uploads.build_book_from_uploads(with_ids, side, load_time) for side in SIDES
    ]
    decisions = batch_validated.select(
        "upload_id", *uploads.BATCH_SIDE_KEY, "entry_count", "fault", "accepted"
    )
    rejected = batch_validated.where("NOT accepted").replace(
        "", "fault_in_batch", subset=["reasons"]
    )
    store.commit(
        *store.writing(*books, append=True),
        TableWrite(UPLOAD_LOG, decisions, append=True),
        TableWrite(REJECTED_UPLOADS, rejected.drop("accepted"), append=True),
    )
    return uploads.summarize_batches(store.read(UPLOAD_LOG))


def merge_uploads(
    spark: SparkSession, source: str, target: str, load_time: MomentLike | None = None
) -> DataFrame:
    """Upsert the latest valid upload for each business key into the ledger.

    A replaced report keeps its id, but all its old items are deleted. Returns every resulting
    report with its outcome: kept, replaced or added.
    """
    store = LedgerStore(spark, target).start_from(source)
    load_time = datetime_or_now(load_time)
    validated = uploads.validate_uploads(
        read_table(spark, source, UPLOADS), store.ledger()
    )
    validated = materialize(validated, "screened-uploads")
    valid_uploads = validated.where("fault IS NULL")
    affected_partitions = store.touched_by(valid_uploads)
    upserted = stage_latest_uploads(
        store, valid_uploads, affected_partitions, _get_max_ids(store), load_time
    )
    store.commit(TableWrite(INVALID_UPLOADS, validated.where("fault IS NOT NULL")))

    outcome = (
        F.when(F.col("booked_id").isNull(), "added")
        .otherwise("replaced")
        .alias("outcome")
    )
    outcomes = upserted.select("side", "report_id", outcome)
    reports = store.ledger().both_sides(report_totals)
    return reports.join(outcomes, ["side", "report_id"], "left").select(
        *uploads.REPORT_KEY,
        F.coalesce("outcome", F.lit("kept")).alias("outcome"),
        "item_count",
        F.col("amount").alias("total_amount"),
        "report_id",
    )


def stage_latest_uploads(
    store: LedgerStore,
    valid_uploads: DataFrame,
    affected_partitions: Collection[str] | None,
    max_ids: Sequence[int],
    load_time: datetime,
) -> DataFrame:
    """Stage an upsert of the latest upload per business key into ``affected_partitions``.

    New report and item ids start after the two ``max_ids``. Returns the upserted uploads with their
    ``report_id``. For an upload that replaces a report, ``booked_id`` holds the same id.
    """
    before = store.ledger(affected_partitions)
    existing = uploads.find_existing_reports(valid_uploads, before).select(
        *uploads.REPORT_KEY, F.col("report_id").alias("booked_id"), "created_at"
    )
    latest = uploads.get_latest_uploads(valid_uploads).join(
        existing, uploads.REPORT_KEY, "left"
    )
    with_ids = uploads.assign_ids(latest, *max_ids)
    with_ids = with_ids.withColumn("report_id", F.coalesce("booked_id", "report_id"))
    books = [
        updates.overlay(
            before.book(side),
            uploads.build_book_from_uploads(with_ids, side, load_time),
        )
        for side in SIDES
    ]
    store.stage(*store.writing(*books, partitions=affected_partitions))
    return with_ids


def close_postings(
    spark: SparkSession,
    source: str,
    target: str,
    day: DateLike | None = None,
    load_time: MomentLike | None = None,
) -> DataFrame:
    """Aggregate the feed's postings into reports and items, for one business day or all days.

    Days with accepted postings are overwritten in the target; all other days are unchanged. A day
    that was not loaded by this job is overwritten only if it is passed as ``day``. Otherwise its
    postings are quarantined as ``booked_day``, alongside invalid postings and their reasons.

    A new target inherits only the source's master tables and is partitioned by day. Returns one row
    per new item. Items whose totals overflow the ledger's types have a null ``item_id`` and are
    also quarantined.
    """
    store = LedgerStore(spark, target, layout=DATE_COLUMN).start_from(
        source, MASTER_TABLES
    )
    feed, load_time = read_table(spark, source, POSTINGS), datetime_or_now(load_time)
    if day is not None:
        feed = feed.where(
            F.col(DATE_COLUMN).isNull() | (F.col(DATE_COLUMN) == as_date(day))
        )
    validation_plan = postings.validate_postings(
        feed.distinct(), store.ledger(), business_rules=False
    )
    if day is None and REPORTS[SALES] in store:
        validation_plan = _reject_booked_days(validation_plan, store)

    with cached(validation_plan) as validated:
        is_accepted = F.col("verdict") == postings.ACCEPTED
        max_id = max(store.highest_ids().values())
        items = materialize(
            postings.aggregate_postings_to_items(validated.where(is_accepted), max_id),
            "closing",
        )
        days = items.select(DATE_COLUMN).distinct()
        invalid = validated.where(~is_accepted).drop("title_id")
        overflowing = items.where("overflow != ''").drop("item_id")
        store.stage(
            _build_upsert(
                store, INVALID_POSTINGS, invalid, validated.select("posting_id")
            ),
            _build_upsert(store, OVERFLOWING_ITEMS, overflowing, days),
            _build_upsert(store, CLOSED_DAYS, days, days),
        )

    books = [postings.build_book_from_items(items, side, load_time) for side in SIDES]
    affected_partitions = store.touched_by(days)
    if store.layout != DATE_COLUMN:
        # Preserve the other days in each overwritten partition.
        is_closing_day = (
            F.col(DATE_COLUMN)
            .cast("string")
            .isin(collect_partition_values(days, DATE_COLUMN))
        )
        before = store.ledger(affected_partitions)
        retained_books = [
            updates.split_book(before.book(side), is_closing_day)[1] for side in SIDES
        ]
        books = list(map(updates.overlay, retained_books, books))
    store.commit(*store.writing(*books, partitions=affected_partitions))
    return items.withColumn("item_id", F.expr("if(overflow = '', item_id, NULL)")).drop(
        "overflow"
    )


def _reject_booked_days(validated: DataFrame, store: LedgerStore) -> DataFrame:
    """Reject postings for days whose existing reports were not written by ``close_postings``."""
    booked_days = union_reports(store.ledger()).select(DATE_COLUMN).distinct()
    if CLOSED_DAYS in store:
        booked_days = booked_days.join(
            store.read(CLOSED_DAYS), DATE_COLUMN, "left_anti"
        )
    flagged_days = materialize(
        booked_days.withColumn("booked", F.lit(True)), "booked-days"
    )
    has_conflict = F.col("booked") & (F.col("verdict") == postings.ACCEPTED)
    verdict = F.when(has_conflict, "booked_day").otherwise(F.col("verdict"))
    return (
        validated.join(flagged_days, DATE_COLUMN, "left")
        .withColumn("verdict", verdict)
        .select(validated.columns)
    )


def _build_upsert(
    store: Store, table: str, rows: DataFrame, replaced_keys: DataFrame
) -> TableWrite:
    """Build a write that deletes existing rows matching ``replaced_keys`` and inserts ``rows``."""
    if table in store:
        rows = rows.unionByName(
            store.read(table).join(replaced_keys, replaced_keys.columns, "left_anti")
        )
    return TableWrite(table, rows)

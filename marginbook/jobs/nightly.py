"""Nightly job: apply corrections, then uploads, check integrity and commit atomically."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import (
    prefilter_by_keys,
    materialize,
    anti_join_large,
    union_by_name,
)
from marginbook.functions.dates import month_label
from marginbook.functions.money import to_money, null_to_zero
from marginbook.jobs.change_log import IntegrityError
from marginbook.jobs.daily import DAILY_PROFIT
from marginbook.jobs.loading import stage_latest_uploads
from marginbook.operators import changes as item_changes
from marginbook.operators.constraints import key_violations, reference_violations
from marginbook.operators.profit import daily_profit
from marginbook.operators.uploads import REPORT_KEY, validate_uploads
from marginbook.periods import MomentLike, datetime_or_now
from marginbook.sources.lake import NULL_MONTH, LedgerStore
from marginbook.sources.ledger import MONTH, Book, Ledger
from marginbook.sources.schemas import (
    FACT_TABLES,
    ITEMS,
    LEDGER_TABLES,
    MASTER_TABLES,
    ORG_DAY_KEY,
    REPORTS,
    SALES,
)
from marginbook.sources.store import Store, TableWrite

PROFIT_BRIDGE = "profit_bridge"
TAKEN_CHANGES = "taken_changes"
QUARANTINED_CHANGES = "quarantined_changes"
TAKEN_UPLOADS = "taken_uploads"
QUARANTINED_UPLOADS = "quarantined_uploads"
KNOWN_VIOLATIONS = "known_violations"
LAST_NIGHTLY_VERSION = "last_nightly_version"
CHANGE_ORDER = ["changed_at", "change_id"]
UPLOAD_ORDER = ["received_at", "upload_id"]
# New ids start at a block of this many consecutive unused ids, more than any run needs.
ID_HEADROOM = 2**40


def run_nightly(
    spark: SparkSession,
    source: str,
    changes: DataFrame,
    uploads: DataFrame,
    target: str,
    load_time: MomentLike | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply item changes, then uploaded reports, and publish the ledger with its daily profit.

    A new target starts from the ledger at ``source``; an existing ledger is updated in place. Each
    change and upload is processed exactly once, by the first run that sees it, or quarantined with
    a reason. A late-arriving record never overwrites a newer one from a previous run.

    In a lake, daily profit is recomputed only for the months changed since the last nightly run,
    whether by this run or another job. If that run found no violations and the master tables are
    unchanged, only those months are validated, and only ids are read from the others.

    Nothing is published if the run would introduce a key or referential integrity violation.
    Pre-existing violations are recorded in a table or, with ``strict``, also fail the run. Returns
    each org-day's opening, corrected and closing profit for the latest run that had new input.
    """
    store = LedgerStore(spark, target).start_from(source)
    opening_ledger = store.ledger()
    new_changes = _filter_unprocessed(
        changes, store, "change_id", TAKEN_CHANGES, QUARANTINED_CHANGES
    )
    new_changes = item_changes.validate_changes(
        new_changes.distinct(), opening_ledger.sales.reports
    )
    new_changes = materialize(new_changes, "screened-changes")
    new_uploads = _filter_unprocessed(
        uploads, store, "upload_id", TAKEN_UPLOADS, QUARANTINED_UPLOADS
    )
    new_uploads = materialize(
        validate_uploads(new_uploads, opening_ledger), "screened-uploads"
    )
    if PROFIT_BRIDGE in store and new_changes.isEmpty() and new_uploads.isEmpty():
        return store.read(PROFIT_BRIDGE)

    change_deltas = _stage_changes(store, new_changes)
    upload_deltas = _stage_uploads(
        store, new_uploads, changes, datetime_or_now(load_time)
    )
    stale_months = _find_stale_months(store, target)
    if stale_months is None or not _passes_incremental_check(
        store, target, stale_months
    ):
        _check_integrity(store, opening_ledger, strict)

    closing_profit = daily_profit(store.ledger(stale_months)).withColumn(
        MONTH, month_label()
    )
    closing_profit = store.stage(
        TableWrite(DAILY_PROFIT, closing_profit, MONTH, stale_months)
    ).read(DAILY_PROFIT)
    store.notes[LAST_NIGHTLY_VERSION] = store.version + 1
    corrected_profit = F.col("profit_amount") - null_to_zero("reloaded")
    bridge = (
        closing_profit.join(
            change_deltas.toDF(*ORG_DAY_KEY, "corrected"), ORG_DAY_KEY, "left"
        )
        .join(upload_deltas.toDF(*ORG_DAY_KEY, "reloaded"), ORG_DAY_KEY, "left")
        .select(
            *ORG_DAY_KEY,
            to_money(corrected_profit - null_to_zero("corrected")).alias(
                "opening_profit"
            ),
            to_money(corrected_profit).alias("corrected_profit"),
            F.col("profit_amount").alias("closing_profit"),
        )
    )
    return store.commit(TableWrite(PROFIT_BRIDGE, bridge)).read(PROFIT_BRIDGE)


def _find_stale_months(store: LedgerStore, target: str) -> list[str] | None:
    """Return the months changed since the last nightly run, or ``None`` to force a full refresh."""
    if store.layout != MONTH or LAST_NIGHTLY_VERSION not in store.notes:
        return None
    previous = Store(store.spark, target, store.notes[LAST_NIGHTLY_VERSION]).tables
    current = store.tables
    if (
        previous[DAILY_PROFIT] != current.get(DAILY_PROFIT)
        or previous[REPORTS[SALES]].partition_by != MONTH
    ):
        return None
    changed_months = {
        month
        for name in FACT_TABLES
        for month in {*previous[name].partitions, *current[name].partitions}
        if previous[name].only([month]).folders != current[name].only([month]).folders
    }
    return sorted(changed_months)


def _filter_unprocessed(
    rows: DataFrame, store: LedgerStore, key: str, *log_tables: str
) -> DataFrame:
    processed_keys = [
        store.read(log_table).select(key)
        for log_table in log_tables
        if log_table in store
    ]
    return (
        anti_join_large(rows, union_by_name(processed_keys), [key])
        if processed_keys
        else rows
    )


def _log_and_filter_newer(
    rows: DataFrame,
    store: LedgerStore,
    log_table: str,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Log rows as processed and return those newer than any previously logged for their key."""
    log_entries = rows.select(*key, *order)
    newer_rows = rows
    if log_table in store:
        prior_entries = store.read(log_table).join(
            log_entries.select(*key).distinct(), list(key), "left_semi"
        )
        latest = prior_entries.groupBy(*key).agg(
            F.max(F.struct(*order)).alias("latest")
        )
        is_newer = F.isnull("latest") | (F.struct(*order) > F.col("latest"))
        newer_rows = (
            rows.join(latest, list(key), "left").where(is_newer).select(rows.columns)
        )
        newer_rows = materialize(newer_rows, log_table)
    store.stage(TableWrite(log_table, log_entries, append=True))
    return newer_rows


def _stage_changes(store: LedgerStore, validated: DataFrame) -> DataFrame:
    """Stage the corrected sales items and return the profit delta per org-day."""
    valid_changes = _log_and_filter_newer(
        item_changes.filter_valid_changes(validated),
        store,
        TAKEN_CHANGES,
        ["item_id"],
        CHANGE_ORDER,
    )
    reports = item_changes.touched_reports(store.ledger().sales, valid_changes)
    reports = materialize(
        reports.select("report_id", "target_date"), "corrected-reports"
    )
    affected_partitions = store.touched_by(reports)
    before = store.ledger(affected_partitions)
    items = item_changes.apply_changes(before.sales.items, valid_changes)
    store.stage(
        store.writing_items(
            Book(SALES, before.sales.reports, items), affected_partitions
        ),
        TableWrite(
            QUARANTINED_CHANGES,
            item_changes.filter_rejected_changes(validated),
            append=True,
        ),
    )
    return _compute_profit_delta(
        before,
        store.ledger(affected_partitions),
        reports.withColumn("side", F.lit(SALES)),
    )


def _stage_uploads(
    store: LedgerStore, validated: DataFrame, changes: DataFrame, load_time: datetime
) -> DataFrame:
    """Stage an upsert of the uploaded reports and return the profit delta per org-day."""
    valid_uploads = _log_and_filter_newer(
        validated.where("fault IS NULL"), store, TAKEN_UPLOADS, REPORT_KEY, UPLOAD_ORDER
    )
    max_ids = store.highest_ids()
    affected_partitions = store.touched_by(valid_uploads)
    id_offsets = [
        _before_free_ids(max(map(max_ids.get, tables.values())), changes, column)
        for tables, column in ((REPORTS, "sales_daily_report_id"), (ITEMS, "item_id"))
    ]
    before = store.ledger(affected_partitions)
    reports = stage_latest_uploads(
        store, valid_uploads, affected_partitions, id_offsets, load_time
    )
    store.stage(
        TableWrite(
            QUARANTINED_UPLOADS, validated.where("fault IS NOT NULL"), append=True
        )
    )
    return _compute_profit_delta(before, store.ledger(affected_partitions), reports)


def _before_free_ids(max_id: int, changes: DataFrame, column: str) -> int:
    """Advance ``max_id`` past ids in the change log, ignoring outliers beyond ``ID_HEADROOM``."""
    within_headroom = changes.where(
        F.col(column).between(max_id + 1, min(max_id + ID_HEADROOM, 2**63 - 1))
    )
    max_referenced_id = within_headroom.agg(F.max(column)).first()[0]
    return (
        max_id
        if max_referenced_id is None
        else _before_free_ids(max_referenced_id, changes, column)
    )


def _compute_profit_delta(
    before: Ledger, after: Ledger, changed_reports: DataFrame
) -> DataFrame:
    """Return the profit delta per org-day. Sums only ``changed_reports``; the rest cancel out."""
    signed_profits = [
        daily_profit(ledger).select(
            *ORG_DAY_KEY, (F.col("profit_amount") * sign).alias("gain")
        )
        for sign, ledger in (
            (-1, before.among(changed_reports)),
            (1, after.among(changed_reports)),
        )
    ]
    deltas = (
        union_by_name(signed_profits)
        .groupBy(*ORG_DAY_KEY)
        .agg(to_money(F.sum("gain")).alias("gain"))
    )
    return deltas.where("gain != 0")


def _passes_incremental_check(
    store: LedgerStore, target: str, months: Collection[str]
) -> bool:
    """Return whether the last run's result and a check of the changed months rule out violations.

    A business key never spans months, and a report shares its month with its items, so only ids can
    collide across months.
    """
    previous_store = Store(store.spark, target, store.notes[LAST_NIGHTLY_VERSION])
    masters_unchanged = all(
        previous_store.tables[name] == store.tables[name] for name in MASTER_TABLES
    )
    if not masters_unchanged or not previous_store.read(KNOWN_VIOLATIONS).isEmpty():
        return False
    months_to_check = {*months, NULL_MONTH}
    all_months = {
        month for name in FACT_TABLES for month in store.tables[name].partitions
    }
    changed = store.ledger(sorted(months_to_check))
    unchanged = store.ledger(sorted(all_months - months_to_check))

    def find_id_collisions(table: str) -> DataFrame:
        changed_ids, unchanged_ids = (
            ledger.table(table).select("id") for ledger in (changed, unchanged)
        )
        return prefilter_by_keys(unchanged_ids, changed_ids, "id").join(
            changed_ids, "id", "left_semi"
        )

    return union_by_name(
        [_find_violations(changed), *map(find_id_collisions, FACT_TABLES)]
    ).isEmpty()


def _check_integrity(store: LedgerStore, opening_ledger: Ledger, strict: bool) -> None:
    violations = store.stage(
        TableWrite(KNOWN_VIOLATIONS, _find_violations(store.ledger()))
    ).read(KNOWN_VIOLATIONS)
    if not strict and not violations.isEmpty():
        violations = violations.exceptAll(_find_violations(opening_ledger))
    if counts := sorted(
        map(tuple, violations.groupBy("table_name", "rule").count().collect())
    ):
        raise IntegrityError(f"the ledger was not published: {counts}")


def _find_violations(ledger: Ledger) -> DataFrame:
    tables = {name: ledger.table(name) for name in LEDGER_TABLES}
    key_errors = key_violations(tables).selectExpr(
        "table_name", "key_name || '_key'", "first_id"
    )
    reference_errors = reference_violations(tables).select(
        "table_name", "column_name", "row_id"
    )
    return key_errors.union(reference_errors).toDF("table_name", "rule", "id")

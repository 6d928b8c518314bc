"""Streaming job that applies the item change log and keeps daily sales aggregates in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.frames import cached, prefilter_by_keys, union_by_name
from marginbook.functions.dates import month_label
from marginbook.functions.money import total
from marginbook.jobs.change_log import IGNORED_CHANGES
from marginbook.operators import changes
from marginbook.operators.profit import report_totals
from marginbook.sources.lake import LedgerStore, open_ledger
from marginbook.sources.ledger import MONTH, Book
from marginbook.sources.schemas import (
    ITEM_CHANGES,
    MASTER_TABLES,
    ORG_DAY_KEY,
    REPORTS,
    SALES,
)
from marginbook.sources.store import Store, TableWrite
from marginbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    commit_batch,
    start_stream,
)

DAILY_SALES = "daily_sales"
APPLIED_CHANGES = "applied_changes"
ORIGINAL_ITEMS = "original_items"


def start_item_upsert(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Apply the change log to the target's sales items and update their count and sum per org-day.

    A new target is initialized with the source's sales, partitioned by month; an existing lake is
    updated in place. A batch rewrites only the partitions its items move out of or into. Each
    changed item is recomputed from its original row and full change history, so duplicate and
    out-of-order changes do not affect the result.
    """
    store = LedgerStore(spark, target, layout=MONTH).start_from(source, MASTER_TABLES)
    if store.layout != MONTH:
        raise ValueError(
            "the target holds a ledger that is not stored by month; ingest it first"
        )
    if REPORTS[SALES] not in store:
        store.stage(*store.writing(open_ledger(spark, source).sales))
    if DAILY_SALES not in store:
        store.commit(
            TableWrite(DAILY_SALES, _aggregate_daily_sales(store.ledger().sales), MONTH)
        )

    def process_batch(batch: DataFrame, store: Store) -> None:
        _upsert_item_changes(batch, LedgerStore(store.spark, target))

    return start_stream(spark, source, ITEM_CHANGES, target, process_batch, pace)


def _aggregate_daily_sales(book: Book) -> DataFrame:
    aggregations = F.sum("item_count").alias("item_count"), total("amount").alias(
        "sales_amount"
    )
    return (
        report_totals(book)
        .groupBy(*ORG_DAY_KEY)
        .agg(*aggregations)
        .withColumn(MONTH, month_label())
    )


def _upsert_item_changes(batch: DataFrame, store: LedgerStore) -> None:
    all_sales = store.ledger().sales
    with cached(
        changes.validate_changes(batch.distinct(), all_sales.reports)
    ) as validated_df:
        valid_changes = changes.filter_valid_changes(validated_df)
        changed_ids = valid_changes.select("item_id").distinct()
        # The range predicate is pushed down, so Parquet statistics can skip files outside the range.
        in_range = F.col("item_id").between(
            *changed_ids.agg(F.min("item_id"), F.max("item_id")).first()
        )

        def filter_to_changed_ids(df: DataFrame) -> DataFrame:
            candidates_df = prefilter_by_keys(
                df.where(in_range), changed_ids, "item_id"
            )
            return candidates_df.join(changed_ids, "item_id", "left_semi").select(
                df.columns
            )

        previous_changes = filter_to_changed_ids(
            store.read(APPLIED_CHANGES)
            if APPLIED_CHANGES in store
            else valid_changes.limit(0)
        )
        with cached(filter_to_changed_ids(all_sales.items)) as current_items, cached(
            union_by_name([previous_changes, valid_changes])
        ) as history:
            items_to_snapshot = current_items.join(
                previous_changes.select("item_id"), "item_id", "left_anti"
            )
            store.stage(
                TableWrite(ORIGINAL_ITEMS, items_to_snapshot, append=True),
                TableWrite(
                    APPLIED_CHANGES,
                    valid_changes.subtract(previous_changes),
                    append=True,
                ),
                store.appending_new(
                    IGNORED_CHANGES,
                    changes.filter_rejected_changes(validated_df),
                    ["change_id"],
                ),
            )
            affected_reports = changes.touched_reports(
                Book(SALES, all_sales.reports, current_items), history
            )
            months = store.touched_by(affected_reports)
            book = store.ledger(months).sales
            updated_items = changes.apply_changes(
                filter_to_changed_ids(store.read(ORIGINAL_ITEMS)), history
            )
            merged_items = book.items.join(
                changed_ids, "item_id", "left_anti"
            ).unionByName(updated_items)
            store.stage(
                store.writing_items(Book(SALES, book.reports, merged_items), months)
            )
    commit_batch(
        store,
        TableWrite(
            DAILY_SALES,
            _aggregate_daily_sales(store.ledger(months).sales),
            MONTH,
            months,
        ),
    )

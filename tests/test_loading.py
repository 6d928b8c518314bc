"""Tests for loading sample weeks, uploads and postings into a ledger."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from marginbook import Store, open_ledger
from marginbook.jobs import loading
from marginbook.operators.entries import flatten_ledger
from marginbook.sources.schemas import FACT_TABLES, ITEMS, POSTINGS, SCHEMAS, SIDES
from tests.compare import (
    assert_rows_equal,
    query,
    get_rewritten_partitions,
    collect_sorted_rows,
)
from tests.tables import MASTERS, WORKED_EXAMPLE, add_file, make_posting

LOAD_TIME = datetime(2024, 2, 2, 6)

REPLACED_REPORTS_SQL = """
    SELECT side, company_id, warehouse_base_id, target_date, title_id,
        CASE WHEN upload_id IS NULL THEN 'kept' WHEN n IS NULL THEN 'added' ELSE 'replaced' END,
        coalesce(item_count, n), coalesce(total_amount, booked)
    FROM (
        SELECT side, company_id, warehouse_base_id, target_date, title_id,
            count(item_id) AS n, sum(sales + cost) AS booked
        FROM entries GROUP BY ALL
    )
    FULL JOIN (
        SELECT DISTINCT ON (side, company_id, warehouse_base_id, target_date, title_id) *
        FROM screened_uploads WHERE fault IS NULL ORDER BY received_at DESC, upload_id DESC
    ) USING (side, company_id, warehouse_base_id, target_date, title_id)
"""
CLOSED_ITEMS_SQL = """
    SELECT p.side, company_id, warehouse_base_id, target_date, title_id, size,
        coalesce(unit_price, 0), count(*), coalesce(sum(quantity), 0), sum(amount)
    FROM counted_postings p
    JOIN org_names USING (company_id, warehouse_base_id)
    JOIN titles t ON t.side = p.side AND title_key = lower(strip_accents(p.title_code))
    GROUP BY ALL
"""


def upload(upload_id, batch_id, side, day, *amounts, company_id=1):
    entries = [{"size": "S", "amount": amount} for amount in amounts]
    return (upload_id, batch_id, side, company_id, 1, day, "SHIPMENT", entries)


def assert_ledger_integrity(ledger):
    """Assert that IDs are positive and unique, business keys are unique and no item is orphaned."""
    for side in SIDES:
        reports, items = (
            ledger.book(side).reports.collect(),
            ledger.book(side).items.collect(),
        )
        report_ids = {row.report_id for row in reports}
        item_ids = {row.item_id for row in items}
        assert (
            len(report_ids) == len(reports) == len({tuple(row[1:5]) for row in reports})
        )
        assert len(item_ids) == len(items) and min(report_ids | item_ids, default=1) > 0
        assert {row.report_id for row in items} <= report_ids


class TestSampleWeek:
    def test_generates_valid_report_for_each_combination(
        self, spark, source_of, target
    ):
        companies = [(id_ * 7, f"C{id_}", "Any") for id_ in range(1, 61)]
        overview_df = loading.populate_sample_week(
            spark, source_of(companies=companies), target
        )
        counts = Counter(
            count for (count,) in collect_sorted_rows(overview_df, "item_count")
        )
        assert counts.total() == 2 * 60 * 2 * 2 * 7
        assert counts == pytest.approx(
            dict.fromkeys((2, 3, 4), counts.total() / 3), rel=0.15
        )

        ledger = open_ledger(spark, target)
        assert_ledger_integrity(ledger)
        assert all(
            ledger.table(table).schema == SCHEMAS[table] for table in FACT_TABLES
        )
        for side, (low, high) in {"sales": (10, 60), "cost": (5, 35)}.items():
            items = ledger.book(side).items.orderBy("item_id").collect()
            assert {item.quantity for item in items} == set(range(10, 110))
            assert {int(item.price) for item in items} == set(range(low, high))
            assert all(item.price * 100 % 1 == 0 for item in items)
            assert all(item.amount == item.quantity * item.price for item in items)
            position = Counter()
            for item in items:
                assert item["size"] == ["S", "M", "L", "XL"][position[item.report_id]]
                position[item.report_id] += 1

    def test_output_depends_on_seed_not_input_order(self, spark, source_of, tmp_path):
        reordered = source_of(**{name: rows[:0:-1] for name, rows in MASTERS.items()})
        for name, rows in MASTERS.items():
            add_file(reordered, name, rows[:1])
        first, second, third = (
            collect_sorted_rows(
                loading.populate_sample_week(
                    spark, source, f"{tmp_path}/{n}", "2024-01-07", seed
                )
            )
            for n, (source, seed) in enumerate(
                [(source_of(), 5), (reordered, 5), (reordered, 6)]
            )
        )
        assert first == second != third


class TestUploads:
    def test_quarantined_lines_preserve_raw_values(self, spark, source_of, target):
        source = source_of(
            report_uploads=[upload(1, 1, "sales", "2024/02/01", "1.0005", "1,5")]
        )
        loading.conform_uploads(spark, source, target, LOAD_TIME)
        store = Store(spark, target)
        valid_rows = collect_sorted_rows(
            store.read(loading.CONFORMING_LINES), "amount", "loaded_at"
        )
        assert valid_rows == [(Decimal("1.001"), LOAD_TIME)]
        quarantined_df = store.read(loading.QUARANTINED_LINES)
        raw_values = collect_sorted_rows(
            quarantined_df, "original.target_date", "original.amount"
        )
        assert raw_values == [("2024/02/01", "1,5")]

    def test_invalid_upload_rejects_same_side_of_batch(
        self, spark, source_of, target, stopping
    ):
        uploads = [
            upload(1, 1, "sales", "2024-02-01", "5", None),
            upload(1, 1, "sales", "2024-02-01", "5", None),
            upload(2, 1, "sales", "2024-02-02", "7"),
            upload(3, 1, "cost", "2024-02-01", "1"),
            upload(4, 1, "cost", "2024-01-01", "1"),
            upload(5, 2, "cost", "2024-02-30", "1", company_id=99),
        ]
        source = source_of(WORKED_EXAMPLE, report_uploads=uploads)
        with stopping():
            loading.load_uploads(spark, source, target, LOAD_TIME)
        assert Store(spark, target).version == 0
        first_run, rerun = (
            collect_sorted_rows(loading.load_uploads(spark, source, target, LOAD_TIME))
            for _ in range(2)
        )
        assert first_run == rerun and first_run[1] == (
            1,
            "sales",
            2,
            0,
            0,
            0,
            True,
            2,
            3,
        )

        ledger = open_ledger(spark, target)
        assert_ledger_integrity(ledger)
        assert ledger.cost.reports.count() == 3
        inserted_df = flatten_ledger(ledger).where("report_id > 5 AND item_id > 5")
        actual = collect_sorted_rows(
            inserted_df.selectExpr("day(target_date)", "amount", "quantity")
        )
        assert actual == [(1, 0, 0), (1, 5, 0), (2, 7, 0)]
        assert set(
            collect_sorted_rows(ledger.sales.items.where("item_id > 5"), "created_at")
        ) == {(LOAD_TIME,)}
        rejected_rows = collect_sorted_rows(
            Store(spark, target).read(loading.REJECTED_UPLOADS), "upload_id", "reasons"
        )
        assert rejected_rows == [
            (3, "fault_in_batch"),
            (4, "duplicate"),
            (5, "bad_date,unknown_company"),
        ]

    def test_merge_matches_reference_sql(self, spark, awkward_dir, target):
        merged_df = loading.merge_uploads(spark, awkward_dir, target)
        assert_rows_equal(
            merged_df.drop("report_id"), query(awkward_dir, REPLACED_REPORTS_SQL)
        )
        invalid_rows = collect_sorted_rows(
            Store(spark, target).read(loading.INVALID_UPLOADS), "upload_id", "fault"
        )
        invalid_sql = (
            "SELECT upload_id, fault FROM screened_uploads WHERE fault IS NOT NULL"
        )
        assert_rows_equal(invalid_rows, query(awkward_dir, invalid_sql))


class TestClosingDays:
    def test_close_matches_reference_sql(self, spark, awkward_dir, target):
        items_df = loading.close_postings(spark, awkward_dir, target)
        assert_rows_equal(
            items_df.drop("report_id", "item_id"), query(awkward_dir, CLOSED_ITEMS_SQL)
        )
        ledger = open_ledger(spark, target)
        assert_ledger_integrity(ledger)
        stored_df = flatten_ledger(ledger).drop("title_code")
        in_range_df = items_df.where("item_id IS NOT NULL")
        assert_rows_equal(
            stored_df.where("item_id IS NOT NULL"),
            in_range_df.select(stored_df.columns),
        )
        assert_rows_equal(
            *[df.select("side", "report_id").distinct() for df in (stored_df, items_df)]
        )
        overflow_df = (
            Store(spark, target).read(loading.OVERFLOWING_ITEMS).drop("overflow")
        )
        assert_rows_equal(
            overflow_df, items_df.where("item_id IS NULL").drop("item_id")
        )
        assert (
            ledger.sales.items.dtypes
            == open_ledger(spark, awkward_dir).sales.items.dtypes
        )
        valid_count = sum(
            count for (count,) in collect_sorted_rows(items_df, "posting_count")
        )
        invalid_count = Store(spark, target).read(loading.INVALID_POSTINGS).count()
        expected = query(
            awkward_dir, "SELECT count(DISTINCT posting_id) FROM ledger_postings"
        )
        assert [(valid_count + invalid_count,)] == expected

    def test_reclosing_day_overwrites_only_its_partition(
        self, spark, source_of, target
    ):
        postings = [make_posting(1, "2024-01-01", 1), make_posting(2, "2024-01-02", 2)]
        source = source_of(
            ledger_postings=[*postings, make_posting(3, "2024-01-02", 4, company_id=4)]
        )
        loading.close_postings(spark, source, target)
        before = Store(spark, target)
        add_file(
            source,
            POSTINGS,
            [
                *postings,
                make_posting(4, "2024-01-02", 8),
                make_posting(5, "2024-01-01", 16),
            ],
        )
        add_file(source, "companies", [(4, "C4", "Known by now")])
        loading.close_postings(spark, source, target, "2024-01-02")

        ledger = open_ledger(spark, target)
        after = Store(spark, target)
        assert_ledger_integrity(ledger)
        assert collect_sorted_rows(ledger.sales.items, "amount") == [(1,), (4,), (10,)]
        assert get_rewritten_partitions(before, after, ITEMS["sales"]) == {"2024-01-02"}
        assert after.read(loading.INVALID_POSTINGS).isEmpty()

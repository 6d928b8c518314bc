"""Tests for the nightly job and backup verification, using hand-computed expected results."""

import shutil

import pyarrow.parquet as pq
import pytest

from marginbook import Store
from marginbook.jobs import backups, nightly
from marginbook.jobs.change_log import IntegrityError
from marginbook.jobs.daily import DAILY_PROFIT
from marginbook.operators.copies import block_checks, find_row_differences
from marginbook.operators.profit import daily_profit
from marginbook.sources.schemas import ITEM_CHANGES, UPLOADS
from marginbook.sources.tables import SchemaError, read_table
from tests.compare import collect_sorted_rows, count_shuffled_rows
from tests.tables import Report

SALES_ITEMS = "sales_daily_report_items"
EXISTING_REPORTS = [
    Report("sales", (1, 1), "2024-01-01", [100, 50]),
    Report("sales", (1, 1), "2024-01-02", [10]),
    Report("sales", (1, 1), "2023-06-01", [1]),
    Report("cost", (1, 1), "2024-01-01", [60]),
]


def upload(upload_id, day, amount, side="sales", received_at="2024-06-02"):
    return (
        upload_id,
        1,
        side,
        1,
        1,
        day,
        "SHIPMENT",
        [("S", "1", "1", amount)],
        received_at,
    )


def run(spark, source, target, **options):
    changes_df, uploads_df = (
        read_table(spark, source, table) for table in (ITEM_CHANGES, UPLOADS)
    )
    bridge_df = nightly.run_nightly(
        spark, source, changes_df, uploads_df, target, **options
    )
    return [
        row[2:]
        for row in collect_sorted_rows(bridge_df.where("year(target_date) = 2024"))
    ]


def test_primary_key_violation_prevents_commit(spark, source_of, target, monkeypatch):
    source = source_of(EXISTING_REPORTS, report_uploads=[upload(1, "2024-01-03", "1")])
    # The ledger has three sales reports and four sales items, so the new item reuses an existing ID.
    monkeypatch.setattr(nightly, "_before_free_ids", lambda *_: 3)
    with pytest.raises(IntegrityError, match="primary_key"):
        run(spark, source, target)
    assert Store(spark, target).version == 0


def test_strict_mode_fails_on_existing_violations(spark, source_of, target):
    with pytest.raises(IntegrityError, match="business_key"):
        run(
            spark,
            source_of([*EXISTING_REPORTS, EXISTING_REPORTS[0]]),
            target,
            strict=True,
        )


def test_backup_diff_avoids_shuffling_matching_rows(spark, ledger_of):
    reports = [
        Report("sales", (1, 1), "2024-01-01", [first_amount, *[1] * 9999])
        for first_amount in (1, 2)
    ]
    live, backup = (ledger_of([report]) for report in reports)
    blocks_df = block_checks(live, backup)
    mismatched_blocks_df = spark.createDataFrame(blocks_df.where("NOT agree").toArrow())
    diff_df = find_row_differences(live, backup, mismatched_blocks_df)
    assert collect_sorted_rows(diff_df) == [
        (SALES_ITEMS, 1, "changed", ("amount",), 2, 1)
    ]
    assert count_shuffled_rows(blocks_df) + count_shuffled_rows(diff_df) < 700


def test_incomplete_backup_raises(spark, worked_dir, target, tmp_path):
    backup_path = str(tmp_path / "backup")
    shutil.copytree(
        worked_dir, backup_path, ignore=shutil.ignore_patterns("companies.parquet")
    )
    with pytest.raises(SchemaError, match="companies cannot be read"):
        backups.verify_backup(spark, worked_dir, backup_path, target)
    companies = pq.read_table(f"{worked_dir}/companies.parquet").drop_columns("name")
    downcast_companies = companies.set_column(0, "id", companies["id"].cast("int32"))
    pq.write_table(downcast_companies, f"{backup_path}/companies.parquet")
    with pytest.raises(
        SchemaError, match="id should be bigint but is int; name should be string"
    ):
        backups.verify_backup(spark, worked_dir, backup_path, target)
    with pytest.raises(ValueError, match="cannot ignore id"):
        backups.verify_backup(spark, worked_dir, worked_dir, target, ["id"])

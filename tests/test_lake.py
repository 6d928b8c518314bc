"""Tests that lake bucketing, sort order and footer statistics reduce work and survive updates."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from marginbook.operators.entries import flatten_ledger
from marginbook.operators.profit import daily_profit, report_totals
from marginbook.operators.quality import profile_tables
from marginbook.sources.lake import StorageLayout, LedgerStore
from marginbook.sources.schemas import ITEMS, REPORTS
from tests.tables import Report, change, write_ledger

COMPANIES, ITEMS_EACH = 40, 2 * 2 * 5 * 25
SALES_ITEMS = ITEMS["sales"]


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory):
    """Write a ledger with reports interleaved by company, across two warehouses and two months."""
    reports = [
        Report("sales", (company, warehouse), date(2024, month, day), [company] * 25)
        for month in (1, 2)
        for day in range(1, 6)
        for warehouse in (1, 2)
        for company in range(1, COMPANIES + 1)
    ]
    reports += [
        Report("sales", (1, 1), "2024-02-20"),
        Report("cost", (1, 1), "2024-01-01", [5]),
    ]
    upload = (1, 1, "sales", 2, 1, "2024-01-09", "shipment", [("S", "1", "2", "2")])
    return write_ledger(
        tmp_path_factory.mktemp("plain"),
        reports,
        sales_item_changes=[change(1, 1, 800, 7), change(2, 2, kind="delete")],
        report_uploads=[upload],
    )


@pytest.mark.parametrize(
    "items, buckets", [(0, 4), (10**8, 16), (10**10, 2048), (10**13, 2**16)]
)
def test_bucket_count_scales_with_item_count(items, buckets):
    assert StorageLayout().sized_for(items).buckets == buckets


def test_highest_ids_handles_external_files_with_reordered_columns(
    spark, source_of, target
):
    source = source_of([Report("sales", (3, 2), "2024-01-01")])
    path = f"{source}/{REPORTS['sales']}.parquet/part-0.parquet"
    pq.write_table(
        pq.read_table(path).select([1, 0, 2, 3, 4, 5, 6]), path, write_statistics=False
    )
    assert (
        LedgerStore(spark, target).start_from(source).highest_ids()[REPORTS["sales"]]
        == 1
    )

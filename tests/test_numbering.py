"""Tests for row numbering, cross joins and pagination on data spanning multiple partitions."""

from itertools import accumulate, product

from pyspark.sql import functions as F

from marginbook.operators.entries import nest_item_pages
from marginbook.operators.masters import OPTIONS_PER_BLOCK, cross_join_options
from marginbook.operators.numbering import number_rows
from tests.compare import collect_sorted_rows
from tests.tables import Report


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    df = spark.range(300, numPartitions=7).where("id NOT BETWEEN 40 AND 150")
    ids = [*range(40), *range(151, 300)]
    numbered_df = number_rows(df, "number", running={"so_far": "id"})
    assert collect_sorted_rows(numbered_df) == list(
        zip(ids, range(1, 300), accumulate(ids))
    )


def test_row_numbers_follow_sort_order_when_ties_span_partitions(spark):
    df = spark.range(300).selectExpr("id", "greatest(id, 200) AS score")
    partitioned_df = df.repartitionByRange(7, F.desc("score"), "id")
    numbered_df = number_rows(
        partitioned_df.sortWithinPartitions(F.desc("score"), "id"), "number"
    )
    expected = [*range(299, 200, -1), *range(201)]
    assert collect_sorted_rows(numbered_df, "number", "id") == list(
        enumerate(expected, 1)
    )


def test_cross_join_is_complete_when_options_span_multiple_blocks(spark):
    option_count = 2 * OPTIONS_PER_BLOCK + 1
    joined_df = cross_join_options(
        spark.range(3), spark.range(option_count).toDF("option"), option_count
    )
    assert collect_sorted_rows(joined_df) == list(
        product(range(3), range(option_count))
    )


def test_pagination_respects_page_size_and_preserves_all_items(ledger_of):
    ledger = ledger_of([Report("sales", (1, 1), "2024-01-01", [1] * 25)])
    pages = nest_item_pages(ledger.sales, page_size=10).orderBy("page_no").collect()
    assert [len(page.report_items) for page in pages] == [10, 10, 5]
    assert {(page.page_count, page.item_count) for page in pages} == {(3, 25)}
    assert [item.id for page in pages for item in page.report_items] == list(
        range(1, 26)
    )

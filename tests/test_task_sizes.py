"""Tests for partition sizes and shuffle volume when tables are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from marginbook import Ledger
from marginbook.frames import materialize, union_by_name
from marginbook.jobs.nightly import run_nightly
from marginbook.models import anomalies
from marginbook.operators import entries, profit
from marginbook.sources.schemas import ITEM_CHANGES, ITEMS, REPORTS, SCHEMAS, UPLOADS
from marginbook.sources.tables import read_table
from tests.compare import collect_sorted_rows, measure_shuffled_bytes
from tests.tables import Report, change, january

ROWS, PARTITIONS = 100_000, 32


@pytest.fixture
def tight(session_with):
    """Return a session with size thresholds low enough to treat ``ROWS`` rows as a large table."""
    return session_with(
        {
            "spark.sql.shuffle.partitions": PARTITIONS,
            "spark.sql.autoBroadcastJoinThreshold": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        }
    )


@pytest.fixture
def half_empty(tight):
    """Return a ledger of ``ROWS`` sales reports, half with one item and half with none."""

    def generate_table(table):
        row_count = {REPORTS["sales"]: ROWS, ITEMS["sales"]: ROWS // 2}.get(table, 0)
        column_exprs = {"id": "id", "sales_daily_report_id": "id", "amount": "1"}
        return (
            tight.range(row_count)
            .select(
                [
                    F.expr(column_exprs.get(f.name, "NULL")).cast(f.dataType)
                    for f in SCHEMAS[table]
                ]
            )
            .toDF(*SCHEMAS[table].names)
        )

    return Ledger(generate_table)


def assert_balanced_tasks(df, expected_rows):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_rows
        and max(partition_sizes) < 2 * expected_rows / PARTITIONS
    )


def test_item_scoring_shuffles_items_without_profile_columns(tight):
    constant_columns = ["title_id", "warehouse_base_id", "quantity", "price", "amount"]
    items = tight.range(ROWS // 10).selectExpr(
        "'sales' AS side",
        "id AS item_id",
        "id AS report_id",
        "id % 1000 AS company_id",
        "date'2024-01-01' AS target_date",
        "CASE WHEN id < 1000 THEN '' END AS size",
        *[f"1 AS {name}" for name in constant_columns],
    )
    fitted_profiles = materialize(anomalies.fit_item_profiles(items), "profiles")
    # Materialize each level separately so the planner knows up front that coarse levels are small.
    profiles = union_by_name(
        materialize(
            fitted_profiles.where(F.col("level") == level).coalesce(1), "level"
        ).withColumn("level", F.lit(level))
        for level in anomalies.PROFILE_LEVELS
    )
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "5k")
    scored_df = anomalies.score_items(items, profiles)
    assert 0 < measure_shuffled_bytes(scored_df) < 200 * ROWS // 10
    assert collect_sorted_rows(scored_df.select("size", "peers").distinct()) == [
        ("", 1),
        (None, 9),
    ]


def test_nightly_profit_bridge_aggregates_only_changed_reports(
    spark, source_of, target, shuffles_of
):
    orgs = [(company, warehouse) for company in (1, 2, 3) for warehouse in (1, 2)]
    existing_reports = [
        Report("sales", org, january(day), [10]) for org in orgs for day in range(1, 31)
    ]
    upload = (1, 1, "sales", 1, 1, "2024-01-03", "shipment", [("S", "1", "2", "2")])
    source = source_of(
        existing_reports,
        sales_item_changes=[change(1, 1, 2, 7)],
        report_uploads=[upload],
    )
    inputs = [read_table(spark, source, table) for table in (ITEM_CHANGES, UPLOADS)]
    shuffle_sizes = shuffles_of("opening_profit")
    bridge_df = run_nightly(spark, source, *inputs, target)
    assert 0 < sum(shuffle_sizes) < 2 * len(existing_reports)
    assert collect_sorted_rows(
        bridge_df.where("closing_profit != 10 OR opening_profit != 10")
    ) == [
        (1, 1, january(1), 10, 0, 0),
        (1, 1, january(2), 10, 17, 17),
        (1, 1, january(3), 10, 10, 2),
    ]


def test_empty_reports_are_evenly_partitioned(half_empty):
    assert_balanced_tasks(
        entries.flatten_ledger(half_empty).where("item_id IS NULL"), ROWS // 2
    )


def test_report_totals_join_is_evenly_partitioned(half_empty):
    totals = profit.report_totals(half_empty.sales)
    assert_balanced_tasks(totals.where("amount = item_count"), ROWS)
    assert collect_sorted_rows(totals.groupBy("amount").count()) == [
        (0, ROWS // 2),
        (1, ROWS // 2),
    ]

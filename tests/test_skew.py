"""Tests for joins on skewed keys when neither side is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F

from marginbook import Book
from marginbook.frames import materialize
from marginbook.models import anomalies
from marginbook.operators import changes, postings, updates, uploads
from marginbook.operators.entries import booked_items, nest_item_pages, nest_items
from marginbook.operators.lookups import lookup_keys
from marginbook.operators.profit import report_totals
from marginbook.sources.schemas import (
    ITEM_SCHEMA,
    ITEM_CHANGES,
    POSTINGS,
    REPORT_SCHEMA,
    SCHEMAS,
)
from tests.compare import get_physical_plan, count_shuffled_rows

ROW_COUNT = 60_000
# Spark's default thresholds, scaled down to a few thousand rows.
LOW_THRESHOLD_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def lopsided(spark):
    """Yield a factory for skewed DataFrames whose hot columns are mostly 1 and otherwise unique."""

    def build_skewed_df(schema, *hot_columns, **literals):
        def build_column(field):
            if field.name in hot_columns:
                return F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(1)
            return (
                F.col("id")
                if field.name.endswith("_id")
                else F.lit(literals.get(field.name))
            )

        columns = [
            build_column(field).cast(field.dataType).alias(field.name)
            for field in schema
        ]
        return spark.range(ROW_COUNT, numPartitions=6).select(*columns)

    original_conf = {key: spark.conf.get(key) for key in LOW_THRESHOLD_SETTINGS}
    for key, value in LOW_THRESHOLD_SETTINGS.items():
        spark.conf.set(key, value)
    yield build_skewed_df
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def assert_skew_split(result_df, rows=ROW_COUNT):
    assert len(result_df.collect()) == rows
    assert "skew=true" in get_physical_plan(result_df)


def test_booked_items_handles_skewed_report_id(lopsided):
    assert_skew_split(
        booked_items(
            Book("sales", lopsided(REPORT_SCHEMA), lopsided(ITEM_SCHEMA, "report_id"))
        )
    )


def test_nest_item_pages_handles_skewed_report_id(lopsided):
    book = Book("sales", lopsided(REPORT_SCHEMA), lopsided(ITEM_SCHEMA, "report_id"))
    assert_skew_split(
        nest_item_pages(book, page_size=1000),
        rows=ROW_COUNT - 1 + ROW_COUNT * 4 // 5 // 1000,
    )


def test_remap_values_handles_skewed_column(spark, lopsided):
    mapping_df = spark.range(ROW_COUNT).selectExpr("id AS old", "-id AS new")
    assert_skew_split(
        updates.remap_values(lopsided(ITEM_SCHEMA, "quantity"), "quantity", mapping_df)
    )


def test_validate_postings_handles_skewed_company_id(lopsided, worked):
    required_fields = {
        "side": "sales",
        "target_date": "2024-01-01",
        "title_code": "shipment",
        "amount": "1",
    }
    assert_skew_split(
        postings.validate_postings(
            lopsided(SCHEMAS[POSTINGS], "company_id", **required_fields), worked
        )
    )


def test_validate_batches_handles_skewed_batch_id(lopsided, worked):
    validated_df = lopsided(REPORT_SCHEMA, "title_id").selectExpr(
        "*",
        "title_id AS batch_id",
        "'sales' AS side",
        "string(NULL) AS fault",
        "'' AS reasons",
    )
    assert_skew_split(uploads.validate_batches(validated_df, worked))


def test_item_history_handles_skewed_item_id(lopsided):
    changes_df = lopsided(SCHEMAS[ITEM_CHANGES], "item_id", change_kind="update")
    changes_df = changes_df.withColumnRenamed("sales_daily_report_id", "report_id")
    changes_df = changes_df.withColumn(
        "changed_at", F.timestamp_seconds("change_id").cast("timestamp_ntz")
    )
    assert_skew_split(changes.item_history(lopsided(ITEM_SCHEMA).limit(0), changes_df))


def test_nest_items_handles_skewed_report_id(lopsided):
    assert_skew_split(
        nest_items(
            Book("sales", lopsided(REPORT_SCHEMA), lopsided(ITEM_SCHEMA, "report_id"))
        )
    )


def test_score_items_handles_skewed_company_id(lopsided):
    items_df = lopsided(
        ITEM_SCHEMA, "report_id", price="1", quantity="1", amount="1"
    ).selectExpr("*", "'sales' AS side", "1 AS title_id", "report_id AS company_id")
    items_df = items_df.withColumns(
        {"warehouse_base_id": F.lit(1), "target_date": F.current_date()}
    )
    profiles_df = materialize(anomalies.fit_item_profiles(items_df), "profiles")
    assert_skew_split(anomalies.score_items(items_df, profiles_df))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_selective_joins_prune_rows_before_shuffle(spark, lopsided, broadcast_limit):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    reports_df = lopsided(REPORT_SCHEMA).where("company_id % 1000 = 0")
    items_df = lopsided(ITEM_SCHEMA, amount="1")
    totals_df = report_totals(Book("sales", reports_df, items_df, narrowed=True))
    lookup_df = lookup_keys(
        items_df, "report_id", reports_df.select("report_id"), "item_id"
    )
    assert (
        count_shuffled_rows(totals_df) < ROW_COUNT / 100
        and count_shuffled_rows(lookup_df) < ROW_COUNT / 100
    )
    assert (
        totals_df.where("amount = 1").count()
        == lookup_df.where("found").count()
        == ROW_COUNT / 1000
    )

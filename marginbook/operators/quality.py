"""Data quality metrics for the ledger and the feed."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.frames import union_by_name
from marginbook.functions.dates import (
    SECONDS_PER_HOUR,
    date_of,
    timestamp_ntz_lit,
    seconds_between,
)
from marginbook.functions.grades import QUALITY_LIMITS, is_abnormal, quality_status
from marginbook.functions.money import safe_divide, sum_or_zero
from marginbook.operators.audits import SERIES_KEY
from marginbook.operators.entries import ITEM_VALUE_COLUMNS
from marginbook.operators.postings import has_missing_value
from marginbook.operators.profit import union_reports, daily_profit, sum_by_side
from marginbook.periods import Period
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import LEDGER_TABLES, ORG_KEY, REPORTS


def compute_daily_quality(ledger: Ledger) -> DataFrame:
    """Count each date's orgs, companies and warehouses, and the orgs missing a side's items."""
    records = daily_profit(ledger, *sum_by_side("item_count", "items"))
    return records.groupBy("target_date").agg(
        F.count("*").alias("total_records"),
        F.count_distinct("company_id").alias("unique_companies"),
        F.count_distinct("warehouse_base_id").alias("unique_warehouses"),
        F.count_if(F.col("sales_items") == 0).alias("null_sales"),
        F.count_if(F.col("cost_items") == 0).alias("null_costs"),
    )


def profile_tables(ledger: Ledger, recent_since: date) -> DataFrame:
    """Return each table's row count, plus recent rows, org count and date range for report tables.

    For an unfiltered, file-based ledger, only the report tables are scanned. The other row counts
    come from the file footers.
    """

    def profile_table(table: str) -> DataFrame:
        table_name_col = F.lit(table).alias("table_name")
        if table not in REPORTS.values():
            return ledger.row_count(table).select(table_name_col, "row_count")
        org_stats = (
            ledger.table(table)
            .groupBy(*ORG_KEY)
            .agg(
                F.count("*").alias("reports"),
                F.count_if(F.col("target_date") >= recent_since).alias("recent"),
                F.min("target_date").alias("first"),
                F.max("target_date").alias("last"),
            )
        )
        return org_stats.agg(
            table_name_col,
            sum_or_zero("reports").alias("row_count"),
            sum_or_zero("recent").alias("recent_rows"),
            F.count("*").alias("org_count"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )

    return union_by_name(map(profile_table, LEDGER_TABLES))


def _grade_metrics(**metrics: tuple[Column, Column]) -> Column:
    """Generate one row per metric with its value and status, from its numerator and denominator."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            safe_divide(*fraction).alias("metric_value"),
            quality_status(*fraction, QUALITY_LIMITS[name]).alias("status"),
        )
        for name, fraction in metrics.items()
    ]
    return F.inline(F.array(*metric_structs))


def _percent_terms(numerator: Column, denominator: Column) -> tuple[Column, Column]:
    return numerator * 100, denominator


def build_feed_scorecard(postings: DataFrame) -> DataFrame:
    """Grade the postings received each day on delay, missing values, outliers and duplicates."""
    delay = seconds_between("posted_at", "received_at")
    deduplicated = postings.groupBy(
        "posting_id",
        date_of("received_at").alias("received_date"),
        F.when(delay < 0, 0).otherwise(delay).alias("delay"),
        has_missing_value().alias("incomplete"),
        is_abnormal().alias("abnormal"),
    ).count()
    daily_stats = deduplicated.groupBy("received_date").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("postings"),
        F.sum("delay").alias("delay"),
        F.count("delay").alias("timed"),
        F.count_if("incomplete").alias("incomplete"),
        F.count_if("abnormal").alias("abnormal"),
    )
    row_count = F.col("rows")
    posting_count = F.col("postings")
    return daily_stats.select(
        "received_date",
        _grade_metrics(
            delay=(F.col("delay"), F.col("timed") * SECONDS_PER_HOUR),
            missing=_percent_terms(F.col("incomplete"), posting_count),
            outliers=_percent_terms(F.col("abnormal"), posting_count),
            duplicates=_percent_terms(row_count - posting_count, row_count),
        ),
    )


def build_ledger_scorecard(ledger: Ledger, period: Period, now: datetime) -> DataFrame:
    """Grade each side of the booked ledger on the same four metrics as the feed.

    Delay is the number of hours since the side's last write. Missing is the percentage of expected
    reports absent from the period: each org and title is expected to report between its first and
    last report in the period, on the days of the week on which it has any report. Outliers and
    duplicates are percentages of all the side's items.
    """
    reported_days = F.collect_set(F.when(period.contains(), F.col("target_date")))
    date_range = F.sequence(F.array_min("days"), F.array_max("days"))
    expected_days = F.filter(
        date_range,
        lambda day: F.exists(
            "days", lambda reported: F.weekday(reported) == F.weekday(day)
        ),
    )
    series_stats = (
        union_reports(ledger)
        .groupBy(*SERIES_KEY)
        .agg(reported_days.alias("days"), F.max("updated_at").alias("written"))
        .withColumns(
            {"reported": F.array_size("days"), "expected": F.array_size(expected_days)}
        )
    )
    distinct_items = (
        ledger.both_sides(lambda book: book.items)
        .groupBy("side", "report_id", *ITEM_VALUE_COLUMNS)
        .agg(F.count("*").alias("items"), F.max("updated_at").alias("written"))
    )
    side_stats = (
        union_by_name([series_stats, distinct_items])
        .groupBy("side")
        .agg(
            F.greatest(
                seconds_between(F.max("written"), timestamp_ntz_lit(now)), F.lit(0)
            ).alias("delay"),
            sum_or_zero("expected").alias("expected"),
            sum_or_zero("reported").alias("reported"),
            sum_or_zero("items").alias("items"),
            sum_or_zero("items", is_abnormal()).alias("abnormal"),
            F.count("items").alias("different"),
        )
    )
    expected_count = F.col("expected")
    item_count = F.col("items")
    return side_stats.select(
        "side",
        _grade_metrics(
            delay=(F.col("delay"), F.lit(SECONDS_PER_HOUR)),
            missing=_percent_terms(expected_count - F.col("reported"), expected_count),
            outliers=_percent_terms(F.col("abnormal"), item_count),
            duplicates=_percent_terms(item_count - F.col("different"), item_count),
        ),
    )

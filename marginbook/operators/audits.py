"""Business rule checks that flag ledger rows for review."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.frames import union_by_name
from marginbook.functions.dates import date_of
from marginbook.functions.grades import ABNORMAL_AMOUNT, abnormal_reason, is_abnormal
from marginbook.functions.money import to_money
from marginbook.operators.entries import ITEM_VALUE_COLUMNS, booked_items
from marginbook.operators.profit import union_reports, is_side
from marginbook.operators.titles import report_totals_with_title_code
from marginbook.periods import Period
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY, SIDES

# A business day becomes read-only after this many months.
OPEN_MONTHS = 12
SERIES_KEY = ["side", *ORG_KEY, "title_id"]

# Daily check names mapped to their failure conditions. A side without items sums to null.
REPORT_CHECKS = {"future_date": "target_date > run_date"}
ITEM_CHECKS = {
    "negative_amount": "amount < 0",
    "too_large": f"amount > {ABNORMAL_AMOUNT}",
    "amount_mismatch": "amount != quantity * price",
}
ORG_DAY_CHECKS = {
    "null_sales": "sales IS NULL",
    "null_costs": "cost IS NULL",
    "loss_day": "coalesce(sales, 0) < coalesce(cost, 0)",
}


def broken_rules(book: Book, today: date) -> DataFrame:
    """Find future-dated reports, negative amounts, and amounts other than quantity times price."""
    amount = F.col("amount")
    expected_amount = to_money(F.col("quantity") * F.col("price"))
    is_negative = amount < 0
    is_mismatched = amount != expected_amount
    violated_rules = F.array(
        F.when(is_negative, "negative_amount"), F.when(is_mismatched, "amount_mismatch")
    )
    flagged_book = Book(
        book.side, book.reports, book.items.where(is_negative | is_mismatched)
    )
    item_violations = booked_items(flagged_book).select(
        F.explode(violated_rules).alias("rule_name"),
        F.col("item_id").alias("record_id"),
        *ORG_DAY_KEY,
        amount,
        expected_amount.alias("expected_amount"),
    )
    report_violations = book.reports.where(F.col("target_date") > today).select(
        F.lit("future_date").alias("rule_name"),
        F.col("report_id").alias("record_id"),
        *ORG_DAY_KEY,
    )
    return union_by_name(
        [item_violations.dropna(subset=["rule_name"]), report_violations]
    )


def loss_days(daily: DataFrame) -> DataFrame:
    """Return org-days with negative sales, negative cost or a loss, with a 0/1 flag for each."""
    sales = F.col("sales_amount")
    cost = F.col("cost_amount")
    flags = {
        "negative_sales": sales < 0,
        "negative_costs": cost < 0,
        "loss_days": sales < cost,
    }
    return daily.where(F.greatest(*flags.values())).select(
        *ORG_DAY_KEY,
        sales,
        cost,
        *[flag.cast("int").alias(name) for name, flag in flags.items()],
    )


def abnormal_items(book: Book, limit: int = ABNORMAL_AMOUNT) -> DataFrame:
    """Return items whose amount is negative or above the limit."""
    items = book.items.where(is_abnormal(limit=limit))
    return items.select(
        "item_id", "report_id", *ITEM_VALUE_COLUMNS, abnormal_reason().alias("reason")
    )


def repeated_items(book: Book) -> DataFrame:
    """Find groups of duplicate items within a report, with the amount added by the extra rows."""
    groups = book.items.groupBy("report_id", *ITEM_VALUE_COLUMNS).agg(
        F.min("item_id").alias("first_item_id"), F.count("*").alias("item_count")
    )
    excess_amount = to_money(F.col("amount") * (F.col("item_count") - 1)).alias(
        "excess_amount"
    )
    return groups.where("item_count > 1").select(
        "first_item_id", "report_id", *ITEM_VALUE_COLUMNS, "item_count", excess_amount
    )


def edits_after_close(book: Book, open_months: int = OPEN_MONTHS) -> DataFrame:
    """Return reports and items last updated after their business day became read-only."""

    def select_audit_columns(df: DataFrame, record_kind: str) -> DataFrame:
        return df.select(
            F.lit(record_kind).alias("record_kind"),
            F.col(f"{record_kind}_id").alias("record_id"),
            "company_id",
            "target_date",
            F.add_months("target_date", open_months).alias("last_open_date"),
            "updated_at",
        )

    records = union_by_name(
        [
            select_audit_columns(book.reports, "report"),
            select_audit_columns(booked_items(book), "item"),
        ]
    )
    days_late = F.datediff(date_of("updated_at"), "last_open_date")
    return records.withColumn("days_late", days_late).where("days_late > 0")


def find_unmatched_reports(ledger: Ledger) -> DataFrame:
    """Return reports with no match on org, day and title code on the other side of the ledger."""
    match_window = Window.partitionBy(*ORG_DAY_KEY, "title_code")
    is_unmatched = F.min("side").over(match_window) == F.max("side").over(match_window)
    unmatched_reports = (
        report_totals_with_title_code(ledger)
        .withColumn("alone", is_unmatched)
        .where("alone")
    )
    return unmatched_reports.select(
        "side", "report_id", *ORG_DAY_KEY, "title_code", "amount"
    )


def find_missing_days(ledger: Ledger, period: Period) -> DataFrame:
    """Return the unreported days of each (side, org, title) series with a report in the period.

    ``previous_date`` is the series' last reported day before the gap, even if outside the period.
    """
    target_date = F.col("target_date")
    # Partial aggregation reduces earlier history to one date per series before the shuffle.
    series = (
        union_reports(ledger)
        .where(target_date <= period.end)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(F.when(target_date < period.start, target_date)).alias("before"),
            F.sort_array(
                F.collect_set(F.when(target_date >= period.start, target_date))
            ).alias("reported"),
        )
        .where(F.size("reported") > 0)
    )
    adjacent_dates = F.arrays_zip(
        F.concat(F.array("before"), "reported").alias("previous_date"),
        F.concat("reported", F.array(F.date_add(F.lit(period.end), 1))).alias(
            "next_date"
        ),
    )
    gap_start = F.greatest(F.date_add("previous_date", 1), F.lit(period.start))
    gap_end = F.date_sub("next_date", 1)
    gaps = series.select(*SERIES_KEY, F.inline(adjacent_dates)).where(
        gap_start <= gap_end
    )
    return gaps.select(
        *SERIES_KEY,
        F.explode(F.sequence(gap_start, gap_end)).alias("missing_date"),
        "previous_date",
    )


def run_daily_checks(
    ledger: Ledger, run_period: Period, lookback_days: int
) -> DataFrame:
    """Return one row per run date, check and report, item or org-day, with a ``failed`` flag.

    Each run covers the reports dated ``lookback_days`` days earlier or later, and their items,
    if created by the end of the run date. Org-day rows have a null ``side`` and ``record_id``.
    """
    recent_ledger = ledger.where(
        F.col("target_date") >= run_period.start - timedelta(days=lookback_days)
    )

    def explode_run_dates(df: DataFrame, created_at: Column) -> DataFrame:
        first_run = F.greatest(date_of(created_at), F.lit(run_period.start))
        last_run = F.least(
            F.date_add("target_date", lookback_days), F.lit(run_period.end)
        )
        return df.where(first_run <= last_run).withColumn(
            "run_date", F.explode(F.sequence(first_run, last_run))
        )

    def explode_item_run_dates(book: Book) -> DataFrame:
        headers = book.reports.select(
            "report_id", *ORG_DAY_KEY, F.col("created_at").alias("opened_at")
        )
        return explode_run_dates(
            book.likely_items.join(headers, "report_id"),
            F.greatest("created_at", "opened_at"),
        )

    def evaluate_checks(
        df: DataFrame, checks: Mapping[str, str], *id_exprs: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', {condition}" for name, condition in checks.items()
        )
        stack_expr = f"stack({len(checks)}, {stack_args}) AS (check_name, failed)"
        return df.selectExpr("run_date", *ORG_DAY_KEY, *id_exprs, stack_expr)

    reports = explode_run_dates(union_reports(recent_ledger), F.col("created_at"))
    items = recent_ledger.both_sides(explode_item_run_dates)
    side_totals = [
        F.sum(F.when(is_side(side), F.col("amount"))).alias(side) for side in SIDES
    ]
    org_days = (
        union_by_name([reports, items])
        .groupBy("run_date", *ORG_DAY_KEY)
        .agg(*side_totals)
    )
    return union_by_name(
        [
            evaluate_checks(reports, REPORT_CHECKS, "side", "report_id AS record_id"),
            evaluate_checks(items, ITEM_CHECKS, "side", "item_id AS record_id"),
            evaluate_checks(org_days, ORG_DAY_CHECKS),
        ]
    )


def count_check_results(checks: DataFrame, run_period: Period) -> DataFrame:
    """Count checked and failed rows per run date and check, including checks with no input rows."""
    check_names = F.lit([*REPORT_CHECKS, *ITEM_CHECKS, *ORG_DAY_CHECKS])
    run_dates = checks.sparkSession.range(1).select(
        F.explode(run_period.dates()).alias("run_date")
    )
    padded_checks = union_by_name(
        [checks, run_dates.withColumn("check_name", F.explode(check_names))]
    )
    return padded_checks.groupBy("run_date", "check_name").agg(
        F.count("failed").alias("checked"), F.count_if("failed").alias("findings")
    )

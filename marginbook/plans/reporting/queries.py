"""Profit statements and exports by account title, period, company, month and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import new_scratch_path
from marginbook.jobs import daily, exports, reports, statements
from marginbook.operators import (
    entries,
    masters,
    presentation,
    profit,
    rollups,
    scopes,
    titles,
)
from marginbook.operators.cohorts import compute_cohort_retention
from marginbook.operators.numbering import number_rows
from marginbook.operators.prices import compute_daily_prices, build_price_history
from marginbook.operators.variance import decompose_profit_change
from marginbook.plans.defaults import (
    LAST_30_DAYS,
    LAST_MONTH_END,
    MONTH_TO_DATE,
    THIS_QUARTER,
    TODAY,
)
from marginbook.sources.lake import open_ledger


def shipment_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily shipment profit per company and warehouse."""
    return reports.write_title_report(
        spark, data_dir, new_scratch_path(spark, "shipment-report")
    )


def shipment_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment totals, their margin, and daily averages over days with a shipment report."""
    shipments = open_ledger(spark, data_dir).titled(titles.SHIPMENT)
    return titles.summarize_title_report(titles.compute_daily_title_totals(shipments))


def formatted_shipment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the shipment report for display, with yen amounts, percentages and short names."""
    shipments = open_ledger(spark, data_dir).titled(titles.SHIPMENT)
    return presentation.format_report(titles.title_report(shipments))


def size_unit_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment unit price and cost by company and parcel size, to find underpriced sizes."""
    return titles.compute_unit_margins(
        open_ledger(spark, data_dir).titled(titles.SHIPMENT)
    )


def title_profit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly profit per account title and warehouse."""
    return titles.compute_monthly_title_profit(open_ledger(spark, data_dir))


def period_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write overall profit for each day of the quarter, with the quarter's totals."""
    output_path = new_scratch_path(spark, "period-report")
    report_df = reports.write_period_report(
        spark, data_dir, output_path, THIS_QUARTER.start, THIS_QUARTER.end
    )
    return report_df.drop("company_id", "warehouse_base_id")


def period_profit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's total sales, cost and profit, and the margin of those totals."""
    return scopes.period_totals(
        scopes.period_report(open_ledger(spark, data_dir), THIS_QUARTER)
    )


def scoped_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarter's report for the first company, the first warehouse, and both combined."""
    selected_scopes = scopes.get_first_scopes(open_ledger(spark, data_dir))
    output_path = new_scratch_path(spark, "scoped-reports")
    report_df = reports.write_period_reports(
        spark,
        data_dir,
        output_path,
        THIS_QUARTER.start,
        THIS_QUARTER.end,
        selected_scopes,
    )
    return report_df.drop(*scopes.TOTAL_COLUMNS)


def period_reports_all_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this month's daily and cumulative profit per org, company, warehouse and overall."""
    return scopes.build_all_scopes_report(open_ledger(spark, data_dir), MONTH_TO_DATE)


def org_daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily profit table for all orgs and dates, partitioned by month."""
    return daily.write_daily_profit(
        spark, data_dir, new_scratch_path(spark, "daily-profit")
    )


def profit_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export this month's profit per org and day as CSV, and read it back."""
    return exports.export_profit_csv(
        spark, data_dir, new_scratch_path(spark, "csv-export"), today=TODAY
    )


def masked_profit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily amounts for non-production use, with names masked and rounded to thousands."""
    return exports.export_masked_profit(
        spark, data_dir, new_scratch_path(spark, "masked-export")
    )


def company_profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this month's totals per company, with the grand total under company id 0."""
    ledger = open_ledger(spark, data_dir).between(MONTH_TO_DATE)
    return rollups.rollup_by_company(profit.daily_profit(ledger), ledger)


def quarterly_profit_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by company, warehouse and quarter, with all subtotals."""
    return rollups.compute_quarterly_subtotals(open_ledger(spark, data_dir))


def monthly_profit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's profit month over month and year over year, for completed months."""
    completed_ledger = open_ledger(spark, data_dir).where(
        F.col("target_date") < MONTH_TO_DATE.start
    )
    return rollups.compare_monthly_profit(completed_ledger)


def ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the sales and cost reports and their items into one table."""
    return entries.flatten_ledger(open_ledger(spark, data_dir))


def nested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per report for the last 30 days, with its items nested."""
    return (
        open_ledger(spark, data_dir)
        .between(LAST_30_DAYS)
        .both_sides(entries.nest_items)
    )


def nested_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports with nested items, paginated to keep the record size bounded."""
    return open_ledger(spark, data_dir).both_sides(entries.nest_item_pages)


def master_data_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List companies, warehouses, and sales and cost account titles, each numbered in id order."""
    return masters.list_master_rows(open_ledger(spark, data_dir))


def org_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and cost reports per org for each day with at least one report."""
    return profit.count_daily_reports(open_ledger(spark, data_dir))


def org_grid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usage statistics for every combination of company and warehouse."""
    return reports.write_org_usage(
        spark, data_dir, new_scratch_path(spark, "org-usage")
    )


def selected_orgs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last 30 days' trend and CSV for every second company and warehouse."""

    def select_alternate_ids(master_df: DataFrame) -> DataFrame:
        ids_df = master_df.select(master_df.columns[0]).orderBy(master_df.columns[0])
        return number_rows(ids_df, "place").where("place % 2 = 1").drop("place")

    ledger = open_ledger(spark, data_dir)
    output_path = new_scratch_path(spark, "selected-orgs")
    selected_ids = select_alternate_ids(ledger.companies), select_alternate_ids(
        ledger.warehouses
    )
    return exports.export_selected_orgs(
        spark, data_dir, output_path, LAST_30_DAYS.start, TODAY, *selected_ids
    )


def profit_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each company's profit change per completed month to volume, price, cost, other."""
    return decompose_profit_change(
        open_ledger(spark, data_dir), before=MONTH_TO_DATE.start
    )


def company_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue a billing statement for each company and completed month."""
    output_path = new_scratch_path(spark, "statements")
    return statements.issue_statements(spark, data_dir, output_path, today=TODAY)


def price_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of selling price and unit cost per org, account title and size."""
    ledger_to_date = open_ledger(spark, data_dir).where(F.col("target_date") <= TODAY)
    return build_price_history(compute_daily_prices(ledger_to_date))


def org_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return org retention, churn, reactivation and cumulative profit by first billing month."""
    return compute_cohort_retention(open_ledger(spark, data_dir), LAST_MONTH_END)

"""Jobs that export profit data to consumers outside the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.money import rounded_margin, total
from marginbook.operators.presentation import masked_profit
from marginbook.operators.profit import NAMES, daily_profit, daily_profit_with_names
from marginbook.operators.rollups import rollup_by_company
from marginbook.operators.trends import (
    build_org_series,
    build_trend_documents,
    trend_stats,
)
from marginbook.periods import DateLike, Period
from marginbook.sources.exports import deliver, deliver_csv
from marginbook.sources.lake import open_ledger
from marginbook.sources.ledger import Ids
from marginbook.sources.schemas import ORG_KEY, SIDES
from marginbook.sources.store import Store, TableWrite, overwrite_table

# Column names mapped to their CSV headers, in output order.
CSV_HEADINGS = {
    "company_id": "Company ID",
    "company_name": "Company Name",
    "warehouse_base_id": "Warehouse ID",
    "warehouse_name": "Warehouse Name",
    "target_date": "Target Date",
    "sales_amount": "Sales Amount",
    "cost_amount": "Cost Amount",
    "profit_amount": "Profit Amount",
    "profit_margin": "Profit Margin (%)",
}
MASKED_PROFIT = "masked_profit"


def export_profit_csv(
    spark: SparkSession,
    source: str,
    target: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    today: DateLike | None = None,
    with_totals: bool = False,
    company_ids: Ids | None = None,
    warehouse_ids: Ids | None = None,
) -> DataFrame:
    """Export profit per org and day as CSV, sorted by names and date. Defaults to month to date.

    Writes the directory ``<target>/sale_cost_profit_report_<start>_to_<end>.csv``, overwriting any
    previous export of that period. ``with_totals`` also publishes company totals and a grand total.
    """
    default_period = Period.month_to_date(today if end is None else end)
    period = Period.of(
        default_period.start if start is None else start, default_period.end
    )
    ledger = (
        open_ledger(spark, source).between(period).scoped(company_ids, warehouse_ids)
    )
    margin = rounded_margin("profit_amount", "sales_amount", places=2)
    daily = daily_profit_with_names(ledger).orderBy(*NAMES, "target_date", *ORG_KEY)

    suffix = f"{period.start}_to_{period.end}"
    report_name = f"sale_cost_profit_report_{suffix}"
    totals_table = f"company_totals_{suffix}"
    exported = deliver_csv(
        daily.withColumn("profit_margin", margin), target, report_name, CSV_HEADINGS
    )
    store = Store(spark, target)
    if with_totals:
        store.commit(TableWrite(totals_table, rollup_by_company(exported, ledger)))
    elif totals_table in store:
        store.withdraw(totals_table).commit()
    return exported


def export_selected_orgs(
    spark: SparkSession,
    source: str,
    target: str,
    start: DateLike,
    end: DateLike,
    company_ids: Ids | None = None,
    warehouse_ids: Ids | None = None,
) -> DataFrame:
    """Export the trend report and the profit CSV for the selected companies and warehouses.

    Omitting an id list disables that filter. The trend is written to ``trend_series.parquet`` and
    ``trend_stats.parquet``. Returns one row per org with the metrics from both outputs.
    """
    ledger = open_ledger(spark, source).scoped(company_ids, warehouse_ids)
    series = deliver(
        build_org_series(ledger, Period.of(start, end)),
        target,
        "trend_series",
        "parquet",
    )
    stats = deliver(trend_stats(series, ledger), target, "trend_stats", "parquet")
    csv_rows = export_profit_csv(
        spark,
        source,
        target,
        start,
        end,
        company_ids=company_ids,
        warehouse_ids=warehouse_ids,
    )
    csv_totals = [total(f"{side}_amount").alias(f"csv_{side}") for side in SIDES]
    metrics = stats.select(
        *ORG_KEY, *NAMES, "total_profit", "avg_profit", "max_profit", "min_profit"
    )
    return metrics.join(
        csv_rows.groupBy(*ORG_KEY).agg(F.count("*").alias("csv_rows"), *csv_totals),
        ORG_KEY,
    )


def export_trend_json(
    spark: SparkSession,
    source: str,
    target: str,
    start: DateLike,
    end: DateLike,
    company_ids: Ids | None = None,
    warehouse_ids: Ids | None = None,
) -> DataFrame:
    """Export one JSON document per org with its zero-filled daily series and statistics."""
    period = Period.of(start, end)
    ledger = open_ledger(spark, source).scoped(company_ids, warehouse_ids)
    documents = build_trend_documents(build_org_series(ledger, period), ledger)
    return deliver(
        documents, target, f"profit_trends_{period.start}_to_{period.end}", "json"
    )


def export_masked_profit(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish daily sales and cost with names and exact amounts masked."""
    return overwrite_table(
        masked_profit(daily_profit(open_ledger(spark, source))), target, MASKED_PROFIT
    )

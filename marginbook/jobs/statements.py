"""Jobs that issue and fetch monthly company statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.dates import month_label
from marginbook.operators.statements import build_statement_lines
from marginbook.periods import DateLike, Period
from marginbook.sources.lake import open_ledger
from marginbook.sources.ledger import MONTH
from marginbook.sources.skipping import ROWS_PER_ROW_GROUP, data_skipping_options
from marginbook.sources.store import Store, TableWrite, collect_partition_values

STATEMENTS = "statements"


def issue_statements(
    spark: SparkSession,
    source: str,
    target: str,
    months: Sequence[str] | None = None,
    company_id: int | None = None,
    today: DateLike | None = None,
    group_rows: int = ROWS_PER_ROW_GROUP,
) -> DataFrame:
    """Write statements for the given months (e.g. ``2024-08``), for one company or all companies.

    ``months`` defaults to every month that ended before ``today``; passing a later month raises
    ``ValueError``. Only the selected statements are overwritten, or deleted if they no longer have
    any line items. The table is partitioned by month and sorted by company. Returns the lines of
    the selected statements.
    """
    current_month_start = Period.month_to_date(today).start
    ledger = open_ledger(spark, source).scoped(
        None if company_id is None else [company_id]
    )
    store = Store(spark, target)
    if months:
        periods = [Period.of_month(month) for month in sorted(months)]
        if periods[-1].start >= current_month_start:
            raise ValueError(f"{max(months)} is not finished yet")
        ledger = ledger.between(Period(periods[0].start, periods[-1].end))
        ledger = ledger.where(month_label().isin(*months))
    else:
        ledger = ledger.where(F.col("target_date") < current_month_start)
        issued_months = (
            store.tables[STATEMENTS].partitions if STATEMENTS in store else []
        )
        months = [
            month for month in issued_months if month < f"{current_month_start:%Y-%m}"
        ]
        months += collect_partition_values(ledger.sales.reports, month_label())

    lines_df = build_statement_lines(ledger)
    company_filter = F.lit(True)
    if company_id is not None:
        company_filter = F.col("company_id") == company_id
        if STATEMENTS in store:
            lines_df = lines_df.unionByName(
                store.read(STATEMENTS, months).where(~company_filter)
            )
    options = data_skipping_options(group_rows)
    sort_columns = ["company_id", "line_no"]
    store.commit(
        TableWrite(
            STATEMENTS, lines_df, MONTH, months, options=options, order=sort_columns
        )
    )
    return store.read(STATEMENTS, months).where(company_filter)


def fetch_statements(
    spark: SparkSession,
    target: str,
    company_id: int,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Return one company's issued statements, sorted by month and line number.

    Data skipping avoids reading other companies' Parquet pages.
    """
    lines_df = Store(spark, target).read(STATEMENTS, months or None)
    return lines_df.where(F.col("company_id") == company_id).orderBy(MONTH, "line_no")

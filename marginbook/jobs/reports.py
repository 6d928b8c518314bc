"""Jobs that publish profit reports. Rerunning a job overwrites its tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.operators.masters import org_usage
from marginbook.operators.profit import NAME_SORT_COLUMNS
from marginbook.operators.scopes import ALL_ID, Scope, period_report, period_totals
from marginbook.operators.titles import SHIPMENT, title_report, summarize_title_report
from marginbook.operators.trends import (
    compute_chart_points,
    build_org_series,
    compute_overall_stats,
    trend_stats,
)
from marginbook.periods import DateLike, Period
from marginbook.sources.lake import open_ledger
from marginbook.sources.ledger import Ids
from marginbook.sources.schemas import ORG_DAY_KEY
from marginbook.sources.store import Store, TableWrite, overwrite_table

TITLE_REPORT = "title_report"
TITLE_TOTALS = "title_totals"
PERIOD_DAYS = "period_days"
PERIOD_TOTALS = "period_totals"
TREND_STATS = "trend_stats"
TREND_SERIES = "trend_series"
TREND_POINTS = "trend_points"
TREND_TOTALS = "trend_totals"
ORG_USAGE = "org_usage"


def write_title_report(
    spark: SparkSession,
    source: str,
    target: str,
    title_code: str = SHIPMENT,
    with_totals: bool = False,
) -> DataFrame:
    """Write one title's earnings per day and org, sorted by date descending, then org name.

    If ``with_totals`` is set, also write a table of the report's totals and daily averages.
    """
    report_df = title_report(open_ledger(spark, source).titled(title_code))
    store = Store(spark, target).withdraw(TITLE_TOTALS)
    store.stage(
        TableWrite(
            TITLE_REPORT, report_df.orderBy(F.desc("target_date"), *NAME_SORT_COLUMNS)
        )
    )
    staged_df = store.read(TITLE_REPORT)
    if with_totals:
        store.stage(TableWrite(TITLE_TOTALS, summarize_title_report(staged_df)))
    store.commit()
    return staged_df


def write_period_report(
    spark: SparkSession,
    source: str,
    target: str,
    start: DateLike,
    end: DateLike,
    company_id: int = ALL_ID,
    warehouse_id: int = ALL_ID,
) -> DataFrame:
    """Write daily profit and totals for a period. An id of 0 selects all."""
    return write_period_reports(
        spark, source, target, start, end, [Scope(company_id, warehouse_id)]
    )


def write_period_reports(
    spark: SparkSession,
    source: str,
    target: str,
    start: DateLike,
    end: DateLike,
    scopes: Sequence[Scope],
) -> DataFrame:
    """Write each scope's period report, sorted by date ascending, along with its totals."""
    period = Period.of(start, end)
    report_df = period_report(open_ledger(spark, source), period, scopes)
    # Each scope's rows are already in one partition, so sorting within partitions is enough.
    store = Store(spark, target).stage(
        TableWrite(PERIOD_DAYS, report_df.sortWithinPartitions(*ORG_DAY_KEY))
    )
    daily_df = store.read(PERIOD_DAYS)
    store.commit(TableWrite(PERIOD_TOTALS, period_totals(daily_df)))
    return daily_df


def write_trend_report(
    spark: SparkSession,
    source: str,
    target: str,
    today: DateLike | None = None,
    days: int = 30,
    summary_only: bool = False,
    with_totals: bool = False,
    chart_size: tuple[int, int] | None = None,
    company_ids: Ids | None = None,
    warehouse_ids: Ids | None = None,
) -> DataFrame:
    """Write per-org profit statistics for the last ``days`` days, sorted by org name.

    Unless ``summary_only`` is set, also write each org's zero-filled time series, plus its chart
    points if ``chart_size`` (width, height) is given. ``with_totals`` adds statistics across all
    orgs.
    """
    period = Period.last_days(today, days)
    ledger = open_ledger(spark, source).scoped(company_ids, warehouse_ids)
    store = Store(spark, target).withdraw(TREND_SERIES, TREND_POINTS, TREND_TOTALS)
    series_df = build_org_series(ledger, period)
    if not summary_only:
        series_df = store.stage(TableWrite(TREND_SERIES, series_df)).read(TREND_SERIES)
        if chart_size:
            store.stage(
                TableWrite(
                    TREND_POINTS, compute_chart_points(series_df, period, *chart_size)
                )
            )
    store.stage(
        TableWrite(
            TREND_STATS, trend_stats(series_df, ledger).orderBy(*NAME_SORT_COLUMNS)
        )
    )
    stats_df = store.read(TREND_STATS)
    if with_totals:
        store.stage(TableWrite(TREND_TOTALS, compute_overall_stats(stats_df)))
    store.commit()
    return stats_df


def write_org_usage(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write usage statistics for every company and warehouse pair, sorted by org name."""
    return overwrite_table(
        org_usage(open_ledger(spark, source)).orderBy(*NAME_SORT_COLUMNS),
        target,
        ORG_USAGE,
    )

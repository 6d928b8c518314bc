"""Tests for profit time series, trend statistics, charts and rankings."""

from marginbook import Period, Store
from marginbook.jobs import reports
from marginbook.operators import alerts, ranking, trends
from marginbook.operators.profit import daily_profit
from tests.compare import (
    assert_rows_equal,
    read_in_file_order,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.tables import Report, january

WINDOW = Period.of("2024-01-01", "2024-01-04")


def make_daily_sales_reports(org, amounts):
    """Return one sales report per amount, on consecutive days starting January 1."""
    return [
        Report("sales", org, january(day), [amount])
        for day, amount in enumerate(amounts, 1)
    ]


def test_stats_include_zero_filled_days_and_break_ties_by_earliest_date(
    spark, worked_dir, target
):
    stats = reports.write_trend_report(
        spark, worked_dir, target, WINDOW.end, 4, with_totals=True
    )
    store = Store(spark, target)
    assert read_in_file_order(store, reports.TREND_STATS, *trends.STATS_COLUMNS) == [
        (4, 150, 37.5, 90, january(1), -30, january(3)),
        (4, -123, -30.75, 0, january(1), -123, january(2)),
        (4, 1234.5, 308.625, 1234.5, january(4), 0, january(1)),
    ]
    assert store.read(reports.TREND_SERIES).count() == 12
    expected_totals = (3, 1261.5, 105.125, 1234.5, january(4), -123, january(2))
    assert_rows_equal(store.read(reports.TREND_TOTALS), [expected_totals])
    assert [row.org_label for row in ranking.get_top_orgs(stats, 2).collect()] == [
        "Birch - South",
        "Alder - North",
    ]


def test_summary_only_report_for_empty_period_has_no_stats_or_series(
    spark, worked_dir, target
):
    reports.write_trend_report(spark, worked_dir, target, "2024-01-04")
    stats = reports.write_trend_report(
        spark, worked_dir, target, "2030-01-01", summary_only=True
    )
    assert stats.isEmpty() and reports.TREND_SERIES not in Store(spark, target)


def test_overall_stats_break_ties_by_org_name_before_date(ledger_of):
    ledger = ledger_of(
        make_daily_sales_reports((2, 1), [9, 1, 5, 5])
        + make_daily_sales_reports((1, 1), [5, 5, 9, 1])
    )
    overall_stats = trends.compute_overall_stats(
        trends.trend_stats(trends.build_org_series(ledger, WINDOW), ledger)
    )
    assert collect_sorted_rows(overall_stats, "max_date", "min_date") == [
        (january(3), january(4))
    ]


def test_constant_series_have_padded_axis_and_flat_trend(ledger_of):
    ledger = ledger_of(
        make_daily_sales_reports((1, 1), [0] * 4)
        + make_daily_sales_reports((2, 1), [-50] * 4)
    )
    points = trends.compute_chart_points(
        trends.build_org_series(ledger, WINDOW), WINDOW
    )
    assert set(
        collect_sorted_rows(points, "axis_low", "axis_high", "y_pos", "symbol")
    ) == {
        (-100, 100, 7, "○"),
        (-55, -45, 7, "▼"),
    }
    trend_lines = trends.fit_trend(daily_profit(ledger), WINDOW)
    assert collect_sorted_rows(trend_lines) == [
        (1, 1, 0, 0, None, "flat"),
        (2, 1, 0, -50, None, "flat"),
    ]


def test_single_day_is_centered_on_chart(worked):
    period = Period.of("2024-01-01", "2024-01-01")
    assert collect_sorted_rows(
        trends.compute_chart_points(trends.build_org_series(worked, period), period),
        "x_pos",
    ) == [(30,)]


def test_shares_are_null_when_total_profit_is_zero(ledger_of):
    shares = ranking.compute_profit_share(
        ledger_of(
            make_daily_sales_reports((1, 1), [-5])
            + make_daily_sales_reports((2, 1), [5])
        ),
        WINDOW,
    )
    actual = collect_sorted_rows(
        shares, "company_id", "profit_rank", "profit_ratio", "cumulative_ratio"
    )
    assert actual == [(1, 2, None, None), (2, 1, None, None)]


def test_per_org_windows_reuse_daily_profit_shuffle(worked):
    daily_df = daily_profit(worked)
    for derived_df in (
        trends.compute_chart_points(trends.build_org_series(worked, WINDOW), WINDOW),
        trends.find_anomalous_days(daily_df),
        trends.find_loss_streaks(daily_df),
        alerts.compute_alert_episodes(
            alerts.compute_org_alerts(daily_df, WINDOW.end), WINDOW.end
        ),
        alerts.compute_week_over_week(daily_df, WINDOW.end),
    ):
        assert get_physical_plan(derived_df).count(
            "Exchange hash"
        ) == get_physical_plan(daily_df).count("Exchange hash")

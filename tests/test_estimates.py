"""Tests for sketches and models against exact results, Python references and holdout data."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from fractions import Fraction
from statistics import mean, pvariance

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginbook import Period, Store, open_ledger
from marginbook.jobs import forecasts
from marginbook.models import anomalies, costs, limits, sales, segments
from marginbook.operators.entries import booked_items
from marginbook.operators.sketches import find_heavy_hitter_companies
from marginbook.plans.analysis import queries
from marginbook.plans.defaults import TODAY
from tests.compare import assert_rows_equal, query, collect_sorted_rows
from tests.tables import Report, january


@pytest.fixture(scope="module")
def generated(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["generated", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_amount_quantiles(spark, folder))
    }
    amounts_sql = """SELECT side, title_id, strftime(target_date, '%Y-%m'), list(amount ORDER BY amount)
        FROM entries WHERE item_id IS NOT NULL GROUP BY ALL"""
    for *key, amounts in query(folder, amounts_sql):
        count, *quantiles = estimates.pop(tuple(key))
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert estimate in amounts
            assert bisect_right(amounts, estimate) >= (probability - 0.001) * count
            assert bisect_left(amounts, estimate) <= (probability + 0.001) * count
    assert not estimates


def test_approx_active_orgs_are_within_five_percent(spark, folder):
    rolling_counts_sql = """SELECT day, count(*), count(DISTINCT company_id),
            count(DISTINCT (company_id, warehouse_base_id))
        FROM (SELECT DISTINCT target_date AS day FROM reports WHERE target_date <= '2024-09-20')
        JOIN reports ON target_date BETWEEN day - 29 AND day GROUP BY day"""
    estimates = collect_sorted_rows(queries.approx_active_orgs(spark, folder))
    for estimate, exact in zip(
        estimates, sorted(query(folder, rolling_counts_sql)), strict=True
    ):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.05
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # Of 200,000 rows, company 1 has about a third, company 2 has 1% and company 3 is below 0.5%.
    company_expr = """CASE WHEN id % 100 = 0 THEN 2 WHEN id % 300 = 1 THEN 3 WHEN id % 3 = 2 THEN 1
        ELSE id + 10 END AS company_id"""
    postings_df = spark.range(200_000, numPartitions=5).selectExpr(
        company_expr, "1L AS warehouse_base_id"
    )
    estimates = dict(
        collect_sorted_rows(
            find_heavy_hitter_companies(postings_df), "company_id", "estimated_rows"
        )
    )
    assert estimates == pytest.approx({1: 66_000, 2: 2_000}, abs=500)


def test_heavy_hitters_are_within_tolerance_of_exact_counts(spark, folder):
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_busiest_companies(spark, folder))
    }
    counts_sql = """SELECT warehouse_base_id, company_id, count(*),
            sum(count(*)) OVER (PARTITION BY warehouse_base_id)
        FROM ledger_postings WHERE warehouse_base_id + company_id IS NOT NULL GROUP BY 1, 2"""
    for *key, row_count, total_count in query(folder, counts_sql):
        if estimate := estimates.pop(tuple(key), None):
            assert row_count >= 0.005 * total_count
            assert estimate == (
                total_count,
                pytest.approx(row_count, abs=0.005 * total_count),
            )
        else:
            assert row_count < 0.01 * total_count
    assert not estimates


def reference_sigma_clipping(amounts):
    inliers, iterations = list(map(Fraction, amounts)), 0
    while True:
        avg, variance = mean(inliers), pvariance(inliers)
        next_inliers = [
            amount for amount in inliers if (amount - avg) ** 2 <= 9 * variance
        ]
        if iterations == 10 or next_inliers == inliers:
            stats = float(avg), variance**0.5, avg + 3 * variance**0.5
            return iterations, len(inliers), len(amounts) - len(inliers), *stats
        inliers, iterations = next_inliers, iterations + 1


def test_sigma_clipping_matches_exact_reference(spark, folder):
    amounts_sql = """SELECT side, warehouse_base_id, title_id, list(amount)
        FROM entries WHERE item_id IS NOT NULL GROUP BY ALL"""
    expected = [
        (*key, *reference_sigma_clipping(amounts))
        for *key, amounts in query(folder, amounts_sql)
    ]
    assert_rows_equal(queries.adaptive_outlier_limits(spark, folder), expected)


def test_sigma_clipping_keeps_amount_at_exactly_three_sigma(ledger_of):
    amounts_by_group = {
        ("sales", 1): [0.1] * 9 + [0.7],
        ("sales", 2): [9999999999.999] * 9 + [9999999999.992],
        ("cost", 1): [-3333333333.333] * 9 + [7777777777.777],
        ("cost", 2): [0.1] * 10 + [0.7],
    }
    reports = [
        Report(side, (1, warehouse), january(1), items)
        for (side, warehouse), items in amounts_by_group.items()
    ]
    assert (
        collect_sorted_rows(
            limits.compute_sigma_clipped_limits(ledger_of(reports)), "kept_items"
        )
        == [(10,)] * 4
    )


def reference_exponential_smoothing(series):
    fits = []
    for alpha in sales.SMOOTHING_WEIGHTS:
        level, sse = series[0], 0.0
        for value in series[1:]:
            sse += (value - level) ** 2
            level += alpha * (value - level)
        fits.append((alpha, level, sse))
    min_sse = min(fit[2] for fit in fits)
    alpha, level, sse = next(fit for fit in fits if fit[2] <= min_sse * (1 + 1e-9))
    return (
        len(series),
        alpha,
        level,
        (sse / (len(series) - 1)) ** 0.5 if series[1:] else None,
    )


def test_exponential_smoothing_matches_reference(spark, folder):
    daily_sales_sql = """SELECT company_id, warehouse_base_id, list((target_date, amount::DOUBLE))
        FROM (SELECT company_id, warehouse_base_id, target_date, sum(sales) AS amount FROM entries
            WHERE side = 'sales' AND target_date BETWEEN '2023-09-22' AND '2024-09-20' GROUP BY ALL)
        GROUP BY ALL HAVING max(target_date) >= '2024-08-22'"""
    expected = []
    for *org, daily_sales in query(folder, daily_sales_sql):
        amounts = dict(daily_sales)
        lags = range((TODAY - min(amounts)).days, -1, -1)
        expected.append(
            (
                *org,
                *reference_exponential_smoothing(
                    [amounts.get(TODAY - timedelta(lag), 0.0) for lag in lags]
                ),
            )
        )
    assert_rows_equal(queries.smoothed_sales_forecast(spark, folder), expected)


def test_exponential_smoothing_handles_single_day(worked):
    period = Period.of("2024-01-01", "2024-01-01")
    assert collect_sorted_rows(
        sales.forecast_exponential_smoothing(worked, period, period)
    ) == [(1, 1, 1, 0.1, 150.0, None)]


def test_saved_sales_model_beats_mean_baseline_on_holdout(spark, generated, target):
    holdout_df = forecasts.train_sales_model(spark, generated, target, "2024-09-06")
    actual, baseline, predicted = np.array(
        [row[3:] for row in collect_sorted_rows(holdout_df)], dtype=float
    ).T
    relative_error = abs(predicted - actual).sum() / abs(baseline - actual).sum()
    assert relative_error < 0.9 and (predicted >= 0).all()
    metrics = Store(spark, target).read(forecasts.SALES_ERRORS).first()
    assert metrics.relative_error == pytest.approx(relative_error)
    forecast_df = forecasts.forecast_sales(spark, target, "2024-09-07", "2024-09-20")
    assert_rows_equal(forecast_df, holdout_df.drop("actual_sales"))


def test_sales_forecast_covers_holdout_period_without_leakage(spark, awkward_dir):
    holdout_df = queries.sales_forecast_model(spark, awkward_dir)
    expected_sql = """SELECT company_id, warehouse_base_id, target_date, coalesce(sales_amount, 0), mean
        FROM (SELECT company_id, warehouse_base_id, sum(sales) / 28 AS mean FROM entries
            WHERE side = 'sales' AND target_date BETWEEN '2024-08-10' AND '2024-09-06' GROUP BY ALL)
        JOIN calendar ON calendar.target_date BETWEEN '2024-09-07' AND '2024-09-20'
        LEFT JOIN daily USING (company_id, warehouse_base_id, target_date)"""
    assert_rows_equal(
        holdout_df.drop("predicted_sales"), query(awkward_dir, expected_sql)
    )
    train_ledger = open_ledger(spark, awkward_dir).between(
        Period.of("2000-01-01", "2024-09-06")
    )
    model = sales.fit_weekday_model(train_ledger, date(2024, 9, 6))
    forecast_df = sales.predict_sales(model, Period.last_days(TODAY, 14)).where(
        "predicted_sales >= 0"
    )
    assert_rows_equal(forecast_df, holdout_df.drop("actual_sales"))


def test_cost_estimates_beat_global_ratio_baseline(spark, generated):
    estimates_df = queries.missing_cost_estimate(spark, generated).dropna()
    actual, baseline, estimate = np.array(
        [row[4:] for row in collect_sorted_rows(estimates_df)], dtype=float
    ).T
    assert abs(estimate - actual).sum() < 0.8 * abs(baseline - actual).sum()


def test_cost_estimates_cover_every_day_with_sales(spark, awkward_dir):
    expected_sql = """SELECT company_id, warehouse_base_id, target_date, sum(sales),
            sum(amount) FILTER (side = 'cost'),
            sum(sales) * (SELECT sum(cost_amount) / sum(sales_amount) FROM daily
                WHERE target_date < '2024-09-01' AND sales_amount > 0 AND cost_amount > 0)
        FROM entries WHERE target_date BETWEEN '2024-09-01' AND '2024-09-20'
        GROUP BY 1, 2, 3 HAVING sum(sales) > 0"""
    estimates_df = queries.missing_cost_estimate(spark, awkward_dir).where(
        "estimated_cost >= 0"
    )
    assert_rows_equal(
        estimates_df.drop("estimated_cost"), query(awkward_dir, expected_sql)
    )


@pytest.mark.parametrize(("first_day", "estimate"), [(2, 100.0), (1, 0.0)])
def test_cost_estimate_for_new_org_uses_only_prior_days(ledger_of, first_day, estimate):
    amounts = {((1, 1), 1): (100, 50), ((2, 2), 2): (200, 999)}
    ledger = ledger_of(
        Report(side, org, january(day), [amount])
        for (org, day), sales_and_cost in amounts.items()
        for side, amount in zip(("sales", "cost"), sales_and_cost)
    )
    estimates_df = costs.estimate_costs(ledger, Period(january(first_day), january(2)))
    assert collect_sorted_rows(estimates_df.where("company_id = 2"))[0][4:] == (
        999,
        estimate,
        estimate,
    )


def test_clusters_are_compact_and_non_empty(spark, generated):
    rows = np.array(collect_sorted_rows(queries.org_rhythm_segments(spark, generated)))
    shares = rows[:, 2:9]
    labels = rows[:, 9].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (shares - centroids[labels]).var(axis=0).sum() <= 0.8 * shares.var(
        axis=0
    ).sum()


def test_weekday_shares_match_reference_sql(spark, awkward_dir):
    share_template = (
        "sum(if(isodow(target_date) = {}, sales_amount, 0)) / sum(sales_amount)"
    )
    share_exprs = map(share_template.format, range(1, 8))
    expected_sql = f"""SELECT company_id, warehouse_base_id, {", ".join(share_exprs)} FROM daily
        WHERE sales_amount > 0 AND target_date BETWEEN '2024-06-22' AND '2024-09-20' GROUP BY ALL"""
    assert_rows_equal(
        queries.org_rhythm_segments(spark, awkward_dir).drop("segment"),
        query(awkward_dir, expected_sql),
    )


def test_orgs_with_equal_weekday_shares_get_same_segment(ledger_of):
    ledger = ledger_of(
        Report("sales", (id_, 1), january(1), [id_ * 7]) for id_ in (1, 2, 3)
    )
    segments_df = segments.cluster_by_weekday_shares(
        ledger, Period(january(1), january(7))
    )
    assert len(set(collect_sorted_rows(segments_df, "segment"))) == 1


def test_detects_extra_digits_in_holdout_with_low_false_positive_rate(spark, generated):
    items_df = open_ledger(spark, generated).both_sides(booked_items)
    is_holdout = F.col("item_id") % 5 == 0
    profiles = anomalies.fit_item_profiles(items_df.where(~is_holdout))
    # Inject synthetic typos: one extra digit in the price, or two in the quantity.
    error_type = F.col("item_id") % 3
    mistyped_df = items_df.where(is_holdout).withColumns(
        {
            "price": F.col("price") * F.when(error_type == 1, 10).otherwise(1),
            "quantity": F.col("quantity") * F.when(error_type == 2, 100).otherwise(1),
        }
    )
    scored_df = anomalies.score_items(mistyped_df, profiles)
    rates = dict(
        collect_sorted_rows(
            scored_df.groupBy(error_type).agg(F.avg(F.col("is_unusual").cast("int")))
        )
    )
    assert rates[0] < 0.02 and rates[1] > 0.9 and rates[2] > 0.9


def test_every_item_gets_one_anomaly_score(spark, awkward_dir):
    scored_df = queries.item_anomaly_model(spark, awkward_dir).where(
        "anomaly_score BETWEEN 0 AND 1000"
    )
    expected = query(
        awkward_dir, "SELECT side, item_id FROM entries WHERE item_id IS NOT NULL"
    )
    assert_rows_equal(scored_df.select("side", "item_id"), expected)


def test_company_price_weight_increases_with_sample_size(ledger_of):
    sample_sizes = [1, 10, 11, 12, 13, 60]
    reports = [
        Report("sales", (n, 1), january(1), [("S", 1, 1000, 1000)] * n)
        for n in sample_sizes
    ]
    baseline_report = Report("sales", (99, 1), january(1), [("S", 1, 10, 10)] * 2000)
    items_df = ledger_of([*reports, baseline_report]).both_sides(booked_items)
    scored_df = anomalies.score_items(items_df, anomalies.fit_item_profiles(items_df))
    scores = dict(
        collect_sorted_rows(
            scored_df.where("company_id != 99")
            .select("peers", "price_score")
            .distinct()
        )
    )
    assert (
        list(scores) == sample_sizes
        and sorted(scores, key=scores.get, reverse=True) == sample_sizes
    )
    assert scores[10] - scores[11] > scores[11] - scores[12] > scores[12] - scores[13]

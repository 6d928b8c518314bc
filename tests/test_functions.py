"""Tests for column functions: exact rounding, formatting, strict parsing and classification."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marginbook.functions import checks, dates, grades, text
from marginbook.functions.money import MONEY_TYPE, rounded_margin
from marginbook.operators.profit import with_amount_parts
from tests.tables import create_df

AMOUNTS = st.decimals(-(10**19), 10**19, places=3) | st.decimals(-50, 50, places=1)


def evaluate_expressions(spark, schema, rows, *expressions):
    """Evaluate the expressions on each row and return the results as tuples, in input order."""
    return [
        tuple(row)
        for row in create_df(spark, schema, rows).select(*expressions).collect()
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30))
@example(
    [
        (1, 800),
        (3, 800),
        (-1, 800),
        (-3, 800),
        (Decimal("1000000000000.001"), 8 * 10**14),
    ]
)
def test_margin_uses_exact_half_even_rounding(spark, pairs):
    actual = evaluate_expressions(
        spark, f"p {MONEY_TYPE}, s {MONEY_TYPE}", pairs, rounded_margin("p", "s", 2)
    )
    expected = [
        round(100 * Fraction(p) / Fraction(s), 2) if s > 0 else 0 for p, s in pairs
    ]
    assert [Fraction(margin) for (margin,) in actual] == expected


@pytest.mark.parametrize("digits", [13, 15, 21])
@settings(max_examples=3, deadline=None, database=None)
@given(data=st.data())
def test_amounts_split_exactly_into_yen_and_mills(spark, digits, data):
    max_mills = 10**digits - 1
    mills = [
        max_mills,
        -max_mills,
        -1,
        *data.draw(st.lists(st.integers(-max_mills, max_mills), min_size=99)),
    ]
    df = create_df(
        spark, f"amount decimal({digits},3)", [(Decimal(m).scaleb(-3),) for m in mills]
    )
    assert [
        row.yen * 1000 + row.mills for row in with_amount_parts(df).collect()
    ] == mills


def test_formats_yen_as_truncated_rounded_and_suffixed(spark):
    cases = {
        1234.5: ("¥1,234", "¥1,234", "1,234円"),
        1235.5: ("¥1,235", "¥1,236", "1,235円"),
        -123: ("¥-123", "¥-123", "-123円"),
        -1234.9: ("¥-1,234", "¥-1,235", "-1,234円"),
        -0.4: ("¥0", "¥0", "0円"),
        10**19 + 1: (f"¥{10**19 + 1:,}", f"¥{10**19 + 1:,}", f"{10**19 + 1:,}円"),
    }
    expressions = [
        formatter("a")
        for formatter in (text.yen_truncated, text.yen_rounded, text.yen_suffixed)
    ]
    assert evaluate_expressions(
        spark, f"a {MONEY_TYPE}", zip(cases), *expressions
    ) == list(cases.values())


def test_names_are_truncated_by_code_points(spark):
    actual = evaluate_expressions(
        spark,
        "name string",
        [("📦" * 10,), ("📦" * 11,)],
        text.truncate_with_ellipsis("name", 10),
    )
    assert actual == [("📦" * 10,), ("📦" * 7 + "...",)]


def test_numbers_are_parsed_strictly(spark):
    valid = {
        None: "0",
        "-0.0005": "-0.001",
        "999999.9994": "999999.999",
        "0" * 500 + "7": "7",
    }
    invalid = ["", " 1", "1\n", "+1", "1e3", "1.", "１", "999999.9995", "9" * 3000]
    rows = zip([*valid, *invalid])
    actual = evaluate_expressions(
        spark, "t string", rows, *checks.check_number("t", "decimal(9,3)")
    )
    assert actual == [(Decimal(v), False) for v in valid.values()] + [
        (None, True)
    ] * len(invalid)


def test_dates_are_parsed_strictly(spark):
    date_strings = [
        "2024/02/29",
        "2023-02-29",
        "2024-02/29",
        "2024-2-9",
        "0000-01-01",
        "2024-02-29 ",
        None,
    ]
    actual = evaluate_expressions(
        spark, "t string", zip(date_strings), checks.check_date("t").value
    )
    assert actual == [(date(2024, 2, 29),)] + [(None,)] * 6


def test_alert_levels_change_exactly_at_thresholds(spark):
    rows = [(34_999.999, 0), (35_000, 0), (105_000, 9_999.999), (105_000, 10_000)]
    level = grades.alert_level("total", F.lit(7), "lowest", grades.DEFAULT_THRESHOLDS)
    actual = evaluate_expressions(
        spark, f"total {MONEY_TYPE}, lowest {MONEY_TYPE}", rows, level
    )
    assert actual == [("CRITICAL",), ("WARNING",), ("INFO",), ("NORMAL",)]


def test_classify_change_returns_expected_labels(spark):
    cases = {
        (101, 100): "improved",
        (100, 100): "flat",
        (95, 100): "flat",
        (94.999, 100): "worse",
        (-50, -100): "improved",
        (5, 0): "not_enough_data",
        (None, 5): "not_enough_data",
    }
    actual = evaluate_expressions(
        spark,
        f"a {MONEY_TYPE}, b {MONEY_TYPE}",
        cases,
        grades.classify_change("a", "b"),
    )
    assert [label for (label,) in actual] == list(cases.values())


def test_timestamp_ntz_ignores_session_time_zone_dst_gap(spark):
    before_gap = dates.timestamp_ntz_lit("2024-09-07 23:30:00")
    expressions = dates.hour_start("t"), dates.seconds_between(before_gap, "t")
    actual = evaluate_expressions(
        spark, "t timestamp_ntz", [("2024-09-08 00:30:00.000001",)], *expressions
    )
    assert actual == [(datetime(2024, 9, 8), Decimal("3600.000001"))]

"""Arithmetic on yen amounts. Amounts stay exact decimals; only ratios become doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions import ColumnLike, as_column

MONEY_TYPE = "decimal(23,3)"


def to_money(amount: ColumnLike) -> Column:
    """Cast to ``MONEY_TYPE``, the decimal type used for all totals."""
    return as_column(amount).cast(MONEY_TYPE)


def null_to_zero(value: ColumnLike) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnLike, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    value = as_column(value)
    return null_to_zero(F.sum(value if condition is None else F.when(condition, value)))


def total(amount: ColumnLike, condition: Column | None = None) -> Column:
    """Aggregate with ``sum_or_zero`` and cast the result to ``MONEY_TYPE``."""
    return to_money(sum_or_zero(amount, condition))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def margin(profit: str, sales: str) -> Column:
    """Return profit as a percentage of sales (both SQL expressions); 0 unless sales are positive."""
    return F.expr(f"if({sales} > 0, double(100 * {profit}) / double({sales}), 0)")


def rounded_margin(profit: ColumnLike, sales: ColumnLike, places: int) -> Column:
    """Return the exact margin percentage, rounded half to even; 0 unless sales are positive.

    Division rounds its own result, which can turn a near tie into a tie. The floating-point
    estimate is therefore used only when it is unambiguous; other cases use the exact remainder
    of an integer division.
    """
    profit, sales = to_money(profit), to_money(sales)
    scaled_profit = F.abs(profit) * 10 ** (places + 2)
    estimate = safe_divide(scaled_profit, sales)
    remainder = scaled_profit % sales
    is_unambiguous = (estimate < 1e9) & (F.abs(estimate - F.rint(estimate)) < 0.499)
    quotient = ((scaled_profit - remainder) / sales).cast("decimal(30,0)")
    round_up = (remainder * 2 > sales) | (
        (remainder * 2 == sales) & (quotient % 2 == 1)
    )
    units = F.when(is_unambiguous, F.rint(estimate).cast("int")).otherwise(
        quotient + round_up.cast("int")
    )
    quantum = Decimal(1).scaleb(-places)
    rounded = units * F.when(profit < 0, -quantum).otherwise(quantum)
    return F.when(sales > 0, rounded).otherwise(0).cast(f"decimal(28,{places})")


def percent_change(current: ColumnLike, baseline: ColumnLike) -> Column:
    """Return the change as a percentage of the absolute baseline, so a smaller loss is positive."""
    return safe_divide(
        (as_column(current) - as_column(baseline)) * 100, F.abs(baseline)
    )

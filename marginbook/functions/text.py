"""String expressions for comparing codes and formatting amounts and names for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions import ColumnLike, as_column
from marginbook.functions.money import to_money, rounded_margin

ELLIPSIS = "..."
NOT_AVAILABLE = "N/A"


def normalize_code(code: ColumnLike) -> Column:
    """Apply the ledger's collation to a code: case- and accent-insensitive, but space-sensitive."""
    return F.collate(code, "UNICODE_CI_AI")


def round_to_yen(amount: ColumnLike) -> Column:
    """Round to whole yen, half to even."""
    return F.bround(to_money(amount), 0)


def truncate_to_yen(amount: ColumnLike, divisor: ColumnLike | None = None) -> Column:
    """Truncate an amount, or its exact quotient by ``divisor``, toward zero to whole yen."""
    amount = to_money(amount)
    if divisor is None:
        return F.when(amount < 0, F.ceil(amount)).otherwise(F.floor(amount))
    return F.try_divide(amount - F.try_mod(amount, divisor), divisor).cast(
        "decimal(21,0)"
    )


def yen_rounded(amount: ColumnLike) -> Column:
    """Format an amount for account-title reports: -1234.9 becomes ``¥-1,235``."""
    return F.concat(F.lit("¥"), F.format_number(round_to_yen(amount), 0))


def yen_truncated(amount: ColumnLike) -> Column:
    """Format an amount for period reports: -1234.9 becomes ``¥-1,234``."""
    return F.concat(F.lit("¥"), F.format_number(truncate_to_yen(amount), 0))


def yen_suffixed(amount: ColumnLike, divisor: ColumnLike | None = None) -> Column:
    """Format for notifications: -1234.9 becomes ``-1,234円``. Pass ``divisor`` for a mean."""
    return F.concat(F.format_number(truncate_to_yen(amount, divisor), 0), F.lit("円"))


def format_margin_percent(profit: ColumnLike, sales: ColumnLike, places: int) -> Column:
    """Format the margin with a fixed number of decimal places, e.g. ``12.50%``."""
    return F.concat(rounded_margin(profit, sales, places).cast("string"), F.lit("%"))


def truncate_with_ellipsis(name: ColumnLike, max_length: int) -> Column:
    """Truncate a name to ``max_length`` characters, ending with an ellipsis if it was shortened."""
    truncated = F.concat(
        F.substring(name, 1, max_length - len(ELLIPSIS)), F.lit(ELLIPSIS)
    )
    return F.when(F.length(name) <= max_length, as_column(name)).otherwise(truncated)


def org_label() -> Column:
    """Build a ``company - warehouse`` label from the two name columns."""
    return F.concat_ws(" - ", "company_name", "warehouse_name")

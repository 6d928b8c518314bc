"""Format reports for display, or mask them for use outside production."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import to_money
from marginbook.functions.text import (
    NOT_AVAILABLE,
    format_margin_percent,
    truncate_with_ellipsis,
    yen_rounded,
    yen_suffixed,
    yen_truncated,
)
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY

# Column widths of the printed report, in characters.
COMPANY_WIDTH = 15
WAREHOUSE_WIDTH = 10


def format_report(report: DataFrame) -> DataFrame:
    """Format daily profit as text: truncated org names, all three yen formats, and the margin."""
    margin = format_margin_percent("profit_amount", "sales_amount", places=1)
    return report.select(
        "target_date",
        *ORG_KEY,
        F.col("target_date").cast("string").alias("date_label"),
        truncate_with_ellipsis("company_name", COMPANY_WIDTH).alias("company_label"),
        truncate_with_ellipsis("warehouse_name", WAREHOUSE_WIDTH).alias(
            "warehouse_label"
        ),
        yen_rounded("sales_amount").alias("sales_text"),
        yen_rounded("cost_amount").alias("cost_text"),
        yen_rounded("profit_amount").alias("profit_text"),
        yen_truncated("profit_amount").alias("profit_period_text"),
        yen_suffixed("profit_amount").alias("profit_digest_text"),
        F.when(F.col("sales_amount") > 0, margin)
        .otherwise(NOT_AVAILABLE)
        .alias("margin_text"),
    )


def masked_profit(daily: DataFrame) -> DataFrame:
    """Round daily amounts to the nearest thousand yen and replace names with id-based labels."""
    return daily.select(
        *ORG_DAY_KEY,
        F.concat(F.lit("Company-"), "company_id").alias("company_name"),
        F.concat(F.lit("Warehouse-"), "warehouse_base_id").alias("warehouse_name"),
        *[
            to_money(F.round(name, -3)).alias(name)
            for name in ("sales_amount", "cost_amount")
        ],
    )

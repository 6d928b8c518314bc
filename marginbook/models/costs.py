"""Estimate daily costs from sales before the costs are booked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.frames import materialize
from marginbook.functions.money import null_to_zero, safe_divide
from marginbook.operators.profit import daily_profit, sum_by_side, sum_sales_and_cost
from marginbook.periods import Period
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import ORG_KEY, ORG_DAY_KEY

# Weight of the parent level's cost rate when used as a prior, as an equivalent number of days.
PRIOR_DAYS = 1


def fit_cost_rates(ledger: Ledger) -> DataFrame:
    """Compute each org's median cost-to-sales ratio over its ``days`` with positive sales and cost."""
    complete_days = daily_profit(ledger).where("sales_amount > 0 AND cost_amount > 0")
    return complete_days.groupBy(*ORG_KEY).agg(
        F.count("*").alias("days"),
        F.median(safe_divide("cost_amount", "sales_amount")).alias("rate"),
        *sum_sales_and_cost(),
    )


def estimate_costs(ledger: Ledger, period: Period) -> DataFrame:
    """Return ``estimated_cost`` for each org-day with sales, fitted only on days before the period.

    With little history, an org's rate is shrunk toward its company's, and a company's toward the
    median org rate. ``actual_cost`` is null until a cost item is booked. ``baseline_cost`` applies
    a single global rate, for comparison.
    """
    history = ledger.where(F.col("target_date") < period.start)
    org_rates = materialize(fit_cost_rates(history), "cost-rates")
    company_rates = org_rates.groupBy("company_id").agg(
        F.sum("days").alias("company_days"),
        safe_divide(F.sum(F.col("rate") * F.col("days")), F.sum("days")).alias(
            "company_rate"
        ),
    )
    global_rates = F.struct(
        null_to_zero(F.percentile_approx("rate", 0.5)).alias("typical"),
        null_to_zero(safe_divide(F.sum("cost_amount"), F.sum("sales_amount"))).alias(
            "overall"
        ),
    )

    def shrink_to_prior(rate_col: str, days_col: str, prior: Column) -> Column:
        weight = null_to_zero(days_col)
        return (null_to_zero(rate_col) * weight + prior * PRIOR_DAYS) / (
            weight + PRIOR_DAYS
        )

    company_rate = shrink_to_prior(
        "company_rate", "company_days", prior=F.col("business.typical")
    )
    org_rate = shrink_to_prior("rate", "days", prior=company_rate)
    sales = F.col("sales_amount")
    return (
        daily_profit(ledger.between(period), *sum_by_side("item_count", "items"))
        .where(sales > 0)
        .join(org_rates.select(*ORG_KEY, "days", "rate"), ORG_KEY, "left")
        .join(company_rates, "company_id", "left")
        .withColumn("business", org_rates.agg(global_rates).scalar())
        .select(
            *ORG_DAY_KEY,
            sales,
            F.when(F.col("cost_items") > 0, F.col("cost_amount")).alias("actual_cost"),
            (sales * F.col("business.overall")).alias("baseline_cost"),
            (sales * org_rate).alias("estimated_cost"),
        )
    )

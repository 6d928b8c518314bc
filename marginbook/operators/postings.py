"""Validate postings from the raw feed and aggregate them into totals, reports and items.

Rows with the same ``posting_id`` are exact duplicates. Functions that sum amounts expect
deduplicated input unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.frames import add_stage_boundary
from marginbook.functions.checks import first_matching_name, all_matching_names
from marginbook.functions.dates import (
    SECONDS_PER_HOUR,
    date_of,
    hour_start,
    timestamp_ntz_lit,
    seconds_between,
)
from marginbook.functions.grades import (
    ABNORMAL_AMOUNT,
    QUALITY_LIMITS,
    abnormal_reason,
    is_abnormal,
    quality_status,
)
from marginbook.functions.money import null_to_zero, safe_divide, sum_or_zero, total
from marginbook.operators.masters import (
    has_invalid_side,
    unknown_reference_checks,
    with_references,
)
from marginbook.operators.numbering import number_rows
from marginbook.operators.profit import (
    NAMES,
    with_amount_parts,
    is_side,
    sum_amounts_by_side,
)
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.schemas import (
    BUSINESS_KEY,
    ITEM_SCHEMA,
    ORG_DAY_KEY,
    PRICE,
    REPORT_SCHEMA,
    SALES,
    SIDES,
)

ACCEPTED = "accepted"
WAREHOUSE_HOUR_KEY = ["warehouse_base_id", "hour_start"]
COMPANY_HOUR_KEY = ["company_id", "hour_start"]
SUM_COLUMNS = ["quantity", "amount"]


def filter_countable_postings(postings: DataFrame) -> DataFrame:
    """Keep postings with a valid side and a non-null org, date and amount.

    References to master data are not validated.
    """
    return postings.where(F.col("side").isin(*SIDES)).dropna(
        subset=[*ORG_DAY_KEY, "amount"]
    )


def signed_amount() -> Column:
    """Return a countable posting's contribution to profit: its amount, negated for costs."""
    return F.when(is_side(SALES), F.col("amount")).otherwise(-F.col("amount"))


def has_missing_value() -> Column:
    """Return whether any column required to book a posting is null."""
    required_cols = ["side", *ORG_DAY_KEY, "title_code", "amount"]
    return F.greatest(*[F.col(name).isNull() for name in required_cols])


def validate_postings(
    postings: DataFrame,
    ledger: Ledger,
    business_rules: bool = True,
    strangers: DataFrame | None = None,
) -> DataFrame:
    """Add ``verdict`` (the first failed check, or ``accepted``) and, if accepted, ``title_id``.

    If ``business_rules`` is false, future dates and negative amounts are allowed. ``strangers`` is
    an optional precomputed result of ``find_unknown_companies`` for these postings.
    """
    checks = {
        "bad_side": has_invalid_side(),
        "missing_value": has_missing_value(),
        **unknown_reference_checks(),
    }
    if business_rules:
        checks["future_date"] = F.col("target_date") > date_of("received_at")
        checks["negative_amount"] = F.col("amount") < 0
    validated = with_references(postings, ledger, strangers).withColumn(
        "fault", first_matching_name(checks)
    )
    return validated.select(
        *postings.columns,
        F.coalesce("fault", F.lit(ACCEPTED)).alias("verdict"),
        F.when(F.col("fault").isNull(), F.col("title_id")).alias("title_id"),
    )


def aggregate_postings_to_items(
    accepted_postings: DataFrame, last_id: int = 0
) -> DataFrame:
    """Aggregate postings into one item per report, size and unit price, and assign new ids.

    ``item_id`` starts at ``last_id + 1``. ``report_id`` is the report's lowest ``item_id``, which
    avoids a second numbering pass. ``overflow`` lists the sums that do not fit the ledger's column
    types, and is empty for an item that can be booked.
    """
    report_key = ["side", *BUSINESS_KEY]
    price = null_to_zero("unit_price").cast(PRICE).alias("unit_price")
    items = accepted_postings.groupBy(*report_key, "size", price).agg(
        F.count("*").alias("posting_count"),
        sum_or_zero("quantity").alias("quantity"),
        total("amount").alias("amount"),
    )
    numbered = number_rows(items, "item_id").withColumn(
        "item_id", F.col("item_id") + last_id
    )
    report_ids = numbered.groupBy(*report_key).agg(F.min("item_id").alias("report_id"))
    overflow_checks = {
        name: F.col(name).try_cast(ITEM_SCHEMA[name].dataType).isNull()
        for name in SUM_COLUMNS
    }
    return numbered.join(add_stage_boundary(report_ids), report_key).select(
        *items.columns,
        "report_id",
        "item_id",
        all_matching_names(overflow_checks).alias("overflow"),
    )


def build_book_from_items(items: DataFrame, side: str, load_time: datetime) -> Book:
    """Build one side's reports and items from the output of ``aggregate_postings_to_items``.

    ``created_at`` and ``updated_at`` are set to ``load_time``.
    """
    load_ts = timestamp_ntz_lit(load_time)
    side_items = items.where(is_side(side)).withColumns(
        {"price": F.col("unit_price"), "created_at": load_ts, "updated_at": load_ts}
    )
    reports = side_items.where("item_id = report_id").select(REPORT_SCHEMA.names)
    typed_cols = [F.col(field.name).cast(field.dataType) for field in ITEM_SCHEMA]
    return Book(
        side,
        reports,
        side_items.where("overflow = ''").select(*typed_cols, *ORG_DAY_KEY),
    )


def posting_hour() -> Column:
    """Return ``posted_at`` truncated to the hour, falling back to ``received_at`` if it is null."""
    return hour_start(F.coalesce("posted_at", "received_at"))


def compute_posting_totals(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum countable postings per key into ``posting_count``, ``sales_amount``, ``cost_amount``."""
    posting_count = F.count("*").alias("posting_count")
    return (
        with_amount_parts(postings)
        .groupBy(*keys)
        .agg(posting_count, *sum_amounts_by_side())
    )


def outlier_notices(
    postings: DataFrame, ledger: Ledger, threshold: int = ABNORMAL_AMOUNT
) -> DataFrame:
    """Return the distinct postings with an abnormal amount, with org names where available."""
    outliers = postings.where(is_abnormal(limit=threshold)).distinct()
    with_warehouse = outliers.join(ledger.warehouses, "warehouse_base_id", "left")
    return with_warehouse.join(ledger.companies, "company_id", "left").select(
        "posting_id",
        abnormal_reason().alias("reason"),
        "side",
        *NAMES,
        "target_date",
        "amount",
        "received_at",
    )


def arrival_hours(postings: DataFrame) -> DataFrame:
    """Return ``first_arrival`` and ``last_arrival`` per company and clock hour.

    Duplicates do not affect the result. Reported gaps are longer than an hour, so only these two
    timestamps can start or end one. This reduces a high-volume company to 24 rows per day before
    the shuffle.
    """
    arrivals = postings.dropna(subset=["company_id"]).select(
        "company_id",
        hour_start("received_at").alias("hour_start"),
        F.col("received_at").alias("first_arrival"),
        F.col("received_at").alias("last_arrival"),
    )
    return merge_arrival_hours(arrivals)


def merge_arrival_hours(hourly_arrivals: DataFrame) -> DataFrame:
    """Merge rows of ``arrival_hours`` that have the same company and hour."""
    return hourly_arrivals.groupBy(*COMPANY_HOUR_KEY).agg(
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def with_previous_arrival(hourly_arrivals: DataFrame) -> DataFrame:
    """Add ``previous_arrival``, the company's last arrival before each hour."""
    window = Window.partitionBy("company_id").orderBy("hour_start")
    return hourly_arrivals.withColumn(
        "previous_arrival", F.lag("last_arrival").over(window)
    )


def silences(hourly_arrivals: DataFrame) -> DataFrame:
    """Return the gaps between arrivals that reach the delay warning threshold.

    Expects the output of ``with_previous_arrival``.
    """
    thresholds = QUALITY_LIMITS["delay"]
    start = F.col("previous_arrival")
    end = F.col("first_arrival")
    hours_fraction = (seconds_between(start, end), F.lit(SECONDS_PER_HOUR))
    return hourly_arrivals.where(
        end - start >= timedelta(hours=thresholds.warning)
    ).select(
        "company_id",
        start.alias("silence_start"),
        end.alias("silence_end"),
        safe_divide(*hours_fraction).alias("silence_hours"),
        quality_status(*hours_fraction, thresholds).alias("severity"),
    )

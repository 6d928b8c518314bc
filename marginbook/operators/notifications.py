"""Format results as chat messages: outbox rows with a ``message_key`` and a JSON ``payload``.

Keys are derived from the message's subject, so the same notification always has the same key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions import ColumnLike, wording
from marginbook.functions.grades import AlertThresholds
from marginbook.functions.text import (
    NOT_AVAILABLE,
    format_margin_percent,
    org_label,
    round_to_yen,
    yen_rounded,
    yen_suffixed,
)
from marginbook.operators.profit import (
    AMOUNT_COLUMNS,
    NAMES,
    sum_sales_and_cost,
    with_profit,
)
from marginbook.operators.ranking import get_top_orgs
from marginbook.operators.trends import compute_overall_stats
from marginbook.periods import Period
from marginbook.sources.schemas import ORG_KEY

MAX_DISPLAYED_DAYS = 10
ATTACHMENTS_SCHEMA = (
    "attachments array<struct<fields: array<struct<title: string, value: string>>>>"
)


def _field(title: Column | str, value: Column | str, short: bool = True) -> Column:
    value = F.coalesce(F.lit(value).cast("string"), F.lit(NOT_AVAILABLE))
    return F.struct(
        F.lit(title).alias("title"), value.alias("value"), F.lit(short).alias("short")
    )


def _attachment(color: Column | str, title: str, fields: Column) -> Column:
    return F.struct(
        F.lit(color).alias("color"), F.lit(title).alias("title"), fields.alias("fields")
    )


def _section(template: str, *values: ColumnLike) -> Column:
    text = F.struct(
        F.lit("mrkdwn").alias("type"), F.format_string(template, *values).alias("text")
    )
    return F.struct(F.lit("section").alias("type"), text.alias("text"))


def _outbox_columns(
    key_parts: list[Column | str], text: Column | str, **content: Column
) -> list[Column]:
    """Build the ``message_key`` and ``payload`` columns. ``to_json`` omits null fields."""
    body = F.struct(
        F.lit(text).alias("text"), *[col.alias(name) for name, col in content.items()]
    )
    message_key = F.concat_ws("/", *[F.lit(part).cast("string") for part in key_parts])
    return [message_key.alias("message_key"), F.to_json(body).alias("payload")]


def _with_grade_style(
    df: DataFrame, grade_col: str, styles: dict[str, wording.MessageStyle]
) -> DataFrame:
    """Add the ``color``, ``icon`` and ``phrase`` of each row's grade."""
    position = F.array_position(F.lit(list(styles)), F.col(grade_col)).cast("int")
    style_fields = zip(wording.MessageStyle._fields, zip(*styles.values()))
    return df.withColumns(
        {
            name: F.element_at(F.lit(list(values)), position)
            for name, values in style_fields
        }
    )


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(sep=" ", timespec="seconds")


def explode_message_fields(messages: DataFrame) -> DataFrame:
    """Explode payloads into one row per attachment and field, both numbered from 1."""
    attachments = F.from_json("payload", ATTACHMENTS_SCHEMA)["attachments"]
    return (
        messages.select(F.posexplode(attachments).alias("attachment_no", "attachment"))
        .select(
            "attachment_no",
            F.posexplode("attachment.fields").alias("field_no", "field"),
        )
        .selectExpr(
            "attachment_no + 1 AS attachment_no", "field_no + 1 AS field_no", "field.*"
        )
    )


def trend_digest_key(period: Period) -> str:
    """Return the message key of a period's trend digest."""
    return f"trend/{period.start}/{period.end}"


def trend_digest(
    stats: DataFrame, period: Period, run_time: datetime, top_n: int = 3
) -> DataFrame:
    """Build one message with overall statistics and, if there are several orgs, the top N."""

    def format_profit_with_date(prefix: str) -> Column:
        day = F.date_format(f"{prefix}_date", "MM/dd")
        return F.format_string("%s (%s)", yen_suffixed(f"{prefix}_profit"), day)

    fields = F.array(
        _field(wording.TOTAL_PROFIT, yen_suffixed("total_profit")),
        _field(
            wording.MEAN_PROFIT,
            yen_suffixed("total_profit", F.col("org_count") * period.days),
        ),
        _field(wording.MAX_PROFIT, format_profit_with_date("max")),
        _field(wording.MIN_PROFIT, format_profit_with_date("min")),
        _field(wording.ORG_COUNT, F.col("org_count")),
        _field(wording.RUN_TIME, _format_timestamp(run_time)),
    )
    rank_field = _field(
        F.format_string(wording.RANK_LABEL, "profit_rank"),
        F.concat_ws(": ", "org_label", yen_suffixed("total_profit")),
        short=False,
    )
    rank_fields = F.sort_array(
        F.collect_list(F.struct("profit_rank", rank_field.alias("place")))
    )["place"]
    overall = _attachment("good", wording.STATISTICS, fields)
    ranking = _attachment(
        "warning",
        wording.RANKING % top_n,
        get_top_orgs(stats, top_n).agg(rank_fields).scalar(),
    )
    attachments = F.array_compact(
        F.array(overall, F.when(F.col("org_count") > 1, ranking))
    )
    text = wording.TREND_HEADLINE % period.days
    return compute_overall_stats(stats).select(
        *_outbox_columns([trend_digest_key(period)], text, attachments=attachments)
    )


def period_digests(series: DataFrame, period: Period) -> DataFrame:
    """Format the totals and most recent days of each org or scope as text.

    ``series`` must be gap-filled and include company and warehouse names.
    """
    line = F.format_string(
        wording.DAY_LINE,
        F.date_format("target_date", "MM-dd"),
        *[round_to_yen(amount).cast("string") for amount in AMOUNT_COLUMNS],
        format_margin_percent("profit_amount", "sales_amount", places=2),
    )
    is_displayed = Period.last_days(period.end, MAX_DISPLAYED_DAYS).contains()
    daily = series.withColumn(
        "day", F.when(is_displayed, F.struct("target_date", line.alias("line")))
    )
    lines = F.array_join(F.sort_array(F.collect_list("day"))["line"], "\n")
    org_totals = daily.groupBy(*ORG_KEY, *NAMES).agg(
        *sum_sales_and_cost(), lines.alias("daily_lines")
    )
    return with_profit(org_totals).select(
        *ORG_KEY,
        *NAMES,
        yen_rounded("sales_amount").alias("sales_text"),
        yen_rounded("cost_amount").alias("cost_text"),
        yen_rounded("profit_amount").alias("profit_text"),
        format_margin_percent("profit_amount", "sales_amount", places=2).alias(
            "margin_text"
        ),
        "daily_lines",
    )


def build_period_messages(digests: DataFrame, period: Period) -> DataFrame:
    """Build one message per row of ``period_digests``."""
    date_range = (period.start, period.end)
    headings = wording.DAY_LINE % wording.DAY_HEADINGS
    blocks = F.array(
        _section(wording.PERIOD_SECTION % date_range),
        _section(wording.ORG_SECTION, *NAMES),
        F.struct(F.lit("divider").alias("type"), F.lit(None).alias("text")),
        _section(
            wording.TOTALS_SECTION,
            "sales_text",
            "cost_text",
            "profit_text",
            "margin_text",
        ),
        _section(
            wording.DAYS_SECTION,
            F.lit(MAX_DISPLAYED_DAYS),
            F.lit(headings),
            "daily_lines",
        ),
    )
    key_parts = [f"period/{period.start}/{period.end}", *map(F.col, ORG_KEY)]
    return digests.select(
        *_outbox_columns(key_parts, wording.PERIOD_HEADLINE % date_range, blocks=blocks)
    )


def build_alert_messages(
    grades: DataFrame, key_cols: list[str], thresholds: AlertThresholds
) -> DataFrame:
    """Build one message per graded row. ``key_cols`` form its key and are listed as fields."""
    fields = F.array(
        *[_field(name, F.col(name)) for name in key_cols],
        _field(wording.ALERT_LEVEL, F.col("alert_level")),
        _field(wording.MEAN_PROFIT, yen_suffixed("avg_profit")),
        _field(wording.MIN_PROFIT, yen_suffixed("min_profit")),
        _field(wording.WARNING_LIMIT, yen_suffixed(F.lit(thresholds.warning_mean))),
        _field(wording.CRITICAL_LIMIT, yen_suffixed(F.lit(thresholds.critical_mean))),
    )
    return _with_grade_style(grades, "alert_level", wording.ALERT_STYLES).select(
        *_outbox_columns(
            ["alert", *map(F.col, key_cols)],
            F.concat_ws(" ", "icon", "phrase"),
            attachments=F.array(
                _attachment(F.col("color"), wording.ALERT_DETAILS, fields)
            ),
        )
    )


def build_delay_messages(checks: DataFrame, hours: int) -> DataFrame:
    """Build one warning per ``check_time``, reporting that no data arrived for ``hours`` hours."""
    fields = F.array(_field(wording.CHECK_TIME, F.col("check_time")))
    return checks.select(
        *_outbox_columns(
            ["delay", F.col("check_time")],
            wording.DELAY_HEADLINE % hours,
            attachments=F.array(_attachment("warning", wording.DELAY_DETAILS, fields)),
        )
    )


def build_weekly_messages(comparison: DataFrame) -> DataFrame:
    """Build one message per week of a ``weekly_comparison``."""
    percent_text = F.concat(F.format_number("change_pct", 1), F.lit("%"))
    change_text = F.coalesce(percent_text, F.lit(NOT_AVAILABLE))
    fields = F.array(
        _field(wording.WEEK_MEAN, yen_suffixed("current_avg")),
        _field(wording.WEEK_CHANGE, F.format_string("%s (%s)", change_text, "phrase")),
        _field(wording.WEEK_TOTAL, yen_suffixed("current_total")),
    )
    return _with_grade_style(comparison, "verdict", wording.VERDICT_STYLES).select(
        *_outbox_columns(
            ["weekly", F.col("run_date")],
            F.format_string(wording.WEEK_HEADLINE, "icon", "iso_week"),
            attachments=F.array(
                _attachment(F.col("color"), wording.WEEK_COMPARISON, fields)
            ),
        )
    )


def build_run_messages(summaries: DataFrame) -> DataFrame:
    """Build one message per scheduled run in ``run_summaries``."""
    fields = F.array(
        _field(wording.TOTAL_PROFIT, yen_suffixed("total_profit")),
        _field(
            wording.MEAN_PROFIT,
            yen_suffixed("total_profit", F.col("org_count") * F.col("period_days")),
        ),
        _field(wording.MAX_PROFIT, yen_suffixed("max_profit")),
        _field(wording.MIN_PROFIT, yen_suffixed("min_profit")),
        _field(wording.ORG_COUNT, F.col("org_count")),
        _field(wording.RUN_DATE, F.col("run_date")),
    )
    return _with_grade_style(summaries, "status", wording.RUN_STYLES).select(
        *_outbox_columns(
            ["summary", F.col("run_date"), F.col("period_days")],
            F.format_string(wording.RUN_HEADLINE, "icon", "phrase", "period_days"),
            attachments=F.array(
                _attachment(F.col("color"), wording.STATISTICS, fields)
            ),
        )
    )


def build_outlier_messages(outliers: DataFrame) -> DataFrame:
    """Build one message per posting with an abnormal amount."""
    values = [
        org_label(),
        F.col("target_date"),
        yen_suffixed("amount"),
        F.col("reason"),
    ]
    fields = F.array(*map(_field, wording.OUTLIER_FIELDS, values))
    return outliers.select(
        *_outbox_columns(
            ["outlier", F.col("posting_id")],
            F.format_string(wording.OUTLIER_HEADLINE, "posting_id"),
            attachments=F.array(
                _attachment("warning", wording.OUTLIER_DETAILS, fields)
            ),
        )
    )


def build_error_message(
    spark: SparkSession, subject: str, error: Exception, failed_at: datetime
) -> DataFrame:
    """Build one message reporting that processing of ``subject`` failed."""
    cause = f"{type(error).__name__}: {error}".splitlines()[0]
    fields = F.array(
        *map(
            _field, wording.ERROR_FIELDS, [subject, cause, _format_timestamp(failed_at)]
        )
    )
    attachments = F.array(_attachment("danger", wording.ERROR_DETAILS, fields))
    return spark.range(1, numPartitions=1).select(
        *_outbox_columns(
            ["error", subject], wording.ERROR_HEADLINE, attachments=attachments
        )
    )

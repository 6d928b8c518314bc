"""Tests for notification payloads and idempotent writes to the outbox."""

import json

import pytest
from pyspark.errors import AnalysisException

from marginbook import Store
from marginbook.functions.grades import AlertThresholds
from marginbook.jobs import notifications as jobs
from marginbook.operators import alerts
from marginbook.sources.outbox import OUTBOX
from tests.compare import collect_sorted_rows
from tests.tables import Report, january


@pytest.fixture
def outbox(spark, target):
    """Return a function that reads the target's outbox payloads, indexed by message key."""

    def read_messages() -> dict[str, dict]:
        rows = collect_sorted_rows(Store(spark, target).read(OUTBOX))
        assert len(rows) == len(dict(rows)), "a message was queued twice"
        return {key: json.loads(payload) for key, payload in rows}

    return read_messages


def fields(message: dict, attachment_index: int = 0) -> dict[str, str]:
    return {
        field["title"]: field["value"]
        for field in message["attachments"][attachment_index]["fields"]
    }


def test_trend_digest_is_queued_once_with_expected_fields(
    spark, worked_dir, target, outbox
):
    for run_time in ("2024-01-04 08:00:00", "2024-01-04 09:00:00"):
        jobs.queue_trend_digest(spark, worked_dir, target, "2024-01-04", 4, run_time)
    (message,) = outbox().values()
    assert "過去4日間" in message["text"]
    assert fields(message) == {
        "合計粗利": "1,261円",
        "平均粗利": "105円",
        "最大粗利": "1,234円 (01/04)",
        "最小粗利": "-123円 (01/02)",
        "対象組織数": "3",
        "実行日時": "2024-01-04 08:00:00",
    }
    assert fields(message, 1)["3位"] == "Birch - North: -123円"
    assert set(message["attachments"][0]) == {"color", "title", "fields"}


def test_trend_digest_omits_ranking_for_single_org(spark, worked_dir, target, outbox):
    jobs.queue_trend_digest(spark, worked_dir, target, "2024-01-01", days=1)
    (message,) = outbox().values()
    assert len(message["attachments"]) == 1


def test_period_digests_include_period_and_org(spark, worked_dir, target, outbox):
    for _ in range(2):
        jobs.queue_period_digests(spark, worked_dir, target, "2024-01-01", "2024-01-04")
    messages = outbox()
    assert len(messages) == 3
    heading, org, divider, totals, days = messages["period/2024-01-01/2024-01-04/1/1"][
        "blocks"
    ]
    assert "2024-01-01 ~ 2024-01-04" in heading["text"]["text"]
    assert org["text"]["text"] == "*会社:* Alder\n*倉庫:* North"
    assert divider == {"type": "divider"}
    assert "粗利率: 62.50%" in totals["text"]["text"]
    assert (
        "\n01-01               150           60           90   60.00%\n"
        in days["text"]["text"]
    )


def test_profit_alerts_use_custom_thresholds(spark, source_of, target, outbox):
    source = source_of(
        [Report("sales", (1, 1), january(day), [70]) for day in range(1, 8)]
    )
    for _ in range(2):
        alert_log_df = jobs.check_profit_alerts(
            spark, source, target, "2024-01-07", AlertThresholds(20, 60, 70)
        )
    levels = [
        level
        for _, level in collect_sorted_rows(alert_log_df, "check_date", "alert_level")
    ]
    assert levels == ["CRITICAL", *["WARNING"] * 4, "INFO", "NORMAL"]
    messages = outbox()
    assert len(messages) == 6
    assert messages["alert/2024-01-01/CRITICAL"]["attachments"][0]["color"] == "danger"


def test_weekly_comparison_is_queued_once_per_week(spark, source_of, target, outbox):
    source = source_of(
        [Report("sales", (1, 1), january(day), [700 + day]) for day in (2, 9)]
    )
    jobs.compare_weeks(spark, source, target, "2024-01-01", "2024-01-08")
    jobs.compare_weeks(spark, source, target, "2024-01-08", "2024-01-15")
    change_rates = [fields(message)["変化率"] for message in outbox().values()]
    assert change_rates == ["N/A (データ不足)", "N/A (データ不足)", "1.0% (改善)"]


def test_summaries_keep_completed_runs_and_resume_after_failure(
    spark, worked_dir, target, outbox, monkeypatch
):
    original_run_summaries = alerts.run_summaries
    requested_runs = []

    def fail_on_january_3(daily_df, runs, thresholds):
        if any(run.run_date == january(3) for run in runs):
            raise OSError("made to fail")
        return original_run_summaries(daily_df, runs, thresholds)

    def record_runs(daily_df, runs, thresholds):
        requested_runs.extend(run.name for run in runs)
        return original_run_summaries(daily_df, runs, thresholds)

    monkeypatch.setattr(alerts, "run_summaries", fail_on_january_3)
    with pytest.raises(OSError, match="made to fail"):
        jobs.run_due_summaries(spark, worked_dir, target, "2023-12-29", "2024-01-04")
    assert Store(spark, target).read(jobs.RUN_SUMMARIES).count() == 4
    assert "made to fail" in fields(outbox()["error/2024-01-03/7"])["エラー内容"]

    monkeypatch.setattr(alerts, "run_summaries", record_runs)
    for _ in range(2):
        summaries_df = jobs.run_due_summaries(
            spark, worked_dir, target, "2023-12-29", "2024-01-04"
        )
    assert requested_runs == ["2024-01-03/7", "2024-01-04/7"]
    assert [row[-1] for row in collect_sorted_rows(summaries_df)] == [
        "no_data",
        *["warning"] * 5,
    ]
    assert len(outbox()) == 7


@pytest.mark.parametrize("job", [jobs.queue_trend_digest, jobs.check_profit_alerts])
def test_unreadable_ledger_queues_error_notification(
    spark, tmp_path, target, outbox, job
):
    with pytest.raises(AnalysisException):
        job(spark, str(tmp_path / "nowhere"), target, "2024-01-04")
    ((key, message),) = outbox().items()
    assert (
        key.startswith("error/") and "PATH_NOT_FOUND" in fields(message)["エラー内容"]
    )


def test_no_summaries_are_scheduled_on_weekend(spark, worked_dir, target):
    assert jobs.run_due_summaries(
        spark, worked_dir, target, "2024-01-06", "2024-01-07"
    ).isEmpty()


def test_scoped_digest_is_idempotent_and_rejects_unknown_scope(
    spark, worked_dir, target
):
    def queue_digest(**scope):
        jobs.queue_scoped_digest(
            spark, worked_dir, target, "2024-01-01", "2024-01-04", **scope
        )

    with pytest.raises(LookupError, match="unknown company_id: 9"):
        queue_digest(company_id=9)
    assert Store(spark, target).version == 0
    for scope in ({}, {"warehouse_id": 2}, {}):
        queue_digest(**scope)
    messages = collect_sorted_rows(Store(spark, target).read(OUTBOX))
    assert [key[-3:] for key, _ in messages] == ["0/0", "0/2"]
    assert (
        "全社" in messages[0][1]
        and "全倉庫" in messages[0][1]
        and "South" in messages[1][1]
    )

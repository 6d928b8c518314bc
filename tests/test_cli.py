"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from marginbook import Store, open_ledger, work_area
from marginbook.cli import COMMANDS, main
from marginbook.frames import run_concurrently, materialize
from marginbook.plans.catalog import all_queries
from marginbook.sources.store import overwrite_table
from tests.compare import collect_sorted_rows
from tests.tables import Report, change, make_posting


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and output."""

    def run_command(command: str, **options) -> tuple[int, str]:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*command.split(), *flags]), "".join(capsys.readouterr())

    return run_command


@pytest.mark.parametrize("command", ["", *COMMANDS])
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command.split(), "--help"])
    assert exc_info.value.code == 0 and "usage: marginbook" in capsys.readouterr().out


def test_report_can_be_written_listed_and_shown(run, worked_dir, target):
    command = "trend-report --today 2024-01-04 --days 4 --summary-only --show 0"
    assert run(command, source=worked_dir, target=target) == (0, "")
    assert run("folders", target=target)[1].startswith("trend_stats\tfile:")
    assert "308.625" in run("show", target=target, table="trend_stats")[1]


def test_result_can_be_saved_and_charted(run, spark, worked_dir, target, tmp_path):
    command = "trend-report --today 2024-01-04 --chart-size 10 5"
    run(command, source=worked_dir, target=target, save=tmp_path / "saved")
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 3
    points_df = Store(spark, target).read("trend_points")
    assert tuple(points_df.selectExpr("max(x_pos)", "max(y_pos)").first()) == (9, 3)


def test_docs_list_every_command_and_query():
    root = Path(__file__).parents[1]
    for filename, names in {"README.md": COMMANDS, "QUERIES.md": all_queries()}.items():
        text = (root / filename).read_text("utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []


def test_invalid_input_exits_with_error_message(run, worked_dir, target):
    command = "period-report --start 2024-01-01 --end 2024-01-04"
    exit_code, output = run(command, source=worked_dir, target=target, company_id=9)
    assert (exit_code, output) == (
        1,
        "marginbook period-report: unknown company_id: 9\n",
    )
    assert run("query", name="nothing", source=worked_dir)[0] == 1
    assert run(command, source=f"{worked_dir}/nowhere", target=target)[0] == 1


def test_show_preserves_file_order(run, spark, target):
    small_file_first_df = spark.range(5000, numPartitions=2).where("id > 2497")
    overwrite_table(small_file_first_df, target, "numbers")
    assert "|2498|\n|2499|\n|2500|" in run("show", target=target, table="numbers")[1]


def test_nested_config_fields_are_exposed_as_options(run, worked_dir, target):
    thresholds = {"critical_mean": "-9.5", "warning_mean": -9, "daily_minimum": -999}
    _, output = run(
        "check-alerts --today 2024-01-01",
        source=worked_dir,
        target=target,
        **thresholds,
    )
    assert "NORMAL" in output


def test_dataframe_arguments_accept_paths(run, worked_dir, target):
    command = "store-by-range --table reports --bounds 2024-01-02 2024-01-03"
    _, output = run(
        command, rows=f"{worked_dir}/cost_daily_reports.parquet", target=target
    )
    assert "p20240101" in output


def test_command_persists_result_and_cleans_up_checkpoints(
    run, spark, source_of, target
):
    reports = [Report("sales", (1, 1), "2024-01-01", [10])]
    source = source_of(reports, sales_item_changes=[change(1, 1, 1, 25)])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    assert "25.000" in run("refresh-profit", source=source, target=target)[1]
    assert run("merge-changes", source=source, target=target)[0] == 0
    assert set(checkpoint_dir.glob("*")) == paths_before
    assert collect_sorted_rows(open_ledger(spark, target).sales.items, "amount") == [
        (25,)
    ]


def test_failed_run_cleans_up_only_its_own_threads_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(3), "earlier")
    paths_before = set(checkpoint_dir.glob("*"))
    with pytest.raises(InterruptedError), work_area(spark):
        run_concurrently(
            spark, lambda size: materialize(spark.range(size), "part"), [1, 2]
        )
        [work_dir] = set(checkpoint_dir.glob("*")) - paths_before
        assert len(list(work_dir.glob("part-*"))) == 2
        raise InterruptedError
    assert set(checkpoint_dir.glob("*")) == paths_before and existing_df.count() == 3


def test_stream_processes_available_data_and_exits(run, source_of, target):
    source = source_of(ledger_postings=[make_posting(1, "2024-01-01", -5)])
    assert run("stream-outliers", source=source, target=target)[0] == 0
    assert "outlier/1" in run("show", target=target, table="outbox")[1]

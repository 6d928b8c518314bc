"""Command-line interface: one subcommand per job, with options generated from its signature."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.frames import work_area
from marginbook.functions.grades import AlertThresholds
from marginbook.jobs import (
    audits,
    backups,
    change_log,
    daily,
    exports,
    flat,
    forecasts,
    ingest,
    loading,
    maintenance,
    nightly,
    notifications,
    reports,
    statements,
)
from marginbook.operators import constraints, lookups
from marginbook.operators.layouts import RetentionPolicy
from marginbook.plans.catalog import run_query
from marginbook.session import build_session
from marginbook.sources.database import Database
from marginbook.sources.lake import StorageLayout
from marginbook.sources.store import Store
from marginbook.streaming import alerts, clock, feed, items, profit
from marginbook.streaming.runner import TriggerConfig


def show_table(
    spark: SparkSession, target: str, table: str, version: int | None = None
) -> DataFrame:
    """Show a table from a store, at the latest or an earlier version."""
    return Store(spark, target, version).read(table)


def list_folders(spark: SparkSession, target: str) -> str:
    """List the current data directories of each table in a store."""
    tables = Store(spark, target).tables
    return "\n".join(
        f"{name}\t{folder}" for name in tables for folder in tables[name].folders
    )


def list_superseded(spark: SparkSession, target: str) -> str:
    """List the directories referenced only by earlier versions of a store. Nothing is deleted."""
    return "\n".join(Store(spark, target).superseded_folders())


COMMANDS: dict[str, Callable[..., Any]] = {
    "title-report": reports.write_title_report,
    "period-report": reports.write_period_report,
    "trend-report": reports.write_trend_report,
    "daily-profit": daily.write_daily_profit,
    "org-usage": reports.write_org_usage,
    "issue-statements": statements.issue_statements,
    "fetch-statements": statements.fetch_statements,
    "export-csv": exports.export_profit_csv,
    "export-json": exports.export_trend_json,
    "export-selected": exports.export_selected_orgs,
    "export-masked": exports.export_masked_profit,
    "trend-digest": notifications.queue_trend_digest,
    "period-digest": notifications.queue_scoped_digest,
    "period-digests": notifications.queue_period_digests,
    "check-alerts": notifications.check_profit_alerts,
    "compare-weeks": notifications.compare_weeks,
    "due-summaries": notifications.run_due_summaries,
    "daily-audits": audits.run_daily_audits,
    "verify-backup": backups.verify_backup,
    "ingest": ingest.ingest_ledger,
    "describe-lake": ingest.describe_lake,
    "extract-database": ingest.extract_database,
    "load-database": ingest.load_database,
    "extract-increment": ingest.extract_increment,
    "sample-week": loading.populate_sample_week,
    "conform-uploads": loading.conform_uploads,
    "load-uploads": loading.load_uploads,
    "merge-uploads": loading.merge_uploads,
    "nightly-run": nightly.run_nightly,
    "close-postings": loading.close_postings,
    "delete-reports": maintenance.delete_reports,
    "repair-amounts": maintenance.repair_amounts,
    "apply-retention": maintenance.apply_retention,
    "compact": maintenance.compact_table,
    "merge-changes": change_log.merge_item_changes,
    "restore-items": change_log.restore_items,
    "item-history": change_log.write_item_history,
    "refresh-profit": daily.refresh_daily_profit,
    "append-rows": flat.append_rows,
    "store-by-range": flat.store_by_range,
    "read-period": flat.read_period,
    "read-days": flat.read_days,
    "store-for-lookups": flat.store_for_lookups,
    "update-values": flat.update_values,
    "conform-table": constraints.conform_table,
    "lookup-row": lookups.lookup_row,
    "lookup-keys": lookups.lookup_keys,
    "lookup-pairs": lookups.lookup_pairs,
    "train-sales-model": forecasts.train_sales_model,
    "forecast-sales": forecasts.forecast_sales,
    "train-item-profiles": forecasts.train_item_profiles,
    "score-items": forecasts.score_ledger_items,
    "stream-ingest": feed.start_posting_ingest,
    "stream-outliers": feed.start_outlier_notices,
    "stream-silences": feed.start_silence_watch,
    "stream-profit": profit.start_daily_profit,
    "stream-hourly": profit.start_hourly_summary,
    "posted-profit": profit.read_daily_profit,
    "hourly-profit": profit.read_hourly_summary,
    "stream-clock-alerts": clock.start_clock_alerts,
    "stream-alerts": alerts.start_alert_monitor,
    "stream-weekly-alerts": alerts.start_weekly_alerts,
    "stream-items": items.start_item_upsert,
    "query": run_query,
    "show": show_table,
    "folders": list_folders,
    "superseded": list_superseded,
}

PARQUET_TYPES = ("DataFrame", "Pairs")
# argparse keyword arguments by type annotation. Unlisted types are parsed as strings.
ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "DateLike": {"metavar": "YYYY-MM-DD"},
    **dict.fromkeys(("MomentLike", "Clock"), {"metavar": "YYYY-MM-DDThh:mm:ss"}),
    "Ids": {"type": int, "nargs": "+", "metavar": "ID"},
    "tuple[int, int]": {"type": int, "nargs": 2, "metavar": ("WIDTH", "HEIGHT")},
    "Sequence[DateLike]": {"nargs": "+", "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
    **dict.fromkeys(PARQUET_TYPES, {"metavar": "PARQUET_PATH"}),
}
# Config classes that expand to one option per field, mapped to their field types.
SETTING_TYPES = {
    AlertThresholds: (Decimal, Decimal, Decimal),
    RetentionPolicy: (int, int, int),
    TriggerConfig: (str, int),
    StorageLayout: (int, int, int),
    clock.Schedule: (int, int, str),
}


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: Any, **kwargs: Any
) -> None:
    if default is inspect.Parameter.empty:
        parser.add_argument(_to_flag(name), required=True, **kwargs)
    else:
        help_text = None if default is None else "default: %(default)s"
        parser.add_argument(_to_flag(name), default=default, help=help_text, **kwargs)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    type_name = parameter.annotation.partition(" | ")[0]
    default = parameter.default
    if type_name == "Database":
        parser.add_argument("--url", required=True, help="JDBC URL")
        parser.add_argument(
            "--options-file", help="JSON object of JDBC options, such as credentials"
        )
        _add_option(parser, "connections", Database.connections, type=int)
    elif type(default) in SETTING_TYPES:
        for name, value, value_type in zip(
            default._fields, default, SETTING_TYPES[type(default)]
        ):
            _add_option(parser, name, value, type=value_type)
    elif type_name != "SparkSession":
        _add_option(
            parser,
            parameter.name,
            default,
            **ARGPARSE_KWARGS_BY_TYPE.get(type_name, {}),
        )


def _resolve_argument(
    parameter: inspect.Parameter, args: argparse.Namespace, spark: SparkSession
) -> Any:
    config_cls = type(parameter.default)
    if parameter.annotation == "SparkSession":
        return spark
    if parameter.annotation == "Database":
        jdbc_options = (
            json.loads(Path(args.options_file).read_text()) if args.options_file else {}
        )
        return Database(args.url, jdbc_options, args.connections)
    if config_cls in SETTING_TYPES:
        return config_cls(*[getattr(args, name) for name in config_cls._fields])
    value = getattr(args, parameter.name)
    return spark.read.parquet(value) if parameter.annotation in PARQUET_TYPES else value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "marginbook", description="Sales, cost and profit jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            _add_parameter(subparser, parameter)
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print (default: 20)"
            )
            subparser.add_argument(
                "--save", help="a new folder for the whole result, as Parquet"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if the job rejected its input."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with work_area(spark):
        return _run_job(COMMANDS[args.command], args, spark)


def _run_job(
    job: Callable[..., Any], args: argparse.Namespace, spark: SparkSession
) -> int:
    parameters = inspect.signature(job).parameters.values()
    try:
        result = job(
            *[_resolve_argument(parameter, args, spark) for parameter in parameters]
        )
    except (ValueError, LookupError, AnalysisException) as error:
        print(f"marginbook {args.command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        _output_result(result, args)
    else:
        print(result)
    return 0


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    if not args.show:
        return
    # Spark scans files in size order, so sort by file name to restore a stored report's row order.
    if (
        "target" in args
        and len({file.rpartition("/")[0] for file in result_df.inputFiles()}) == 1
    ):
        sort_key = F.struct(
            F.input_file_name(),
            F.input_file_block_start(),
            F.monotonically_increasing_id(),
        )
        result_df = (
            result_df.withColumn("_place", sort_key).orderBy("_place").drop("_place")
        )
    result_df.show(args.show, truncate=False)

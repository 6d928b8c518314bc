"""Tests that read exported files the way downstream consumers do."""

import csv
import json
from decimal import Decimal
from pathlib import Path

from marginbook.jobs import exports
from tests.awkward import COMPANY_NAMES
from tests.compare import collect_sorted_rows
from tests.tables import Report

HEADER = (
    "Company ID,Company Name,Warehouse ID,Warehouse Name,Target Date,"
    "Sales Amount,Cost Amount,Profit Amount,Profit Margin (%)"
)


def test_csv_export_is_sorted_and_round_trips_special_characters(
    spark, source_of, target
):
    # Synthetic names that incorrect CSV quoting, escaping or parsing would corrupt.
    names = [*COMPANY_NAMES, "\r", "a\rb", " ", '"', "\\", "null", "#", "x\r\n"]
    source = source_of(
        [
            Report("sales", (id_, 1), "2024-01-02", [1234.5])
            for id_ in range(1, len(names) + 1)
        ],
        companies=[(id_, f"C{id_}", name) for id_, name in enumerate(names, 1)],
    )
    exported_df = exports.export_profit_csv(spark, source, target, today="2024-01-04")
    assert [
        name
        for _, name in collect_sorted_rows(exported_df, "company_id", "company_name")
    ] == names

    export_name = "sale_cost_profit_report_2024-01-01_to_2024-01-04"
    (part_file,) = Path(target, f"{export_name}.csv").glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        assert csv_file.readline() == HEADER + "\n"
        rows = list(csv.reader(csv_file, strict=True))
    assert [row[1] for row in rows] == sorted(names)
    assert rows[0][4:] == ["2024-01-02", "1234.500", "0.000", "1234.500", "100.00"]


def test_reexport_overwrites_only_matching_period(spark, worked_dir, source_of, target):
    exports.export_profit_csv(spark, worked_dir, target, end="2024-01-01")
    exports.export_profit_csv(spark, worked_dir, target, "2024-01-02", "2024-01-03")
    reexported_df = exports.export_profit_csv(
        spark, source_of(), target, "2024-01-02", "2024-01-03"
    )
    assert reexported_df.isEmpty()
    export_dirs = sorted(map(str, Path(target).glob("*.csv")))
    assert [spark.read.csv(path, header=True).count() for path in export_dirs] == [1, 0]


def test_new_org_selection_overwrites_csv_and_parquet_outputs(
    spark, worked_dir, target
):
    for company_ids in (None, [2, 99, 2]):
        exports.export_selected_orgs(
            spark, worked_dir, target, "2024-01-01", "2024-01-04", company_ids
        )
    assert (
        collect_sorted_rows(
            spark.read.csv(f"{target}/*.csv", header=True), "Company ID"
        )
        == [("2",)] * 2
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{target}/trend_series.parquet"), "company_id"
        )
        == [(2,)] * 8
    )


def test_json_export_filters_orgs_and_preserves_decimal_precision(
    spark, source_of, target
):
    max_amount = Decimal("9999999999.999")
    reports = [
        Report("sales", org, "2024-01-02", [max_amount] * 9001)
        for org in [(1, 1), (1, 2), (2, 1)]
    ]
    exports.export_trend_json(
        spark, source_of(reports), target, "2024-01-01", "2024-01-02", [1, 3], [2]
    )
    files = Path(target, "profit_trends_2024-01-01_to_2024-01-02.json").glob("part-*")
    (line,) = [line for file in files for line in file.read_text("utf-8").splitlines()]
    document = json.loads(line, parse_float=Decimal)
    assert (document["company_name"], document["warehouse_name"]) == ("Alder", "South")
    daily_sales = [
        (day["target_date"], day["sales_amount"]) for day in document["data"]
    ]
    assert daily_sales == [("2024-01-01", 0), ("2024-01-02", max_amount * 9001)]
    assert document["stats"]["max_date"] == "2024-01-02"

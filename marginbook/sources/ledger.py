"""Access to the ledger: four master tables, plus report and item tables for each side."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.frames import (
    build_pushdown_filter,
    repartition_if_large,
    prefilter_by_keys,
    union_by_name,
)
from marginbook.functions.text import normalize_code
from marginbook.periods import Period
from marginbook.sources.schemas import (
    COMPANIES,
    COST,
    FACT_TABLES,
    ITEM_SCHEMA,
    ITEMS,
    REPORT_SCHEMA,
    REPORTS,
    SALES,
    SIDES,
    TITLES,
    WAREHOUSES,
    stored_column_name,
)

# Partition column of report and item tables that are partitioned by month.
MONTH = "target_month"
# Flag that separates bucketed from unbucketed items in a lake that stores both.
IN_BUCKET = "in_bucket"

# A collection of ids, or a single-column DataFrame of ids.
Ids = Collection[int] | DataFrame


def to_stored_columns(table: str) -> list[Column]:
    """Return the shared report or item columns, aliased to their stored names in ``table``."""
    shared_schema = REPORT_SCHEMA if table in REPORTS.values() else ITEM_SCHEMA
    return [
        F.col(name).alias(stored_column_name(table, name))
        for name in shared_schema.names
    ]


@dataclass(frozen=True)
class Book:
    """One side's reports and items, with the columns of ``REPORT_SCHEMA`` and ``ITEM_SCHEMA``.

    Filters are only guaranteed to apply to the reports. ``narrowed`` means that they may be highly
    selective. A lake also splits its items into ``bucketed`` (bucketed the same way as their
    reports) and ``loose`` (unbucketed).
    """

    side: str
    reports: DataFrame
    items: DataFrame
    narrowed: bool = False
    bucketed: DataFrame | None = None
    loose: DataFrame | None = None

    @property
    def dealt_reports(self) -> DataFrame:
        """The reports, repartitioned if large to keep join tasks small, unless already bucketed."""
        return (
            repartition_if_large(self.reports, "report_id")
            if self.bucketed is None
            else self.reports
        )

    @property
    def likely_items(self) -> DataFrame:
        """The reports' items, prefiltered before any shuffle. May include false positives."""
        return union_by_name(self.item_parts)

    @property
    def item_parts(self) -> list[DataFrame]:
        """``likely_items`` in parts to join separately, so that bucketed items avoid a shuffle."""
        unbucketed_df = self.items if self.bucketed is None else self.loose
        if unbucketed_df is not None and self.narrowed:
            unbucketed_df = prefilter_by_keys(unbucketed_df, self.reports, "report_id")
        return [part for part in (self.bucketed, unbucketed_df) if part is not None]


class Ledger:
    """The eight ledger tables, each loaded lazily by ``read_fn(table_name)``.

    Filters apply to the reports, and reach the items through the join with their report. Items
    that include their report's org and date columns, as in a lake, are also filtered directly.
    """

    def __init__(
        self, read_fn: Callable[[str], DataFrame], narrowed: bool = False
    ) -> None:
        self._read = cache(read_fn)
        self._narrowed = narrowed

    def table(self, name: str) -> DataFrame:
        """Return a table with its stored column names."""
        return self._read(name)

    def row_count(self, name: str) -> DataFrame:
        """Return a single-row DataFrame with the table's ``row_count``."""
        return self.table(name).agg(F.count("*").alias("row_count"))

    @property
    def companies(self) -> DataFrame:
        """The company master, as ``company_id`` and ``company_name``."""
        return self.table(COMPANIES).selectExpr(
            "id AS company_id", "name AS company_name"
        )

    @property
    def warehouses(self) -> DataFrame:
        """The warehouse master, as ``warehouse_base_id`` and ``warehouse_name``."""
        master_df = self.table(WAREHOUSES)
        return master_df.selectExpr("id AS warehouse_base_id", "name AS warehouse_name")

    def titles(self, side: str) -> DataFrame:
        """Return one side's ``title_id`` and ``title_code``. Only codes match across sides."""
        return self.table(TITLES[side]).selectExpr(
            "id AS title_id", "code AS title_code"
        )

    def book(self, side: str) -> Book:
        """Return one side's reports and items."""

        def select_shared_columns(
            df: DataFrame, table: str, names: list[str]
        ) -> DataFrame:
            return df.selectExpr(
                *[f"{stored_column_name(table, name)} AS {name}" for name in names]
            )

        items_df, parts = self.table(ITEMS[side]), {}
        if IN_BUCKET in items_df.columns:
            parts = {
                "bucketed": items_df.where(IN_BUCKET),
                "loose": items_df.where(f"NOT {IN_BUCKET}"),
            }
        return Book(
            side,
            select_shared_columns(
                self.table(REPORTS[side]), REPORTS[side], REPORT_SCHEMA.names
            ),
            select_shared_columns(items_df, ITEMS[side], ITEM_SCHEMA.names),
            self._narrowed,
            **{
                name: select_shared_columns(df, ITEMS[side], ITEM_SCHEMA.names)
                for name, df in parts.items()
            },
        )

    @property
    def sales(self) -> Book:
        """The sales book: amounts billed to companies."""
        return self.book(SALES)

    @property
    def cost(self) -> Book:
        """The cost book: costs incurred for the work."""
        return self.book(COST)

    def both_sides(self, transform: Callable[[Book], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each book and union the results with a leading ``side`` column."""
        return union_by_name(
            transform(self.book(side)).selectExpr(f"'{side}' AS side", "*")
            for side in SIDES
        )

    def where(self, condition: Column) -> Ledger:
        """Filter reports by a condition on company, warehouse or date."""
        return self._with_reports(lambda side, reports_df: reports_df.where(condition))

    def between(self, period: Period) -> Ledger:
        """Filter reports to a period, pruning month or day partitions where they exist."""

        def read_filtered(name: str) -> DataFrame:
            df = self.table(name)
            if name in FACT_TABLES and MONTH in df.columns:
                start_month, end_month = (
                    day.isoformat()[:7] for day in (period.start, period.end)
                )
                df = df.where(F.col(MONTH).between(start_month, end_month))
            if name in FACT_TABLES and "target_date" in df.columns:
                df = df.where(period.contains())
            return df

        return Ledger(read_filtered, narrowed=True)

    def scoped(
        self, company_ids: Ids | None = None, warehouse_ids: Ids | None = None
    ) -> Ledger:
        """Filter reports to the given companies and warehouses. ``None`` means all.

        Lake files are sorted by org, so selecting a few companies skips most other items.
        """
        ids_by_column = {"company_id": company_ids, "warehouse_base_id": warehouse_ids}
        ids_by_column = {
            column: ids for column, ids in ids_by_column.items() if ids is not None
        }

        @cache
        def build_id_filter(column: str) -> Column | None:
            ids = ids_by_column[column]
            is_dataframe = isinstance(ids, DataFrame)
            return (
                build_pushdown_filter(ids, column)
                if is_dataframe
                else F.col(column).isin(list(ids))
            )

        def read_filtered(name: str) -> DataFrame:
            df = self.table(name)
            for column in (column for column in ids_by_column if column in df.columns):
                if build_id_filter(column) is not None:
                    df = df.where(build_id_filter(column))
                elif name in REPORTS.values():
                    df = df.join(
                        ids_by_column[column].toDF(column), column, "left_semi"
                    )
            return df

        return Ledger(read_filtered, narrowed=True) if ids_by_column else self

    def among(self, report_keys_df: DataFrame) -> Ledger:
        """Filter reports to the ``side`` and ``report_id`` pairs in ``report_keys_df``."""

        def filter_by_id(side: str, reports_df: DataFrame) -> DataFrame:
            ids_df = report_keys_df.where(F.col("side") == side).selectExpr(
                "report_id AS id"
            )
            return reports_df.join(ids_df, "id", "left_semi")

        return self._with_reports(filter_by_id)

    def titled(self, code: str) -> Ledger:
        """Filter reports by account title code, looked up in each side's own title table.

        There are few titles, so this filter alone is not selective enough to justify prefiltering
        items by report id. Items are still prefiltered if a period or scope filter also applies.
        """

        def filter_by_title(side: str, reports_df: DataFrame) -> DataFrame:
            titles_df = self.titles(side).where(normalize_code("title_code") == code)
            title_id = reports_df[stored_column_name(REPORTS[side], "title_id")]
            return reports_df.join(
                titles_df, title_id == titles_df["title_id"], "left_semi"
            )

        return self._with_reports(filter_by_title, self._narrowed)

    def _with_reports(
        self, transform: Callable[[str, DataFrame], DataFrame], narrowed: bool = True
    ) -> Ledger:
        side_by_table = {table: side for side, table in REPORTS.items()}

        def read_transformed(name: str) -> DataFrame:
            df = self.table(name)
            return transform(side_by_table[name], df) if name in side_by_table else df

        return Ledger(read_transformed, narrowed)

"""Master data: listings, reference lookups and cross joins of the master tables."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.frames import broadcast_if_small, add_stage_boundary, union_by_name
from marginbook.functions.money import null_to_zero
from marginbook.functions.text import normalize_code
from marginbook.operators.numbering import number_rows
from marginbook.operators.profit import NAMES, count_daily_reports
from marginbook.sources.ledger import Ledger
from marginbook.sources.schemas import MASTER_TABLES, ORG_KEY, SIDES

OPTIONS_PER_BLOCK = 1024


def _union_masters(ledger: Ledger) -> DataFrame:
    df = union_by_name(
        ledger.table(name).withColumn("table_name", F.lit(name))
        for name in MASTER_TABLES
    )
    return df.select("table_name", "id", "code", "name", "disabled")


def count_master_rows(ledger: Ledger) -> dict[str, int]:
    """Return the row count of each of the four master tables."""
    counts = dict(_union_masters(ledger).groupBy("table_name").count().collect())
    return {name: counts.get(name, 0) for name in MASTER_TABLES}


def list_master_rows(
    ledger: Ledger, row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return all rows of the four master tables; ``list_no`` numbers each table's rows by id.

    Pass the result of ``count_master_rows`` as ``row_counts`` to avoid recomputing it.
    """
    row_counts, table = row_counts or count_master_rows(ledger), F.col("table_name")
    numbered = number_rows(_union_masters(ledger).orderBy(table, "id"), "number")
    table_offset = sum(
        (table > name).cast("bigint") * count for name, count in row_counts.items()
    )
    list_no = (F.col("number") - table_offset).alias("list_no")
    return numbered.select(table, "id", list_no, "code", "name", "disabled")


def find_unknown_companies(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the distinct ``company_id`` values that are missing from the company master."""
    return (
        df.select("company_id")
        .distinct()
        .join(ledger.companies, "company_id", "left_anti")
    )


def with_references(
    df: DataFrame, ledger: Ledger, unknown_companies: DataFrame | None = None
) -> DataFrame:
    """Look up the company, warehouse and per-side title code of unvalidated rows.

    Adds ``title_id`` and the flags read by ``unknown_reference_checks``. The company master is
    large, so each distinct id is looked up once and only the unknown ids are joined back. A cached
    result of ``find_unknown_companies`` can be passed as ``unknown_companies``; if it is small,
    ``df`` is then not shuffled.
    """
    if unknown_companies is None:
        unknown_companies = add_stage_boundary(find_unknown_companies(df, ledger))
    warehouses = ledger.warehouses.select(
        "warehouse_base_id", F.lit(True).alias("warehouse_known")
    )
    return (
        _with_title_id(df, ledger)
        .join(warehouses, "warehouse_base_id", "left")
        .join(
            unknown_companies.withColumn("company_unknown", F.lit(True)),
            "company_id",
            "left",
        )
    )


def _with_title_id(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``title_id`` by matching on side and title code.

    Case- and accent-insensitive matching is slow, so it only applies to codes with no exact match.
    """
    titles = union_by_name(
        ledger.titles(side).withColumn("side", F.lit(side)) for side in SIDES
    )
    normalized_titles = titles.select(
        "side", normalize_code("title_code"), "title_id"
    ).toDF("side", "key", "alike_id")
    return (
        df.join(titles, ["side", "title_code"], "left")
        .withColumn(
            "key",
            normalize_code(F.when(F.col("title_id").isNull(), F.col("title_code"))),
        )
        .join(normalized_titles, ["side", "key"], "left")
        .withColumn("title_id", F.coalesce("title_id", "alike_id"))
        .drop("key", "alike_id")
    )


def unknown_reference_checks() -> dict[str, Column]:
    """Return named failure conditions for the output of ``with_references``.

    A null reference counts as unknown.
    """
    return {
        "unknown_company": F.col("company_id").isNull()
        | F.col("company_unknown").isNotNull(),
        "unknown_warehouse": F.col("warehouse_known").isNull(),
        "unknown_title": F.col("title_id").isNull(),
    }


def has_invalid_side() -> Column:
    """Return whether ``side`` is null or not exactly ``sales`` or ``cost``."""
    return F.col("side").isNull() | ~F.col("side").isin(*SIDES)


def cross_join_options(
    df: DataFrame, options: DataFrame, option_count: int
) -> DataFrame:
    """Cross join ``df`` with the ``option_count`` distinct rows of ``options``.

    Options are hashed into blocks of about a thousand, and each row is equi-joined to every block.
    A few blocks are broadcast; many blocks distribute the join evenly across the cluster.
    """
    num_blocks = max(1, math.ceil(option_count / OPTIONS_PER_BLOCK))
    block_id = F.pmod(F.hash(*options.columns), F.lit(num_blocks)).alias("_block")
    blocks = options.groupBy(block_id).agg(
        F.collect_list(F.struct(*options.columns)).alias("_options")
    )
    replicated = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    joined = replicated.join(broadcast_if_small(blocks, option_count), "_block")
    return joined.select(*df.columns, F.inline("_options"))


def build_org_grid(ledger: Ledger) -> DataFrame:
    """Return every company and warehouse combination, with ids and names."""
    grid = cross_join_options(
        ledger.companies, ledger.warehouses, ledger.warehouses.count()
    )
    return grid.select(*ORG_KEY, *NAMES)


def org_usage(ledger: Ledger) -> DataFrame:
    """Return the org grid with each org's report counts and active date range.

    Unused orgs have zero counts and null dates.
    """
    usage = (
        count_daily_reports(ledger)
        .groupBy(*ORG_KEY)
        .agg(
            F.sum("sales_reports").alias("sales_reports"),
            F.sum("cost_reports").alias("cost_reports"),
            F.count("*").alias("active_days"),
            F.min("target_date").alias("first_date"),
            F.max("target_date").alias("last_date"),
        )
    )
    counts = {
        name: null_to_zero(name)
        for name in ("sales_reports", "cost_reports", "active_days")
    }
    return build_org_grid(ledger).join(usage, ORG_KEY, "left").withColumns(counts)

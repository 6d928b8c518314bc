"""Parquet writer options that enable data skipping for selective reads.

Parquet stores min/max statistics for every column per row group and per page. In a sorted file,
they prune all but the few pages that match a filter on the leading sort column. They do not help
for other columns, so those get a Bloom filter per row group. Spark uses both automatically on read.
"""

from __future__ import annotations

from collections.abc import Iterable

ROWS_PER_ROW_GROUP = 500_000
PAGES_PER_ROW_GROUP = 128
MIN_PAGE_ROWS = 100


def data_skipping_options(
    rows_per_group: int = ROWS_PER_ROW_GROUP, bloom_columns: Iterable[str] = ()
) -> dict[str, str]:
    """Return writer options that limit row group size and add Bloom filters on ``bloom_columns``."""
    if rows_per_group < 1:
        raise ValueError(f"a row group needs at least one row, got {rows_per_group}")
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.page.row.count.limit": max(
            rows_per_group // PAGES_PER_ROW_GROUP, MIN_PAGE_ROWS
        ),
        # Parquet picks the smallest of ten candidate sizes with a false positive rate of at most 1%.
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": max(4 * rows_per_group, 2**20),
    }
    for column in bloom_columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = 10
    return {name: str(value) for name, value in options.items()}

"""Tests for lossless round trips through WARC archives."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from marginbook.llm import warc
from marginbook.llm.queries import round_trip_warc_pages
from tests.compare import assert_rows_equal
from tests.llm.corpus import random_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
# The page body that mimics a WARC record and the URL with an injected header are synthetic.
ROWS = [
    (1, "http://example.com/a", "<p>same 語</p>"),
    (9, "http://example.com/é", "<p>same 語</p>"),
    (None, "http://example.com/b", "<p>same 語</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://example.com/\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    *[(5, "http://example.com/twice", "twice")] * 2,
    (6, "http://example.com/huge", random_text(random.Random(13), 600_000)),
]


def test_pages_round_trip_with_digests_and_revisit_records(spark, tmp_path):
    table(spark, ROWS, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = {1: 9, None: 9, 2: 3}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    assert_rows_equal(round_trip_warc_pages(spark, str(tmp_path)).drop("url"), expected)


def test_filtered_read_skips_unselected_records(spark, target):
    index = warc.write_archives(
        table(spark, ROWS, PAGES_SCHEMA), target, file_bytes=1000
    )
    files = {path.name: path for path in Path(target, "archives").iterdir()}
    assert len(files) > 1
    for entry in index.collect():
        path = files[Path(entry.file).name]
        content = bytearray(path.read_bytes())
        byte_range = slice(entry.offset, entry.offset + entry.length)
        record = gzip.decompress(content[byte_range])
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert record.partition(b"\r\n\r\n")[0].count(b"\r\nWARC-Type") == 1
        if entry.page_id not in (1, 2, 3, 9):
            content[byte_range] = bytes(entry.length)
            path.write_bytes(content)

    selected_df = warc.read_pages(index, F.col("page_id").isin(1, 2)).select(
        "page_id", "url", "payload"
    )
    assert_rows_equal(
        selected_df, [(1, ROWS[0][1], ROWS[0][2].encode()), (2, None, b"")]
    )
    with pytest.raises(PythonException, match="DamagedArchive"):
        warc.read_records(index.where("page_id = 6")).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (10, 5), (20, 5), (31, 5), (36, warc.MAX_READ_BYTES)]
    grouped_starts = [
        [span.start for span in group]
        for group in warc.coalesce_ranges(ranges, max_gap=5)
    ]
    assert grouped_starts == [[0, 10, 20], [31], [36]]


def test_empty_input_writes_no_archive(spark, target):
    assert (
        warc.read_pages(
            warc.write_archives(table(spark, [], PAGES_SCHEMA), target)
        ).collect()
        == []
    )
    assert not Path(target, "archives").exists()

"""Write WARC 1.1 archives and read them through a Parquet index.

Each record is a separate gzip member, and the writer stores its file, offset, length, URL and
digest in the index. To read, filter the index like any DataFrame. The selected records are sorted
by position and nearby byte ranges are coalesced into single reads, which avoids a full scan.

Executors open archives through ``pyarrow.fs``, so a folder may be a path or a file, HDFS, S3 or GCS
URI, as long as every executor can access it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marginbook.frames import add_stage_boundary
from marginbook.llm.tasks import Batches, map_arrow_batches
from marginbook.sources.files import Folder

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
POSITION_COLUMNS = ["file", "offset", "length"]

# Values defined by the WARC standard, plus two custom header fields added by this library.
WARC_VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
UNKNOWN_URL = "urn:unknown"
BLANK_LINE = b"\r\n\r\n"

GZIP_FORMAT, GZIP_LEVEL = 31, 3
MAX_RECORDS_PER_FILE = 100_000
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
MAX_READ_BYTES = 2**21
# File split size. Records that start in the same split are read by the same task.
SPLIT_BYTES = 2**22
BYTES_PER_TASK = 2**26


class DamagedArchive(ValueError):
    """Raised when the bytes at an indexed position are not a valid, intact record."""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = 10**9,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the index.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads are deduplicated: the
    page with the largest id (then URL; nulls sort lowest) becomes the ``response``, and the others
    become ``revisit`` records that refer to it and have no payload. Duplicate rows each get a record
    of the same type. Whitespace and control characters in URLs are percent-encoded. Pages are never
    split across records. Other columns are ignored, and an empty DataFrame writes no archive.

    ``folder`` must not already contain an index. Each task attempt writes its own files, rolling
    over at about ``file_bytes``, and only successful attempts are indexed. A lost executor can
    therefore leave an orphaned file, but never a missing or duplicate record.
    """
    spark = pages.sparkSession
    base_uri = Folder(spark, folder).uri
    # Fail fast on the driver if the URI is one that tasks could not open.
    _resolve_filesystem(base_uri)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    originals = captures.groupBy("sha1").agg(F.max("page").alias("original"))
    records = captures.join(add_stage_boundary(originals), "sha1").withColumn(
        "payload", F.when(F.col("page") == F.col("original"), F.col("payload"))
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_files, f"{base_uri}/archives", date, file_bytes)
    map_arrow_batches(
        records, write, from_arrow_schema(INDEX_SCHEMA).toDDL()
    ).write.parquet(f"{base_uri}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of an archive folder, expanding each record's ``file`` to a full URI."""
    base_uri = Folder(spark, folder).uri
    index = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{base_uri}/index"
    )
    return index.withColumn("file", F.concat(F.lit(f"{base_uri}/archives/"), "file"))


def read_records(index_rows: DataFrame, max_gap: int = 2**16) -> DataFrame:
    """Read the records referenced by the given index rows, with the columns of ``RECORD_SCHEMA``.

    All values come from the archives. A revisit's ``payload`` is null. Ranges at most ``max_gap``
    bytes apart are read together. A length or digest mismatch raises ``DamagedArchive``.
    """
    positions = index_rows.select(*POSITION_COLUMNS)
    # Spark would size the partitions by the small index rows, not by the bytes they point to.
    total_bytes = positions.agg(F.sum("length")).first()[0] or 0
    parallelism = index_rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        max(
            total_bytes // BYTES_PER_TASK,
            min(total_bytes // SPLIT_BYTES, 2 * parallelism),
        )
        + 1
    )
    partitioned = positions.repartition(
        num_partitions, "file", F.expr(f"offset DIV {SPLIT_BYTES}")
    )
    ordered = partitioned.sortWithinPartitions(*POSITION_COLUMNS)
    return map_arrow_batches(
        ordered,
        partial(_read_ranges, max_gap),
        from_arrow_schema(RECORD_SCHEMA).toDDL(),
    )


def read_pages(index: DataFrame, condition: Column | None = None) -> DataFrame:
    """Read the records whose index rows match ``condition`` (default: all), with full payloads.

    The response that a selected revisit refers to is also read, once, even if it was not selected.
    """
    selection = index if condition is None else index.where(condition)
    is_response = F.col("record_type") == "response"
    revisits = selection.where(~is_response)
    originals = (
        index.where(is_response)
        .join(revisits.select("payload_digest").distinct(), "payload_digest")
        .groupBy("payload_digest")
        .agg(F.min(F.struct(*POSITION_COLUMNS)).alias("position"))
    )
    payloads = read_records(originals.select("position.*")).select(
        "payload_digest", "payload"
    )
    resolved = (
        read_records(revisits).drop("payload").join(payloads, "payload_digest", "left")
    )
    return read_records(selection.where(is_response)).unionByName(resolved)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int
) -> Iterator[list[range]]:
    """Group sorted ``(offset, length)`` pairs so that each group can be fetched in one read."""
    group: list[range] = []
    for offset, length in ranges:
        end = offset + length
        if group and (
            offset - group[-1].stop > max_gap or end - group[0].start > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append(range(offset, end))
    if group:
        yield group


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI (unescaped, Hadoop schemes).

    Arrow reads credentials from the executors' environment, not from the Spark configuration.
    """
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe=':/@')}"
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_files(folder: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    filesystem, path = _resolve_filesystem(folder)
    rows = _iter_rows(batches)
    for first_row in rows:
        filesystem.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        entries = []
        with filesystem.open_output_stream(
            f"{path}/{filename}", None, buffer_size=2**20
        ) as archive:
            for row in chain([first_row], rows):
                digest = base64.b32encode(row.pop("sha1")).decode()
                member = zlib.compress(
                    _format_record(date, digest, **row), GZIP_LEVEL, GZIP_FORMAT
                )
                archive.write(member)
                record_type = "revisit" if row["payload"] is None else "response"
                entries.append(
                    (
                        *row["page"].values(),
                        record_type,
                        digest,
                        filename,
                        offset,
                        len(member),
                    )
                )
                offset += len(member)
                if offset >= file_bytes or len(entries) == MAX_RECORDS_PER_FILE:
                    break
        yield pa.record_batch(list(zip(*entries)), schema=INDEX_SCHEMA)


def _target_uri(page: dict) -> str:
    url = UNKNOWN_URL if page["url"] is None else page["url"]
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _record_id(page: dict, date: str, digest: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_record(
    date: str, digest: str, page: dict, original: dict, payload: bytes | None
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    if payload is None:
        block += BLANK_LINE
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    else:
        block += b"\r\nContent-Length: %d" % len(payload) + BLANK_LINE + payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        WARC_VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def _read_ranges(max_gap: int, batches: Batches) -> Batches:
    for file, rows in groupby(_iter_rows(batches), lambda row: row["file"]):
        filesystem, path = _resolve_filesystem(file)
        with filesystem.open_input_file(path) as archive:
            for ranges in coalesce_ranges(
                ((row["offset"], row["length"]) for row in rows), max_gap
            ):
                start = ranges[0].start
                content = archive.read_at(ranges[-1].stop - start, start)
                try:
                    records = [
                        _parse_record(content[span.start - start : span.stop - start])
                        for span in ranges
                    ]
                except (zlib.error, KeyError, ValueError) as error:
                    raise DamagedArchive(
                        f"{file}, from byte {start}: {error}"
                    ) from error
                yield pa.record_batch(list(zip(*records)), schema=RECORD_SCHEMA)


def _parse_record(member: bytes) -> tuple:
    header, _, body = zlib.decompress(member, GZIP_FORMAT).partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != WARC_VERSION or len(body) != int(fields["Content-Length"]) + len(
        BLANK_LINE
    ):
        raise ValueError("not one whole record")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[body.index(BLANK_LINE) + len(BLANK_LINE) : -len(BLANK_LINE)]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError("the payload does not have its digest")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    url = fields["WARC-Target-URI"]
    return (
        page_id,
        None if url == UNKNOWN_URL else url,
        fields["WARC-Type"],
        digest,
        refers_to,
        payload,
    )

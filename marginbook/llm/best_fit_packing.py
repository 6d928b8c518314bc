"""Pack documents into few training sequences, splitting only those that exceed the sequence length.

Executors tokenize the documents, split long ones into pieces, and index the pieces within each
length. Only the length histogram is collected to the driver. Bin completion (see
``bin_completion``) turns it into a global packing plan, whose size depends only on the sequence
length. Each piece is then joined to the plan by length and index, so partition and batch boundaries
add no padding.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import broadcast_if_small
from marginbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    chunk_by_size,
)
from marginbook.llm.bin_completion import SEARCH_STEPS, Packing, solve_bin_completion
from marginbook.llm.positions import with_positions
from marginbook.llm.tasks import Batches, map_arrow_batches
from marginbook.llm.tokenizing import ID_TYPE, encoder_for

TEXT_BATCH_BYTES = 2**21
# Each plan row assigns the pieces of one length with positions in [``first``, ``beyond``) to the
# sequences from ``first_sequence`` on: ``times`` per sequence, contiguous from ``first_offset``.
PLAN_COLUMNS = ["length", "first", "beyond", "first_sequence", "times", "first_offset"]


def pack_best_fit(
    docs_df: DataFrame,
    tokenizer_file: str,
    separator_id: int,
    sequence_length: int = 1024,
    search_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Return one row per document piece, with its assigned sequence and offset.

    Each document is encoded as its token ids followed by ``separator_id``. Only documents longer
    than ``sequence_length`` are split, with no upper limit on their length. Every piece is full
    length except possibly the first. ``piece`` is the zero-based piece index, ``length`` its token
    count and ``start`` its token offset in the document. ``sequence_id`` and ``offset`` locate it
    in the output; both are zero-based with no gaps. ``ids`` holds little-endian uint32 values, as
    required by ``packing.assemble_sequences``.

    The result never uses more sequences than best-fit decreasing over all pieces. ``search_steps``
    limits the search for a better packing; every piece is assigned regardless of its value.

    ``tokenizer_file`` is a ``tokenizers`` definition on the driver. Null or empty text encodes to
    just the separator. Every row is packed, including rows with null or duplicate ids, and pieces
    of equal length are assigned in read order. Columns other than ``doc_id`` and ``text`` are
    ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    pieces_df = _tokenize_and_split(
        docs_df, tokenizer_file, separator_id, sequence_length
    )
    indexed_df = with_positions(pieces_df.sortWithinPartitions("length"), "length")
    counts = np.zeros(sequence_length + 1, np.int64)
    for length, count in indexed_df.groupBy("length").count().collect():
        counts[length] = count
    plan_df = _build_plan_df(
        docs_df.sparkSession, solve_bin_completion(counts, search_steps)
    )

    assigned_df = indexed_df.join(plan_df, "length").where(
        "first <= position AND position < beyond"
    )
    return assigned_df.selectExpr(
        *pieces_df.columns,
        "first_sequence + (position - first) DIV times AS sequence_id",
        "first_offset + (position - first) % times * length AS offset",
    )


def _tokenize_and_split(
    docs_df: DataFrame, tokenizer_file: str, separator_id: int, max_length: int
) -> DataFrame:
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    separator = np.array([separator_id], ID_TYPE).tobytes()

    def tokenize(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer_broadcast.value)
        for batch in batches:
            text_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in chunk_by_size(text_bytes, TEXT_BATCH_BYTES):
                text_ids = encoder.encode(batch["text"][row_slice])
                token_ids = pc.binary_join_element_wise(text_ids, separator, b"")
                yield _cut(batch["doc_id"][row_slice], token_ids, max_length)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_arrow_batches(
        docs_df.select(F.col("doc_id").cast("long"), "text"), tokenize, schema
    )


def _cut(doc_ids: pa.Array, token_ids: pa.Array, max_length: int) -> pa.RecordBatch:
    """Split tokenized documents into pieces, aligned to the end of each document."""
    token_counts = (
        pc.binary_length(token_ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    )
    piece_counts = -(-token_counts // max_length)
    doc_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    ends = (token_counts - piece_counts * max_length)[doc_idx] + (
        piece_idx + 1
    ) * max_length
    lengths = np.minimum(ends, max_length)
    flat_ids = np.frombuffer(token_ids.buffers()[2], ID_TYPE, token_counts.sum())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(flat_ids, sizes_to_offsets(lengths)),
        }
    )


def _build_plan_df(spark: SparkSession, packing: Packing) -> DataFrame:
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, num_bins in packing:
        offset = 0
        for length, multiplicity in pattern:
            first_position = assigned_counts[length]
            assigned_counts[length] += num_bins * multiplicity
            rows.append(
                (
                    length,
                    first_position,
                    assigned_counts[length],
                    sequence_id,
                    multiplicity,
                    offset,
                )
            )
            offset += multiplicity * length
        sequence_id += num_bins
    columns = np.array(rows, np.int64).reshape(-1, len(PLAN_COLUMNS)).T
    return broadcast_if_small(
        spark.createDataFrame(pa.table(list(columns), PLAN_COLUMNS)), len(rows)
    )

"""Packing documents into training sequences by concatenating and chunking.

The first pass tokenizes each partition and counts its tokens. Prefix sums over these totals give
every document an offset in a global token stream, and the second pass splits that stream into
fixed-length sequences. No document is shuffled, and only the final sequence can need padding.
"""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.frames import broadcast_if_small
from marginbook.llm.arrays import sizes_to_offsets, chunk_by_size
from marginbook.llm.tasks import Batches, map_arrow_batches, materialize
from marginbook.llm.tokenizing import ID_TYPE, encoder_for

TEXT_BATCH_BYTES = 2**21


def pack_documents(
    docs: DataFrame, tokenizer_file: str, separator_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document chunk within a sequence.

    A document is encoded as its token ids followed by ``separator_id``; ``doc_tokens`` counts both.
    A chunk has ``length`` tokens and begins at ``start`` in its document and at ``offset`` in
    sequence ``sequence_id``. ``ids`` holds its tokens as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is the path to a ``tokenizers`` definition on the driver. Documents are
    packed in read order. A null or empty text is encoded as just the separator. Every row is
    packed, including rows with null or duplicate ids. A long text spans as many sequences as
    needed. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenized = materialize(
        _tokenize_with_offsets(docs, tokenizer_file, separator_id), "tokens"
    )
    totals = sorted(tokenized.groupBy("partition").sum("doc_tokens").collect())
    starts = zip(
        (row[0] for row in totals), accumulate((row[1] for row in totals), initial=0)
    )
    table = pa.table(list(zip(*starts)) or [[], []], ["partition", "partition_start"])
    partition_offsets = docs.sparkSession.createDataFrame(
        table, "partition int, partition_start long"
    )

    doc_spans = (
        tokenized.join(broadcast_if_small(partition_offsets, len(totals)), "partition")
        .withColumn("first", F.col("partition_start") + F.col("tokens_before"))
        .withColumn("last", F.col("first") + F.col("doc_tokens") - 1)
    )
    sequence_ids = F.expr(
        f"sequence(first DIV {sequence_length}, last DIV {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest("first", sequence_start)
    start = chunk_start - F.col("first")
    length = F.least(F.col("last") + 1, sequence_start + sequence_length) - chunk_start
    ids = F.substring("ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize)
    return doc_spans.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
    )


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer_file: str, separator_id: int
) -> DataFrame:
    """Tokenize each document, recording its partition and its token offset in that partition."""
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    separator = np.array([separator_id], ID_TYPE).tobytes()

    def tokenize(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer_json.value)
        total_tokens = 0
        for batch in batches:
            text_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for rows in chunk_by_size(text_bytes, TEXT_BATCH_BYTES):
                text_ids = encoder.encode(batch["text"][rows])
                ids = pc.binary_join_element_wise(text_ids, separator, b"")
                offsets = total_tokens + sizes_to_offsets(
                    pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize
                )
                total_tokens = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "ids": ids,
                        "doc_tokens": np.diff(offsets),
                        "partition": np.full(
                            len(ids), TaskContext.get().partitionId(), np.int32
                        ),
                        "tokens_before": offsets[:-1],
                    }
                )

    schema = (
        "doc_id long, ids binary, doc_tokens long, partition int, tokens_before long"
    )
    return map_arrow_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), tokenize, schema
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Assemble the chunks from ``pack_documents`` into one training row per ``sequence_id``.

    ``input_ids`` is padded to ``sequence_length``, unless its length is already a power of two.
    ``boundaries`` lists each chunk's ``offset``, ``length``, ``doc_id`` and ``start``, in order.
    """

    def decode_and_pad(id_bytes: bytes) -> np.ndarray:
        ids = np.frombuffer(id_bytes, ID_TYPE).astype(np.int32)
        pad_length = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
        return np.pad(ids, (0, pad_length), constant_values=pad_id)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = pa.array(
                map(decode_and_pad, batch["ids"].to_pylist()), pa.list_(pa.int32())
            )
            yield batch.set_column(1, "input_ids", ids)

    boundary = F.struct("offset", "length", "doc_id", "start")
    sequences = chunks.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(boundary)).alias("boundaries"),
    )
    boundaries_type = sequences.schema["boundaries"].dataType.simpleString()
    schema = f"sequence_id long, input_ids array<int>, boundaries {boundaries_type}"
    return map_arrow_batches(sequences, decode_batches, schema)

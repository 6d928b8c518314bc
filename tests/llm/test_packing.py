"""Test packing for a lossless round trip, and the per-word encoder against the base tokenizer."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginbook.llm.packing import assemble_sequences, pack_documents
from marginbook.llm.queries import (
    read_corpus_table,
    get_default_tokenizer_file,
    pack_corpus_sequences,
)
from marginbook.llm.tokenizing import Encoder
from tests.compare import assert_rows_equal
from tests.llm.corpus import random_text, table

EDGE_CASE_FRAGMENTS = [
    *"aJs'T.,!<|>=9 \n\t\x00\x1c\x85\xa0\u3000éÉİΣß語😀\u030c\u0338\u1100\u1161",
    "'re",
    "'LL",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|ENDOFTEXT|>"])
).map("".join)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    word_encoder = Encoder(
        Path(get_default_tokenizer_file()).with_name(request.param).read_text("utf-8")
    )
    assert word_encoder.cut_words
    return word_encoder


@settings(max_examples=400, deadline=None)
@given(st.lists(st.none() | TEXTS | st.text(), min_size=1, max_size=5))
def test_encoder_matches_tokenizer_ids(encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_packing_round_trips_documents(spark, plain_ids):
    rng = random.Random(10)
    rows = [(n, random_text(rng, rng.randint(1, 60))) for n in range(30)]
    rows += [
        (30, None),
        (31, ""),
        (None, "no id"),
        (32, "twice"),
        (32, "twice"),
        (33, "go " * 99_999),
    ]
    pieces_df = pack_documents(
        table(spark, rows), get_default_tokenizer_file(), 1, sequence_length=100
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=-1, sequence_length=100).collect()
    )

    unpacked = []
    for index, sequence in enumerate(sequences):
        next_offset = 0
        for offset, length, doc_id, start in sequence.boundaries:
            unpacked += [(doc_id, [])] * (start == 0)
            assert (offset, start) == (next_offset, len(unpacked[-1][1]))
            unpacked[-1][1].extend(sequence.input_ids[offset : offset + length])
            next_offset += length
        assert sequence.sequence_id == index
        assert sequence.input_ids[next_offset:] == [-1] * (100 - next_offset)
        assert next_offset == 100 or sequence is sequences[-1]
    assert_rows_equal(
        unpacked, [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    )


def test_last_sequence_with_power_of_two_length_is_not_padded(spark, plain_ids):
    pieces_df = pack_documents(
        table(spark, [(1, "one two three")]), get_default_tokenizer_file(), 1
    )
    assert assemble_sequences(pieces_df, pad_id=0).first().input_ids == [
        *plain_ids("one two three"),
        1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(table(spark, []), get_default_tokenizer_file(), 1).collect()
        == []
    )


def test_packs_sample_corpus(spark, data_root, plain_ids):
    data_dir = str(data_root / "sf0.001")
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    ids = {doc.doc_id: np.array([*plain_ids(doc.text), 1], "<u4") for doc in docs}
    pieces = pack_corpus_sequences(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )

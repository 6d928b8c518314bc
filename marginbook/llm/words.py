"""Vectorized tokenization of text into arrays of code points and word hashes."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginbook.llm.arrays import sizes_to_offsets, chunk_by_size, span_hashes

# Small enough for a chunk's working arrays to fit in the CPU cache.
TEXT_CHUNK_BYTES = 2**18
# Unicode has no letters or digits beyond its first four planes.
LETTER_PLANES_END = 0x40000
# A symbol with this bit set is a single-character token, regardless of its neighbors.
STANDALONE_FLAG = 1 << 31
# The Unicode blocks for Thai and Lao, Myanmar, Khmer, kana, and CJK ideographs.
UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3005, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
]
TRAILING_PUNCTUATION = ".,;:!?…。、，！？"


class TextBatch:
    """A batch of texts stored as one code point array, with a newline after each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.bounds) - 1


class WordBatch(NamedTuple):
    """The words of a ``TextBatch``. Those of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(column: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
    """Yield a row slice and batch for each chunk of whole texts. Nulls are treated as empty."""
    encoded = column.cast(pa.large_binary()).fill_null(b"")
    for row_slice in chunk_by_size(
        pc.binary_length(encoded).to_numpy(), TEXT_CHUNK_BYTES
    ):
        yield row_slice, TextBatch(
            [text.decode(errors="replace") for text in encoded[row_slice].to_pylist()]
        )


@cache
def folded_alphabet(categories: str = "LMN") -> np.ndarray:
    """Return a lookup table that lowercases the given Unicode categories and maps the rest to 0."""
    alphabet = np.zeros(sys.maxunicode + 1, np.uint32)
    alphabet[:LETTER_PLANES_END] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
        for character in map(chr, range(LETTER_PLANES_END))
    ]
    return alphabet


@cache
def spaced_alphabet() -> np.ndarray:
    """Return a lookup table that maps ASCII whitespace to 0, case-folds A-Z and keeps the rest distinct."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] = alphabet[ord("a") : ord("z") + 1]
    alphabet[list(b" \t\n\v\f\r")] = 0
    return alphabet


@cache
def unspaced_alphabet() -> np.ndarray:
    """Return ``folded_alphabet`` with each character of an unspaced script flagged as its own token."""
    alphabet = folded_alphabet().copy()
    for first, last in UNSPACED_SCRIPT_RANGES:
        block = alphabet[first : last + 1]
        block[block != 0] |= STANDALONE_FLAG
    return alphabet


@cache
def _alphabet_with_symbols() -> np.ndarray:
    alphabet = folded_alphabet().copy()
    unmapped_codes = np.flatnonzero(alphabet[:LETTER_PLANES_END] == 0).tolist()
    symbol_codes = np.array(
        [code for code in unmapped_codes if unicodedata.category(chr(code))[0] in "PS"]
    )
    alphabet[symbol_codes] = symbol_codes | STANDALONE_FLAG
    return alphabet


def split_words(texts: TextBatch, alphabet: np.ndarray) -> WordBatch:
    """Tokenize texts, splitting on characters mapped to 0. Standalone characters are separate tokens."""
    return _build_word_batch(alphabet.take(texts.codes), texts)


def split_words_and_symbols(texts: TextBatch) -> WordBatch:
    """Tokenize into lowercase words and single punctuation marks or symbols.

    ``TRAILING_PUNCTUATION`` before whitespace is dropped.
    """
    symbols = _alphabet_with_symbols().take(texts.codes)
    standalone_idx = np.flatnonzero(symbols >= STANDALONE_FLAG)
    punct_idx = standalone_idx[
        np.isin(texts.codes[standalone_idx], list(map(ord, TRAILING_PUNCTUATION)))
    ]
    run_ends = punct_idx[np.diff(punct_idx, append=-1) != 1]
    symbols[punct_idx[symbols[run_ends[run_ends.searchsorted(punct_idx)] + 1] == 0]] = 0
    return _build_word_batch(symbols, texts)


def _build_word_batch(symbols: np.ndarray, texts: TextBatch) -> WordBatch:
    boundaries = np.flatnonzero(np.diff(symbols.view(np.int32) > 0, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    if symbols.max(initial=0) >= STANDALONE_FLAG:
        standalone_idx = np.flatnonzero(symbols >= STANDALONE_FLAG)
        insert_idx = starts.searchsorted(standalone_idx)
        starts = np.insert(starts, insert_idx, standalone_idx)
        ends = np.insert(ends, insert_idx, standalone_idx + 1)
    return WordBatch(
        span_hashes(symbols, starts, ends),
        starts,
        ends,
        starts.searchsorted(texts.bounds),
    )

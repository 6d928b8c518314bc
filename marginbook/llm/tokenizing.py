"""Batch tokenization that caches token ids per distinct word to avoid repeating merges."""

from __future__ import annotations

import json
import string
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marginbook.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges

ID_TYPE = np.dtype("<u4")
WORD_CACHE_BYTES = 16 * 2**20
WORDS_PER_CALL = 4096

# Pipeline of a tokenizer that drops whitespace, ignores case and never merges letters with
# punctuation other than apostrophes. A text's token ids are the concatenated ids of its words.
WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_LEVEL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Sole pre-tokenizer of a tokenizer that keeps all bytes and never extends a token into the
# whitespace after a word.
BYTE_LEVEL_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Some lowercase letters compose with these accents although their uppercase forms do not.
COMBINING_ACCENT_PATTERN = r"[\x{0300}-\x{036F}]"

SPACE, LETTER, PUNCTUATION, OTHER = 0, 1, 2, 4
BYTE_CLASSES = np.full(256, OTHER, np.uint8)
BYTE_CLASSES[list(string.whitespace.encode())] = SPACE
BYTE_CLASSES[list(string.ascii_letters.encode())] = LETTER
BYTE_CLASSES[list(string.punctuation.replace("'", "").encode())] = PUNCTUATION
# The ideographic space (U+3000) is the highest whitespace code point in Unicode.
MAY_END_WHITESPACE = np.zeros(256, bool)
MAY_END_WHITESPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True

# The concatenated word bytes, each word's byte offset, and the index of each text's first word.
WordSplits = tuple[np.ndarray, np.ndarray, np.ndarray]


def _split_lowercase_words(texts: list[bytes]) -> WordSplits:
    """Split texts into lowercase words, dropping the whitespace between them."""
    joined = b" ".join([b"", *texts]).lower()
    byte_classes = np.frombuffer(joined.translate(BYTE_CLASSES.tobytes()), np.uint8)
    prev_classes = byte_classes[:-1]
    byte_classes = byte_classes[1:]
    is_non_space = byte_classes != SPACE
    is_word_start = (is_non_space & (prev_classes == SPACE)) | (
        (prev_classes | byte_classes) == (LETTER | PUNCTUATION)
    )
    word_bytes = np.frombuffer(joined, np.uint8)[1:][is_non_space]
    word_bounds = np.append(
        np.flatnonzero(is_word_start[is_non_space]), len(word_bytes)
    )
    text_bounds = np.flatnonzero(is_word_start).searchsorted(
        sizes_to_offsets([len(t) + 1 for t in texts])
    )
    return word_bytes, word_bounds, text_bounds


def _split_with_leading_whitespace(texts: list[bytes]) -> WordSplits:
    """Split texts into words, preserving case and each word's leading whitespace."""
    joined = b"".join(texts)
    text_starts = sizes_to_offsets([len(text) for text in texts])
    byte_classes = np.frombuffer(joined.translate(BYTE_CLASSES.tobytes()), np.uint8)
    may_end_whitespace = np.frombuffer(
        joined.translate(MAY_END_WHITESPACE.tobytes()), bool
    )
    is_word_start = np.zeros(len(joined) + 1, bool)
    is_word_start[1:-1] = (byte_classes[1:] == SPACE) & ~may_end_whitespace[:-1]
    is_word_start[1:-1] |= (byte_classes[:-1] | byte_classes[1:]) == (
        LETTER | PUNCTUATION
    )
    is_word_start[text_starts] = True
    word_bounds = np.flatnonzero(is_word_start)
    return (
        np.frombuffer(joined, np.uint8),
        word_bounds,
        word_bounds.searchsorted(text_starts),
    )


def _select_word_splitter(config: dict) -> Callable[[list[bytes]], WordSplits] | None:
    """Return a splitter whose words encode to the same ids as the text, or ``None`` if unknown."""
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    pre_tokenizer_steps = pre_tokenizer.get("pretokenizers", [])
    if any(token["normalized"] for token in config["added_tokens"]):
        return None
    if not normalizer and BYTE_LEVEL_SPLIT.items() <= pre_tokenizer.items():
        return _split_with_leading_whitespace
    is_word_level = (
        normalizer.get("normalizers") == WORD_LEVEL_NORMALIZERS
        and [step["type"] for step in pre_tokenizer_steps] == ["Split", "ByteLevel"]
        and pre_tokenizer_steps[0] == WORD_LEVEL_SPLIT
    )
    return _split_lowercase_words if is_word_level else None


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.cut_words = _select_word_splitter(config)
        self.known_words = self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as little-endian uint32 bytes, treating null as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.cut_words:
            return self._ids(texts)
        needs_fallback = pc.match_substring_regex(texts, COMBINING_ACCENT_PATTERN)
        for token in self.added_tokens:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring_regex(texts, rf"\Q{token}\E")
            )
        fast_path_ids = self._encode_by_words(pc.if_else(needs_fallback, "", texts))
        return pc.replace_with_mask(
            fast_path_ids, needs_fallback, self._ids(texts.filter(needs_fallback))
        )

    def _ids(self, texts: pa.Array) -> pa.Array:
        encoded, texts = [], texts.cast(pa.binary()).to_pylist()
        for start in range(0, len(texts), WORDS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + WORDS_PER_CALL]
            ]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return pa.array(encoded, pa.binary())

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        word_bytes, word_bounds, text_bounds = self.cut_words(
            texts.cast(pa.binary()).to_pylist()
        )
        words = to_binary_array(word_bytes, word_bounds).dictionary_encode()

        encoded_words = self._look_up(words.dictionary)
        id_offsets = np.frombuffer(
            encoded_words.buffers()[1], np.int32, len(encoded_words) + 1
        )
        id_offsets = id_offsets // ID_TYPE.itemsize
        dictionary_indices = words.indices.to_numpy()
        token_counts = np.diff(id_offsets).take(dictionary_indices)
        ids = np.frombuffer(encoded_words.buffers()[2], ID_TYPE, id_offsets[-1])
        ids = ids.take(concat_ranges(id_offsets.take(dictionary_indices), token_counts))
        return to_binary_array(ids, sizes_to_offsets(token_counts)[text_bounds])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct words, tokenizing only cache misses."""
        if self.known_words.nbytes + self.known_ids.nbytes > WORD_CACHE_BYTES:
            # Frequent words tend to be seen first, so evict the newest entries.
            retained = slice(len(self.known_words) * 3 // 4)
            self.known_words, self.known_ids = (
                self.known_words[retained],
                self.known_ids[retained],
            )
        word_indices = pc.index_in(self.known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known_words) + np.arange(len(misses))
        self.known_words = pa.concat_arrays([self.known_words, words.take(misses)])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._ids(words.take(misses))]
        )
        return self.known_ids.take(cache_indices)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return Encoder(definition)

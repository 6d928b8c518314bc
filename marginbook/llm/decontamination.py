"""Detect benchmark contamination in training documents, including lightly edited copies.

Benchmark items and item-sized document windows are embedded with CGK walks and reduced to sampled
signatures (see ``cgk``), using enough repetitions to reach the target recall. Spark joins the two
sets of signatures, so the benchmark can be arbitrarily large. Each collision is then verified with
the exact edit distance between the item (or a fragment of it) and the text around the window.

Only two bounded-size filters are broadcast: one of the benchmark's word bigrams and one of its
signatures. They prune nearly all windows before the embedding and the join without losing matches.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.frames import split_by_prefilter
from marginbook.llm.arrays import HASH_BASE, to_binary_array, sizes_to_offsets
from marginbook.llm.cgk import (
    MAX_WINDOW_WORDS,
    HashFilter,
    get_embedding,
    walks_for_recall,
)
from marginbook.llm.edit_distance import best_match
from marginbook.llm.rows import unpack_row, pack_row
from marginbook.llm.tasks import (
    Batches,
    map_arrow_batches,
    map_text_column,
    settled,
    materialize,
)
from marginbook.llm.words import (
    TextBatch,
    WordBatch,
    split_words,
    iter_text_chunks,
    unspaced_alphabet,
)

# Number of consecutive words that is enough to identify a benchmark item on its own.
FRAGMENT_WORDS = 13
# Items of similar length are bucketed into one window width so they can share an embedding.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 24, 28, MAX_WINDOW_WORDS)
MATCHES_SCHEMA = "array<struct<item_id: long, start: int, end: int, edits: int>>"
MATCH_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("edits", pa.int32()),
    ]
)
# A pattern is ``size`` words of an item, starting at word ``first``. A piece starts ``offset``
# words into the pattern and allows ``edits`` edits. ``sketch`` is a 64-bit mask, one bit per word.
PIECE_COLUMNS = ["item", "first", "size", "offset"]
INDEX_COLUMNS = ["signature", "sketch", *PIECE_COLUMNS, "width", "edits", "walks"]
PROBE_COLUMNS = ["signature", "nearby", "text_key", "start"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.2,
    target_recall: float = 0.95,
    fragment_words: int | None = None,
) -> DataFrame:
    """Add a ``contaminated`` flag and the benchmark ``matches`` to every row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are case-insensitive runs of
    letters and digits. In scripts without spaces, such as Chinese, Japanese and Thai, each
    character is a word. An item of n words matches a passage within ``max_edit_rate * n`` word
    insertions, deletions or substitutions. Each match holds the ``item_id``, the number of
    ``edits``, and the ``start`` and ``end`` character offsets of the closest passage found. Matches
    are sorted by position in the text.

    If ``fragment_words`` is set, each item's word n-grams of that length are searched the same way.
    A text that does not contain the whole item is then matched on its closest fragment.

    There are no false positives, and unedited items are always found. Recall is about
    ``target_recall`` or better at the edit limit, and higher for closer matches.

    Null texts and texts without words never match, on either side, and long texts are not
    truncated. Items with identical text are deduplicated to the smallest id. Rows are evaluated
    independently, so null and duplicate ids have no effect. The two output columns overwrite
    existing columns of the same name. An empty benchmark flags no rows, and an empty input returns
    an empty DataFrame.
    """
    matcher = _PatternMatcher(max_edit_rate, target_recall, fragment_words)
    rows = docs.select(pack_row(), F.xxhash64("text").alias("text_key"))
    texts = rows.select("text_key", "row.text")
    candidates = settled(
        partial(_find_candidates, texts, benchmark, matcher), "suspect-texts"
    )

    def verify(text_column: pa.Array, collisions: pa.Array) -> pa.Array:
        matches = [
            matcher.verified(
                words, text_index, chunk.bounds[text_index], items.as_py() or []
            )
            for row_slice, chunk in iter_text_chunks(text_column)
            for words in [split_words(chunk, unspaced_alphabet())]
            for text_index, items in enumerate(collisions[row_slice])
        ]
        return pa.array(matches, pa.list_(MATCH_TYPE))

    # Marked nondeterministic so the optimizer does not re-evaluate the UDF for a downstream filter.
    verify_udf = F.arrow_udf(verify, MATCHES_SCHEMA).asNondeterministic()
    candidate_rows, clean_rows = split_by_prefilter(rows, candidates, "text_key")
    joined = candidate_rows.join(candidates, "text_key", "left")
    with_matches = joined.select(
        "row", verify_udf("row.text", "items").alias("matches")
    ).union(clean_rows.select("row", F.array().cast(MATCHES_SCHEMA)))
    return unpack_row(
        with_matches, contaminated=F.size("matches") > 0, matches=F.col("matches")
    )


def _find_candidates(
    texts: DataFrame, benchmark: DataFrame, patterns: _PatternMatcher
) -> DataFrame:
    """Return the colliding ``items`` per ``text_key``, with their word hashes and hit positions."""
    distinct_items = benchmark.groupBy("text").agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    words = map_text_column(
        texts.sparkSession, _serialize_word_hashes, distinct_items.text, "binary"
    ).alias("words")
    item_key = F.monotonically_increasing_id().alias("item")
    items = materialize(
        distinct_items.select(item_key, "item_id", words), "benchmark-items"
    )
    index = materialize(
        map_arrow_batches(items, patterns.signed, _long_schema(INDEX_COLUMNS)),
        "benchmark-index",
    )
    bigrams = materialize(
        map_arrow_batches(items, _benchmark_bigrams, "pair long"), "benchmark-pairs"
    )

    shapes = index.groupBy("width").agg(F.max("edits"), F.max("walks")).collect()
    filters = HashFilter(bigrams), HashFilter(index.select("signature"))
    probe_fn = partial(
        _generate_probes, shapes, texts.sparkSession.sparkContext.broadcast(filters)
    )
    # Each edit removes at most one of a piece's words from the neighbourhood of its window.
    collisions = (
        map_arrow_batches(texts, probe_fn, _long_schema(PROBE_COLUMNS))
        .join(index, "signature")
        .where("bit_count(sketch & ~nearby) <= edits")
        .selectExpr("text_key", "item", "size", "first", "start - offset AS origin")
    )
    return (
        collisions.distinct()
        .groupBy("text_key", "item")
        .agg(F.collect_list(F.array("size", "first", "origin")).alias("places"))
        .join(items, "item")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("item_id", "words", "places")).alias("items"))
    )


def _long_schema(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _long_batch(names: list[str], *columns: np.ndarray | int) -> pa.RecordBatch:
    arrays = np.broadcast_arrays(*columns)
    return pa.record_batch(
        [column.astype(np.int64).ravel() for column in arrays], names
    )


def _serialize_word_hashes(texts: TextBatch) -> pa.Array:
    words = split_words(texts, unspaced_alphabet())
    return to_binary_array(words.hashes, words.bounds)


def _bigram_hashes(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes[:-1] * np.uint64(HASH_BASE) + word_hashes[1:]


def _benchmark_bigrams(items: Batches) -> Batches:
    for batch in items:
        word_hashes = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint64)
        yield _long_batch(["pair"], _bigram_hashes(word_hashes))


def _compute_sketches(windows: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(np.uint64(1) << (windows & np.uint64(63)), axis=1)


def _generate_probes(
    shapes: list[tuple[int, int, int]], filters: Broadcast, texts: Batches
) -> Batches:
    """Yield a probe row for each window signature that passes the benchmark filters."""
    bigram_filter, signature_filter = filters.value
    for batch in texts:
        for row_slice, chunk in iter_text_chunks(batch["text"]):
            words = split_words(chunk, unspaced_alphabet())
            keys = batch["text_key"][row_slice].to_numpy()
            num_words = len(words.hashes)
            bigram_hits = bigram_filter.may_hold(_bigram_hashes(words.hashes))
            cumulative_hits = sizes_to_offsets(
                np.pad(bigram_hits, (0, MAX_WINDOW_WORDS))
            )
            for width, edits, walks in shapes:
                window_hits = (
                    cumulative_hits[width - 1 :][:num_words]
                    - cumulative_hits[:num_words]
                )
                # Each edit changes at most two of a window's bigrams.
                candidate_starts = np.flatnonzero(window_hits >= width - 1 - 2 * edits)
                embedding = get_embedding(width, walks)
                for starts in embedding.portions(candidate_starts):
                    word_indices = starts[:, None] + np.arange(width + edits)
                    padded_windows = words.hashes.take(word_indices, mode="clip")
                    signatures = embedding.signatures(padded_windows[:, :width]).ravel()
                    hits = np.flatnonzero(signature_filter.may_hold(signatures))
                    text_indices = words.bounds.searchsorted(starts, "right") - 1
                    metadata = (
                        _compute_sketches(padded_windows),
                        keys[text_indices],
                        starts - words.bounds[text_indices],
                    )
                    yield _long_batch(
                        PROBE_COLUMNS,
                        signatures[hits],
                        *[col[hits % len(starts)] for col in metadata],
                    )


@dataclass(frozen=True)
class _PatternMatcher:
    """Indexes and verifies search patterns: whole items and, optionally, their fragments."""

    edit_rate: float
    recall: float
    fragment_words: int | None

    def __post_init__(self) -> None:
        if not 0 <= self.edit_rate <= 0.25 or not 0 < self.recall < 1:
            raise ValueError(
                "need a max_edit_rate from 0 to 0.25 and a target_recall below 1"
            )
        if self.fragment_words is not None and self.fragment_words < 1:
            raise ValueError("a fragment needs at least one word")

    def _allowed(self, size: int) -> int:
        return math.floor(round(size * self.edit_rate, 6))

    def signed(self, items: Batches) -> Batches:
        """Yield signature index rows (``INDEX_COLUMNS``) for the given items.

        The embedding's distortion grows with the number of edits, so a pattern longer than the
        widest window is indexed as several equal pieces. By the pigeonhole principle, at least one
        piece has no more than the average number of edits.
        """
        for batch in items:
            buffers, pieces_by_shape, item_start = (
                batch["words"].to_pylist(),
                defaultdict(list),
                0,
            )
            for item, length in zip(
                batch["item"].to_pylist(), (len(buf) // 8 for buf in buffers)
            ):
                for first, size in self._spans(length):
                    num_pieces = math.ceil(size / MAX_WINDOW_WORDS)
                    width = max(
                        width for width in WINDOW_WIDTHS if width <= size // num_pieces
                    )
                    pieces_by_shape[width, self._allowed(size) // num_pieces] += [
                        (item_start + first + offset, item, first, size, offset)
                        for offset in range(
                            0, size // num_pieces * num_pieces, size // num_pieces
                        )
                    ]
                item_start += length
            word_hashes = np.frombuffer(b"".join(buffers), np.uint64)
            for (width, edits), pieces in pieces_by_shape.items():
                walks = walks_for_recall(width, edits, self.recall)
                embedding = get_embedding(width, walks)
                for chunk in embedding.portions(np.array(pieces)):
                    windows = word_hashes[chunk[:, :1] + np.arange(width)]
                    fingerprints = embedding.signatures(windows), _compute_sketches(
                        windows
                    )
                    yield _long_batch(
                        INDEX_COLUMNS, *fingerprints, *chunk.T[1:], width, edits, walks
                    )

    def _spans(self, length: int) -> Iterator[tuple[int, int]]:
        if length:
            yield 0, length
        if self.fragment_words and length > self.fragment_words:
            yield from (
                (n, self.fragment_words)
                for n in range(length - self.fragment_words + 1)
            )

    def verified(
        self, words: WordBatch, text_index: int, char_offset: int, items: list[dict]
    ) -> list[tuple]:
        """Verify one text's candidate items and return the closest passage for each true match."""
        word_slice = slice(words.bounds[text_index], words.bounds[text_index + 1])
        matches = []
        for item in items:
            item_words = np.frombuffer(item["words"], np.uint64).tolist()
            if closest := self._closest(
                item_words, words.hashes[word_slice], item["places"]
            ):
                edits, start, end = closest
                span = (
                    words.starts[word_slice][start] - char_offset,
                    words.ends[word_slice][end - 1] - char_offset,
                )
                matches.append((item["item_id"], *span, edits))
        return sorted(
            matches, key=lambda match: (*match[1:], match[0] is not None, match[0])
        )

    def _closest(
        self, item_words: list[int], text_words: np.ndarray, collisions: list[list[int]]
    ) -> tuple | None:
        best = None
        for size, first, low, high in self._regions(collisions):
            if best and (best[0] == 0 or size < best[-1]):
                break
            max_edits = best[0] - 1 if best else self._allowed(size)
            pattern = item_words[first : first + size]
            passage = text_words[low:high].tolist()
            if sum(map(set(passage).__contains__, pattern)) >= size - max_edits:
                edits, start, end = best_match(pattern, passage)
                if edits <= max_edits:
                    best = edits, low + start, low + end, size
        return best and best[:-1]

    def _regions(self, collisions: list[list[int]]) -> list[list[int]]:
        """Return the merged word ranges around each pattern's collisions, whole item first."""
        merged: list[list[int]] = []
        for size, first, origin in sorted(collisions, key=lambda hit: (-hit[0], hit)):
            margin = 2 * self._allowed(size) + min(size, MAX_WINDOW_WORDS) // 2
            low = max(origin - margin, 0)
            high = origin + size + margin
            if merged and merged[-1][:2] == [size, first] and low <= merged[-1][3]:
                merged[-1][3] = high
            else:
                merged.append([size, first, low, high])
        return merged

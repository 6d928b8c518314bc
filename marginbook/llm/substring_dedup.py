"""Deduplicate substrings across a corpus by hashing lines or paragraphs.

Each unit is normalised to lower-case words and symbols, then hashed to 128 bits. Digests are
grouped across the corpus; the earliest occurrence of each is kept and the rest are removed.

A passage pasted into the middle of a line does not align with a unit, so word n-grams are hashed in
the same way. They are selected by content (winnowing, Schleimer et al. 2003), so every copy of a
long enough passage yields the same n-grams regardless of position. Selected n-grams can miss a few
words at either end of a passage, so around the n-grams at the boundary of a removed span, passages
are hashed at every word offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.frames import prefilter_by_keys, add_stage_boundary, split_by_prefilter
from marginbook.llm.arrays import mix64, concat_ranges, span_hashes
from marginbook.llm.rows import unpack_row, pack_row
from marginbook.llm.sieve import Entries, find_duplicate_key_entries
from marginbook.llm.tasks import settled, materialize
from marginbook.llm.words import (
    TextBatch,
    WordBatch,
    folded_alphabet,
    split_words,
    split_words_and_symbols,
    iter_text_chunks,
)

OCCURRENCE_SCHEMA = (
    "key long, key_rest long, rank long, variant long, start int, end int"
)
# ``word`` is the index of an n-gram's first word in its text, or ``NO_RUN`` for a whole unit.
UNIT = f"{OCCURRENCE_SCHEMA}, word int"
NO_RUN = -1
DIGEST = ["key", "key_rest"]
DOCUMENT = ["rank", "variant"]
MAX_RANK = 2**63 - 1
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
BYTES_PER_UNIT = 40


def dedup_substrings(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = 50,
    rank: str = "doc_id",
) -> DataFrame:
    """Return every row with duplicate units removed from ``text``, plus the removed spans.

    ``removed`` lists the ``start`` and ``end`` of each span as character offsets into the original
    text, and ``removed_chars`` is their total length.

    A ``unit`` is a ``line``, or a ``paragraph`` delimited by blank lines, and includes its trailing
    line breaks. Units with at least ``min_words`` words are compared. Case, whitespace and
    clause-ending punctuation are ignored, but all other punctuation and symbols are significant. A
    duplicate passage of at least ``passage_words`` words is removed from its first word to its
    last, regardless of position. One that is up to 20% shorter may also be removed; anything
    shorter is removed only as a whole unit. Pass ``None`` to compare whole units only.

    The occurrence with the lowest value in the integer column ``rank`` is kept, then the earliest
    in its text. Null ranks sort last, and ties are broken by a hash of id and text. Rows with the
    same rank, id and text count as one document and get the same result. Null and empty texts are
    unchanged, and long texts are not truncated. Output columns overwrite existing columns of the
    same name, and empty input gives empty output.
    """
    hasher = _UnitHasher(unit, min_words, passage_words)
    keyed_df = docs.select(
        pack_row(),
        F.coalesce(F.col(rank).cast("long"), F.lit(MAX_RANK)).alias("rank"),
        F.xxhash64("doc_id", "text").alias("variant"),
    )
    spans_df = settled(
        partial(_find_spans_to_remove, keyed_df.select(*DOCUMENT, "row.text"), hasher),
        "cuts",
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, removed array<struct<start: int, end: int>>"
    )
    affected_text = F.when(F.col("cuts").isNotNull(), F.col("row.text"))
    result = remove_spans_udf.asNondeterministic()(affected_text, "cuts")
    candidates_df, unaffected_df = split_by_prefilter(keyed_df, spans_df, "variant")
    empty_result = F.struct(F.lit(None).alias("text"), F.array().alias("removed"))
    deduped_df = candidates_df.join(spans_df, DOCUMENT, "left").select(
        "row", "cuts", result.alias("result")
    )
    return unpack_row(
        deduped_df.union(unaffected_df.select("row", F.lit(None), empty_result)),
        text=F.coalesce("result.text", "row.text"),
        removed=F.col("result.removed"),
        removed_chars=F.coalesce(
            F.length(affected_text) - F.length("result.text"), F.lit(0)
        ),
    )


def _find_spans_to_remove(texts: DataFrame, units: _UnitHasher) -> DataFrame:
    """Return the spans to remove from each affected document."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    occurrences_df = find_duplicate_key_entries(
        texts, units.entries, UNIT, expected=total_bytes // BYTES_PER_UNIT
    )
    occurrences_df = materialize(occurrences_df, "repeated-units")
    duplicates_df = _find_duplicate_occurrences(occurrences_df)
    if units.slack:
        duplicates_df = materialize(duplicates_df, "later-units")
        boundary_duplicates_df = _find_duplicate_occurrences(
            _find_boundary_passages(texts, occurrences_df, duplicates_df, units)
        )
        duplicates_df = duplicates_df.drop("word").unionByName(boundary_duplicates_df)
    return duplicates_df.groupBy(*DOCUMENT).agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )


def _find_duplicate_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Return all occurrences of each digest except the first."""
    first_occurrences_df = occurrences_df.groupBy(*DIGEST).agg(
        F.min(F.struct(*DOCUMENT, "end")).alias("first")
    )
    # Within one text, occurrences that overlap the first one are kept too.
    is_after_first = F.struct(*DOCUMENT, F.col("start").alias("end")) >= F.col("first")
    return (
        occurrences_df.join(add_stage_boundary(first_occurrences_df), DIGEST)
        .where(is_after_first)
        .drop("first")
    )


def _find_boundary_passages(
    texts: DataFrame,
    occurrences_df: DataFrame,
    duplicates_df: DataFrame,
    units: _UnitHasher,
) -> DataFrame:
    """Return all occurrences of repeated passages that may extend past the duplicate n-grams.

    Every copy of a passage contains the same selected n-gram. If other n-grams in ``duplicates_df``
    cover both sides of it, the passage is already fully removed. Otherwise, the passage is searched
    for at every occurrence of that n-gram.
    """
    doc_window = Window.partitionBy(*DOCUMENT).orderBy("word")
    preceding_count = F.count("*").over(
        doc_window.rangeBetween(-units.run_words, -units.slack)
    )
    following_count = F.count("*").over(
        doc_window.rangeBetween(units.slack, units.run_words)
    )
    is_ngram = F.col("word") != NO_RUN
    neighbour_counts_df = duplicates_df.where(is_ngram).select(
        "key", F.least(preceding_count, following_count).alias("neighbours")
    )
    boundary_keys_df = (
        neighbour_counts_df.where("neighbours = 0").select("key").distinct()
    )
    anchors_df = materialize(
        occurrences_df.where(is_ngram)
        .join(add_stage_boundary(boundary_keys_df), "key", "left_semi")
        .groupBy(*DOCUMENT)
        .agg(F.collect_set("word").alias("anchors")),
        "edge-runs",
    )
    expected_entries = (anchors_df.agg(F.sum(F.size("anchors"))).first()[0] or 0) * (
        units.slack + 1
    )
    anchored_df = prefilter_by_keys(texts, anchors_df, "variant").join(
        anchors_df, DOCUMENT
    )
    return materialize(
        find_duplicate_key_entries(
            anchored_df, units.passages, OCCURRENCE_SCHEMA, expected_entries
        ),
        "edge-passages",
    )


@dataclass(frozen=True)
class _UnitHasher:
    """Splits texts into units and n-grams, and hashes them."""

    unit: str
    min_words: int
    passage_words: int | None

    def __post_init__(self) -> None:
        if self.unit not in ("line", "paragraph"):
            raise ValueError(f"a unit is a line or a paragraph, not {self.unit!r}")
        if self.min_words < 1 or (
            self.passage_words is not None and self.passage_words < 1
        ):
            raise ValueError("units and passages need at least one word")

    @property
    def slack(self) -> int:
        """The difference in words between a passage and its fingerprint n-gram."""
        return (self.passage_words or 0) // 5

    @property
    def run_words(self) -> int:
        return self.passage_words - self.slack

    def entries(self, batch: pa.RecordBatch) -> Iterator[Entries]:
        """Yield index entries for each text's lines or paragraphs and its selected n-grams."""
        for row_slice, texts in iter_text_chunks(batch["text"]):
            words = split_words(texts, folded_alphabet())
            tokens = split_words_and_symbols(texts)
            unit_entries = _build_occurrences(
                batch[row_slice], texts, tokens, *self._whole_units(texts, words)
            )
            yield {**unit_entries, "word": NO_RUN}
            if self.passage_words:
                ngram_starts = self._runs(words)
                spans = (
                    words.starts[ngram_starts],
                    words.ends[ngram_starts + self.run_words - 1],
                )
                text_starts = words.bounds[
                    words.bounds.searchsorted(ngram_starts, "right") - 1
                ]
                yield {
                    **_build_occurrences(batch[row_slice], texts, tokens, *spans),
                    "word": ngram_starts - text_starts,
                }

    def passages(self, batch: pa.RecordBatch) -> Iterator[Entries]:
        """Yield entries for all passages containing an n-gram that starts at one of ``anchors``."""
        for row_slice, texts in iter_text_chunks(batch["text"]):
            words = split_words(texts, folded_alphabet())
            anchors = batch["anchors"][row_slice]
            text_indices = np.repeat(
                np.arange(len(texts)), anchors.value_lengths().to_numpy()
            )
            ngram_starts = words.bounds[text_indices] + anchors.flatten().to_numpy()
            min_starts = np.maximum(
                ngram_starts - self.slack, words.bounds[text_indices]
            )
            max_starts = np.minimum(
                ngram_starts, words.bounds[text_indices + 1] - self.passage_words
            )
            passage_starts = np.unique(
                concat_ranges(min_starts, max_starts - min_starts + 1)
            )
            spans = (
                words.starts[passage_starts],
                words.ends[passage_starts + self.passage_words - 1],
            )
            yield _build_occurrences(
                batch[row_slice], texts, split_words_and_symbols(texts), *spans
            )

    def _whole_units(self, texts: TextBatch, words: WordBatch) -> np.ndarray:
        """Return the start and end offsets of the units with at least ``min_words`` words."""
        bounds = np.concatenate([[0], np.flatnonzero(texts.codes == ord("\n")) + 1])
        if self.unit == "paragraph":
            is_non_blank = np.logical_or.reduceat(texts.codes > ord(" "), bounds[:-1])
            bounds = np.union1d(
                bounds[1:-1][is_non_blank[1:] & ~is_non_blank[:-1]], texts.bounds
            )
        has_min_words = np.diff(words.starts.searchsorted(bounds)) >= self.min_words
        return np.stack([bounds[:-1], bounds[1:]])[:, has_min_words]

    def _runs(self, words: WordBatch) -> np.ndarray:
        """Return the first word index of each n-gram with the minimum hash in some passage."""
        window_size = self.slack + 1
        ngram_size = self.run_words
        counts = np.diff(words.bounds)
        counts = np.where(counts >= self.passage_words, counts - ngram_size + 1, 0)
        ngram_starts = concat_ranges(words.bounds[:-1], counts)
        hashes = span_hashes(words.hashes, ngram_starts, ngram_starts + ngram_size)
        num_windows = max(0, len(ngram_starts) - window_size + 1)
        within_text = (
            ngram_starts[window_size - 1 :] - ngram_starts[:num_windows]
            == window_size - 1
        )
        shifted_hashes = [
            hashes[offset : offset + num_windows] for offset in range(window_size)
        ]
        min_hashes = np.minimum.reduce(shifted_hashes)
        is_selected = np.zeros(len(ngram_starts), bool)
        for offset, candidate_hashes in enumerate(shifted_hashes):
            is_selected[offset : offset + num_windows] |= within_text & (
                candidate_hashes == min_hashes
            )
        return ngram_starts[is_selected]


def _build_occurrences(
    batch: pa.RecordBatch,
    texts: TextBatch,
    tokens: WordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Entries:
    """Return each character span's digest, document key and offsets within that document."""
    token_spans = tokens.starts.searchsorted([starts, ends])
    text_indices = texts.bounds.searchsorted(starts, "right") - 1
    return {
        "key": span_hashes(tokens.hashes, *token_spans),
        "key_rest": span_hashes(mix64(tokens.hashes), *token_spans),
        **{name: batch[name].to_numpy()[text_indices] for name in DOCUMENT},
        "start": starts - texts.bounds[text_indices],
        "end": np.minimum(ends, texts.bounds[text_indices + 1] - 1)
        - texts.bounds[text_indices],
    }


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Return each text with ``cuts`` removed, plus the spans, merged if overlapping or adjacent."""
    results = []
    for text, spans in zip(texts.cast(pa.large_binary()), cuts):
        if not spans.is_valid:
            results.append((None, []))
            continue
        original = text.as_py().decode(errors="replace")
        starts, ends = (
            np.sort(spans.values.field(name).to_numpy()) for name in ("start", "end")
        )
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts, ends = starts[[0, *(gaps + 1)]].tolist(), ends[[*gaps, -1]].tolist()
        retained_parts = (
            original[start:end] for start, end in zip([0, *ends], [*starts, None])
        )
        results.append(("".join(retained_parts), list(zip(starts, ends))))
    return pa.array(
        results, pa.struct([("text", pa.string()), ("removed", SPANS_TYPE)])
    )

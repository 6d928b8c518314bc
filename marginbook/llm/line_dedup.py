"""Exact and near-duplicate line removal using a partition-based edit-distance join.

A line that allows k edits is split into k + 1 segments. By the pigeonhole principle, a similar line
contains at least one of them unchanged and only slightly shifted (Pass-Join, Li et al. 2011).
Segments are indexed by length band and position; each line probes the few substrings that could be
such a segment of a line no longer than itself. Candidates are verified by banded bit-parallel edit
distance.

Templated lines share segments without being similar, which creates hot keys. The pigeonhole
argument holds for any segmentation, so the lines under a hot key are re-segmented at the positions
where they differ. They remain candidates only if they also share one of the new segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.frames import add_stage_boundary
from marginbook.llm.arrays import mix64, span_hashes
from marginbook.llm.edit_distance import banded_distance
from marginbook.llm.linking import BLOCK_ITEMS, cluster_similar_items
from marginbook.llm.rows import document_key, evaluate_once, unpack_row, pack_row
from marginbook.llm.sieve import Entries, find_duplicate_key_entries
from marginbook.llm.tasks import settled, materialize
from marginbook.llm.words import TextBatch, iter_text_chunks

TRIM_CHARS = " \t\r"
# Lengths that share this many leading bits form a band and use the same segment boundaries.
BAND_BITS = 4
HISTOGRAM_BINS = 64
ENTRY_SCHEMA = "key long, id long, primary boolean"
# A key with more than CROWD lines is re-segmented, using boundaries chosen from a sample, if that
# separates nearly all of its lines. Otherwise splitting would only multiply their index entries.
# These settings affect performance only, not results.
CROWD = 16
SAMPLED_LINES = 128
PARTED_SHARE = 0.95
MAX_RECUTS = 4


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 3,
    min_chars: int = 1,
    full_edits_chars: int = 30,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence in each cluster (see ``cluster_lines``).

    Returns every input row with ``kept_lines`` and ``removed_lines`` added. These count lines of at
    least ``min_chars`` and overwrite existing columns of the same names. Shorter and blank lines
    are always kept. Occurrences are ordered by ``doc_id`` (nulls last), then by line number.

    Null and empty texts are unchanged. Rows with the same id and text are treated as one document
    and get the same result. Texts and lines are never truncated for comparison. Empty input returns
    an empty DataFrame.
    """

    def find_kept_lines() -> DataFrame:
        clusters = cluster_lines(
            docs, max_edits, min_chars, full_edits_chars, block_items
        )
        first_lines = (
            clusters.groupBy("class_id")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        return first_lines.groupBy("document").agg(
            F.collect_list("line_no").alias("kept")
        )

    kept_lines = settled(find_kept_lines, "kept-lines")
    rows = (
        docs.select(pack_row(), document_key())
        .join(kept_lines, "document", "left")
        .withColumn("kept", F.coalesce("kept", F.array()))
        .withColumn("lines", evaluate_once(F.split("row.text", "\n")))
    )
    short_indices = F.transform(
        "lines", lambda line, i: F.when(F.length(_trim_line(line)) < min_chars, i)
    )
    rows = rows.withColumn("short", evaluate_once(F.array_compact(short_indices)))
    output_indices = F.sort_array(F.concat("kept", "short"))
    removed_count = F.array_size("lines") - F.array_size("short") - F.array_size("kept")
    return unpack_row(
        rows,
        text=F.array_join(
            F.transform(output_indices, lambda i: F.get("lines", i)), "\n"
        ),
        kept_lines=F.array_size("kept"),
        removed_lines=F.coalesce(removed_count, F.lit(0)),
    )


def cluster_lines(
    docs: DataFrame,
    max_edits: int = 3,
    min_chars: int = 1,
    full_edits_chars: int = 30,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster distinct lines by edit distance.

    Returns each distinct ``line`` with its occurrence count (``copies``), its ``first`` occurrence
    and its cluster id (``class_id``).

    Text is split on line feeds, and lines are trimmed of spaces, tabs and carriage returns. Lines
    shorter than ``min_chars`` are ignored. Two lines of at least ``full_edits_chars`` match if
    their Levenshtein distance is at most ``max_edits``. Below that length, the threshold scales
    with the shorter line, rounded down: by default one edit per ten characters. Clusters are the
    connected components of the matches.
    """
    if not 0 <= 2 * max_edits < full_edits_chars or min_chars < 1:
        raise ValueError(
            "need 0 <= 2 * max_edits < full_edits_chars and min_chars >= 1"
        )
    lines = (
        docs.select(document_key(), "text")
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("line", _trim_line(F.col("line")))
        .where(F.length("line") >= min_chars)
    )
    distinct_lines = lines.groupBy(F.xxhash64("line").alias("hash"), "line").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("document", "line_no")).alias("first"),
    )
    lines_with_ids = distinct_lines.drop("hash").withColumn(
        "id", F.monotonically_increasing_id()
    )
    distinct_lines = materialize(lines_with_ids, "lines")

    entries = find_duplicate_key_entries(
        distinct_lines.select("id", "line"),
        partial(_segment_entries, max_edits, full_edits_chars),
        ENTRY_SCHEMA,
        expected=distinct_lines.count() * len(_probe_shifts(max_edits)),
    )
    items = _attach_keys(
        distinct_lines.selectExpr("id", "line AS content", "copies AS weight"), entries
    )
    verifier_factory = partial(_LineVerifier, max_edits, full_edits_chars)
    for _ in range(MAX_RECUTS):
        splits = _compute_hot_key_splits(items, verifier_factory)
        num_lines, num_pairs = splits.selectExpr(
            "sum(probing)", "sum(1D * probing * listed)"
        ).first()
        if not num_pairs or num_pairs < CROWD * items.count():
            break
        items = _split_hot_keys(
            items, splits, expected=num_lines * len(_probe_shifts(max_edits))
        )
    roots = cluster_similar_items(items, verifier_factory, block_items)
    return distinct_lines.join(roots, "id", "left").select(
        "line", "copies", "first", F.coalesce("root", "id").alias("class_id")
    )


def _attach_keys(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Add index and probe keys for ``cluster_similar_items``, dropping lines without entries."""
    keys = entries.groupBy("id").agg(
        F.collect_list(F.when(F.col("primary"), F.col("key"))).alias("index_keys"),
        F.collect_list("key").alias("probe_keys"),
    )
    return materialize(
        materialize(keys, "line-keys").join(lines, "id"), "line-candidates"
    )


def _explode_entries(items: DataFrame) -> DataFrame:
    """Explode items into one entry per distinct key, including the line and its length."""
    with_length = items.withColumn("length", F.length("content"))
    exploded = with_length.withColumn("key", F.explode(F.array_distinct("probe_keys")))
    is_primary = F.array_contains("index_keys", F.col("key")).alias("primary")
    return exploded.select("key", "id", is_primary, "content", "length")


def _compute_hot_key_splits(
    items: DataFrame, verifier_factory: Callable[[list[str]], _LineVerifier]
) -> DataFrame:
    """Compute new segment ``bounds`` for hot keys.

    ``probing`` counts the lines that probe a key, and ``listed`` counts those indexed under it.
    """

    def choose_bounds(sample: pa.Table) -> pa.Table:
        verifier = verifier_factory(sample["content"].to_pylist())
        bounds = _balanced_segment_bounds(verifier, sample["chars"][0].as_py())
        key_row = sample.select(["key", "probing", "listed"]).slice(0, len(bounds))
        return key_row.append_column("bounds", pa.array(bounds, pa.list_(pa.int64())))

    entries = _explode_entries(items).select("key", "id", "primary", "length")
    key_stats = entries.groupBy("key").agg(
        F.count("*").alias("probing"),
        F.count_if("primary").alias("listed"),
        F.min("length").alias("chars"),
    )
    hot_keys = key_stats.where((F.col("probing") > CROWD) & (F.col("listed") > 0))
    is_sampled = F.pmod(F.xxhash64("id"), F.col("probing")) < SAMPLED_LINES
    sample = (
        entries.join(add_stage_boundary(hot_keys), "key")
        .where(is_sampled)
        .drop("primary", "length")
    )
    return materialize(
        sample.join(items.select("id", "content"), "id")
        .groupBy("key")
        .applyInArrow(
            choose_bounds, "key long, probing long, listed long, bounds array<long>"
        ),
        "line-cuts",
    )


def _balanced_segment_bounds(
    sample: _LineVerifier, prefix_length: int
) -> list[np.ndarray]:
    """Segment the first ``prefix_length`` characters so that mismatches are spread evenly.

    Returns a list with one array of boundaries, or an empty list if splitting would not help. There
    are enough segments for the longest possible line in the length band.
    """
    edits = int(sample.allowed(prefix_length + (prefix_length >> BAND_BITS - 1)))
    codes = TextBatch([line[:prefix_length] for line in sample.lines]).codes.reshape(
        -1, prefix_length + 1
    )
    order = np.random.default_rng(0).permutation(len(codes))
    is_dissimilar = (
        np.abs(np.diff(sample.histograms[order], axis=0)).sum(axis=1) > 2 * edits
    )
    all_mismatches = np.diff(codes[order], axis=0) != 0
    if not (mismatches := all_mismatches[is_dissimilar]).any():
        return []
    # Pairs with few mismatches are the hardest to separate, so they determine the boundaries.
    counts = mismatches.sum(axis=1)
    weights = mismatches[counts <= np.quantile(counts, 1 / 3)].sum(axis=0)
    target_weights = weights.sum() * np.arange(1, edits + 1) / (edits + 1)
    inner_bounds = (weights.cumsum() - weights / 2).searchsorted(target_weights)
    bounds = np.array([0, *inner_bounds, prefix_length])
    segment_mismatches = np.diff(
        np.pad(all_mismatches, ((0, 0), (1, 0))).cumsum(axis=1)[:, bounds]
    )
    return [bounds] if segment_mismatches.all(axis=1).mean() >= PARTED_SHARE else []


def _split_hot_keys(items: DataFrame, splits: DataFrame, expected: int) -> DataFrame:
    """Replace each hot key in ``splits`` with the keys of its new segments."""
    entries = _explode_entries(items)
    refined = find_duplicate_key_entries(
        entries.join(splits, "key"), _subsegment_entries, ENTRY_SCHEMA, expected
    )
    unchanged = entries.select(refined.columns).join(splits, "key", "left_anti")
    return _attach_keys(
        items.select("id", "content", "weight"), unchanged.unionByName(refined)
    )


def _subsegment_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
    """Yield each line's probe entries for the segments defined by its hot key's ``bounds``."""
    segment_counts = batch["bounds"].value_lengths().to_numpy() - 1
    for count in np.unique(segment_counts).tolist():
        group, (segment, shift) = (
            batch.filter(segment_counts == count),
            _probe_shifts(count - 1).T,
        )
        for rows, texts in iter_text_chunks(group["content"]):
            bounds = group["bounds"][rows].flatten().to_numpy().reshape(-1, count + 1)
            starts, ends = bounds[:, segment] + shift, bounds[:, segment + 1] + shift
            line, probe = np.nonzero(
                (starts >= 0) & (ends < np.diff(texts.bounds)[:, None])
            )
            spans = (
                texts.bounds[line] + offsets[line, probe] for offsets in (starts, ends)
            )
            hot_keys, ids, is_primary = (
                np.asarray(group[name][rows])[line] for name in ("key", "id", "primary")
            )
            yield {
                "key": span_hashes(texts.codes, *spans)
                + mix64(hot_keys + segment[probe]),
                "id": ids,
                "primary": is_primary & (shift[probe] == 0),
            }


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(TRIM_CHARS))


def _probe_shifts(max_edits: int) -> np.ndarray:
    """Return the (segment index, shift) pairs that a line of equal or greater length must probe.

    Some unchanged segment ``n`` has at most ``n`` edits before it and ``max_edits - n`` after it.
    """
    segments = range(max_edits + 1)
    return np.array(
        [(n, shift) for n in segments for shift in range(-min(n, max_edits - n), n + 1)]
    )


def _length_band(lengths: np.ndarray) -> np.ndarray:
    """Round each length down to the lower bound of its band."""
    dropped_bits = np.maximum(np.frexp(lengths)[1] - BAND_BITS, 0)
    return lengths >> dropped_bits << dropped_bits


def _allowed_edits(
    max_edits: int, full_edits_chars: int, lengths: np.ndarray | int
) -> np.ndarray:
    """Return the edit-distance threshold for pairs whose shorter line has the given length."""
    return np.minimum(lengths, full_edits_chars) * max_edits // full_edits_chars


def _segment_entries(
    max_edits: int, full_edits_chars: int, batch: pa.RecordBatch
) -> Iterator[Entries]:
    """Yield each line's probe entries, marking its own segments (its index keys) as primary."""
    for rows, texts in iter_text_chunks(batch["line"]):
        candidate_lengths = (
            np.diff(texts.bounds)[:, None] - 1 - np.arange(max_edits + 1)
        )
        thresholds = _allowed_edits(max_edits, full_edits_chars, candidate_lengths)
        bands = np.where(
            thresholds >= np.arange(max_edits + 1), _length_band(candidate_lengths), 0
        )
        ids = batch["id"][rows].to_numpy()
        # Lines are already distinct, so a line with a threshold of zero cannot match another.
        parts = [
            _band_entries(edits, texts, ids, np.where(thresholds == edits, bands, 0))
            for edits in range(min(1, max_edits), max_edits + 1)
        ]
        yield {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }


def _band_entries(
    edits: int, texts: TextBatch, ids: np.ndarray, bands: np.ndarray
) -> Entries:
    """Build the probe entries for candidates whose edit-distance threshold is ``edits``.

    ``bands[line, length_diff]`` is the length band of such candidates that are ``length_diff``
    characters shorter, or 0 if there is none.
    """
    segment, shift = _probe_shifts(edits).T
    lengths = np.diff(texts.bounds) - 1
    line, length_diff = np.nonzero((bands > 0) & (np.diff(bands, prepend=0) != 0))
    band = bands[line, length_diff, None]
    starts = band * segment // (edits + 1) + shift
    ends = band * (segment + 1) // (edits + 1) + shift
    in_bounds = (starts >= 0) & (ends <= lengths[line, None])
    line_start = texts.bounds[line, None]
    segment_hashes = span_hashes(
        texts.codes, (line_start + starts)[in_bounds], (line_start + ends)[in_bounds]
    )
    return {
        "key": segment_hashes + mix64((band * (edits + 1) + segment)[in_bounds]),
        "id": np.repeat(ids[line], in_bounds.sum(axis=1)),
        "primary": ((length_diff[:, None] == 0) & (shift == 0))[in_bounds],
    }


class _LineVerifier:
    """Prefilters candidate lines by character histogram and verifies the rest by edit distance."""

    def __init__(self, max_edits: int, full_edits_chars: int, lines: list[str]) -> None:
        self.allowed = partial(_allowed_edits, max_edits, full_edits_chars)
        self.lines = lines
        self.histograms = np.array([self._histogram(line) for line in lines], np.int32)

    @staticmethod
    def _histogram(line: str) -> np.ndarray:
        """Return binned character counts followed by the line length.

        One edit changes this vector by at most 2 in L1 distance.
        """
        codes = np.frombuffer(line.encode("utf-32-le"), np.uint32)
        counts = np.bincount(codes % HISTOGRAM_BINS, minlength=HISTOGRAM_BINS + 1)
        counts[-1] = len(line)
        return counts

    def shortlist(self, content: str, places: np.ndarray) -> np.ndarray:
        l1_distances = np.abs(self.histograms[places] - self._histogram(content)).sum(
            axis=1
        )
        return places[l1_distances <= 2 * self.allowed(len(content))]

    def confirm(self, content: str, index: int) -> bool:
        threshold = int(self.allowed(min(len(content), len(self.lines[index]))))
        return banded_distance(content, self.lines[index], threshold) <= threshold

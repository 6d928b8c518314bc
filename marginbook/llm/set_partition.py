"""Shingle sets and pigeonhole signatures for an exact Jaccard similarity join (Deng et al. 2015).

Two similar sets differ in at most ``h`` tokens. The token universe is hash-partitioned into
segments, identically for all sets in a size band. Each set assigns a level to every segment: 0
skips it, 1 matches sets with an identical segment, and 2 also matches sets that differ there by one
token. An unmatched set differs by at least the sum of the levels, so levels that sum to ``h + 1``
produce no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from marginbook.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    prefix_sums,
    span_hashes,
)
from marginbook.llm.words import TextBatch, spaced_alphabet, split_words

# Segments per token of allowed distance. A factor above one lets us prune a set that shares only a
# few segments by chance.
SEGMENT_COUNT_FACTOR = 1.15
MIN_BAND_RATIO = Fraction(3, 2)


class TokenSets(NamedTuple):
    """Sets of 64-bit tokens: set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``, sorted ascending."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` within each set, as signed 64-bit integers."""
        return np.diff(prefix_sums(values)[self.bounds]).view(np.int64)


def shingle_sets(texts: TextBatch, width: int) -> TokenSets:
    """Return the distinct hashed shingles of ``width`` words for each text.

    A shorter text yields a single shingle, and a text without words yields none.
    """
    words = split_words(texts, spaced_alphabet())
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, width)
    sizes = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], sizes)
    bounds = sizes_to_offsets(sizes)
    tokens = span_hashes(words.hashes, starts, starts + np.repeat(widths, sizes))
    for start, end in pairwise(bounds.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return TokenSets(tokens[distinct_indices], distinct_indices.searchsorted(bounds))


class SegmentedSets(NamedTuple):
    """Token sets partitioned into the segments of their own size band or the next lower one."""

    lower: bool
    # Per set: its index, its segment count, and its maximum distance in tokens to any match in
    # this band and to a match that is no larger than itself.
    members: np.ndarray
    segment_counts: np.ndarray
    any_distance: np.ndarray
    probe_distance: np.ndarray
    # Per segment: its index within the set, its token count, and a hash of its position and tokens.
    numbers: np.ndarray
    fills: np.ndarray
    signatures: np.ndarray
    # The tokens of all sets, grouped by segment.
    tokens: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each token, the signature of its segment with that token deleted."""
        return np.repeat(self.signatures, self.fills) - self.tokens

    def least_shared(self) -> np.ndarray:
        """Return, for each set, the minimum number of non-empty segments a match must share."""
        non_empty_counts = np.diff(
            sizes_to_offsets(self.fills > 0)[sizes_to_offsets(self.segment_counts)]
        )
        return non_empty_counts - self.any_distance


class Partitioning:
    """Size bands wide enough that a set's smaller matches fall in its own or the next lower one."""

    def __init__(self, threshold: float) -> None:
        if not 0.5 <= threshold <= 1:
            raise ValueError(
                f"the threshold must be between 0.5 and 1, not {threshold}"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        ratio = max(MIN_BAND_RATIO, 1 / self.threshold)
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(int((upper_bounds[-1] + 1) * ratio))
        self.tops = np.array(upper_bounds)

    def cuts(self, sets: TokenSets) -> Iterator[SegmentedSets]:
        """Segment the non-empty sets in their own band, then those that may match one band down."""
        intersection, union = self.threshold.as_integer_ratio()
        sizes = sets.sizes
        own_bands, lowest_bands = self.tops.searchsorted(
            [sizes, -(-sizes * intersection // union)]
        )
        yield self._cut(sets, False, np.flatnonzero(sizes), own_bands)
        yield self._cut(
            sets, True, np.flatnonzero(lowest_bands < own_bands), lowest_bands
        )

    def _cut(
        self,
        sets: TokenSets,
        is_lower_band: bool,
        set_indices: np.ndarray,
        bands: np.ndarray,
    ) -> SegmentedSets:
        intersection, union = self.threshold.as_integer_ratio()
        sizes = sets.sizes[set_indices]
        bands = bands[set_indices]
        upper_bounds = self.tops[bands]
        segment_counts = (
            upper_bounds * (union - intersection) // intersection * SEGMENT_COUNT_FACTOR
        ).astype(np.int64) + 2
        probe_distance = (
            (sizes + np.minimum(sizes, upper_bounds))
            * (union - intersection)
            // (union + intersection)
        )
        max_distance = (
            probe_distance
            if is_lower_band
            else sizes * (union - intersection) // intersection
        )

        tokens = (
            sets.tokens[concat_ranges(sets.bounds[set_indices], sizes)]
            if is_lower_band
            else sets.tokens
        )
        # A segment is a range of the hash space, so sorted tokens are already grouped by segment.
        segment_ids = (tokens >> np.uint64(33)).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 31
        segment_ids += np.repeat(sizes_to_offsets(segment_counts)[:-1], sizes)
        token_counts = np.bincount(segment_ids, minlength=segment_counts.sum())
        positions = concat_ranges(0, segment_counts)
        position_hashes = mix64(np.repeat(bands + 1 << 32, segment_counts) + positions)
        signatures = position_hashes + np.diff(
            prefix_sums(tokens)[sizes_to_offsets(token_counts)]
        )
        return SegmentedSets(
            is_lower_band,
            set_indices,
            segment_counts,
            max_distance,
            probe_distance,
            positions,
            token_counts,
            signatures,
            tokens,
        )


def allocate_segment_levels(
    exact_match_costs: np.ndarray, near_match_costs: np.ndarray, spare: int
) -> np.ndarray:
    """Assign each segment a level up to 2, skipping the ``spare`` most expensive increments.

    The costs are the numbers of candidate sets that the first and second increments would fetch.
    The second increment requires the first, so it is never ranked as cheaper.
    """
    increment_costs = np.column_stack(
        [exact_match_costs, np.maximum(exact_match_costs, near_match_costs)]
    ).ravel()
    selected = np.argsort(increment_costs, kind="stable")[
        : max(0, len(increment_costs) - spare)
    ]
    return np.bincount(selected // 2, minlength=len(exact_match_costs))

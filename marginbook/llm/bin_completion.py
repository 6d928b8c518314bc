"""Bin completion (Korf 2003) over a histogram of lengths.

Each step takes the longest remaining piece and tries the undominated completions of its bin,
fullest first. A branch is pruned as soon as its unavoidable waste rules out a packing with fewer
bins than the incumbent. The initial incumbent is the best-fit decreasing solution, and later ones
are partial solutions completed with best-fit.

Pieces of equal length are interchangeable, so the input is a histogram: ``counts[n]`` is the number
of pieces of length ``n``, and the last index is the bin capacity. One step can apply the same
pattern to any number of bins. Time and memory depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

# The contents of one bin as (length, multiplicity) pairs, longest first.
BinPattern = tuple[tuple[int, int], ...]
# A solution as (pattern, number of bins) pairs.
Packing = list[tuple[BinPattern, int]]

SEARCH_STEPS = 20_000
STEPS_PER_BEST_FIT = 256


def count_bins(packing: Packing) -> int:
    """Return the number of bins a packing uses."""
    return sum(num_bins for _, num_bins in packing)


def best_fit(counts: np.ndarray) -> Packing:
    """Pack with best-fit decreasing: put each piece, longest first, in the fullest bin it fits."""
    capacity = len(counts) - 1
    bins_by_residual: dict[int, Packing] = defaultdict(
        list, {capacity: [((), int(counts.sum()))]}
    )
    residual_mask = 1 << capacity
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            feasible_mask = residual_mask >> length
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            pattern, num_bins = bins_by_residual[residual].pop()
            multiplicity = min(residual // length, remaining)
            bins_used = min(num_bins, remaining // multiplicity)
            if bins_used < num_bins:
                bins_by_residual[residual].append((pattern, num_bins - bins_used))
            elif not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
            bins_by_residual[residual - multiplicity * length].append(
                ((*pattern, (length, multiplicity)), bins_used)
            )
            residual_mask |= 1 << residual - multiplicity * length
            remaining -= bins_used * multiplicity
    return [
        group
        for residual in sorted(bins_by_residual)
        if residual < capacity
        for group in bins_by_residual[residual]
    ]


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the number of bins in any packing.

    This is the larger of two bounds. Waste bound: the residual capacity beside pieces longer than
    half a bin is wasted once the pieces that fit there run out. Cardinality bound: a bin holds a
    limited number of pieces at or above any given length.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    residuals = slice((capacity + 1) // 2)
    waste = np.cumsum(
        lengths[residuals] * (counts[::-1][residuals] - counts[residuals])
    ).max()
    waste_bound = -(-(counts @ lengths + waste) // capacity)
    cardinality_bounds = -(-np.cumsum(counts[:0:-1]) // (capacity // lengths[:0:-1]))
    return int(max(waste_bound, cardinality_bounds.max()))


def solve_bin_completion(counts: np.ndarray, steps: int = SEARCH_STEPS) -> Packing:
    """Return a packing of all pieces that is never worse than best-fit decreasing.

    The packing is optimal if it reaches ``bin_count_lower_bound`` or the search finishes within
    ``steps``. Each step evaluates one pattern or branch. The result is deterministic.
    """
    return _BranchAndBound(counts, steps).run()


def is_dominated(completion: BinPattern, waste: int, excluded_mask: int) -> bool:
    """Return whether an excluded piece could replace part of the completion or be added to it.

    ``excluded_mask`` has a bit set for every length that still has a piece outside this bin. Such a
    swap never increases the bin count, because the displaced pieces fit where that piece was.
    """
    single_sums = multi_sums = 0
    for length, multiplicity in completion:
        for _ in range(multiplicity):
            multi_sums |= (multi_sums | single_sums) << length
            single_sums |= 1 << length
    subset_sums = 1 | single_sums | multi_sums
    return bool(multi_sums & excluded_mask) or any(
        subset_sums << shift & excluded_mask for shift in range(1, waste + 1)
    )


class _SubsetSumTable:
    """Subset-sum table for enumerating the subsets with an exact total, without dead ends."""

    def __init__(self, available: dict[int, int], max_sum: int) -> None:
        self.available = available
        self.lengths = sorted(available)
        # sums[n] is a bitset of the sums reachable without the n shortest lengths.
        self.sums, sum_mask = [1], (2 << max_sum) - 1
        for length in reversed(self.lengths):
            sums = self.sums[-1]
            for _ in range(min(available[length], max_sum // length)):
                sums |= sums << length & sum_mask
            self.sums.append(sums)
        self.sums.reverse()

    def summing_to(self, total: int, start_idx: int = 0) -> Iterator[BinPattern]:
        """Yield the subsets that sum to ``total``, excluding the ``start_idx`` shortest lengths.

        Subsets come in descending order of their shortest piece. Short pieces fit anywhere, so
        they are best saved for bins that nothing else can complete.
        """
        if not total:
            yield ()
        elif self.sums[start_idx] >> total & 1:
            for idx in reversed(range(start_idx, bisect_right(self.lengths, total))):
                length = self.lengths[idx]
                for multiplicity in range(
                    1, min(self.available[length], total // length) + 1
                ):
                    if self.sums[idx + 1] >> total - multiplicity * length & 1:
                        for prefix in self.summing_to(
                            total - multiplicity * length, idx + 1
                        ):
                            yield (*prefix, (length, multiplicity))


class _BranchAndBound:
    """Depth-first branch and bound.

    ``path`` holds the partial packing and ``counts`` the histogram of unpacked pieces.
    """

    def __init__(self, counts: np.ndarray, steps: int) -> None:
        self.counts = counts.astype(np.int64)
        self.capacity = len(counts) - 1
        self.steps = steps
        self.path: Packing = []
        self.used = 0
        self.settled: set[BinPattern] = set()
        self.incumbent = best_fit(self.counts)
        self.to_beat = count_bins(self.incumbent)

    def run(self) -> Packing:
        lower_bound = bin_count_lower_bound(self.counts)
        next_best_fit_step = self.steps - STEPS_PER_BEST_FIT
        open_nodes = [self._branches()]
        while open_nodes and self.to_beat > lower_bound and self.steps > 0:
            self.steps -= 1
            if not next(open_nodes[-1], False):
                open_nodes.pop()
            elif self.used + bin_count_lower_bound(self.counts) < self.to_beat:
                if self.steps <= next_best_fit_step or not self.counts.any():
                    self._finish_by_best_fit()
                    next_best_fit_step = self.steps - STEPS_PER_BEST_FIT
                open_nodes.append(self._branches())
        return self.incumbent

    def _finish_by_best_fit(self) -> None:
        remainder = best_fit(self.counts)
        if self.used + count_bins(remainder) < self.to_beat:
            self.incumbent, self.to_beat = (
                self.path + remainder,
                self.used + count_bins(remainder),
            )

    def _branches(self) -> Iterator[bool]:
        """Descend into each child of the current node in turn, backtracking when resumed.

        A child fixes how many more bins use its pattern, so its descendants and the later branches
        of this node skip that pattern.
        """
        tried = []
        for pattern in self._fillings():
            if pattern in self.settled:
                continue
            self.settled.add(pattern)
            tried.append(pattern)
            for num_bins in range(
                min(
                    self.counts[size] // multiplicity for size, multiplicity in pattern
                ),
                0,
                -1,
            ):
                self._take(pattern, num_bins)
                self.path.append((pattern, num_bins))
                yield True
                self.path.pop()
                self._take(pattern, -num_bins)
        self.settled.difference_update(tried)

    def _take(self, pattern: BinPattern, num_bins: int) -> None:
        self.used += num_bins
        for length, multiplicity in pattern:
            self.counts[length] -= num_bins * multiplicity

    def _fillings(self) -> Iterator[BinPattern]:
        """Yield the undominated patterns that contain the longest piece and fit the waste budget."""
        lengths = np.flatnonzero(self.counts)
        if not len(lengths):
            return
        longest = int(lengths[-1])
        remaining_tokens = int(self.counts[lengths] @ lengths)
        residual = self.capacity - longest
        candidates = lengths[lengths <= residual]
        candidate_counts = (self.counts[candidates] - (candidates == longest)).tolist()
        available = {
            length: count
            for length, count in zip(candidates.tolist(), candidate_counts)
            if count
        }
        subsets = _SubsetSumTable(available, residual)
        available_mask = sum(1 << length for length in available)
        for waste in range(residual + 1):
            for completion in subsets.summing_to(residual - waste):
                waste_budget = (
                    self.to_beat - 1 - self.used
                ) * self.capacity - remaining_tokens
                self.steps -= 1
                if waste > waste_budget or self.steps <= 0:
                    return
                exhausted_mask = sum(
                    1 << size
                    for size, multiplicity in completion
                    if multiplicity == available[size]
                )
                if not is_dominated(completion, waste, available_mask ^ exhausted_mask):
                    pieces = Counter(dict(completion)) + Counter([longest])
                    yield tuple(sorted(pieces.items(), reverse=True))

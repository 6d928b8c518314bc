"""Bit-parallel edit distances (Myers 1999; banded as in Hyyrö 2003).

Each column of the dynamic programming matrix is stored as two bit vectors, ``vp`` and ``vn``, which
mark the rows with a vertical delta of +1 and -1. Following the literature, ``hp`` and ``hn`` mark
the horizontal deltas and ``d0`` marks the rows with a diagonal delta of zero.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence


def banded_distance(left: str, right: str, limit: int) -> int:
    """Return the edit distance between two strings, or ``limit + 1`` if it exceeds the limit.

    Computes only the ``2 * limit + 1`` central diagonals and exits once the limit is exceeded.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return limit + 1
    for _ in ("front", "back"):
        prefix_length = _common_prefix_length(longer, shorter)
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]

    band_mask = (2 << 2 * limit) - 1
    bottom_row_bit = 1 << 2 * limit
    final_diagonal_bit = 1 << limit + distance
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    # Maps each character to its match mask and the column at which it last entered the band.
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = char_masks.get(char, (0, column))
        return mask >> column - last_column

    for column in range(-limit, len(shorter)):
        if column + limit < len(longer):
            next_char = longer[column + limit]
            char_masks[next_char] = (
                get_match_mask(next_char, column) | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        matches = get_match_mask(shorter[column], column)
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        distance += not d0 & final_diagonal_bit
        if distance > limit:
            break
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return distance


def _common_prefix_length(longer: str, shorter: str) -> int:
    low, high = 0, len(shorter)
    while low < high:
        middle = (low + high + 1) // 2
        if longer[low:middle] == shorter[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return ``(edits, start, end)`` for the ``text[start:end]`` closest to the pattern."""
    edits, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - edits) : end][::-1]
    )
    return edits, end - length, end


def _find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    match_masks: dict[Hashable, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) >> 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        matches = match_masks.get(symbol, 0)
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += bool(hp & last_row_bit) - bool(hn & last_row_bit)
        if distance < best[0]:
            best = distance, end
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
    return best

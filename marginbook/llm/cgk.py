"""Find word windows within a small edit distance of known passages, using CGK embedding and LSH.

At each step, a CGK walk (Chakraborty, Goldenberg and Koucky 2016) emits the word at a pointer, then
advances the pointer or not based on a random bit derived from that word and the step. Walks over
two similar sequences diverge at an edit and soon resynchronize, so a small edit distance becomes a
small Hamming distance. Sampling a few output positions then gives a locality-sensitive signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.arrays import HASH_BASE, mix64

# A walk takes two steps per word, and each step uses one bit of a word's 64-bit hash.
MAX_WINDOW_WORDS = 32
SAMPLED_POSITIONS = 3
SAMPLES_PER_WALK = 6
MAX_WALKS = 256
CALIBRATION_TRIALS = 400
WALK_BATCH_WORDS = 2**18
MAX_FILTER_BITS = 27


class CgkEmbedding:
    """Random walks over fixed-width windows, with the output positions sampled from each walk."""

    def __init__(self, width: int, num_walks: int) -> None:
        rng = np.random.default_rng(width)
        self.width = width
        self.seeds = rng.integers(2**64, size=MAX_WALKS, dtype=np.uint64)[:num_walks]
        shape = MAX_WALKS, SAMPLES_PER_WALK, SAMPLED_POSITIONS
        self.positions = rng.integers(2 * width, size=shape)[:num_walks]

    def portions(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Split ``rows`` (one per window) into batches small enough to embed at once."""
        batch_size = WALK_BATCH_WORDS // (self.width * len(self.seeds))
        return (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH signatures of each row of word hashes, indexed by (walk, sample, row)."""
        num_walks = len(self.seeds)
        num_windows = len(windows)
        stride = self.width + 1
        # A walk stops advancing once it reaches the padding after its window.
        words = np.zeros((num_windows, stride), np.uint64)
        words[:, :-1] = windows
        advance_bits = mix64(words ^ self.seeds[:, None, None]).view(np.int64)
        advance_bits[:, :, -1] = 0
        pointers = np.empty((2 * self.width, num_walks, num_windows), np.int64)
        pointers[0] = (
            np.arange(num_walks * num_windows).reshape(num_walks, num_windows) * stride
        )
        for step in range(1, len(pointers)):
            pointers[step] = pointers[step - 1] + (
                advance_bits.take(pointers[step - 1]) >> step & 1
            )

        walk_idx = np.arange(num_walks)[:, None]
        signatures = mix64(walk_idx * SAMPLES_PER_WALK + np.arange(SAMPLES_PER_WALK))[
            :, :, None
        ]
        for steps in np.moveaxis(self.positions, 2, 0):
            sampled = words.take(
                pointers[steps, walk_idx] - (walk_idx * words.size)[:, :, None]
            )
            signatures = signatures * np.uint64(HASH_BASE) + sampled
        return signatures


get_embedding = lru_cache(maxsize=None)(CgkEmbedding)


@lru_cache(maxsize=None)
def walks_for_recall(width: int, edits: int, recall: float) -> int:
    """Return the number of walks needed to reach ``recall`` on windows with ``edits`` random edits.

    The known bounds are far too loose to size the embedding, so recall is estimated by simulation.
    """
    rng = np.random.default_rng([width, edits])
    originals = rng.integers(
        2**64, size=(CALIBRATION_TRIALS, width + edits), dtype=np.uint64
    )
    edited = []
    for words in originals.tolist():
        for idx in sorted(
            rng.choice(width, min(edits, width), replace=False), reverse=True
        ):
            new_word = int(rng.integers(2**63))
            words[idx : idx + 1] = ([new_word], [], [new_word, words[idx]])[
                rng.integers(3)
            ]
        edited.append(words[:width])
    windows = originals[:, :width], np.array(edited, np.uint64)
    for num_walks in (MAX_WALKS // 8, MAX_WALKS):
        embedding = CgkEmbedding(width, num_walks)
        batches = zip(*(np.array_split(side, num_walks // 8) for side in windows))
        collisions = np.dstack(
            [embedding.signatures(a) == embedding.signatures(b) for a, b in batches]
        )
        cumulative_recall = np.logical_or.accumulate(collisions.any(axis=1)).mean(
            axis=1
        )
        if cumulative_recall[-1] >= recall:
            return int(np.argmax(cumulative_recall >= recall)) + 1
    raise ValueError(
        f"a recall of {recall} is out of reach at {edits} edits in {width} words"
    )


class HashFilter:
    """A single-hash Bloom filter over 64-bit hashes: false positives but no false negatives.

    Built by aggregating a single-column DataFrame in Spark. The bitmap is capped at 16 MB, beyond
    which the false positive rate increases.
    """

    def __init__(self, hashes_df: DataFrame) -> None:
        index_bits = min(hashes_df.count().bit_length() + 6, MAX_FILTER_BITS)
        slots_df = hashes_df.toDF("hash").select(
            F.shiftrightunsigned("hash", 64 - index_bits).alias("slot")
        )
        bitmap_df = slots_df.groupBy(F.shiftright("slot", 6)).agg(
            F.expr("bit_or(shiftleft(1L, slot))")
        )
        indices, masks = (column.to_numpy() for column in bitmap_df.toArrow().columns)
        bitmap = np.zeros(2 ** (index_bits - 6), "<i8")
        bitmap[indices] = masks
        self.shift = np.uint64(64 - index_bits)
        self.bytes = bitmap.view(np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> self.shift).view(np.int64)
        return (self.bytes.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(
            bool
        )

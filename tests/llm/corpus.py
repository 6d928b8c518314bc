"""Synthetic text generators and pure-Python reference implementations for the operator tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from itertools import combinations

# Column names that collide with the operators' internal columns or need escaping.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "document",
    "id",
    "key",
    "lines",
    "first",
    "host",
    "names",
    "a.b c",
]


def table(spark, rows: Sequence[tuple], schema: str = "doc_id long, text string"):
    """Create a DataFrame in up to three partitions, adding conflicting columns set to their names."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    df = spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows], f"{schema}, {extra_schema}"
    )
    return df.coalesce(3)


def collect(result_df) -> list:
    """Collect the rows and assert that the conflicting columns passed through unchanged."""
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def words(
    rng: random.Random, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(rng, count, letters))


def apply_random_edits(
    rng: random.Random, tokens: Sequence[str], num_edits: int, vocabulary: Sequence[str]
) -> list[str]:
    """Return the tokens after ``num_edits`` random insertions, deletions or substitutions."""
    result = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(result) + 1)
        num_deleted, num_inserted = rng.choice([(1, 0), (0, 1), (1, 1)])
        result[position : position + num_deleted] = rng.choices(
            vocabulary, k=num_inserted
        )
    return result


def levenshtein(left: Sequence, right: Sequence, anywhere: bool = False) -> int:
    """Return the edit distance to ``right``, or to its best-matching substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(right) + 1)]
    for i, left_token in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_token != right_token),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if labels[left] != labels[right] and has_edge(items[left], items[right]):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels

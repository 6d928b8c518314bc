"""Test the Jaccard similarity join against a brute-force pairwise comparison of shingle sets."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from marginbook.llm import linking
from marginbook.llm.jaccard_join import drop_near_duplicates, jaccard_components
from marginbook.llm.queries import read_corpus_table, near_duplicate_components
from marginbook.llm.set_partition import allocate_segment_levels
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    collect,
    apply_random_edits,
    brute_force_components,
    random_text,
    table,
    words,
)


def brute_force_jaccard_clusters(rows, threshold=Fraction(4, 5), width=5):
    def extract_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        return {b" ".join(tokens[start : start + width]) for start in starts}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [extract_shingles(text) for _, text in rows]
    roots = brute_force_components(shingle_sets, is_similar)
    return [
        (row[0], len(shingles), rows[root][0])
        for row, shingles, root in zip(rows, shingle_sets, roots)
    ]


def test_level_allocation_avoids_highest_cost_steps():
    levels = allocate_segment_levels(
        np.array([900, 0, 2, 1]), np.array([0, 50, 0, 3]), spare=3
    )
    assert levels.tolist() == [0, 1, 2, 2]


@pytest.mark.parametrize(
    ("threshold", "width"), [(Fraction(4, 5), 5), (Fraction(4, 5), 1), (0.5, 2)]
)
def test_clusters_near_threshold_with_shared_boilerplate(spark, threshold, width):
    rng = random.Random(width)
    footer, vocab = words(rng, 12), words(rng, 30)
    originals = [
        words(rng, size) + footer * (size % 2)
        for size in (70, 4, 5, 9, 17, 30, 61, 95, 150)
    ]
    base_texts = rng.choices(originals, [5] + [1] * 8, k=400)
    edit_rate = (1 - threshold) / width
    rows = [
        (
            doc_id,
            " ".join(
                apply_random_edits(
                    rng, text, rng.randint(0, int(len(text) * edit_rate) + 1), vocab
                )
            ),
        )
        for doc_id, text in zip(rng.sample(range(-500, 500), 400), base_texts)
    ]
    expected = brute_force_jaccard_clusters(rows, threshold, width)
    result_df = jaccard_components(
        table(spark, rows), float(threshold), width, block_items=8
    )
    assert_rows_equal(result_df, expected)
    assert len(originals) < len({row[2] for row in expected}) < 250


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    visit_counts = []
    original_visits = linking._visits

    def spy_visits(blocked_df):
        visit_counts.append(original_visits(blocked_df).count())
        return original_visits(blocked_df)

    # Each pair shares 96 of 124 shingles, just below the threshold. 30 texts have a near-duplicate.
    template = random_text(rng, 100)
    texts = [f"{template} {random_text(rng, 14)}" for _ in range(1600)]
    rows = list(enumerate([*texts, *(f"{text} again" for text in texts[:30])]))
    monkeypatch.setattr(linking, "_visits", spy_visits)
    result_df = jaccard_components(table(spark, rows), block_items=16)
    assert_rows_equal(
        result_df.drop("n_shingles"), [(n, n % len(texts)) for n, _ in rows]
    )
    # Without slack-based pruning, each text would be compared against about 100 blocks.
    assert visit_counts[0] < 10 * len(rows)


def test_slack_pruning_keeps_pairs_at_threshold(spark):
    rng, rows = random.Random(7), []
    # Two texts sharing 96 shingles match if their suffixes total at most 24 words.
    for suffix_lengths in (
        [12, 12, *[13] * 40],
        [10, *[14, 15] * 20],
        [0, *[24, 25] * 20],
        range(5, 30),
    ):
        template = words(rng, 100)
        rows += [" ".join(template + words(rng, count)) for count in suffix_lengths]
    rows = list(enumerate(rows))
    expected = brute_force_jaccard_clusters(rows)
    assert len({component for *_, component in expected}) == 41 + 21 + 21 + 11
    assert_rows_equal(jaccard_components(table(spark, rows), block_items=3), expected)


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    base_words = words(rng, 104)
    long_text = random_text(rng, 150_000)
    rows = [
        *enumerate(
            [None, None, "", " \t\n", "Two WORDS", "two\vwords ", "É", "é", "a b"]
        ),
        *[
            (20, " ".join(base_words)),
            (21, " ".join(base_words[:84])),
            (22, " ".join(base_words[21:])),
        ],
        *[
            (30, long_text),
            (31, f"{long_text} and more"),
            (32, "again " * 500),
            (33, "again " * 5),
        ],
        *[
            (40, "twice"),
            (40, "twice"),
            (40, "two words"),
            (None, "twice"),
            (None, "nameless"),
        ],
    ]
    expected = brute_force_jaccard_clusters(rows)
    assert {(21, 80, 20), (22, 79, 22), (40, 1, 4), (None, 1, 40), (1, 0, 1)} < set(
        expected
    )
    assert_rows_equal(jaccard_components(table(spark, rows)), expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = random_text(random.Random(5), 100)
    rows = [
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (3, None),
        (4, None),
        (None, "x"),
    ]
    deduplicated = collect(drop_near_duplicates(table(spark, rows)))
    assert_rows_equal([(row.doc_id, row.text) for row in deduplicated], rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(table(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        near_duplicate_components(spark, data_dir), brute_force_jaccard_clusters(rows)
    )

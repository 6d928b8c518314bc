"""Test benchmark decontamination against exact edit distances."""

import random
import re

import pytest

from marginbook.llm.cgk import CgkEmbedding, walks_for_recall
from marginbook.llm.decontamination import find_contamination
from marginbook.llm.queries import benchmark_contamination, read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    collect,
    apply_random_edits,
    levenshtein,
    random_text,
    table,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_walk_count_increases_with_edits_and_recall():
    assert walks_for_recall(24, 0, 0.99) == 1
    assert walks_for_recall(24, 1, 0.9) < walks_for_recall(24, 5, 0.9)
    assert walks_for_recall(24, 5, 0.9) < walks_for_recall(24, 5, 0.99)


@pytest.mark.parametrize("space", [" ", ""], ids=["words", "chinese"])
def test_high_recall_at_edit_limit_without_false_positives(spark, space):
    rng = random.Random(11)
    vocab = words(rng, 300) if space else [chr(0x4E00 + n) for n in range(300)]
    items = [
        rng.choices(vocab, k=size)
        for size in (5, 9, 12, 15, 20, 27, 30, 35, 50, 64, 110)
    ]
    cases = []
    for item_id, item in list(enumerate(items)) * 30:
        passage = apply_random_edits(
            rng, item, len(item) // 5 + rng.choice([0, 0, 2]), vocab
        )
        cases.append(
            (
                item_id,
                rng.choices(vocab, k=rng.randint(0, 20)) + passage + words(rng, 3),
            )
        )
    distances = [
        levenshtein(items[item_id], text, anywhere=True) for item_id, text in cases
    ]
    expected = {
        n for n, (item, _) in enumerate(cases) if distances[n] <= len(items[item]) // 5
    }

    docs_df = table(spark, [(n, space.join(text)) for n, (_, text) in enumerate(cases)])
    benchmark_df = table(spark, list(enumerate(map(space.join, items))), ITEMS_SCHEMA)
    flagged = [
        row
        for row in collect(find_contamination(docs_df, benchmark_df))
        if row.contaminated
    ]
    assert {row.doc_id for row in flagged} <= expected and len(expected) < len(
        cases
    ) - 30
    assert len(flagged) >= 0.95 * len(expected)
    for row in flagged:
        [(item_id, start, end, edits)] = row.matches
        assert item_id == cases[row.doc_id][0]
        passage = row.text[start:end]
        assert edits == levenshtein(
            items[item_id], passage.split() if space else passage
        )


def test_handles_edge_case_rows(spark):
    question = "What is the capital of Perú, and why?"
    long_text = random_text(random.Random(12), 200_000)
    other_question = "Name three rivers that flow north."
    items = [
        (7, question),
        (3, question),
        (None, other_question),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    rows = [
        *[(1, None), (2, ""), (3, "what is the capital"), (4, "of perú and why")],
        *[(None, "語 WHAT is the\ncapital of PERÚ and why")] * 2,
        (5, f"{other_question} {long_text} {question}"),
    ]
    result_df = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    end = len(rows[-1][1]) - 1
    assert_rows_equal(
        [(row.doc_id, row.contaminated, row.matches) for row in collect(result_df)],
        [
            *[(doc_id, False, []) for doc_id in (1, 2, 3, 4)],
            *[(None, True, [(3, 2, 37, 0)])] * 2,
            (5, True, [(None, 0, 33, 0), (3, end - 36, end, 0)]),
        ],
    )


def test_computes_signatures_on_executors_without_broadcast_join(spark, monkeypatch):
    rng = random.Random(14)
    rows = [(n, random_text(rng, 20)) for n in range(400)]
    # Workers import the class separately, so this patch disables signatures only on the driver.
    monkeypatch.setattr(CgkEmbedding, "signatures", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        result_df = find_contamination(
            table(spark, rows), table(spark, rows[:300], ITEMS_SCHEMA)
        )
        expected = [(n, [n] * (n < 300)) for n in range(400)]
        assert_rows_equal(result_df.select("doc_id", "matches.item_id"), expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_finds_all_fragments_and_prefers_full_item_match(spark):
    rng = random.Random(13)
    item = words(rng, 50)
    # The edits to the excerpts are synthetic test data.
    excerpts = [(item[start : start + 13], 0) for start in range(38)]
    excerpts += [
        ([*item[5:11], "x", *item[12:18]], 1),
        ([*item[:20], "x", *item[21:]], 1),
    ]
    texts = [
        f"{random_text(rng, 9)} {' '.join(excerpt)} {random_text(rng, 9)}"
        for excerpt, _ in excerpts
    ]
    docs_df = table(spark, [*enumerate(texts), (None, " ".join(item[:10]))])
    benchmark_df = table(
        spark, [(7, " ".join(item)), (8, "a short one"), (9, "")], ITEMS_SCHEMA
    )
    actual = {
        row.doc_id: [
            (m.item_id, row.text[m.start : m.end].split(), m.edits) for m in row.matches
        ]
        for row in collect(find_contamination(docs_df, benchmark_df, fragment_words=13))
    }
    assert actual == {
        None: [],
        **{n: [(7, *excerpt)] for n, excerpt in enumerate(excerpts)},
    }


def test_handles_empty_inputs(spark):
    docs_df = table(spark, [(1, "some text")])
    benchmark_df = table(spark, [(1, "some text")], ITEMS_SCHEMA)
    assert find_contamination(table(spark, []), benchmark_df).collect() == []
    assert (
        not find_contamination(docs_df, table(spark, [], ITEMS_SCHEMA))
        .first()
        .contaminated
    )


def test_finds_all_exact_matches_in_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")

    def read_normalised(table_name):
        rows = read_corpus_table(spark, data_dir, table_name).collect()
        return [
            (row[0], " ".join(re.findall(r"\w+", row.text.lower()))) for row in rows
        ]

    items = read_normalised("benchmark")
    expected = {
        (doc_id, n)
        for doc_id, text in read_normalised("documents")
        for n, item in items
        if item in text
    }
    result = benchmark_contamination(spark, data_dir).collect()
    edits_by_pair = {
        (row.doc_id, m.item_id): m.edits for row in result for m in row.matches
    }
    assert expected and all(edits_by_pair[pair] == 0 for pair in expected)

    def extract_ngrams(text):
        return set(zip(*[text.split()[n:] for n in range(13)]))

    ngrams_per_item = [(n, extract_ngrams(item)) for n, item in items]
    ngram_matches = {
        (doc_id, n)
        for doc_id, doc_ngrams in [
            (doc_id, extract_ngrams(text))
            for doc_id, text in read_normalised("documents")
        ]
        for n, item_ngrams in ngrams_per_item
        if not item_ngrams.isdisjoint(doc_ngrams)
    }
    assert (
        {pair for pair in edits_by_pair if edits_by_pair[pair] == 0}
        <= ngram_matches | expected
        <= set(edits_by_pair)
    )

"""Tests for line, paragraph and passage deduplication."""

import random
import re

import pytest

from marginbook.llm.queries import read_corpus_table, deduplicated_passages
from marginbook.llm.substring_dedup import dedup_substrings
from tests.compare import assert_rows_equal
from tests.llm.corpus import collect, random_text, table, words


def test_line_dedup_matches_sequential_scan_in_rank_order(spark):
    rng = random.Random(6)
    line_pool = [random_text(rng, rng.randint(1, 6), "abcdé語") for _ in range(60)]
    formatters = [str, str.upper, lambda line: f" {line.replace(' ', ',  ')}!"]
    texts = [
        "\n".join(rng.choice(formatters)(rng.choice(line_pool)) for _ in range(5))
        for _ in range(40)
    ]
    seen, expected = set(), []
    for text in texts:
        kept_lines = []
        for line in text.splitlines(keepends=True):
            dedup_key = tuple(re.findall(r"\w+", line.lower()))
            if len(dedup_key) < 3 or dedup_key not in seen:
                kept_lines.append(line)
            seen.add(dedup_key)
        expected.append("".join(kept_lines))

    docs = table(
        spark,
        [(-n, text, n) for n, text in enumerate(texts)],
        "doc_id int, text string, n int",
    )
    result = collect(dedup_substrings(docs, min_words=3, passage_words=None, rank="n"))
    assert {row.n: row.text for row in result} == dict(enumerate(expected))
    for row in result:
        restored = row.text
        for start, end in row.removed:
            restored = restored[:start] + texts[row.n][start:end] + restored[start:]
        assert restored == texts[row.n] and row.removed_chars == len(restored) - len(
            row.text
        )


def test_removes_duplicate_lines_regardless_of_length_or_frequency(spark):
    texts = ["All rights reserved.\nHome\n\none", "all rights reserved\n\ntwo\nHOME"]
    texts += ["one", "two 2"]
    result = dedup_substrings(table(spark, list(enumerate(texts))))
    expected = [texts[0], "\ntwo\n", "", "two 2"]
    assert_rows_equal(result.select("doc_id", "text"), list(enumerate(expected)))


def test_keeps_lines_that_differ_only_in_symbols(spark):
    first = ["x = a + b", "balance: 100", "x = y", "1.5", "$5", "a - b c", "f(x)"]
    second = ["x = a - b", "balance: -100", "x != y", "1,5", "€5", "a b - c", "f[x]"]
    rows = [
        (1, "\n".join(first)),
        (2, "\n".join(second)),
        (3, "X=A+B;\nBalance 100..."),
    ]
    assert_rows_equal(
        dedup_substrings(table(spark, rows)).select("doc_id", "text"),
        [*rows[:2], (3, "")],
    )


def test_paragraph_dedup_ignores_line_breaks(spark):
    rows = [
        (1, "one two\nthree four\n\nfive six seven"),
        (2, "one two\n \nOne\ntwo three four\n\nend"),
    ]
    result = dedup_substrings(
        table(spark, rows), "paragraph", min_words=2, passage_words=None
    )
    assert_rows_equal(
        result.select("doc_id", "text"), [rows[0], (2, "one two\n \nend")]
    )


def test_removes_inline_duplicate_passages_and_keeps_first_occurrence(spark):
    rng = random.Random(7)
    passages = [random_text(rng, 50) for _ in range(40)]
    texts = [
        f"{random_text(rng, rng.randint(1, 90))} {passage} {random_text(rng, 9)}"
        for passage in passages * 2
    ]
    for row in collect(dedup_substrings(table(spark, list(enumerate(texts))))):
        removed_passages = [texts[row.doc_id][start:end] for start, end in row.removed]
        assert removed_passages == (
            [passages[row.doc_id - 40]] if row.doc_id >= 40 else []
        )


def find_repeated_words(texts: list[list[str]], width: int) -> list[set[int]]:
    """Return each text's word indices in ``width``-grams that repeat an earlier, non-overlapping one."""
    first_ends = {}
    repeated_indices = [set() for _ in texts]
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - width + 1):
            end = start + width
            if first_ends.setdefault(tuple(text[start:end]), (doc_id, end)) <= (
                doc_id,
                start,
            ):
                repeated_indices[doc_id].update(range(start, end))
    return repeated_indices


@pytest.mark.parametrize("width", [4, 20, 50])
def test_dedup_of_overlapping_excerpts_matches_brute_force(spark, width):
    rng = random.Random(width)
    sources = [words(rng, 6 * width) for _ in range(12)]

    def make_excerpt() -> list[str]:
        start = rng.randrange(5 * width)
        prefix = words(rng, rng.choice([0, 1, width]))
        return (
            prefix
            + rng.choice(sources)[start : start + rng.randint(width // 2, 3 * width)]
        )

    texts = [make_excerpt() + make_excerpt() for _ in range(150)]
    docs = table(spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)])
    result = collect(dedup_substrings(docs, min_words=10 * width, passage_words=width))
    required = find_repeated_words(texts, width)
    allowed = find_repeated_words(texts, width - width // 5)
    assert len(result) == len(texts) and sum(map(bool, required)) > 50
    for row in result:
        starts = [
            word.start() for word in re.finditer(r"\w+", " ".join(texts[row.doc_id]))
        ]
        removed = {
            n
            for n, offset in enumerate(starts)
            if any(a <= offset < b for a, b in row.removed)
        }
        assert required[row.doc_id] <= removed <= allowed[row.doc_id]


def test_dedup_of_sample_documents_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        row.text
        for row in sorted(read_corpus_table(spark, data_dir, "documents").collect())
    ]
    word_matches = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    tokens = [[word[0].lower() for word in matches] for matches in word_matches]
    required = find_repeated_words(tokens, 50)
    allowed = find_repeated_words(tokens, 40)
    seen = set()
    for doc_index, text in enumerate(texts):
        for line in re.finditer(".+", text):
            dedup_key = tuple(
                re.findall(
                    r"[^\W_]+|\S", re.sub(r"[.,;:!?]+(?!\S)", "", line[0].lower())
                )
            )
            span = range(*line.span())
            line_word_indices = {
                n
                for n, word in enumerate(word_matches[doc_index])
                if word.start() in span
            }
            for indices_to_remove in (
                (required[doc_index], allowed[doc_index]) if dedup_key in seen else ()
            ):
                indices_to_remove |= line_word_indices
            seen.add(dedup_key)
    for doc_index, row in enumerate(
        sorted(deduplicated_passages(spark, data_dir).collect())
    ):
        starts = [word.start() for word in word_matches[doc_index]]
        removed = {
            n
            for n, offset in enumerate(starts)
            if any(a <= offset < b for a, b in row.removed)
        }
        assert required[doc_index] <= removed <= allowed[doc_index]
    assert sum(map(bool, required)) > 10


def test_handles_edge_case_rows(spark):
    line = random_text(random.Random(8), 25)
    long_text = random_text(random.Random(9), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (None, line),
        (4, long_text),
        (5, long_text),
    ]
    result = dedup_substrings(table(spark, [*rows, (6, "echo " * 1000)]))
    expected = [*rows[:4], (None, ""), (4, long_text), (5, ""), (6, "echo " * 40 + " ")]
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(table(spark, [])).collect() == []

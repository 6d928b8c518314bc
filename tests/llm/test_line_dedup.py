"""Test line deduplication against a brute-force pairwise comparison of lines."""

import random

import pyarrow as pa
import pytest

from marginbook.llm import linking
from marginbook.llm.line_dedup import (
    _subsegment_entries,
    _segment_entries,
    dedup_lines,
    cluster_lines,
)
from tests.llm.corpus import (
    collect,
    apply_random_edits,
    brute_force_components,
    levenshtein,
    random_text,
    table,
)


@pytest.mark.parametrize("max_edits", [0, 1, 3, 5])
def test_lines_within_max_edits_share_a_segment_key(max_edits):
    rng = random.Random(max_edits)
    for _ in range(400):
        line = rng.choices(
            "abcdefghé語", k=rng.choice([20, 31, 32, 33, 63, 65, 127, 130, 257])
        )
        pair = sorted(
            ["".join(line), "".join(apply_random_edits(rng, line, max_edits, "xyz"))],
            key=len,
        )
        [entries] = _segment_entries(
            max_edits, 12, pa.record_batch({"id": [0, 1], "line": pair})
        )
        index_keys = entries["key"][(entries["id"] == 0) & entries["primary"]]
        assert len(index_keys) == max_edits + 1
        assert set(index_keys) & set(entries["key"][entries["id"] == 1])


def test_similar_lines_share_a_key_after_any_resegmentation():
    rng = random.Random(4)
    for _ in range(500):
        line = rng.choices("abcé語", k=rng.randint(12, 40))
        edits = rng.randint(1, 3)
        pair = sorted(
            ["".join(line), "".join(apply_random_edits(rng, line, edits, "xyz"))],
            key=len,
        )
        bounds = [0, *sorted(rng.choices(range(len(pair[0]) + 1), k=edits + 1))]
        columns = {
            "key": [7, 7],
            "id": [0, 1],
            "primary": [True, False],
            "content": pair,
        }
        [entries] = _subsegment_entries(
            pa.record_batch({**columns, "bounds": [bounds] * 2})
        )
        assert set(entries["key"][entries["primary"]]) & set(
            entries["key"][entries["id"] == 1]
        )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    visit_dfs = []
    original_visits = linking._visits
    events = ["posted by the forum member", "moved away by a moderator"]
    templates = [f"This entry was {event}: " for event in events]
    lines = [
        rng.choice(templates) + random_text(rng, 9).replace(" ", "")[:14]
        for _ in range(6000)
    ]
    # The misspellings are synthetic test data.
    variants = {
        "".join(apply_random_edits(rng, line, 3, "#")): line for line in lines[:300]
    }
    monkeypatch.setattr(
        linking,
        "_visits",
        lambda blocked_df: visit_dfs.append(original_visits(blocked_df))
        or visit_dfs[0],
    )
    docs_df = table(spark, list(enumerate([*lines, *variants])))
    cluster_ids = dict(
        cluster_lines(docs_df, block_items=32).select("line", "class_id").collect()
    )
    assert len(set(cluster_ids.values())) == len(lines)
    assert all(
        cluster_ids[variant] == cluster_ids[line] for variant, line in variants.items()
    )
    # Without resegmentation, each line would be compared against about 190 blocks.
    assert visit_dfs[0].count() < 10 * len(lines)


@pytest.mark.parametrize("lengths", [(28, 40), (8, 28)])
def test_keeps_only_first_line_per_cluster(spark, lengths):
    rng = random.Random(3)
    originals = [rng.choices("abcé", k=rng.randint(*lengths)) for _ in range(10)]
    # Skew the data: over a third of the lines derive from one original, far more than fit a block.
    base_lines = rng.choices(originals, [6] + [1] * 9, k=180)
    lines = [
        "".join(apply_random_edits(rng, line, rng.randint(0, 5), "abcé"))
        for line in base_lines
    ]

    def is_similar(left, right):
        limit = min(3, len(left) // 10, len(right) // 10)
        return (
            abs(len(left) - len(right)) <= limit and levenshtein(left, right) <= limit
        )

    roots = brute_force_components(lines, is_similar)
    documents = [range(start, start + 4) for start in range(0, len(lines), 4)]
    docs_df = table(
        spark, [(doc[0], "\n".join(lines[n] for n in doc)) for doc in documents]
    )
    actual = {
        row.doc_id: row.text for row in collect(dedup_lines(docs_df, block_items=6))
    }
    assert actual == {
        doc[0]: "\n".join(lines[n] for n in doc if roots[n] == n) for doc in documents
    }
    assert 20 < len(set(roots)) < len(set(lines)) - 20


def test_short_lines_allow_one_edit_per_ten_characters(spark):
    # The misspellings are synthetic test data.
    first_text = "Top\nNext pages\nSee the terms of use"
    rows = [
        (1, first_text),
        (2, "Top\nTip\n\nNext pagess\nText wages\nSea the terms of us3"),
    ]
    actual = {row.doc_id: row.text for row in collect(dedup_lines(table(spark, rows)))}
    assert actual == {1: first_text, 2: "Tip\n\nText wages"}


def test_handles_edge_case_rows(spark):
    line = "the same line of forty characters or so."
    other_line = "another line"
    long_line = "z" * 300_000
    many_lines = "\n".join(random_text(random.Random(n), 8) for n in range(5000))
    rows = [
        (1, None),
        (2, ""),
        *[(3, f"{line}\n\nok\n {line}\r\nok")] * 2,
        (3, other_line),
        (None, f"{other_line}\nonly in a row without id"),
        (4, f"{long_line}\n{long_line[:1000]}!{long_line[1000:]}\n"),
        (5, many_lines),
    ]
    result = collect(dedup_lines(table(spark, rows)))
    assert sorted(
        ((r.doc_id or 9, r.text, r.kept_lines, r.removed_lines) for r in result)
    ) == [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, other_line, 1, 0),
        *[(3, f"{line}\n\nok", 2, 2)] * 2,
        (4, f"{long_line}\n", 1, 1),
        (5, many_lines, 5000, 0),
        (9, "only in a row without id", 1, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []

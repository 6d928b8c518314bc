"""End-to-end tests for the corpus pipeline."""

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marginbook.llm.queries import get_default_tokenizer_file
from marginbook.llm.tasks import materialize
from tests.llm.corpus import collect, random_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(21)
    first, second, third, item, footer = (
        random_text(rng, n, "abcdefgh") for n in (200, 90, 90, 20, 9)
    )
    texts = {
        1: f"{first}\n{footer}",
        2: f"{second}\n{footer}!",
        4: f"{third}\n{footer}?",
        3: random_text(rng, 50_000, "abcdefgh"),
        None: random_text(rng, 40, "abcdefgh"),
        10: None,
        11: "",
        12: "совсем другой язык",
        20: footer,
        21: second,
        30: f"{first} {random_text(rng, 5, 'abcdefgh')}",
        40: f"{random_text(rng, 90, 'abcdefgh')} {item}",
    }
    rows = [
        (n, text, "en" if n in (1, 3) else None, None, None)
        for n, text in texts.items()
    ]
    table(spark, [(1, item)], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = table(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    dtypes, remaining_ids, removed_by_stage = (
        docs.dtypes,
        set(texts),
        [{10, 11, 12}, {20}, {21, 30}, {40}],
    )
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs, remaining_ids = (
            materialize(stage(spark, docs, str(tmp_path)), name),
            remaining_ids - removed_ids,
        )
        assert (
            docs.dtypes == dtypes
            and {row.doc_id for row in collect(docs)} == remaining_ids
        )

    expected_texts = {**{doc_id: texts[doc_id] for doc_id in remaining_ids}, 4: third}
    assert sorted(row.n_chars for row in docs.collect()) == sorted(
        map(len, expected_texts.values())
    )
    segments = (
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    tokenizer = Tokenizer.from_file(get_default_tokenizer_file())
    for doc_id, text in expected_texts.items():
        token_ids = np.frombuffer(
            b"".join(segment.ids for segment in segments if segment.doc_id == doc_id),
            "<u4",
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


@pytest.mark.parametrize("line_words", [(15, 20, 15), (6, 20, 5)])
def test_removes_all_documents_quoting_multiline_benchmark_item(
    spark, tmp_path, line_words
):
    # The benchmark item and the documents are synthetic.
    rng = random.Random(22)
    item = "\n".join(random_text(rng, count) for count in line_words)
    footer = random_text(rng, 9)
    quotes = {
        1: item,
        2: item,
        3: " ".join(item.split()[3:16]),
        4: random_text(rng, 30),
    }
    bodies = {
        n: f"{random_text(rng, 60)} {quote} {random_text(rng, 60)}"
        for n, quote in quotes.items()
    }
    table(spark, [(1, item)], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = [(n, f"{body}\n{footer}", None, None, None) for n, body in bodies.items()]
    blank_rows = [(5, None, None, None, None), (6, "", None, None, 0)]
    docs = table(spark, rows + blank_rows, DOCUMENTS_SCHEMA)
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
    assert sorted(row[:2] for row in collect(docs)) == [
        (4, bodies[4]),
        (5, None),
        (6, ""),
    ]


def test_drops_multiline_near_duplicates_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    rng = random.Random(23)
    lines = [random_text(rng, 20, "abcdefgh") for _ in range(13)]
    texts = [
        lines[:10],
        [*lines[:9], f"{lines[9]} abcdef abcdef"],
        lines[:10],
        lines[9:],
    ]
    rows = [(n, "\n".join(text), "en", None, None) for n, text in enumerate(texts)]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], ITEMS_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.glob("*/_SUCCESS"))
    assert {
        segment.doc_id
        for segment in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {0, 3}
    [new_marker] = set(checkpoint_dir.glob("*/_SUCCESS")) ^ existing_markers
    assert new_marker.parent.name.startswith("packing-")


def test_empty_input_returns_no_sequences(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], ITEMS_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

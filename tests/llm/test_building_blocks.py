"""Test edit distance, word hashing, connected components and the duplicate-key filter (sieve)."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marginbook.llm import sieve
from marginbook.llm.arrays import mix64
from marginbook.llm.components import connected_components
from marginbook.llm.edit_distance import banded_distance, best_match
from marginbook.llm.words import (
    TextBatch,
    folded_alphabet,
    spaced_alphabet,
    split_words,
    iter_text_chunks,
)
from tests.llm.corpus import apply_random_edits, levenshtein


@settings(max_examples=500, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_distance_matches_levenshtein_up_to_limit(left, right, limit):
    assert banded_distance(left, right, limit) == min(
        levenshtein(left, right), limit + 1
    )


def test_banded_distance_on_long_similar_texts():
    rng = random.Random(1)
    for _ in range(300):
        left = "".join(rng.choices("abc", k=80))
        right = "".join(apply_random_edits(rng, left, rng.randint(0, 7), "abc"))
        limit = rng.randint(0, 5)
        assert banded_distance(left, right, limit) == min(
            levenshtein(left, right), limit + 1
        )


@settings(max_examples=500, deadline=None)
@given(st.text("abc", min_size=1, max_size=8), st.text("abc", max_size=20))
def test_best_match_finds_closest_substring(pattern, text):
    edits, start, end = best_match(pattern, text)
    assert edits == levenshtein(pattern, text, anywhere=True)
    assert edits == levenshtein(pattern, text[start:end])


def test_word_hashes_are_position_independent():
    texts = TextBatch(["Élan, x2 élan", "", "a\0 a b A\0"])
    folded, spaced = (
        split_words(texts, alphabet)
        for alphabet in (folded_alphabet(), spaced_alphabet())
    )
    assert (
        folded.bounds.tolist() == [0, 3, 3, 7] and folded.hashes[0] == folded.hashes[2]
    )
    assert spaced.bounds.tolist() == [0, 3, 3, 6] and len(set(spaced.hashes)) == 5


def test_reads_null_and_malformed_text():
    # The invalid UTF-8 is synthetic test data.
    column = pa.array([b"a\xffb", None]).view(pa.string())
    [(row_slice, texts)] = iter_text_chunks(column)
    assert row_slice == slice(0, 2) and texts.bounds.tolist() == [0, 4, 5]


def test_connected_components_handles_long_path_and_hot_node_in_small_tasks(spark):
    nodes = random.Random(2).sample(range(-1000, 1000), 700)
    path, star = nodes[:400], nodes[400:]
    edges = [*zip(path, path[1:]), *((max(star), leaf) for leaf in star), (5000, 5000)]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=200
    )
    expected = [
        (node, min(group))
        for group in (path, star)
        for node in group
        if node != min(group)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_sieve_keeps_only_keys_shared_with_a_primary_entry(spark):
    entries = [
        *[("alone", 1, True), ("one owner", 2, True), ("one owner", 2, True)],
        *[("no primary", 3, False), ("no primary", 4, False)],
        *[("pair", 5, True), ("pair", 6, False)],
        *[("hot", entry_id, False) for entry_id in range(100, 400)],
    ]
    entries_df = spark.createDataFrame(
        entries, "name string, id long, primary boolean"
    ).coalesce(2)
    keyed_df = entries_df.union(spark.sql("SELECT 'hot', 7, true")).withColumn(
        "key", F.xxhash64("name")
    )
    duplicates_df = sieve.find_duplicate_key_entries(
        keyed_df.drop("name"),
        lambda batch: [{name: np.asarray(batch[name]) for name in batch.schema.names}],
        "key long, id long, primary boolean",
        expected=300,
    )
    assert sorted(row.id for row in duplicates_df.collect()) == [
        5,
        6,
        7,
        *range(100, 400),
    ]


def test_sieve_balances_partitions_in_one_shuffle(spark):
    num_tasks = max(12, spark.sparkContext.defaultParallelism)
    duplicates_df = sieve.find_duplicate_key_entries(
        spark.range(num_tasks * 20_000, numPartitions=2).selectExpr(
            "xxhash64(id DIV 2) AS key"
        ),
        lambda batch: [{"key": np.asarray(batch["key"])}],
        "key long",
        expected=num_tasks * sieve.BUCKETS_PER_TASK * sieve.ENTRIES_PER_BUCKET,
    )
    assert (
        duplicates_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    sizes = [
        size
        for _, size in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(sizes) == num_tasks
        and sum(sizes) == num_tasks * 20_000
        and max(sizes) < 21_000
    )


def test_sieve_spreads_skewed_key_across_buckets():
    entries = np.zeros(30_000, [("key", np.int64), ("frequent", bool)])
    entries["key"] = mix64(np.minimum(np.arange(30_000), 20_000))
    packed = sieve._pack_by_bucket(entries, buckets=50).to_pydict()
    sizes = Counter(dict(zip(packed["bucket"], map(len, packed["entries"]))))
    assert max(sizes.values()) < 1.3 * sizes.total() / 50

"""Test the Merkle manifest against a pure-Python reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from marginbook.llm.merkle import Manifest, build_manifest, folded_root, proof_digest
from marginbook.llm.positions import with_positions
from marginbook.llm.queries import read_corpus_table, manifest_nodes
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import plain_merkle
from tests.llm.corpus import table
from tests.llm.plain_merkle import DOCUMENTS_SCHEMA


def documents(sizes):
    """Generate `sizes[source]` synthetic documents per source, interleaving IDs across sources."""
    sources = [source for source, size in sizes.items() for _ in range(size)]
    random.Random(1).shuffle(sources)
    return [(n - 5, source, "en", n, f"text {n}") for n, source in enumerate(sources)][
        ::-1
    ]


@pytest.mark.parametrize("fan_out", [16, 3])
def test_proofs_match_reference_implementation(spark, fan_out):
    # The last two sources swap order when sorted by UTF-16 code units instead of UTF-8 bytes.
    sizes = {
        "hot": 257,
        "full": 16,
        "over": 17,
        None: 2,
        "": 1,
        "Z": 3,
        "ｚ": 1,
        "😀": 1,
    }
    rows = documents(sizes | {f"lone {n}": 1 for n in range(9)})
    rows += [
        (900, "Z", None, None, None),
        (901, "Z", "", 0, ""),
        (902, "Z", "ja", 1, "語" * 10**6),
    ]
    rows += [
        (None, "Z", "en", 1, "a"),
        (903, "Z", "en", 1, "b"),
        *[(903, "Z", "en", 1, "c")] * 2,
    ]
    manifest = build_manifest(table(spark, rows, DOCUMENTS_SCHEMA), fan_out=fan_out)

    expected = plain_merkle.proofs(rows, fan_out)
    proof = F.col("proof")
    assert_rows_equal(
        manifest.proofs().select(
            "*", folded_root(F.col("leaf"), proof), proof_digest(proof)
        ),
        [
            (*row, row[3], plain_merkle.digest(*map("".join, row[4])))
            for row in expected
        ],
    )
    assert manifest.root == expected[0][3]
    assert {subroot for _, subroot in manifest.subroots.collect()} == {
        row[2] for row in expected
    }


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [
        *documents({"a": 20, "b": 3}),
        (None, "a", "en", 1, "x"),
        (None, "a", "en", 1, "y"),
    ]
    build_manifest(table(spark, rows, DOCUMENTS_SCHEMA)).nodes.write.parquet(
        str(tmp_path / "nodes")
    )
    manifest = Manifest(spark.read.parquet(str(tmp_path / "nodes")))

    deleted, moved, nulled, *unchanged, edited = rows
    changed = [(moved[0], "c", *moved[2:]), (*nulled[:4], None), (*edited[:4], "z")]
    tampered_rows = [
        *changed,
        *unchanged,
        unchanged[0],
        (99, "a", "en", 1, "new"),
        (*unchanged[1][:4], "same id"),
    ]
    result = manifest.verify(table(spark, tampered_rows, DOCUMENTS_SCHEMA)).collect()
    assert_rows_equal(
        [(row.doc_id, row.status) for row in result if not row.verified],
        [(deleted[0], "missing"), (99, "added"), (unchanged[1][0], "added")]
        + [(row[0], "changed") for row in changed],
    )
    assert [row.status for row in result if row.verified] == ["intact"] * len(unchanged)
    leaf_hashes = {row[0]: plain_merkle.compute_leaf_hash(row) for row in changed}
    for row in (row for row in result if row.status == "changed"):
        assert (
            row.folded_root
            == plain_merkle.compute_root_from_proof(leaf_hashes[row.doc_id], row.proof)
            != row.root
        )


def test_single_row_root_equals_leaf_hash(spark):
    row = (1, None, None, None, None)
    docs_df = table(spark, [row], DOCUMENTS_SCHEMA)
    leaf = plain_merkle.digest("1:1----")
    result_df = build_manifest(docs_df).verify(docs_df)
    assert_rows_equal(result_df, [(1, leaf, leaf, leaf, [], leaf, "intact", True)])


def test_empty_table_has_no_root(spark):
    manifest = build_manifest(table(spark, [], DOCUMENTS_SCHEMA))
    assert manifest.root is None and manifest.proofs().collect() == []
    result_df = manifest.verify(table(spark, documents({"a": 1}), DOCUMENTS_SCHEMA))
    assert collect_sorted_rows(result_df, "status", "verified") == [("added", False)]


def test_with_positions_numbers_hot_keys_across_partitions(spark):
    df = spark.range(0, 900, 1, 9).selectExpr("id", "if(id % 3 = 0, NULL, id % 2) AS k")
    numbered_rows = collect_sorted_rows(
        with_positions(df.sortWithinPartitions("k", "id"), "k")
    )
    for key in (None, 0, 1):
        assert [row[2:] for row in numbered_rows if row[1] == key] == [
            (n, 300) for n in range(300)
        ]


def test_sample_corpus_root_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select(*Manifest.fields)
        .collect()
    )
    assert (
        Manifest(manifest_nodes(spark, data_dir)).root
        == plain_merkle.proofs(rows)[0][3]
    )

"""Tests for table commits and the shared checkpoint directory."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marginbook.frames import CHECKPOINT_DIR_CONF, materialize, new_scratch_path
from marginbook.jobs.maintenance import compact_table
from marginbook.sources.store import (
    ConcurrentCommitError,
    Store,
    TableWrite,
    collect_partition_values,
)
from tests.compare import (
    assert_rows_equal,
    get_rewritten_partitions,
    collect_sorted_rows,
)
from tests.tables import create_df


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "id int, part string, note string", values)


def test_staged_tables_are_committed_atomically(spark, rows, target):
    store = Store(spark, target).stage(
        TableWrite("a", rows((1, "x", ""))), TableWrite("b", rows())
    )
    assert store.read("a").count() == 1
    assert not Store(spark, target).tables
    store.notes["mark"] = 7
    store.commit()
    reopened = Store(spark, target)
    assert (set(reopened.tables), reopened.notes) == ({"a", "b"}, {"mark": 7})


def test_failed_write_leaves_all_tables_unchanged(spark, rows, target):
    Store(spark, target).commit(TableWrite("a", rows((1, "x", "old"))))
    failing_df = spark.range(1).select(
        F.raise_error("made to fail").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="made to fail"):
        Store(spark, target).commit(
            TableWrite("a", rows((1, "x", "new"))), TableWrite("b", failing_df)
        )
    assert collect_sorted_rows(Store(spark, target).read("a")) == [(1, "x", "old")]


def test_upsert_rewrites_only_affected_partitions(spark, rows, target):
    initial_rows = [(1, "x", "a"), (2, "x", "b"), (3, "y", "c"), (4, None, "d")]
    before = Store(spark, target).commit(TableWrite("t", rows(*initial_rows), "part"))
    store = Store(spark, target)
    changes_df = rows((2, "x", "B"), (5, None, "E"))
    store.commit(
        store.upserting(
            "t",
            changes_df,
            ["id"],
            "part",
            collect_partition_values(changes_df, "part"),
        )
    )
    assert [
        note for _, note in collect_sorted_rows(store.read("t"), "id", "note")
    ] == list("aBcdE")
    assert "y" not in get_rewritten_partitions(before, store, "t")
    assert_rows_equal(Store(spark, target, version=1).read("t"), initial_rows)
    replaced_dirs = [
        path for path in before.tables["t"].folders if not path.endswith("=y")
    ]
    assert store.superseded_folders() == replaced_dirs


def test_appending_new_rows_is_idempotent(spark, rows, target):
    store = Store(spark, target)
    for batch_df in (rows((1, "x", "a")), rows((1, "x", "again"), (2, "x", "b"))):
        store.commit(store.appending_new("t", batch_df, ["id"]))
    assert collect_sorted_rows(store.read("t"), "note") == [("a",), ("b",)]


@pytest.mark.parametrize(("partition_by", "files"), [(None, 1), ("part", 2)])
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, rows, target, partition_by, files
):
    store = Store(spark, target)
    appended_rows = [(1, "x", "a"), (2, "x", "b"), (3, "y", "c")]
    for row in appended_rows:
        store.commit(TableWrite("t", rows(row), partition_by, append=True))
    compacted_df = compact_table(spark, target, "t")
    assert (
        collect_sorted_rows(compacted_df) == appended_rows
        and len(compacted_df.inputFiles()) == files
    )


def test_incompatible_writes_and_unknown_tables_are_rejected(spark, rows, target):
    store = Store(spark, target).commit(TableWrite("t", rows((1, "x", "a")), "part"))
    with pytest.raises(ValueError, match="is stored as"):
        store.stage(TableWrite("t", rows().drop("note"), "part", append=True))
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        store.stage(TableWrite("t", rows((2, "y", "b")), "part", ["x"]))
    with pytest.raises(LookupError, match="no table"):
        store.read("other")


def test_second_concurrent_commit_fails(spark, target):
    first = Store(spark, target)
    second = Store(spark, target)
    first.commit()
    with pytest.raises(ConcurrentCommitError):
        second.commit()


def test_copied_store_reads_from_new_location(spark, rows, target, tmp_path):
    Store(spark, target).commit(TableWrite("t", rows((1, "x", "a")), "part"))
    copy_path = shutil.copytree(target, tmp_path / "elsewhere")
    (file,) = Store(spark, copy_path).read("t").inputFiles()
    assert "/elsewhere/" in file


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows((1, "x", "a")), "kept").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_CONF) in file for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "job")

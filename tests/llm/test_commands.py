"""Test CLI commands and pipeline runs that write to a store. All texts are synthetic."""

from pathlib import Path

import pytest

import corpus_pipeline
from marginbook import Store
from marginbook.llm.__main__ import main
from tests.compare import assert_rows_equal
from tests.llm.corpus import table

LINE = "This line is long enough to be compared with others."


@pytest.fixture
def source(spark, tmp_path):
    source_dir = tmp_path / "source"
    docs_df = table(spark, [(1, LINE), (2, f"Hello\n{LINE}!"), (3, None)])
    docs_df.write.parquet(str(source_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(1, LINE)], "item_id long, text string")
    benchmark_df.write.parquet(str(source_dir / "benchmark.parquet"))
    return str(source_dir)


def test_command_publishes_result_and_cleans_up_intermediate_tables(
    spark, source, target, capsys
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    markers_before = set(checkpoint_dir.rglob("_SUCCESS"))
    main(["find-contamination", "--source", source, "--target", target])
    assert set(checkpoint_dir.rglob("_SUCCESS")) == markers_before
    # The library archive must remain so that executors added later can fetch it.
    assert list(checkpoint_dir.glob("library-*/*.zip"))
    result_df = Store(spark, target).read("benchmark_contamination")
    assert_rows_equal(
        result_df.select("doc_id", "contaminated"), [(1, True), (2, True), (3, False)]
    )
    assert "benchmark_contamination: 3 rows" in capsys.readouterr().out


def test_replace_pii_refuses_to_publish_with_demo_key(spark, source, target):
    with pytest.raises(SystemExit):
        main(["replace-pii", "--source", source, "--target", target])
    assert not Store(spark, target).tables


def test_interrupted_pipeline_resumes_unless_input_changed(
    spark, source, target, monkeypatch
):
    calls = []

    def with_text(_spark, docs_df, _data_dir):
        calls.append("with_text")
        return docs_df.where("text IS NOT NULL")

    def stopping_once(_spark, docs_df, _data_dir):
        calls.append("stopping_once")
        if len(calls) == 2:
            raise InterruptedError
        return docs_df.where("doc_id > 1")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", with_text), ("two", stopping_once)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(spark, source, target)
    assert corpus_pipeline.run_pipeline(spark, source, target) == {"one": 2, "two": 1}
    assert calls == ["with_text", "stopping_once", "stopping_once"]

    table(spark, [(4, "new")]).write.parquet(f"{source}/documents.parquet", "append")
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_pipeline(spark, source, target)

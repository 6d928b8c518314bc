"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook import build_session, work_area
from marginbook.llm.decontamination import FRAGMENT_WORDS, find_contamination
from marginbook.llm.jaccard_join import drop_near_duplicates, near_copies
from marginbook.llm.language_id import identify_languages
from marginbook.llm.language_model import train_language_model
from marginbook.llm.line_dedup import dedup_lines
from marginbook.llm.packing import pack_documents
from marginbook.llm.queries import (
    SEPARATOR_ID,
    read_corpus_table,
    get_default_tokenizer_file,
)
from marginbook.llm.rows import document_key, unpack_row, pack_row
from marginbook.llm.tasks import settled, step_settings, materialize
from marginbook.sources.store import Store, TableWrite


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    A null label or source is allowed, but rows whose text is null or has no letters are dropped.
    If no row has a label, there are no known languages and the result is empty.
    """
    packed_df = docs.select(pack_row(), "text", "source")
    classified_df = identify_languages(
        packed_df, train_language_model(docs), address="source"
    )
    return unpack_row(classified_df.where("accepted"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near-duplicates of earlier lines, and recompute ``n_chars``.

    A document is dropped if all its lines are removed. Null and empty texts pass through unchanged.
    Near-duplicate and benchmark-contaminated documents are also exempt, because later stages might
    fail to detect them with some of their lines missing.
    """
    # Each search cleans up its intermediate tables before the next one starts.
    near_duplicates_df = settled(partial(near_copies, docs), "near-copies")
    keyed = docs.select(pack_row(), document_key(), "doc_id", "text")
    contaminated_df = settled(
        partial(_find_contaminated_documents, spark, keyed.drop("row"), sf_dir),
        "quoting",
    )
    exempt_df = materialize(
        near_duplicates_df.union(contaminated_df)
        .distinct()
        .withColumn("spared", F.lit(True)),
        "spared",
    )

    deduped_df = dedup_lines(keyed).join(exempt_df, "document", "left")
    text = F.when(F.col("spared"), F.col("row.text")).otherwise(F.col("text"))
    retained_df = deduped_df.where("spared OR kept_lines > 0 OR removed_lines = 0")
    return unpack_row(retained_df, text=text, n_chars=F.length(text).cast("long"))


def _find_contaminated_documents(
    spark: SparkSession, keyed: DataFrame, sf_dir: str
) -> DataFrame:
    return (
        _find_benchmark_contamination(spark, keyed, sf_dir)
        .where("contaminated")
        .select("document")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates.

    Texts that are null or contain no words are never treated as near duplicates.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a fragment of one.

    A fragment is any ``FRAGMENT_WORDS`` consecutive words, allowing for minor edits. Null texts
    are never contaminated.
    """
    flagged_df = _find_benchmark_contamination(
        spark, docs.select(pack_row(), "text"), sf_dir
    )
    return unpack_row(flagged_df.where("NOT contaminated"))


def _find_benchmark_contamination(
    spark: SparkSession, texts: DataFrame, sf_dir: str
) -> DataFrame:
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(texts, benchmark_df, fragment_words=FRAGMENT_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences; null text yields only a separator."""
    return pack_documents(docs, get_default_tokenizer_file(), SEPARATOR_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage.

    Intermediate tables are deleted after each stage, and only the packed result remains at the end.
    Empty input produces empty output, texts are never truncated, and extra columns pass through
    regardless of their names.
    """
    *filter_stages, (last_name, last_stage) = STAGES

    def filter_and_pack() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for name, stage in filter_stages:
            docs = settled(partial(stage, spark, docs, sf_dir), name)
        return last_stage(spark, docs, sf_dir)

    return settled(filter_and_pack, last_name)


def run_pipeline(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Commit each stage's output as a table in the ``target`` store, and return the row counts.

    An interrupted run resumes after its last completed stage. A target is tied to one input:
    ``ValueError`` is raised if source files were added, removed or rewritten between runs.
    Intermediate tables are deleted after each stage.
    """
    store = Store(spark, target)
    docs = read_corpus_table(spark, source, "documents")
    fingerprints = [
        _file_fingerprint(docs),
        _file_fingerprint(read_corpus_table(spark, source, "benchmark")),
    ]
    if store.notes.setdefault("corpus_inputs", fingerprints) != fingerprints:
        raise ValueError(
            f"{target} was started from other input files; choose a new target"
        )
    for name, stage in STAGES:
        if name not in store:
            with work_area(spark), step_settings(spark):
                store.commit(TableWrite(name, stage(spark, docs, source)))
        docs = store.read(name)
    return {name: store.read(name).count() for name, _ in STAGES}


def _file_fingerprint(table: DataFrame) -> int | None:
    """Hash a table's file paths, sizes and modification times without reading any data column."""
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes_df = table.select(
        F.xxhash64(*metadata_columns).alias("mark")
    ).distinct()
    return file_hashes_df.agg(F.bit_xor("mark")).first()[0]


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--target", required=True, help="store that gets one table per stage"
    )
    args = parser.parse_args()
    for name, row_count in run_pipeline(
        build_session(), args.source, args.target
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()

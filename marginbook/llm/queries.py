"""Predefined queries, each applying one operator to a full table in a folder of Parquet tables."""

from __future__ import annotations

import json
import os
import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.frames import union_by_name, new_scratch_path
from marginbook.llm import warc
from marginbook.llm.best_fit_packing import pack_best_fit
from marginbook.llm.decontamination import FRAGMENT_WORDS, find_contamination
from marginbook.llm.jaccard_join import jaccard_components
from marginbook.llm.language_id import identify_languages, extract_page_features
from marginbook.llm.language_model import train_language_model
from marginbook.llm.line_dedup import dedup_lines
from marginbook.llm.merkle import build_manifest
from marginbook.llm.packing import pack_documents
from marginbook.llm.pii import replace_pii
from marginbook.llm.rows import is_finite, evaluate_once
from marginbook.llm.secret_scan import scan_secrets, train_secret_forest
from marginbook.llm.substring_dedup import dedup_substrings
from marginbook.llm.top_k import top_inner_products
from marginbook.llm.whitening import fit_whitening, identity_error, whiten
from marginbook.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKENIZER_NAME = "word_bpe_49k.json"
SEPARATOR_ID = 1
BYTE_TOKENIZER_NAME = "byte_bpe_50k.json"
BYTE_SEPARATOR_ID = 2
SURROGATE_KEY_CONF = "spark.marginbook.surrogates.secret"
# This key is public. It makes trial runs reproducible but provides no security.
TRIAL_KEY = "trial"
VECTOR_SCALE = 1024
VECTOR_OFFSET = 100_000
QUERY_SAMPLE_INTERVAL = 100
WHITENING_COMPONENTS = 8


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder`` with all of its columns."""
    return spark.read.parquet(table_path(folder, table))


def get_default_tokenizer_file(name: str = TOKENIZER_NAME) -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``, by default the word-level BPE."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from every document."""
    return dedup_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def round_trip_warc_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to new WARC archives and read them back with payload sizes and digests."""
    index = warc.write_archives(
        read_corpus_table(spark, folder, "pages"), new_scratch_path(spark, "warc")
    )
    return warc.read_pages(index).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        _base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _base32_sha1(content: Column) -> Column:
    # Ten hex digits map to exactly eight base-32 digits and fit in the 64-bit integer conv uses.
    hex_chunks = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    letters = string.ascii_uppercase
    return F.translate(digits, string.digits + letters[:22], letters + "234567")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th vector by integer inner product, excluding itself."""
    vectors = _load_quantized_embeddings(spark, folder)
    queries = vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(queries, vectors, k=10, exclude_own_id=True)


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and web page, training on the documents' labels.

    Each row has either a ``doc_id`` or a ``page_id``. A document's source is used as its host.
    """
    docs = read_corpus_table(spark, folder, "documents")
    pages = extract_page_features(
        read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    texts = union_by_name(
        [docs.select("doc_id", F.col("source").alias("url"), "text"), pages]
    )
    model = train_language_model(docs)
    predictions = identify_languages(
        texts, model, address="url", declared="declared", keep_text=False
    )
    return predictions.select("doc_id", "page_id", "language", "confidence", "accepted")


def pack_corpus_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    chunks = pack_documents(docs, get_default_tokenizer_file(), SEPARATOR_ID)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains benchmark items or fragments of them."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark, fragment_words=FRAGMENT_WORDS).drop(
        "text"
    )


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in every document with surrogates.

    Set ``spark.marginbook.surrogates.secret`` before producing results that will be shared.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return replace_pii(docs, spark.conf.get(SURROGATE_KEY_CONF, TRIAL_KEY))


def leaked_secrets(
    spark: SparkSession, folder: str, reviewed: DataFrame | None = None
) -> DataFrame:
    """Scan all documents for credentials, filtering out false positives with a random forest.

    The forest is trained on ``reviewed``, which defaults to the folder's ``reviewed_findings``.
    """
    if reviewed is None:
        reviewed = read_corpus_table(spark, folder, "reviewed_findings")
    docs = read_corpus_table(spark, folder, "documents")
    return scan_secrets(docs, train_secret_forest(reviewed), path="source")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.8."""
    return jaccard_components(read_corpus_table(spark, folder, "documents"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen lines and long passages from each document and report their offsets."""
    return dedup_substrings(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def _load_quantized_embeddings(
    spark: SparkSession, folder: str, offset: int = 0
) -> DataFrame:
    """Load finite embeddings, quantized down to steps of 1/1024. Values overflowing a long fail."""

    def quantize(element: Column) -> Column:
        value = element.cast("double") * VECTOR_SCALE
        overflow_error = F.raise_error(
            F.format_string("the entry %s is too large for a long", element)
        )
        return F.when(
            F.abs(value + offset) < 2.0**63, F.floor(value) + offset
        ).otherwise(overflow_error)

    finite_vectors = read_corpus_table(spark, folder, "embeddings").where(
        is_finite(F.col("embedding"))
    )
    return finite_vectors.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's whitened coordinates on the top eight principal components.

    ``n`` is the number of vectors. ``deviation`` is the exact squared distance between n times the
    vector and the sum of all vectors, or null if it overflows a long. ``explained`` is the
    component's explained variance ratio, and ``identity_error`` measures how far the output
    covariance is from the identity matrix.
    """
    vectors = _load_quantized_embeddings(spark, folder, VECTOR_OFFSET)
    model = fit_whitening(vectors, WHITENING_COMPONENTS)
    whitened = whiten(vectors, model)
    count = F.lit(model.count).cast("long")

    def to_array_literal(values: np.ndarray, element_type: str) -> Column:
        return F.from_json(F.lit(json.dumps(values.tolist())), f"array<{element_type}>")

    def add_square(acc: Column, diff: Column) -> Column:
        return F.try_add(acc, F.try_multiply(diff, diff))

    def shift_and_scale(element: Column, origin: Column) -> Column:
        return F.try_multiply(
            count, F.try_subtract(F.coalesce(element, F.lit(0)), origin)
        )

    scaled_offsets = F.zip_with(
        "embedding", to_array_literal(model.origin, "long"), shift_and_scale
    )
    diffs = F.zip_with(
        scaled_offsets, to_array_literal(model.excess, "long"), F.try_subtract
    )
    deviation = F.aggregate(diffs, F.lit(0).cast("long"), add_square)
    coordinates = whitened.select(
        "vec_id", "whitened", evaluate_once(deviation).alias("deviation")
    ).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        F.get(to_array_literal(model.explained, "double"), "place").alias("explained"),
        F.lit(identity_error(whitened, model)).alias("identity_error"),
    )


def manifest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all nodes of the documents' Merkle manifest, which can be used to verify any copy."""
    return build_manifest(read_corpus_table(spark, folder, "documents")).nodes


def pack_corpus_best_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Best-fit pack documents into 1,024-token sequences and return positions and checksums.

    Documents that fit in one sequence are not split.
    """
    docs = read_corpus_table(spark, folder, "documents")
    chunks = pack_best_fit(
        docs, get_default_tokenizer_file(BYTE_TOKENIZER_NAME), BYTE_SEPARATOR_ID
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )

"""Per-language text likelihoods from a naive Bayes model over hashed character trigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.tasks import Batches, map_arrow_batches
from marginbook.llm.words import TextBatch, folded_alphabet, iter_text_chunks

UNDETERMINED = "und"
BUCKET_BITS = 16
BUCKETS = 2**BUCKET_BITS
# Smoothing weight: the fraction of a language's trigrams assumed to be names, quotations or noise.
NOISE = 0.05
# Temper the likelihood: overlapping trigrams are not independent, and confidence should saturate
# on long texts.
TRIGRAMS_PER_OBSERVATION = 3
MAX_OBSERVATIONS = 100


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability ratios per language and trigram bucket, relative to a uniform baseline."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def hypotheses(self) -> tuple[str, ...]:
        """Class labels: ``und`` (unknown or no language), followed by the trained languages."""
        return UNDETERMINED, *self.languages

    def log_likelihoods(self, texts: TextBatch) -> pa.Array:
        """Return each text's tempered log-likelihood per class, or null if it has no letters."""
        buckets, offsets = _trigram_buckets(texts)
        counts = np.diff(offsets)
        has_letters = counts > 0
        scores = np.zeros((len(texts), len(self.hypotheses)))
        for column, log_ratios in enumerate(self.log_ratios, 1):
            scores[has_letters, column] = np.add.reduceat(
                log_ratios.take(buckets), offsets[:-1][has_letters]
            )
        scores /= (TRIGRAMS_PER_OBSERVATION + counts / MAX_OBSERVATIONS)[:, None]
        list_offsets = pa.array(np.arange(len(texts) + 1) * scores.shape[1], pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, scores.ravel(), mask=pa.array(~has_letters)
        )


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 5000
) -> LanguageModel:
    """Fit the model on a DataFrame with ``text`` and ``lang`` columns.

    Each label is trained on a hash-based sample of about ``rows_per_language`` full texts and adds
    256 kB to the model. Rows with a null text or label are ignored. An empty input returns a model
    with no languages.
    """
    rows = labelled.select("text", "lang").dropna().where(F.col("lang") != UNDETERMINED)
    distinct_text_count = F.approx_count_distinct(F.xxhash64("text"))
    class_sizes = dict(sorted(rows.groupBy("lang").agg(distinct_text_count).collect()))
    counts = np.zeros((len(class_sizes), BUCKETS))
    if class_sizes:
        label = F.array_position(F.lit(list(class_sizes)), F.col("lang")) - 1
        class_size = F.get(F.lit(list(class_sizes.values())), label)
        sample = rows.where(F.pmod(F.xxhash64("text"), class_size) < rows_per_language)
        partial_counts = map_arrow_batches(
            sample.select("text", label.alias("label")),
            _count_trigrams,
            "cell long, n long",
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log((1 - NOISE) * frequencies * BUCKETS + NOISE)
    return LanguageModel(tuple(class_sizes), log_ratios.astype(np.float32))


def _count_trigrams(batches: Batches) -> Batches:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            counts = np.zeros(BUCKETS, np.int64)
            for _, texts in iter_text_chunks(batch["text"].filter(labels == label)):
                counts += np.bincount(_trigram_buckets(texts)[0], minlength=BUCKETS)
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": label * BUCKETS + buckets, "n": counts[buckets]}
            )


def _trigram_buckets(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and the per-text offsets."""
    symbols = folded_alphabet("LM").take(texts.codes)
    hashes = symbols * np.uint32(0x9E3779B1)
    hashes[1:] += symbols[:-1] * np.uint32(0x85EBCA77)
    hashes[:-1] += symbols[1:] * np.uint32(0xC2B2AE3D)
    letter_positions = np.flatnonzero(symbols != 0)
    buckets = hashes.take(letter_positions) >> np.uint32(32 - BUCKET_BITS)
    return buckets.astype(np.int64), letter_positions.searchsorted(texts.bounds)

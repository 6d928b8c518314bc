"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

The join follows the pigeonhole scheme of ``set_partition``:

1. Identical sets are deduplicated by digest, keeping one representative.
2. All segments are indexed. A set that shares too few segments with other sets has a zero-cost
   allocation and is pruned. This removes most of a corpus.
3. The remaining sets also index their one-deletion neighbourhoods. Posting list lengths give each
   segment's cost, and every set picks the cheapest allocation, which avoids shared boilerplate.
4. For hot keys shared by many dissimilar sets, the tokens unique to each of those sets are counted.
   A pair is pruned if its combined count of unique tokens is too high.
5. The candidate pairs found by the selected probes are verified against the full sets.

Shingles are compared as 64-bit hashes, and whole sets as 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.frames import prefilter_by_keys, add_stage_boundary
from marginbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    chunk_by_size,
)
from marginbook.llm.linking import BLOCK_ITEMS, cluster_similar_items
from marginbook.llm.rows import document_key, unpack_row, pack_row
from marginbook.llm.set_partition import (
    Partitioning,
    TokenSets,
    allocate_segment_levels,
    shingle_sets,
)
from marginbook.llm.sieve import Entries, find_duplicate_key_entries
from marginbook.llm.tasks import (
    Batches,
    map_arrow_batches,
    map_text_column,
    settled,
    materialize,
)
from marginbook.llm.words import TEXT_CHUNK_BYTES, TextBatch, iter_text_chunks

DIGEST_COLUMNS = ["digest", "digest_rest"]
PROFILE_SCHEMA = (
    "n_shingles long, digest long, digest_rest long, own_need long, lower_need long"
)
NEIGHBOURHOOD_SCHEMA = (
    "key long, id long, spare int, lower boolean, segment int, primary boolean"
)


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct
    ``width``-word n-grams, or a single shingle of all its words if it is shorter. Documents are
    linked if their Jaccard similarity is at least ``threshold``, and ``component_id`` is the
    smallest id in the connected component.

    Null texts and texts without words are never linked. Duplicate rows each produce an output row,
    and rows that share an id are still compared by their own texts. ``component_id`` is null only
    if every id in the component is null. Long texts are not truncated, other columns are ignored,
    and an empty input returns an empty DataFrame.
    """
    return _assign_components(docs, Partitioning(threshold), width, block_items).select(
        "document.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``jaccard_components`` component."""
    representatives = _assign_components(
        docs, Partitioning(threshold), width, BLOCK_ITEMS
    ).where("document = first")
    rows = docs.select(pack_row(), document_key()).join(
        representatives, "document", "left_semi"
    )
    return unpack_row(rows.dropDuplicates(["document"]))


def near_copies(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Return the ``document`` keys in ``jaccard_components`` components with differing texts."""
    members = _assign_components(docs, Partitioning(threshold), width, BLOCK_ITEMS)
    multi_text_components = (
        members.where("document.variant != first.variant").select("first").distinct()
    )
    return (
        members.join(add_stage_boundary(multi_text_components), "first", "left_semi")
        .select("document")
        .distinct()
    )


def _assign_components(
    docs: DataFrame, scheme: Partitioning, width: int, block_items: int
) -> DataFrame:
    """Return each row's ``document``, ``n_shingles`` and component representative (``first``)."""
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    return settled(
        partial(_compute_component_members, docs, scheme, width, block_items),
        "set-members",
    )


def _compute_component_members(
    docs: DataFrame, scheme: Partitioning, width: int, block_items: int
) -> DataFrame:
    texts = docs.select(document_key(), "text")
    profile = map_text_column(
        docs.sparkSession,
        partial(_compute_profiles, scheme, width),
        texts.text,
        PROFILE_SCHEMA,
    )
    profiles = texts.select("document", profile.alias("profile")).select(
        "document", "profile.*"
    )
    profiles = materialize(profiles, "set-profiles")

    sets = materialize(
        _find_candidate_sets(texts, profiles, scheme, width), "shingle-sets"
    )
    items = materialize(
        _allocate_keys(sets, scheme).join(sets.select("id", "content"), "id"), "probes"
    )
    verifier_factory = partial(_SetVerifier, scheme.threshold)
    roots = cluster_similar_items(
        items, verifier_factory, block_items, partial(_compute_slack, sets, scheme)
    )

    digests = sets.select("id", F.struct(*DIGEST_COLUMNS).alias("name"))
    root_digests = roots.join(digests, "id").join(
        digests.toDF("root", "root_name"), "root"
    )
    labelled = materialize(
        profiles.select(
            "document", "n_shingles", F.struct(*DIGEST_COLUMNS).alias("name")
        )
        .join(root_digests.select("name", "root_name"), "name", "left")
        .select(
            "document", "n_shingles", F.coalesce("root_name", "name").alias("name")
        ),
        "set-classes",
    )
    representatives = (
        labelled.where("n_shingles > 0")
        .groupBy("name")
        .agg(F.min("document").alias("first"))
    )
    return labelled.join(add_stage_boundary(representatives), "name", "left").select(
        "document", "n_shingles", F.coalesce("first", "document").alias("first")
    )


def _compute_profiles(scheme: Partitioning, width: int, texts: TextBatch) -> pa.Array:
    """Return each set's size, digest and the minimum shared segments a match needs per band."""
    sets = shingle_sets(texts, width)
    min_shared = np.full((2, len(texts)), np.iinfo(np.int64).max)
    for partition in scheme.cuts(sets):
        min_shared[int(partition.lower), partition.members] = partition.least_shared()
    columns = (
        sets.sizes,
        sets.sums(sets.tokens),
        sets.sums(mix64(sets.tokens)),
        *min_shared,
    )
    return pa.StructArray.from_arrays(
        columns, ["n_shingles", *DIGEST_COLUMNS, "own_need", "lower_need"]
    )


def _serialize_shingle_sets(width: int, texts: TextBatch) -> pa.Array:
    return to_binary_array(*shingle_sets(texts, width))


def _total_shingles(sets: DataFrame) -> int:
    return sets.agg(F.sum("n_shingles")).first()[0] or 0


def _find_candidate_sets(
    texts: DataFrame, profiles: DataFrame, scheme: Partitioning, width: int
) -> DataFrame:
    """Return the distinct sets that share enough segments with others to be match candidates."""

    def iter_segment_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
        for _, chunk in iter_text_chunks(batch["text"]):
            sets = shingle_sets(chunk, width)
            digests = sets.sums(sets.tokens)
            for partition in scheme.cuts(sets):
                set_ids = np.repeat(
                    digests[partition.members], partition.segment_counts
                )
                non_empty = partition.fills > 0
                yield {
                    "key": partition.signatures[non_empty],
                    "id": set_ids[non_empty],
                    "lower": partition.lower,
                }

    entries = find_duplicate_key_entries(
        texts.select("text"),
        iter_segment_entries,
        "key long, id long, lower boolean",
        expected=_total_shingles(profiles) // 2,
    )
    # Each copy of a set emits the same entries, so divide the counts by the number of copies.
    shared_counts = entries.groupBy(F.col("id").alias("digest")).agg(
        F.count_if(~F.col("lower")).alias("own"), F.count_if("lower").alias("lower")
    )
    distinct_sets = profiles.groupBy(*DIGEST_COLUMNS, "own_need", "lower_need").agg(
        F.min("document").alias("document"), F.count("*").alias("copies")
    )
    candidates = (
        distinct_sets.join(shared_counts, "digest", "left")
        .fillna(0, ["own", "lower"])
        .where("own / copies >= own_need OR lower / copies >= lower_need")
        .select(
            "document", *DIGEST_COLUMNS, F.monotonically_increasing_id().alias("id")
        )
    )
    candidates = materialize(candidates, "contested")
    prefiltered = prefilter_by_keys(texts, candidates, "document")
    candidate_texts = prefiltered.join(candidates, "document").dropDuplicates(
        ["document"]
    )
    content = map_text_column(
        texts.sparkSession,
        partial(_serialize_shingle_sets, width),
        candidate_texts.text,
        "binary",
    )
    sets = candidate_texts.select("id", *DIGEST_COLUMNS, content.alias("content"))
    return sets.withColumn("n_shingles", F.expr("length(content) DIV 8"))


def _allocate_keys(sets: DataFrame, scheme: Partitioning) -> DataFrame:
    """Return each set's index keys and the probe keys of its cheapest allocation."""
    entries = find_duplicate_key_entries(
        sets.select("id", "content"),
        partial(_neighbourhood_entries, scheme),
        NEIGHBOURHOOD_SCHEMA,
        expected=2 * _total_shingles(sets),
    )
    entries = materialize(entries, "neighbourhoods")
    postings = entries.where("NOT lower").groupBy("key")
    posting_counts = postings.agg(
        F.count_if("primary").alias("whole"),
        F.count_if(~F.col("primary")).alias("shortened"),
    )
    self_count = F.expr("int(primary AND NOT lower)")
    with_costs = entries.join(add_stage_boundary(posting_counts), "key").withColumn(
        "whole", F.col("whole") - self_count
    )
    per_set = with_costs.groupBy("id").agg(
        F.collect_list(F.struct(*with_costs.drop("id").columns)).alias("entries")
    )
    schema = "id long, weight double, index_keys array<long>, probe_keys array<long>"
    return map_arrow_batches(per_set, _choose_keys, schema)


def _neighbourhood_entries(
    scheme: Partitioning, batch: pa.RecordBatch
) -> Iterator[Entries]:
    """Yield entries for every full segment (``primary``) and each of its one-token deletions."""
    sizes = pc.binary_length(batch["content"]).to_numpy() // 8
    for row_slice in chunk_by_size(sizes, TEXT_CHUNK_BYTES // 8):
        tokens = np.frombuffer(
            b"".join(batch["content"][row_slice].to_pylist()), np.uint64
        )
        for partition in scheme.cuts(
            TokenSets(tokens, sizes_to_offsets(sizes[row_slice]))
        ):
            counts = partition.segment_counts
            per_segment = {
                "id": np.repeat(
                    batch["id"][row_slice].to_numpy()[partition.members], counts
                ),
                "spare": np.repeat(2 * counts - partition.probe_distance - 1, counts),
                "segment": partition.numbers,
            }
            per_token = {
                name: np.repeat(values, partition.fills)
                for name, values in per_segment.items()
            }
            yield {
                **per_segment,
                "key": partition.signatures,
                "lower": partition.lower,
                "primary": True,
            }
            yield {
                **per_token,
                "key": partition.deletions(),
                "lower": partition.lower,
                "primary": False,
            }


def _choose_keys(batches: Batches) -> Batches:
    for batch in batches:
        entries = batch["entries"].flatten()
        columns = {
            field.name: np.asarray(entries.field(field.name)) for field in entries.type
        }
        weights, index_keys, probe_keys = [], [], []
        for start, end in pairwise(
            sizes_to_offsets(batch["entries"].value_lengths().to_numpy())
        ):
            set_entries = {name: values[start:end] for name, values in columns.items()}
            is_indexed = ~set_entries["lower"]
            weights.append(
                np.log1p(
                    set_entries["whole"][is_indexed & set_entries["primary"]]
                ).sum()
            )
            # One-deletion variants are indexed under the bitwise complement of their signature.
            index_keys.append(
                np.where(
                    set_entries["primary"], set_entries["key"], ~set_entries["key"]
                )[is_indexed]
            )
            band_masks = [
                mask for mask in (is_indexed, set_entries.pop("lower")) if mask.any()
            ]
            probes = [
                _select_probe_keys(
                    **{name: set_entries[name][mask] for name in set_entries}
                )
                for mask in band_masks
            ]
            probe_keys.append(np.concatenate(probes))
        key_arrays = [
            pa.array(key_lists, pa.list_(pa.int64()))
            for key_lists in (index_keys, probe_keys)
        ]
        yield pa.record_batch(
            [batch["id"], pa.array(weights), *key_arrays],
            ["id", "weight", "index_keys", "probe_keys"],
        )


def _select_probe_keys(
    key: np.ndarray,
    spare: np.ndarray,
    segment: np.ndarray,
    primary: np.ndarray,
    whole: np.ndarray,
    shortened: np.ndarray,
) -> np.ndarray:
    """Return the probe keys for one set in one band. Segments without entries have zero cost."""
    segment = np.unique(segment, return_inverse=True)[1]
    exact_costs = whole * primary
    near_costs = np.where(primary, shortened, whole)
    costs = np.bincount(segment, exact_costs), np.bincount(segment, near_costs)
    level = allocate_segment_levels(*costs, spare[0])[segment]
    near_keys = np.where(primary, ~key, key)[(level == 2) & (near_costs > 0)]
    return np.concatenate([key[(level >= 1) & (exact_costs > 0)], near_keys])


def _compute_slack(
    sets: DataFrame, scheme: Partitioning, crowd: DataFrame
) -> DataFrame:
    """Compute ``slack`` for each set in ``crowd``, the sets that share hot keys.

    Two sets can be similar only if their slacks sum to at least zero. At threshold t, similar sets
    satisfy ``(1 + t) * intersection >= t * (size_a + size_b)``, and the intersection is bounded by
    the number of tokens that either set shares with any other set in ``crowd``.
    """
    crowd = materialize(
        sets.select("id", "content", "n_shingles").join(crowd, "id"), "crowd"
    )
    shared_tokens = find_duplicate_key_entries(
        crowd, _token_entries, "key long, id long", _total_shingles(crowd)
    )
    with_counts = crowd.join(shared_tokens.groupBy("id").count(), "id", "left").fillna(
        0, "count"
    )
    numerator, denominator = scheme.threshold.as_integer_ratio()
    slack = F.col("count") * (denominator + numerator) - F.col("n_shingles") * (
        2 * numerator
    )
    return with_counts.select("id", slack.alias("slack"))


def _token_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
    ids = batch["id"].to_numpy()
    sizes = batch["n_shingles"].to_numpy()
    for row_slice in chunk_by_size(sizes, TEXT_CHUNK_BYTES // 8):
        tokens = np.frombuffer(
            b"".join(batch["content"][row_slice].to_pylist()), np.int64
        )
        yield {"key": tokens, "id": np.repeat(ids[row_slice], sizes[row_slice])}


class _SetVerifier:
    """Vectorized Jaccard check of one probe set against many sets in a block."""

    def __init__(self, threshold: Fraction, contents: list[bytes]) -> None:
        self.shared, self.union = threshold.as_integer_ratio()
        self.sizes = np.array([len(content) // 8 for content in contents])
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        tokens = np.frombuffer(b"".join(contents), np.uint64)
        self.vocabulary, self.codes = np.unique(tokens, return_inverse=True)

    def shortlist(self, content: bytes, indices: np.ndarray) -> np.ndarray:
        tokens = np.frombuffer(content, np.uint64)
        sizes = self.sizes[indices]
        codes = self.vocabulary.searchsorted(tokens)
        in_probe = np.zeros(len(self.vocabulary), bool)
        in_probe[codes[self.vocabulary.take(codes, mode="clip") == tokens]] = True
        hits = in_probe[self.codes[concat_ranges(self.starts[indices], sizes)]]
        overlap = np.add.reduceat(hits, sizes_to_offsets(sizes)[:-1], dtype=np.int64)
        return indices[
            overlap * self.union >= (sizes + len(tokens) - overlap) * self.shared
        ]

    def confirm(self, content: bytes, index: int) -> bool:
        """Always return True, since ``shortlist`` is already exact."""
        return True

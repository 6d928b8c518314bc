"""Clustering of similar items from similarity-index keys, without enumerating all pairs.

Two items are candidates if one probes a key under which the other is indexed. Clusters are the
connected components of the candidate pairs that pass verification, so a pair already known to be in
the same cluster needs no verification. Two passes exploit this:

1. Every item that probes a hot key is compared with that key's hub, its most representative item.
   This merges a large group of near-duplicates with a few comparisons per member.
2. Indexed items are assigned to bounded-size blocks, with similar items co-located. An item probes
   each block that holds a candidate from another cluster once, and is verified against those
   candidates there.

Templated items can share a hot key without being similar, which would lead to all-pairs comparison.
To prune these, a similarity measure may assign each item a slack, such that two items can only be
similar if their slacks sum to zero or more. An item then skips the blocks in which no item has
enough slack to match it.

The second pass skips no candidate that could change a cluster, so the result is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.frames import add_stage_boundary
from marginbook.llm.components import EDGE_SCHEMA, connected_components
from marginbook.llm.tasks import Batches, map_arrow_batches, materialize

BLOCK_ITEMS = 512
BLOCK_BYTES = 8 * 2**20
# A block is replicated to one more task for every PROBES_PER_SLOT * block_items probing items.
PROBES_PER_SLOT = 2
# Computing slack takes an extra pass, which pays off once the unclustered items under hot keys
# fill more than this many blocks.
MAX_UNRELATED_BLOCKS = 8
ROW_BATCH_SIZE = 256


class Verifier(Protocol):
    """Compares probing items with the indexed items of one block. Built from their contents."""

    def shortlist(self, content: Any, places: np.ndarray) -> np.ndarray:
        """Filter the indices in ``places`` to the items that may be similar to ``content``."""

    def confirm(self, content: Any, index: int) -> bool:
        """Return whether the shortlisted item at ``index`` is similar to ``content``."""


VerifierFactory = Callable[[list], Verifier]
SlackFunction = Callable[[DataFrame], DataFrame]


class _BlockEntry(NamedTuple):
    block: int
    lane: int
    visiting: bool
    label: int
    keys: list[int]
    content: Any


def cluster_similar_items(
    items: DataFrame,
    verifier_of: VerifierFactory,
    block_items: int = BLOCK_ITEMS,
    slack_fn: SlackFunction | None = None,
) -> DataFrame:
    """Return each non-root item's ``id`` and ``root``, the smallest id in its cluster.

    ``items`` is a materialized DataFrame with a unique ``id``, the ``content`` to verify, the
    arrays ``index_keys`` and ``probe_keys``, and a ``weight`` that is highest for the most
    representative member of a near-duplicate group. ``slack_fn`` maps a DataFrame of ``id`` to
    ``id`` and ``slack``; the slacks need only be valid for pairs within that subset. Weights,
    slacks and ``block_items`` affect performance only.
    """
    indexed = items.select("id", "weight", F.explode("index_keys").alias("key"))
    hub = F.max(F.struct("weight", "id"))["id"].alias("hub")
    hubs = materialize(
        indexed.groupBy("key").agg(hub, F.count("*").alias("listed")), "hubs"
    )

    hot_keys = hubs.where(F.col("listed") > block_items)
    hub_clusters = _cluster_by_hubs(items, hot_keys, verifier_of)
    with_slack = items.withColumn("slack", F.lit(0.0))
    if slack_fn and not hot_keys.isEmpty():
        hot_ids = _hot_key_item_ids(items, hot_keys)
        if (
            hot_ids.join(hub_clusters, "id", "left_anti").count()
            > MAX_UNRELATED_BLOCKS * block_items
        ):
            slacks = slack_fn(hot_ids).select("id", F.col("slack").cast("double"))
            with_slack = items.join(slacks, "id", "left").fillna(float("inf"), "slack")
    assignments = materialize(
        _assign_blocks(with_slack, hubs, hub_clusters, block_items), "housing"
    )
    entries = _build_block_entries(
        items, assignments, materialize(_visits(assignments), "visits"), block_items
    )
    sorted_entries = entries.repartition("block", "lane").sortWithinPartitions(
        "block", "lane", "visiting"
    )
    edges = map_arrow_batches(
        sorted_entries, partial(_link_blocks, verifier_of), EDGE_SCHEMA
    )
    return connected_components(edges.union(hub_clusters))


def _cluster_by_hubs(
    items: DataFrame, hot_keys: DataFrame, verifier_of: VerifierFactory
) -> DataFrame:
    """Build initial clusters by comparing items with the hubs of the hot keys they probe."""
    if hot_keys.isEmpty():
        return items.select("id", F.col("id").alias("root")).limit(0)

    def verify_pairs(batches: Batches) -> Batches:
        def is_similar(content: Any, hub_content: Any) -> bool:
            verifier = verifier_of([hub_content])
            candidates = verifier.shortlist(content, np.zeros(1, int))
            return len(candidates) > 0 and verifier.confirm(content, 0)

        return _links_to_batches(
            row[:2] for row in _iter_rows(batches) if is_similar(*row[2:])
        )

    probes = items.select("id", F.explode("probe_keys").alias("key"))
    pairs = (
        probes.join(hot_keys, "key").where("id != hub").select("id", "hub").distinct()
    )
    contents = items.select("id", "content")
    pair_contents = pairs.join(contents, "id").join(
        contents.toDF("hub", "hub_content"), "hub"
    )
    return connected_components(
        map_arrow_batches(
            pair_contents.select("id", "hub", "content", "hub_content"),
            verify_pairs,
            EDGE_SCHEMA,
        )
    )


def _hot_key_item_ids(items: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Return the ``id`` of every item that probes a hot key or is indexed under a probed one."""
    probes, indexed = (
        items.select("id", F.explode(key_col).alias("key")).join(
            hot_keys, "key", "left_semi"
        )
        for key_col in ("probe_keys", "index_keys")
    )
    matched = indexed.join(
        add_stage_boundary(probes.select("key").distinct()), "key", "left_semi"
    )
    return probes.select("id").union(matched.select("id")).distinct()


def _assign_blocks(
    items: DataFrame, hubs: DataFrame, hub_clusters: DataFrame, block_items: int
) -> DataFrame:
    """Return each item's keys, slack, current cluster ``label`` and, if indexed, ``block``.

    Items are co-located if they share the most frequent hub among their index keys, the initial
    cluster and the sign of their slack.
    """
    item_hubs = items.select("id", F.explode("index_keys").alias("key")).join(
        hubs, "key"
    )
    top_hubs = item_hubs.groupBy("id").agg(
        F.mode("hub", deterministic=True).alias("hub")
    )
    block_fraction = F.greatest(
        F.lit(1 / block_items), F.octet_length("content") / BLOCK_BYTES
    )
    grouped_items = materialize(
        items.select(
            "id", "index_keys", "probe_keys", "slack", block_fraction.alias("room")
        )
        .join(top_hubs, "id", "left")
        .join(hub_clusters, "id", "left")
        .withColumn(
            "district", F.xxhash64(F.coalesce("hub", "id"), "root", F.col("slack") < 0)
        ),
        "districts",
    )
    block_counts = grouped_items.groupBy("district").agg(
        F.ceil(F.sum("room")).alias("blocks")
    )
    block = F.xxhash64("district", F.pmod(F.xxhash64("id"), F.col("blocks")))
    label = F.coalesce("root", "id")
    return grouped_items.join(add_stage_boundary(block_counts), "district").select(
        "id",
        "index_keys",
        "probe_keys",
        "slack",
        label.alias("label"),
        block.alias("block"),
    )


def _visits(housed: DataFrame) -> DataFrame:
    """Pair each ``id`` with every ``block`` whose candidates have another label and enough slack."""
    max_slack = F.max("slack").alias("most")
    has_enough_slack = F.col("slack") + F.col("most") >= 0
    routes = (
        housed.select("block", "label", "slack", F.explode("index_keys").alias("key"))
        .groupBy("key", "block")
        .agg(
            F.when(F.min("label") == F.max("label"), F.min("label")).alias(
                "only_label"
            ),
            max_slack,
        )
    )
    routes = add_stage_boundary(routes).withColumn("tight", F.col("most") < 0)
    probes = housed.select("id", "label", "slack", F.explode("probe_keys").alias("key"))
    # Filter by label before joining blocks, so items do not fan out to all their cluster's blocks.
    labels = add_stage_boundary(
        routes.groupBy("key", "only_label", "tight").agg(F.max("most").alias("most"))
    )
    cross_cluster = probes.join(labels, "key").where(
        ~F.col("label").eqNullSafe(F.col("only_label"))
    )
    route_key = F.xxhash64("key", "only_label", "tight").alias("route")
    eligible = cross_cluster.where(has_enough_slack).select("id", "slack", route_key)
    matched = eligible.join(routes.select("block", "most", route_key), "route").where(
        has_enough_slack
    )
    return matched.select("id", "block").distinct()


def _build_block_entries(
    items: DataFrame, housed: DataFrame, block_probes: DataFrame, block_items: int
) -> DataFrame:
    """Return the indexed and probing entries of every probed block.

    Skewed blocks are salted by ``lane``: indexed entries are replicated to every lane, and each
    probing entry is hashed to one.
    """
    lane_count = F.ceil(F.count("*") / (block_items * PROBES_PER_SLOT))
    lanes = add_stage_boundary(
        block_probes.groupBy("block").agg(lane_count.alias("lanes"))
    )
    entries = housed.select("id", "block", F.lit(False).alias("visiting")).union(
        block_probes.select("id", "block", F.lit(True))
    )
    probe_lane = F.array(F.pmod(F.xxhash64("id", "block"), F.col("lanes")))
    lane_ids = F.when(F.col("visiting"), probe_lane).otherwise(
        F.sequence(F.lit(0), F.col("lanes") - 1)
    )
    keys = F.when(F.col("visiting"), F.col("probe_keys")).otherwise(F.col("index_keys"))
    return (
        entries.join(lanes, "block")
        .join(housed.drop("block"), "id")
        .join(items.select("id", "content"), "id")
        .withColumns({"keys": keys, "lane": F.explode(lane_ids)})
        .select(*_BlockEntry._fields)
    )


def _link_blocks(verifier_of: VerifierFactory, batches: Batches) -> Batches:
    lanes = groupby(
        map(_BlockEntry._make, _iter_rows(batches)),
        lambda entry: (entry.block, entry.lane),
    )
    return _links_to_batches(
        chain.from_iterable(_link_lane(lane, verifier_of) for _, lane in lanes)
    )


def _link_lane(
    entries: Iterator[_BlockEntry], verifier_of: VerifierFactory
) -> Iterator[tuple[int, int]]:
    """Yield edges between labels, each merging two clusters.

    Merges are tracked with union-find, and sets of indexed entries are stored as integer bitmasks.
    """
    indexed_entries: list[_BlockEntry] = []
    mask_by_key: dict[int, int] = defaultdict(int)
    mask_by_cluster: dict[int, int] = defaultdict(int)
    parents: dict[int, int] = {}
    verifier = None

    def find_root(label: int) -> int:
        root = label
        while root in parents:
            root = parents[root]
        if root != label:
            parents[label] = root
        return root

    for entry in entries:
        if not entry.visiting:
            bit = 1 << len(indexed_entries)
            indexed_entries.append(entry)
            mask_by_cluster[entry.label] |= bit
            for key in entry.keys:
                mask_by_key[key] |= bit
            continue
        probe_root, candidates = find_root(entry.label), 0
        for key in entry.keys:
            candidates |= mask_by_key.get(key, 0)
        if not (candidates := candidates & ~mask_by_cluster[probe_root]):
            continue
        verifier = verifier or verifier_of(
            [indexed.content for indexed in indexed_entries]
        )
        for index in verifier.shortlist(
            entry.content, _set_bit_indices(candidates)
        ).tolist():
            candidate_root = find_root(indexed_entries[index].label)
            if candidate_root != probe_root and verifier.confirm(entry.content, index):
                yield probe_root, candidate_root
                mask_by_cluster[candidate_root] |= mask_by_cluster.pop(probe_root)
                parents[probe_root] = probe_root = candidate_root


def _set_bit_indices(mask: int) -> np.ndarray:
    packed = np.frombuffer(
        mask.to_bytes(mask.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.unpackbits(packed, bitorder="little").nonzero()[0]


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), ROW_BATCH_SIZE):
            yield from zip(*batch.slice(start, ROW_BATCH_SIZE).to_pydict().values())


def _links_to_batches(edges: Iterable[tuple[int, int]]) -> Batches:
    edges = iter(edges)
    while chunk := list(islice(edges, 65_536)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)], ["id", "root"]
        )

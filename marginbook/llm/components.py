"""Scalable connected components for graphs of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.frames import add_stage_boundary
from marginbook.llm.tasks import ship_library, materialize

EDGE_SCHEMA = "id long, root long"


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``id`` and ``root`` (the smallest reachable id) for every non-root node.

    ``links`` is an undirected edge list with two non-null long columns. Two steps alternate until
    the graph is a star forest, which takes a logarithmic number of iterations: each task contracts
    a bounded partition of the edges, then pointer jumping redirects each edge to the smallest
    neighbour of its smaller endpoint.
    """
    ship_library(links.sparkSession)
    stars_df = edges_df = materialize(links.toDF("id", "root"), "links")
    # Hash both endpoints at first to avoid skew: only before the first contraction can a single
    # node be the larger endpoint of a very large number of edges.
    partition_hash = F.xxhash64("id", "root")
    while num_partitions := math.ceil(stars_df.count() / links_per_task):
        partitioned_df = edges_df.withColumn(
            "share", F.pmod(partition_hash, F.lit(num_partitions))
        )
        stars_df = materialize(
            partitioned_df.groupBy("share").applyInArrow(
                _contract_to_stars, EDGE_SCHEMA
            ),
            "stars",
        )
        if num_partitions == 1 or _is_star_forest(stars_df):
            break
        edges_df = _jump_pointers(stars_df)
        partition_hash = F.xxhash64("id")
    return stars_df


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Contract the edges into a star forest with the same connected components."""
    endpoints = np.stack([links["id"].to_numpy(), links["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.table({"id": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def _jump_pointers(stars_df: DataFrame) -> DataFrame:
    min_parent_df = stars_df.groupBy("id").agg(F.min("root")).toDF("root", "onward")
    return stars_df.join(add_stage_boundary(min_parent_df), "root", "left").select(
        "id", F.coalesce("onward", "root").alias("root")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    node_ids_df = links.select("id").union(links.select("root").distinct())
    return node_ids_df.groupBy("id").count().where("count > 1").isEmpty()

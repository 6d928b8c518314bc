"""Merkle manifest of a dataset: one root hash covering all rows, and an inclusion proof per row.

Every row is a leaf. The leaves of each source form a tree, and the roots of these trees (subroots)
form an upper tree. While a level has more than one node, each group of ``fan_out`` consecutive
siblings is hashed into a parent. All hashes are SHA-256 of text, in lowercase hexadecimal.

A node's position determines its index in its sibling group and the group's size. Its siblings are
therefore lag and lead columns at fixed offsets, masked by those two values, and the first child of
each group computes the parent hash. A window partition covers only a few groups, so a large source
does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marginbook.frames import union_by_name
from marginbook.llm.positions import with_positions
from marginbook.llm.tasks import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
RUNS_PER_WINDOW = 8
NODE_COLUMNS = ["tree", "position", "width", "digest"]
# One element per level, from the leaf up: the concatenated digests of the left and right siblings.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = [F.col(f"`{name}`").cast("string") for name in fields]
    encoded = [F.concat(F.octet_length(value), F.lit(":"), value) for value in values]
    return _sha256_concat(*[F.coalesce(field, F.lit("-")) for field in encoded])


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: _sha256_concat(step["before"], acc, step["after"]),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return _sha256_concat(F.array_join(siblings, ""))


def _sha256_concat(*cols: Column) -> Column:
    return F.sha2(F.concat(*cols), 256)


@dataclass(frozen=True)
class Manifest:
    """All nodes of a dataset's Merkle trees. Write ``nodes`` to persist it; it holds no content.

    Each node has a ``digest`` and a ``position`` among the ``width`` nodes on one ``level`` of a
    ``tree``, which is named after its source. Leaves also have a ``doc_id``. Nodes of the tree over
    the subroots are flagged as ``upper``; its leaves record their ``source`` and the ``height`` of
    that source's tree.
    """

    nodes: DataFrame
    fields: Sequence[str] = DOCUMENT_FIELDS
    fan_out: int = FAN_OUT

    @property
    def root(self) -> str | None:
        """The root hash of the dataset, or ``None`` if it has no rows."""
        return self.nodes.where("upper AND width = 1").agg(F.min("digest")).first()[0]

    @property
    def subroots(self) -> DataFrame:
        """The ``subroot`` of each ``source``. Compare these to find which sources changed."""
        return self._level(True, 0).select("source", F.col("digest").alias("subroot"))

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and inclusion ``proof``."""
        return self._proved(self._level(False, 0).select(*NODE_COLUMNS, "doc_id"))

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify rows, such as a later copy of the dataset, against the manifest.

        Returns the columns of ``proofs`` plus ``folded_root``, the root recomputed from the input
        row with that id and the original proof. ``verified`` is true if it equals the manifest's
        root. ``status`` is ``intact``, ``changed``, or ``missing`` if the input has no such row.
        Any other input row is reported as ``added``, with only its id.

        With null or duplicate ids, a leaf is intact if any row has its digest, and otherwise
        changed if an unmatched row has its id. Identical input rows are deduplicated, so a change
        in the number of copies can only be detected by comparing the roots of two manifests.
        """
        leaves = self._level(False, 0).select(*NODE_COLUMNS, "doc_id")
        input_leaves = df.select(
            "doc_id", leaf_digest(self.fields).alias("digest")
        ).distinct()
        input_leaves = materialize(input_leaves, "presented-leaves")
        unmatched = materialize(
            input_leaves.join(leaves, "digest", "left_anti"), "unknown-leaves"
        )
        unmatched_by_id = unmatched.groupBy(F.col("doc_id").alias("id")).agg(
            F.min("digest").alias("other")
        )
        paired = (
            leaves.join(
                input_leaves.select("digest", F.col("digest").alias("same")),
                "digest",
                "left",
            )
            .join(unmatched_by_id, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select(*leaves.columns, F.coalesce("same", "other").alias("presented"))
        )
        # Join while the rows are still narrow to avoid shuffling the leaf proofs.
        paired = materialize(paired, "paired-leaves")
        added = unmatched.join(
            paired.selectExpr("presented AS digest"), "digest", "left_anti"
        )

        input_digest = F.col("presented")
        status = F.when(input_digest == F.col("leaf"), "intact").when(
            input_digest.isNull(), "missing"
        )
        results = self._proved(paired).withColumns(
            {
                "folded_root": folded_root(input_digest, F.col("proof")),
                "status": status.otherwise("changed"),
            }
        )
        return union_by_name(
            [
                results.drop("presented"),
                added.select("doc_id", F.lit("added").alias("status")),
            ]
        ).withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def _level(self, upper: bool, level: int) -> DataFrame:
        return self.nodes.where((F.col("upper") == upper) & (F.col("level") == level))

    def _proved(self, leaves: DataFrame) -> DataFrame:
        """Build proofs for ``leaves`` by propagating the root and sibling digests top-down."""
        heights = dict(
            self.nodes.where("width = 1").groupBy("upper").max("level").collect()
        )
        windows = _LevelWindows(self.fan_out)

        paths = self.nodes.where("upper AND width = 1").select(
            *NODE_COLUMNS,
            F.col("digest").alias("root"),
            F.array().cast(PROOF_SCHEMA).alias("proof"),
        )
        for level in range(heights.get(True, 0), -1, -1):
            paths = windows.handed_down(paths, self._level(True, level), ["root"])
        subroot_proofs = paths.selectExpr(
            "source AS tree",
            "0L AS position",
            "height",
            "digest AS subroot",
            "root",
            "proof",
        )

        subroot_proofs = materialize(subroot_proofs, "subroot-proofs")
        paths = subroot_proofs.limit(0)
        for level in range(heights.get(False, 0), -1, -1):
            parents = union_by_name(
                [paths, subroot_proofs.where(F.col("height") == level)]
            )
            children = (
                self._level(False, level).select(NODE_COLUMNS) if level else leaves
            )
            paths = windows.handed_down(parents, children, ["subroot", "root"])
        passthrough_cols = [name for name in leaves.columns if name not in NODE_COLUMNS]
        return paths.select(
            *passthrough_cols, F.col("digest").alias("leaf"), "subroot", "root", "proof"
        )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, fan_out: int = FAN_OUT
) -> Manifest:
    """Build a manifest from rows with a ``doc_id``, a ``source`` and the ``fields`` to hash.

    Leaves are sorted by id and subroots by the bytes of their source, both ascending with nulls
    first. Ties on id are broken by digest, and identical rows become adjacent leaves. If a source
    has a single leaf, that leaf is its subroot; if there is a single subroot, it is the root.

    Null and empty fields hash differently. Texts of any length are hashed in full, and only digests
    are shuffled. Other columns are ignored. Empty input returns a manifest with no nodes.
    """
    if fan_out < 2:
        raise ValueError("a parent needs room for at least two children")
    windows = _LevelWindows(fan_out)
    tree = F.col("source").cast("string").alias("tree")
    source_trees = windows.grown(
        docs.select(tree, "doc_id", leaf_digest(fields).alias("digest")), "doc_id"
    )
    subroots = source_trees.where("width = 1").selectExpr(
        "'' AS tree", "tree AS source", "level AS height", "digest"
    )
    tiers = {False: source_trees, True: windows.grown(subroots, "source")}
    nodes = union_by_name(
        df.withColumn("upper", F.lit(is_upper)) for is_upper, df in tiers.items()
    )
    return Manifest(nodes, fields, fan_out)


@dataclass(frozen=True)
class _LevelWindows:
    """Window operations over one level of trees with up to ``fan_out`` children per parent."""

    fan_out: int

    def grown(self, leaves: DataFrame, order_col: str) -> DataFrame:
        """Build all tree levels bottom-up, ordering each tree's leaves by ``order_col``."""
        # Range partitioning reads its input twice. The tiebreaker id lets it split identical rows.
        leaves = materialize(
            leaves.withColumn("tie", F.monotonically_increasing_id()), "leaves"
        )
        sorted_leaves = leaves.orderBy("tree", order_col, "digest", "tie").drop("tie")
        levels = [materialize(with_positions(sorted_leaves, "tree"), "tree-level")]
        max_width = levels[0].agg(F.max("width")).first()[0] or 0
        while max_width > 1:
            levels.append(
                materialize(self._parents(levels[-1].where("width > 1")), "tree-level")
            )
            max_width = -(-max_width // self.fan_out)
        return union_by_name(
            nodes.withColumn("level", F.lit(n)) for n, nodes in enumerate(levels)
        )

    def handed_down(
        self, parents: DataFrame, children: DataFrame, inherited_cols: Sequence[str]
    ) -> DataFrame:
        """Copy each parent's columns to its children and prepend their siblings to its ``proof``.

        A parent row sorts just before its children, where the sibling masks exclude it and the
        window forward-fills its columns. The root of a tree acts as its own parent.
        """
        inherited_cols = [*inherited_cols, "proof"]
        first_child = (F.col("position") * self.fan_out).alias("position")
        rows = union_by_name(
            [children, parents.select("tree", first_child, *inherited_cols)]
        )
        running_window = self._window().rowsBetween(Window.unboundedPreceding, 0)
        forward_filled = {
            name: F.last(name, ignorenulls=True).over(running_window)
            for name in inherited_cols
        }
        siblings = F.struct(
            self._before().alias("before"), self._after().alias("after")
        )
        extended_proof = F.when(
            F.col("width") > 1, F.array_prepend("proof", F.col("siblings"))
        )
        return (
            rows.withColumns({**forward_filled, "siblings": siblings})
            .where("digest IS NOT NULL")
            .withColumn("proof", extended_proof.otherwise(F.col("proof")))
            .drop("siblings")
        )

    def _parents(self, children: DataFrame) -> DataFrame:
        return (
            children.withColumn("after", self._after())
            .where(self._slot() == 0)
            .select(
                "tree",
                F.expr(f"position DIV {self.fan_out} AS position"),
                F.expr(f"(width - 1) DIV {self.fan_out} + 1 AS width"),
                _sha256_concat(F.col("digest"), F.col("after")).alias("digest"),
            )
        )

    def _window(self) -> WindowSpec:
        bucket = F.expr(f"position DIV {self.fan_out * RUNS_PER_WINDOW}")
        return Window.partitionBy("tree", bucket).orderBy(
            "position", F.isnotnull("digest")
        )

    def _slot(self) -> Column:
        return F.col("position") % self.fan_out

    def _before(self) -> Column:
        window, slot = self._window(), self._slot()
        lags = [
            F.when(slot >= offset, F.lag("digest", offset).over(window))
            for offset in range(self.fan_out - 1, 0, -1)
        ]
        return F.concat_ws("", *lags)

    def _after(self) -> Column:
        window, slot = self._window(), self._slot()
        group_size = F.least(
            F.lit(self.fan_out), F.col("width") - F.col("position") + slot
        )
        leads = [
            F.when(slot + offset < group_size, F.lead("digest", offset).over(window))
            for offset in range(1, self.fan_out)
        ]
        return F.concat_ws("", *leads)

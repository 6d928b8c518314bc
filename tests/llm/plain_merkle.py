"""Pure-Python reference implementation of Merkle trees using nested lists."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(row: Sequence) -> str:
    fields = [
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    ]
    return digest(*fields)


def compute_root_from_proof(node_hash: str, proof: Sequence[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node_hash = digest(left_siblings, node_hash, right_siblings)
    return node_hash


def tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof, as its left and right sibling hashes per level."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    groups = [
        leaves[start : start + fan_out] for start in range(0, len(leaves), fan_out)
    ]
    root, parent_proofs = tree([digest(*group) for group in groups], fan_out)
    return root, [
        [("".join(group[:index]), "".join(group[index + 1 :])), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs)
        for index in range(len(group))
    ]


def proofs(rows: Sequence[Sequence], fan_out: int = 16) -> list[tuple]:
    """Return the ID, leaf hash, subroot, root and proof for each ``DOCUMENTS_SCHEMA`` row."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    leaves_by_source = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(row))
            for row in rows
            if row[1] == source
        )
        for source in sources
    ]
    subtrees = [
        tree([leaf for *_, leaf in leaves], fan_out) for leaves in leaves_by_source
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for leaves, (subroot, leaf_proofs), subroot_proof in zip(
            leaves_by_source, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(leaves, leaf_proofs)
    ]

"""Merkle multiproofs for many leaves of one tree, using the Octopus algorithm of Aumasson and Endignoux.

Level 0 holds the leaves. Each group of ``arity`` consecutive nodes (the last may be smaller) is hashed into one
parent on the next level, until only the root remains. The paths of adjacent leaves converge quickly, so nearly
all siblings on them can be derived from the leaves themselves, and only the remaining few must be supplied.
"""

import hashlib
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class MerkleTreeShape:
    """The shape of a Merkle tree with ``width`` leaves. Digests are hex strings."""

    width: int
    arity: int

    def widths(self) -> Iterator[int]:
        """Yield the number of nodes on each level below the root, starting with the leaves."""
        width = self.width
        while width > 1:
            yield width
            width = -(-width // self.arity)

    def missing(self, leaf_indices: Collection[int]) -> Iterator[tuple[int, int]]:
        """Yield the level and index of each node that is needed to prove the leaves but cannot be derived from them."""
        known_indices = set(leaf_indices)
        for level, width in enumerate(self.widths()):
            parents = {index // self.arity for index in known_indices}
            yield from (
                (level, index)
                for parent in parents
                for index in self.run(parent, width)
                if index not in known_indices
            )
            known_indices = parents

    def run(self, parent: int, width: int) -> range:
        """Return the child indices of ``parent``, given the ``width`` of the child level."""
        return range(parent * self.arity, min((parent + 1) * self.arity, width))

    def parents(self, nodes: Mapping[int, str], width: int) -> dict[int, str]:
        """Compute the parent digests of ``nodes``, which must consist of complete sibling groups."""
        return {
            parent: hashlib.sha256(
                "".join([nodes[index] for index in self.run(parent, width)]).encode()
            ).hexdigest()
            for parent in {index // self.arity for index in nodes}
        }


class SharedProofSteps:
    """Deduplicated proof steps, storing the siblings ``before`` and ``after`` each node on the proof paths."""

    def __init__(self) -> None:
        self.before: list[str] = []
        self.after: list[str] = []

    def climb(
        self,
        shape: MerkleTreeShape,
        leaves: Mapping[int, str],
        proof_nodes: Mapping[int, Mapping[int, str]],
    ) -> tuple[str, dict[int, tuple[int, ...]]]:
        """Record the proof steps for ``leaves``, and return the root and the step IDs on each leaf's path to it.

        ``proof_nodes`` supplies the digests that cannot be derived from the leaves, keyed by level and index.
        """
        known_digests, step_ids_by_level = dict(leaves), []
        for level, width in enumerate(shape.widths()):
            nodes = {**known_digests, **proof_nodes.get(level, {})}
            step_ids_by_level.append(
                {
                    index: step_id
                    for step_id, index in enumerate(known_digests, len(self.before))
                }
            )
            for index in known_digests:
                sibling_range = shape.run(index // shape.arity, width)
                self.before.append(
                    "".join(
                        [
                            nodes[sibling]
                            for sibling in range(sibling_range.start, index)
                        ]
                    )
                )
                self.after.append(
                    "".join(
                        [
                            nodes[sibling]
                            for sibling in range(index + 1, sibling_range.stop)
                        ]
                    )
                )
            known_digests = shape.parents(nodes, width)
        paths: dict[int, tuple[int, ...]] = {0: ()}
        for step_ids in reversed(step_ids_by_level):
            paths = {
                index: (step_id, *paths[index // shape.arity])
                for index, step_id in step_ids.items()
            }
        return known_digests[0], paths

"""Merkle manifest of a dataset: a root hash that covers every row, and a short inclusion proof for each row.

Each group of rows, such as a source, has its own tree, and a top tree combines their subroots. A source can
therefore be verified, added or removed independently. Trees are built in blocks of consecutive nodes, several
levels per shuffle, so a source of any size is distributed over many tasks, and only digests are shuffled.

Proofs are generated per partition of consecutive leaves (``part``). Each partition lists the few nodes it cannot
derive, a single join fetches them for all partitions, and each partition then expands its proofs locally.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loangauge.llm.batches import to_list_array
from loangauge.llm.frames import unpack_row
from loangauge.llm.multiproofs import SharedProofSteps, MerkleTreeShape
from loangauge.operators.joins import lookup_join, salted_join, stack
from loangauge.operators.ordering import with_row_number
from loangauge.session import materialize
from loangauge.sources.parquet import publish

# Group tree IDs start at 0. Each ID is also the index of that tree's subroot in the top tree.
TOP_TREE_ID = -1

NODE_KEYS = ["tree", "level", "index"]
PROOF_SCHEMA = "leaf string, subroot string, root string, proof array<struct<before: string, after: string>>"
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES_PER_BLOCK = 2200


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null.

    The length prefix makes field boundaries unambiguous, and null hashes differently from an empty string.
    """
    texts = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """The ``leaves`` with their positions in the trees, and all ``nodes`` above them.

    Each leaf stores its row's identifying columns in the ``row`` struct. A node's ``width`` is the size of its level.
    """

    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a saved manifest, which can generate proofs without the original dataset."""
        return cls(
            spark.read.parquet(f"{path}/leaves"), spark.read.parquet(f"{path}/nodes")
        )

    def save(self, path: str) -> "Manifest":
        """Write both tables as Parquet, overwriting any existing manifest."""
        return Manifest(
            publish(self.leaves, f"{path}/leaves"), publish(self.nodes, f"{path}/nodes")
        )

    @property
    def arity(self) -> int:
        return self.nodes.schema["digest"].metadata["arity"]

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if the dataset is empty."""
        root_row = self.nodes.filter(
            (F.col("tree") == TOP_TREE_ID) & (F.col("width") == 1)
        ).first()
        return root_row and root_row.digest.hex()

    def proofs(
        self, where: Column | None = None, part_size: int = NODES_PER_BLOCK
    ) -> DataFrame:
        """Return the ``leaf``, ``subroot``, ``root`` and ``proof`` of each row, optionally filtered on ``row``.

        A proof lists the siblings ``before`` and ``after`` each node on the path from the leaf to the root.
        Each task holds the proofs of ``part_size`` leaves in memory at a time.
        """
        arity = self.arity
        output_schema = StructType(
            [self.leaves.schema["row"], *StructType.fromDDL(PROOF_SCHEMA)]
        )
        input_dfs = self._parts(where, part_size), self.multiproofs(where, part_size)
        # Both inputs derive from the leaves, so re-alias their columns to avoid ambiguous references in the cogroup.
        grouped_leaves, grouped_nodes = (
            df.toDF(*df.columns).groupBy("part") for df in input_dfs
        )
        proofs_df = grouped_leaves.cogroup(grouped_nodes).applyInArrow(
            lambda leaves, nodes: _expand_multiproof(leaves, nodes, arity),
            output_schema,
        )
        return unpack_row(
            proofs_df, **{name: F.col(name) for name in proofs_df.columns[1:]}
        )

    def multiproofs(
        self, where: Column | None = None, part_size: int = NODES_PER_BLOCK
    ) -> DataFrame:
        """Return the minimal set of nodes that proves the selected leaves of each ``part``.

        The join is salted because nodes near the root are hot keys.
        """
        arity = self.arity
        positions_df = self._parts(where, part_size).select(
            "part", "tree", "trees", "index", "width"
        )
        missing_nodes_df = positions_df.groupBy("part").applyInArrow(
            lambda leaves: _find_missing_nodes(leaves, arity),
            "part long, tree long, level long, index long",
        )
        digests_df = stack(
            df.select(*NODE_KEYS, "digest") for df in (self.leaves, self.nodes)
        )
        return salted_join(materialize(missing_nodes_df), digests_df, NODE_KEYS)

    def _parts(self, where: Column | None, part_size: int) -> DataFrame:
        selected_df = self.leaves if where is None else self.leaves.filter(where)
        return selected_df.withColumn("part", F.expr(f"position div {part_size:d}"))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "source",
    doc_id: str = "doc_id",
    arity: int = 3,
    passthrough_cols: Sequence[str] = (),
    block_nodes: int = NODES_PER_BLOCK,
) -> Manifest:
    """Hash the full ``fields`` of every row into a leaf and build the trees, scanning ``docs`` once.

    Leaves are sorted by ID and then digest, and groups in byte order. Nulls sort first in both, and null is its
    own group. Duplicate rows each get a leaf. A group's only leaf is its subroot, and a dataset's only subroot
    is the root. An empty table has no root and no proofs. The ID, the group and ``passthrough_cols`` are returned
    with the proofs; other columns are ignored and cannot cause name collisions.
    """
    if not 2 <= arity <= block_nodes:
        raise ValueError(f"The arity must be from 2 to {block_nodes}, not {arity}")
    hashed_df = docs.select(
        F.struct(*dict.fromkeys([doc_id, group, *passthrough_cols])).alias("row"),
        F.col(group).alias("group"),
        F.col(doc_id).alias("id"),
        F.unhex(leaf_digest(*fields)).alias("digest"),
    )
    numbered_df = with_row_number(materialize(hashed_df), ["group", "id", "digest"])
    group_sizes_df = numbered_df.groupBy("group").agg(
        F.min("position").alias("first"), F.count("*").alias("width")
    )
    groups_df = with_row_number(group_sizes_df, ["first"]).withColumnsRenamed(
        {"position": "tree", "group_size": "trees"}
    )
    leaves_df = materialize(
        lookup_join(numbered_df, groups_df, ["group"]).selectExpr(
            "row",
            "position",
            "tree",
            "trees",
            "0L AS level",
            "position - first AS index",
            "width",
            "digest",
        )
    )
    leaf_nodes_df = leaves_df.select(*NODE_KEYS, "width", "digest")
    internal_node_dfs = _build_ancestor_levels(leaf_nodes_df, arity, block_nodes)
    subroots_df = materialize(
        stack([leaf_nodes_df, *internal_node_dfs]).filter("width = 1")
    )
    return assemble_manifest(
        leaves_df, internal_node_dfs, subroots_df, arity, block_nodes
    )


def assemble_manifest(
    leaves_df: DataFrame,
    internal_node_dfs: Sequence[DataFrame],
    subroots_df: DataFrame,
    arity: int,
    block_nodes: int = NODES_PER_BLOCK,
) -> Manifest:
    """Assemble a manifest from the leaves, internal nodes and materialized subroots of completed group trees."""
    top_leaves_df = subroots_df.selectExpr(
        f"{TOP_TREE_ID}L AS tree",
        "0L AS level",
        "tree AS index",
        f"{subroots_df.count()}L AS width",
        "digest",
    )
    nodes_df = stack(
        [
            *internal_node_dfs,
            top_leaves_df,
            *_build_ancestor_levels(top_leaves_df, arity, block_nodes),
        ]
    )
    return Manifest(leaves_df, nodes_df.withMetadata("digest", {"arity": arity}))


def _build_ancestor_levels(
    nodes_df: DataFrame, arity: int, block_nodes: int
) -> list[DataFrame]:
    """Compute all ancestors of the given leaf nodes, returning one DataFrame per pass over complete subtrees."""
    levels_per_pass = max(1, int(math.log(block_nodes + 0.5, arity)))

    def build_subtree(block: pa.Table) -> pa.Table:
        tree, base_level, width = (
            block[name][0].as_py() for name in ("tree", "level", "width")
        )
        shape, digests, rows = (
            MerkleTreeShape(width, arity),
            dict(zip(block["index"].to_pylist(), _get_hex_digests(block))),
            [],
        )
        for level, child_width in enumerate(
            islice(shape.widths(), levels_per_pass), base_level + 1
        ):
            digests = shape.parents(digests, child_width)
            rows += [
                (tree, level, index, -(-child_width // arity), bytes.fromhex(digest))
                for index, digest in digests.items()
            ]
        return pa.table(list(zip(*rows)), block.column_names[:-1])

    pass_dfs = []
    max_width = nodes_df.agg(F.max("width")).first()[0] or 0
    while max_width > 1:
        blocks_df = nodes_df.filter("width > 1").withColumn(
            "block", F.expr(f"index div {arity**levels_per_pass}")
        )
        pass_dfs.append(
            materialize(
                blocks_df.groupBy("tree", "block").applyInArrow(
                    build_subtree, nodes_df.schema.toNullable()
                )
            )
        )
        nodes_df = pass_dfs[-1].filter(
            F.col("level") == levels_per_pass * len(pass_dfs)
        )
        max_width = -(-max_width // arity**levels_per_pass)
    return pass_dfs


def _get_tree_shapes(leaves: pa.Table, arity: int) -> dict[int, MerkleTreeShape]:
    """Return the shape of each tree that contains one of the partition's leaves, followed by that of the top tree."""
    widths = {
        **dict(zip(leaves["tree"].to_pylist(), leaves["width"].to_pylist())),
        TOP_TREE_ID: leaves["trees"][0].as_py(),
    }
    return {tree: MerkleTreeShape(width, arity) for tree, width in widths.items()}


def _get_leaf_positions(leaves: pa.Table) -> list[tuple[int, int]]:
    return list(zip(leaves["tree"].to_pylist(), leaves["index"].to_pylist()))


def _get_hex_digests(nodes: pa.Table) -> list[str]:
    return [digest.hex() for digest in nodes["digest"].to_pylist()]


def _find_missing_nodes(leaves: pa.Table, arity: int) -> pa.Table:
    """Return the keys of the nodes that a partition must fetch to prove its leaves."""
    known_indices = defaultdict(set)
    part_id = leaves["part"][0].as_py()
    for tree, index in _get_leaf_positions(leaves):
        known_indices[tree].add(index)
        known_indices[TOP_TREE_ID].add(tree)
    shapes = _get_tree_shapes(leaves, arity)
    missing_keys = [
        (part_id, tree, *node)
        for tree, shape in shapes.items()
        for node in shape.missing(known_indices[tree])
    ]
    return pa.table(
        list(np.array(missing_keys, np.int64).reshape(-1, 4).T), ["part", *NODE_KEYS]
    )


def _expand_multiproof(leaves: pa.Table, proof_nodes: pa.Table, arity: int) -> pa.Table:
    """Expand a partition's multiproof into one inclusion proof per leaf."""
    leaf_digests = defaultdict(dict)
    proof_digests = defaultdict(lambda: defaultdict(dict))
    positions = _get_leaf_positions(leaves)
    for (tree, index), digest in zip(positions, _get_hex_digests(leaves)):
        leaf_digests[tree][index] = digest
    for (tree, index), level, digest in zip(
        _get_leaf_positions(proof_nodes),
        proof_nodes["level"].to_pylist(),
        _get_hex_digests(proof_nodes),
    ):
        proof_digests[tree][level][index] = digest

    steps = SharedProofSteps()
    shapes = _get_tree_shapes(leaves, arity)
    subroots = {}
    paths = {}
    for tree, tree_leaves in leaf_digests.items():
        subroots[tree], paths[tree] = steps.climb(
            shapes[tree], tree_leaves, proof_digests[tree]
        )
    root, top_paths = steps.climb(
        shapes[TOP_TREE_ID], subroots, proof_digests[TOP_TREE_ID]
    )

    proofs = [paths[tree][index] + top_paths[tree] for tree, index in positions]
    siblings = [pa.array(side, pa.string()) for side in (steps.before, steps.after)]
    flattened_steps = pa.StructArray.from_arrays(siblings, ["before", "after"]).take(
        np.fromiter(chain(*proofs), np.int32)
    )
    return pa.table(
        {
            "row": leaves["row"],
            "leaf": [leaf_digests[tree][index] for tree, index in positions],
            "subroot": [subroots[tree] for tree, _ in positions],
            "root": [root] * len(positions),
            "proof": to_list_array(flattened_steps, list(map(len, proofs))),
        }
    )

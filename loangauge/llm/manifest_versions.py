"""Merge and diff dataset releases using their manifests, without rereading any text.

Each group's tree is independent of the others. Adding, replacing or removing a source therefore only requires
renumbering the stored trees and rehashing the small top tree, and a diff between two releases only compares
the groups whose subroots differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.llm.manifest import (
    DOCUMENT_FIELDS,
    NODE_KEYS,
    TOP_TREE_ID,
    Manifest,
    leaf_digest,
    assemble_manifest,
)
from loangauge.operators.joins import lookup_join, stack
from loangauge.operators.ordering import (
    aggregate_preceding_rows,
    with_row_number,
    top_n_per_group,
)
from loangauge.session import materialize

# Number of consecutive groups that one task handles in the cumulative sum of group sizes.
GROUPS_PER_STRETCH = 4096


def groups(manifest: Manifest) -> DataFrame:
    """Return each ``group`` with its ``tree`` ID, its row count as ``width`` and its subroot as ``digest``."""
    first_leaves_df = manifest.leaves.filter("index = 0").select(
        "tree", _identity_columns(manifest)[1].alias("group"), "width"
    )
    subroots_df = manifest.nodes.filter(
        f"tree = {TOP_TREE_ID} AND level = 0"
    ).selectExpr("index AS tree", "digest")
    return first_leaves_df.join(subroots_df, "tree")


def combine(*manifests: Manifest, withdrawn: Column | None = None) -> Manifest:
    """Merge manifests, excluding any ``group`` that matches the ``withdrawn`` condition.

    A group present in several manifests is taken entirely from the last one. The result equals a manifest rebuilt
    from the same rows, and is empty if no groups remain. All inputs must use the same columns and arity.
    """
    if len(arities := {manifest.arity for manifest in manifests}) != 1:
        raise ValueError(
            f"Manifests need one arity to be combined, not {sorted(arities)}"
        )
    groups_df = _union_releases([groups(manifest) for manifest in manifests])
    if withdrawn is not None:
        groups_df = groups_df.filter(~withdrawn.eqNullSafe(True))
    latest_df = top_n_per_group(groups_df, ["group"], [F.desc("release")], 1).drop(
        "position"
    )
    bucket = F.expr(f"position div {GROUPS_PER_STRETCH}")
    ordered_df = aggregate_preceding_rows(
        with_row_number(latest_df, ["group"]),
        [],
        ["position"],
        bucket,
        F.sum,
        {"first": "width"},
    )
    ordered_df = materialize(
        ordered_df.withColumnsRenamed(
            {"position": "new_tree", "group_size": "new_trees"}
        )
    )
    tree_mapping_df = ordered_df.select(
        "release", "tree", "new_tree", "new_trees", F.zeroifnull("first").alias("first")
    )

    def remap_tree_ids(dfs: Sequence[DataFrame]) -> DataFrame:
        matched_df = lookup_join(
            _union_releases(dfs), tree_mapping_df, ["release", "tree"]
        ).filter("new_tree IS NOT NULL")
        return matched_df.withColumn("tree", F.col("new_tree"))

    position_cols = {
        "position": F.col("first") + F.col("index"),
        "trees": F.col("new_trees"),
    }
    leaves_df = (
        remap_tree_ids([manifest.leaves for manifest in manifests])
        .withColumns(position_cols)
        .select(manifests[0].leaves.columns)
    )
    internal_nodes_df = remap_tree_ids(
        [manifest.nodes for manifest in manifests]
    ).select(*NODE_KEYS, "width", "digest")
    subroots_df = ordered_df.selectExpr("new_tree AS tree", "digest")
    return assemble_manifest(
        materialize(leaves_df), [materialize(internal_nodes_df)], subroots_df, *arities
    )


def changes(old: Manifest, new: Manifest) -> DataFrame:
    """Return each ``id`` and ``group`` whose rows were ``added``, ``removed`` or ``altered`` between two releases.

    A row that changes group is reported as removed from one and added to the other, and a row whose duplicate
    count changes as altered. Null is a valid ID and group. Leaves of unchanged groups are not compared.
    """
    groups_df = _union_releases([groups(old), groups(new)])
    trees_by_digest_df = groups_df.groupBy("group", "digest").agg(
        F.collect_list(F.struct("release", "tree")).alias("trees")
    )
    changed_trees_df = trees_by_digest_df.filter(F.size("trees") == 1).select(
        F.inline("trees"), F.lit(True).alias("differs")
    )
    leaves_df = lookup_join(
        _union_releases([_select_leaves(old), _select_leaves(new)]),
        changed_trees_df,
        ["release", "tree"],
    )
    return _diff_leaves(leaves_df.filter("differs"))


def audit(
    manifest: Manifest, docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Return the ``changes`` between a manifest and a copy of its dataset. The result is empty if they match.

    An inclusion proof authenticates a row but cannot detect missing or duplicate rows. This hashes every row
    once, using the ``fields`` that the manifest was built from, and shuffles only IDs and digests.
    """
    doc_id, group = (F.col(name) for name in _identity_column_names(manifest))
    actual_df = docs.select(
        doc_id.alias("id"),
        group.alias("group"),
        F.unhex(leaf_digest(*fields)).alias("digest"),
    )
    return _diff_leaves(_union_releases([_select_leaves(manifest), actual_df]))


def _diff_leaves(leaves_df: DataFrame) -> DataFrame:
    """Compare the leaves of releases 0 and 1 as multisets, partially aggregating duplicates before each shuffle."""
    old_count = F.sum("before")
    new_count = F.sum("after")
    return (
        leaves_df.groupBy("id", "group", "digest")
        .agg(
            F.count_if(F.col("release") == 0).alias("before"),
            F.count_if(F.col("release") == 1).alias("after"),
        )
        .groupBy("id", "group")
        .agg(
            F.when(old_count == 0, "added")
            .when(new_count == 0, "removed")
            .otherwise("altered")
            .alias("change"),
            F.bool_or(F.col("before") != F.col("after")).alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def _union_releases(dfs: Sequence[DataFrame]) -> DataFrame:
    return stack(
        df.withColumn("release", F.lit(release)) for release, df in enumerate(dfs)
    )


def _select_leaves(manifest: Manifest) -> DataFrame:
    doc_id, group = _identity_columns(manifest)
    return manifest.leaves.select(
        "tree", doc_id.alias("id"), group.alias("group"), "digest"
    )


def _identity_columns(manifest: Manifest) -> list[Column]:
    return [F.col("row")[name] for name in _identity_column_names(manifest)]


def _identity_column_names(manifest: Manifest) -> list[str]:
    """Return the dataset's ID and group column names, which are the first two fields of each leaf's ``row``."""
    return manifest.leaves.schema["row"].dataType.names[:2]

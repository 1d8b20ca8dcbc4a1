"""Near-duplicate detection via a self-join on the Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated first, so a million copies cost as much as one. The
Chosen Path algorithm then groups similar sets into buckets, and the candidate pairs in each bucket are compared
exactly, on the full texts. For oversized buckets, ``dense_buckets`` first identifies a core of sets that are
guaranteed to match. The remaining sets are partitioned into blocks, and each pair of blocks forms a tile that
fits in one task. A tile emits one row per set, with its link count and an edge into its cluster, so the
individual pairs are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.llm.batches import map_rows, map_texts, repartition_by_keys
from loangauge.llm.chosen_paths import SAMPLED_BITS, ChosenPaths
from loangauge.llm.components import connected_components
from loangauge.llm.dense_buckets import PivotFilter, assign_cores
from loangauge.llm.frames import (
    digest,
    pack_row,
    prefilter_by_keys,
    sparse_lookup_join,
    to_valid_text,
    unpack_row,
    with_group_aggregates,
)
from loangauge.llm.shingles import (
    count_pairwise_overlaps,
    build_shingle_sets,
    compute_minhash_sketches,
)
from loangauge.operators.joins import lookup_join, stack
from loangauge.operators.ordering import top_n_per_group
from loangauge.session import materialize

SIGNATURE_SCHEMA = "struct<set_key: binary, shingles: long, sketch: binary, bits: long>"
TILE_KEYS = ["leader", "low_block", "high_block"]
# Approximate limits per block: SHINGLES_PER_BLOCK shingles and BUCKETS_PER_BLOCK * bucket_size sets.
SHINGLES_PER_BLOCK = 500_000
BUCKETS_PER_BLOCK = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability at least ``recall``,
    and a more similar pair almost certainly; the same ``seed`` samples the same paths. Buckets of up to
    ``bucket_size`` sets are compared without further splitting. A cluster, identified by ``class_id``, is a
    connected component of linked documents.

    Text is split on whitespace and lowercased. A text with fewer than ``width`` words only matches texts with
    the same words, so null, empty and blank texts form one cluster. Duplicate rows are linked like any other
    duplicates, and a cluster whose ids are all null has a null ``class_id``. Other columns are ignored,
    regardless of their names, and empty input produces an empty result.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.99
    bucket_size: int = 256
    seed: int = 0
    doc_id: str = "doc_id"
    text: str = "text"

    def __post_init__(self) -> None:
        if not 0.2 <= self.threshold <= 1:
            raise ValueError(
                f"The threshold must be from 0.2 to 1, not {self.threshold}"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, its cluster's minimum id as ``class_id``, and its linked row count as ``n_links``."""
        signatures_df = self._signatures(docs)
        clusters_df = self._classes_by_set(docs, signatures_df, counts_links=True)
        return lookup_join(
            signatures_df.select("id", "set_key"), clusters_df, ["set_key"]
        ).select(
            F.col("id").alias(self.doc_id),
            F.coalesce("class_id", "id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each cluster, unchanged. Null ids sort last; ties are arbitrary."""
        signatures_df = self._signatures(docs)
        clusters_df = self._classes_by_set(
            docs, signatures_df, counts_links=False
        ).select("set_key", "root")
        roots_df = (
            lookup_join(
                signatures_df.select("key", "set_key"), clusters_df, ["set_key"]
            )
            .dropna()
            .select("key", "root")
            .distinct()
        )
        joined_df = sparse_lookup_join(
            pack_row(docs, id=F.col(self.doc_id), key=digest(to_valid_text(self.text))),
            roots_df,
            "key",
        )
        deduplicated_df = top_n_per_group(
            joined_df.filter("root IS NOT NULL"),
            ["root"],
            [F.asc_nulls_last("id"), "key"],
            1,
        )
        return unpack_row(joined_df.filter("root IS NULL")).union(
            unpack_row(deduplicated_df)
        )

    def _signatures(self, docs: DataFrame) -> DataFrame:
        """Compute each row's text hash (``key``) and shingle signature (``SIGNATURE_SCHEMA``)."""

        def compute_signatures(texts: list[str]) -> pa.Array:
            shingle_sets = build_shingle_sets(texts, self.width)
            sketches = compute_minhash_sketches(shingle_sets)
            fields = {
                "set_key": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "shingles": list(map(len, shingle_sets)),
                "sketch": [sketch.tobytes() for sketch in sketches],
                "bits": (sketches[:, :SAMPLED_BITS] & 1)
                @ (1 << np.arange(SAMPLED_BITS)),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        texts_df = docs.select(
            F.col(self.doc_id).alias("id"), to_valid_text(self.text).alias("text")
        )
        signatures_df = texts_df.select(
            "id",
            digest("text").alias("key"),
            map_texts(F.col("text"), compute_signatures, SIGNATURE_SCHEMA).alias("set"),
        )
        return materialize(signatures_df.select("id", "key", "set.*"))

    def _classes_by_set(
        self, docs: DataFrame, signatures_df: DataFrame, counts_links: bool
    ) -> DataFrame:
        """Return ``root`` and ``class_id`` for each set with duplicates or links, plus ``n_links`` if requested."""
        min_aggs = (
            F.min(name).alias(name)
            for name in ("id", "key", "shingles", "sketch", "bits")
        )
        deduplicated_df = signatures_df.groupBy("set_key").agg(
            F.count("*").alias("copies"), *min_aggs
        )
        sets_df = materialize(
            deduplicated_df.withColumn("node", F.monotonically_increasing_id())
        )
        buckets_df = ChosenPaths(self.threshold).buckets(
            sets_df, self.recall, self.bucket_size, self.seed
        )
        members_df = buckets_df.join(
            sets_df.select("node", "key", "copies", "shingles"), "node"
        )
        edges_df = self._links(docs, members_df, counts_links)
        linked_df = (
            sets_df.select("node", "set_key", "id", "copies")
            .join(
                edges_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
            .filter("n_links > 0")
            .join(connected_components(edges_df), "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )
        clusters_df = with_group_aggregates(
            linked_df, "root", "node", F.min("id").alias("class_id")
        )
        return clusters_df.select("set_key", "root", "class_id", "n_links")

    def _links(
        self, docs: DataFrame, members_df: DataFrame, counts_links: bool
    ) -> DataFrame:
        """Return edges from ``node`` to an ``other`` node in its cluster, each with a partial ``links`` count."""
        members_df = materialize(
            with_group_aggregates(
                members_df, "leader", "node", F.count("*").alias("size")
            )
        )
        oversized_df = members_df.filter(F.col("size") > self.bucket_size)
        if oversized_df.isEmpty():
            members_df = members_df.selectExpr(
                "*", "binary(NULL) AS difference", "bigint(NULL) AS core"
            )
            core_edge_dfs = []
        else:
            pivot_filter = PivotFilter(self.threshold, self.width, counts_links)
            differences_df = pivot_filter.differences(
                materialize(self._texts(docs, oversized_df).join(oversized_df, "key"))
            )
            joined_df = members_df.join(
                differences_df.select("leader", "node", "difference"),
                ["leader", "node"],
                "left",
            )
            members_df = materialize(
                joined_df.join(assign_cores(differences_df), "node", "left")
            )
            core_edge_dfs = [_links_within_cores(members_df)]
        tiles_df = self._tiles(
            members_df, self._texts(docs, members_df.filter("difference IS NULL"))
        )
        return materialize(
            stack(
                [
                    map_rows(
                        tiles_df, self._compare, "node long, other long, links long"
                    ),
                    *core_edge_dfs,
                ]
            )
        )

    def _texts(self, docs: DataFrame, members_df: DataFrame) -> DataFrame:
        """Return the members' texts, partitioned by ``key``. Materializing them would add a shuffle to the join."""
        texts_df = docs.select(to_valid_text(self.text).alias("text")).withColumn(
            "key", digest("text")
        )
        return prefilter_by_keys(texts_df, members_df, "key").dropDuplicates(["key"])

    def _blocks(self, members_df: DataFrame) -> DataFrame:
        """Add each member's ``block`` and ``partners``; it is compared with its bucket's first ``partners`` blocks.

        The bucket's largest core takes the last blocks and is only compared with members outside that core.
        Buckets with no such members are dropped.
        """
        block_fraction = (
            F.coalesce(F.length("difference") / 8, "shingles") / SHINGLES_PER_BLOCK
        )
        required_blocks = F.sum(
            F.least(
                F.greatest(
                    block_fraction, F.lit(1 / (BUCKETS_PER_BLOCK * self.bucket_size))
                ),
                F.lit(1),
            )
        )
        block_counts_df = (
            members_df.groupBy("leader", "core")
            .agg(required_blocks.alias("room"))
            .groupBy("leader")
            .agg(
                F.sum("room").alias("room"),
                F.expr("max(struct(room, core)) FILTER (WHERE core < 0) AS largest"),
            )
            .selectExpr(
                "leader",
                "largest.core AS inner_core",
                "zeroifnull(ceil(largest.room)) AS inner_blocks",
                "ceil(room - zeroifnull(largest.room)) AS outer_blocks",
            )
        )
        in_largest_core = F.col("core") == F.col("inner_core")
        inner_blocks = F.col("inner_blocks")
        outer_blocks = F.col("outer_blocks")
        block = F.when(
            in_largest_core, outer_blocks + F.pmod(F.xxhash64("key"), inner_blocks)
        ).otherwise(F.pmod(F.xxhash64("key"), outer_blocks))
        joined_df = lookup_join(members_df, block_counts_df, ["leader"]).filter(
            outer_blocks > 0
        )
        return joined_df.withColumns(
            {
                "block": block,
                "partners": F.when(in_largest_core, outer_blocks).otherwise(
                    outer_blocks + inner_blocks
                ),
            }
        )

    def _tiles(self, members_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Return one row per set and tile, with its pivot difference (or else text), core and ``earlier`` buckets."""
        bucket = F.struct("leader", "block", "partners", "difference")
        tiles_df = (
            self._blocks(members_df)
            .groupBy("key", "node", "copies", "shingles", "core")
            .agg(F.sort_array(F.collect_list(bucket)).alias("buckets"))
            .join(texts_df, "key", "left")
            .select("*", F.posexplode("buckets").alias("place", "bucket"))
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0), F.col("bucket.partners") - 1))
            )
            .selectExpr(
                "bucket.leader",
                "least(bucket.block, partner) AS low_block",
                "greatest(bucket.block, partner) AS high_block",
                "concat(array_compact(array(core)), slice(buckets.leader, 1, place)) AS earlier",
                "if(bucket.difference IS NULL, text, NULL) AS text",
                *("bucket.difference", "bucket.block", "node", "copies", "shingles"),
            )
        )
        return repartition_by_keys(tiles_df, *TILE_KEYS)

    def _compare(self, rows: Iterator[dict]) -> Iterator[dict]:
        """Yield each linked set's ``links`` count per tile, and the smallest node reachable in that tile as ``other``.

        A pair with no common core is counted once: in its first shared bucket, in the tile of its two blocks.
        """
        for (_, low_block, high_block), tile_rows in groupby(
            rows, itemgetter(*TILE_KEYS)
        ):
            tile = list(tile_rows)
            nodes, copies, blocks = (
                np.array([row[name] for row in tile])
                for name in ("node", "copies", "block")
            )
            is_similar = self._are_similar(tile)
            if not is_similar.any():
                continue
            is_first_shared_bucket = (
                count_pairwise_overlaps(
                    [np.array(row["earlier"], np.int64) for row in tile]
                )
                == 0
            )
            link_counts = (
                is_similar
                & is_first_shared_bucket
                & (blocks[:, None] + blocks == low_block + high_block)
            ) @ copies
            for node, component_id, count in zip(
                nodes, _label_components(is_similar, nodes), link_counts
            ):
                if count:
                    yield {"node": node, "other": component_id, "links": count}

    def _are_similar(self, tile: list[dict]) -> np.ndarray:
        """Return a boolean matrix of pairs that meet the threshold. Buckets without a pivot use the empty set."""
        differences = [
            (
                np.frombuffer(row["difference"], np.uint64)
                if row["text"] is None
                else self._shingles(row["text"])
            )
            for row in tile
        ]
        set_sizes = np.array([row["shingles"] for row in tile])
        diff_sizes = np.array(list(map(len, differences)))
        intersection_sizes = (
            count_pairwise_overlaps(differences)
            + ((set_sizes - diff_sizes)[:, None] + (set_sizes - diff_sizes)) / 2
        )
        np.fill_diagonal(intersection_sizes, 0)
        return (
            intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)
            >= self.threshold
        )

    def _shingles(self, text: str) -> np.ndarray:
        return build_shingle_sets([text], self.width)[0]


def _links_within_cores(members_df: DataFrame) -> DataFrame:
    core_members_df = (
        members_df.filter("core IS NOT NULL")
        .select("core", "node", "copies")
        .distinct()
    )
    core_totals_df = with_group_aggregates(
        core_members_df,
        "core",
        "node",
        F.sum("copies").alias("rows"),
        F.min("node").alias("other"),
    )
    return core_totals_df.selectExpr("node", "other", "rows - copies AS links")


def _label_components(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, using label propagation."""
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels

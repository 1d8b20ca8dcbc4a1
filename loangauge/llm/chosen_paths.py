"""Candidate generation for the Chosen Path similarity join (Christiani, Pagh and Sivertsen).

All sets start in one bucket. Each bucket samples a few sketch positions and splits on the token that each
set has there, so two sets collide with a probability equal to their similarity. Child buckets are split
recursively until they are small, or their sets are so similar that splitting no longer saves comparisons.

The fan-out is just large enough for a pair at the threshold to have a constant probability of colliding on
at least one path, regardless of depth. Independent repetitions raise that probability to the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.llm.frames import with_group_aggregates
from loangauge.llm.shingles import SKETCH_SIZE
from loangauge.llm.words import mix
from loangauge.operators.joins import stack
from loangauge.session import materialize

# Lower bound on the expected number of child buckets in which a pair at the threshold collides.
BRANCHING_FACTOR = 1.2
# Sketches can underestimate similarity; a pair that falls short by this many standard deviations can still be found.
SKETCH_DEVIATIONS = 3.5
# Each pass over the sets keeps splitting until the number of paths has grown by roughly this factor.
GROWTH_PER_PASS = 8
MAX_REPETITIONS = 200
SAMPLED_BITS = 32
SET_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ChosenPaths:
    """Chosen Path bucketing, tuned to find pairs with a similarity of at least ``threshold``."""

    threshold: float

    @property
    def fan_out(self) -> float:
        """The mean number of sketch positions on which a bucket splits."""
        std_dev = math.sqrt(self.threshold * (1 - self.threshold) / SKETCH_SIZE)
        return max(
            BRANCHING_FACTOR / self.threshold,
            1 / (self.threshold - SKETCH_DEVIATIONS * std_dev),
        )

    def runs_for(self, recall: float) -> int:
        """Return the fewest repetitions that find a pair at the threshold with probability ``recall``, at any depth."""
        match_counts = np.arange(SKETCH_SIZE + 1)
        binomial_coeffs = np.array(
            [math.comb(SKETCH_SIZE, k) for k in match_counts], float
        )
        match_probs = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_SIZE - match_counts)
        )
        extra_branch_prob, min_branches = math.modf(self.fan_out)
        miss_prob = np.zeros(SKETCH_SIZE + 1)
        for _ in range(1000):
            child_miss_prob = 1 - match_counts / SKETCH_SIZE * (1 - miss_prob)
            miss_prob = child_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * child_miss_prob
            )
        for repetitions in range(1, MAX_REPETITIONS + 1):
            if 1 - match_probs @ miss_prob**repetitions >= recall:
                return repetitions
        raise ValueError(f"A recall of {recall} takes more than {MAX_REPETITIONS} runs")

    def extend(
        self, paths: np.ndarray, set_indices: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the paths and their set indices after one more pass. Split positions depend only on the path."""
        extra_branch_prob, min_branches = math.modf(self.fan_out)
        for _ in range(max(1, round(math.log(GROWTH_PER_PASS, self.fan_out)))):
            branch_counts = int(min_branches) + (
                mix(paths) < extra_branch_prob * 2.0**64
            )
            parent_indices = np.repeat(np.arange(len(paths)), branch_counts)
            branch_ids = np.repeat(np.cumsum(branch_counts), branch_counts) - np.arange(
                len(parent_indices)
            )
            branch_hashes = mix(paths[parent_indices] + branch_ids.astype(np.uint64))
            set_indices = set_indices[parent_indices]
            paths = mix(
                branch_hashes
                ^ sketches[set_indices, (branch_hashes % SKETCH_SIZE).view(np.int64)]
            )
        return paths, set_indices

    def buckets(
        self, sets_df: DataFrame, recall: float, small_bucket_size: int, seed: int
    ) -> DataFrame:
        """Return the final buckets as distinct (``node``, ``leader``) rows; the leader is the bucket's minimum node.

        Buckets with the same leader are merged. Repetitions mostly find the same groups, so this avoids
        duplicate comparisons without losing any candidate pair.
        """
        root_paths = (
            np.random.default_rng(seed)
            .integers(2**63, size=self.runs_for(recall))
            .tolist()
        )
        sketches_df = sets_df.select("node", "sketch", "bits")
        pending_df = sketches_df.withColumn("paths", F.lit(root_paths))
        final_dfs = []
        while True:
            size_agg = F.count("*").alias("size")
            leader_agg = F.min("node").alias("leader")
            buckets_df = materialize(
                with_group_aggregates(
                    self._split(pending_df),
                    "path",
                    "node",
                    size_agg,
                    leader_agg,
                    having=F.col("size") > 1,
                )
            )
            final_dfs.append(buckets_df.filter(F.col("size") <= small_bucket_size))
            oversized_df = buckets_df.filter(F.col("size") > small_bucket_size)
            if oversized_df.isEmpty():
                break
            with_bits_df = oversized_df.join(sketches_df.drop("sketch"), "node")
            flagged_df = materialize(
                with_group_aggregates(
                    with_bits_df,
                    "path",
                    "node",
                    self._splitting_pays(small_bucket_size),
                )
            )
            final_dfs.append(flagged_df.filter("NOT splitting_pays"))
            splittable_df = flagged_df.filter("splitting_pays")
            if splittable_df.isEmpty():
                break
            pending_df = (
                splittable_df.groupBy("node")
                .agg(F.collect_list("path").alias("paths"))
                .join(sketches_df, "node")
            )
        return stack(df.select("node", "leader") for df in final_dfs).distinct()

    def _splitting_pays(self, small_bucket_size: int) -> Column:
        """Return an aggregate that is true if splitting saves more comparisons per set than a small bucket costs.

        Colliding sets are slightly more similar than the bucket average; ``BRANCHING_FACTOR`` allows for this.
        """
        saved_fraction = 1 - _mean_similarity() * self.fan_out * BRANCHING_FACTOR
        return (F.count("*") * saved_fraction > small_bucket_size).alias(
            "splitting_pays"
        )

    def _split(self, pending_df: DataFrame) -> DataFrame:
        def extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), SET_BATCH_SIZE):
                    nodes, sketches, paths = batch.slice(start, SET_BATCH_SIZE).columns
                    sketch_matrix = np.frombuffer(
                        b"".join(sketches.to_pylist()), np.uint16
                    ).reshape(-1, SKETCH_SIZE)
                    set_indices = np.repeat(
                        np.arange(len(paths)), paths.value_lengths().to_numpy()
                    )
                    paths, set_indices = self.extend(
                        paths.flatten().to_numpy().view(np.uint64),
                        set_indices,
                        sketch_matrix,
                    )
                    yield pa.record_batch(
                        {"node": nodes.take(set_indices), "path": paths.view(np.int64)}
                    )

        return pending_df.select("node", "sketch", "paths").mapInArrow(
            extend_paths, "node long, path long"
        )


def _mean_similarity() -> Column:
    """Return an aggregate that estimates a bucket's mean pairwise similarity from the bias of its sketch ``bits``."""
    squared_biases = (
        f"pow(2 * avg(bit_get(bits, {bit})) - 1, 2)" for bit in range(SAMPLED_BITS)
    )
    return F.expr(" + ".join(squared_biases)) / SAMPLED_BITS

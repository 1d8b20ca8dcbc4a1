"""Speed up similarity joins in dense buckets by encoding each set relative to its bucket's pivot.

The symmetric difference of two sets equals that of their differences from the pivot. Those differences are small,
so they are compared instead of the full texts. Most sets skip even that comparison: by the triangle inequality, all
sets within half the maximum Jaccard distance of the pivot match each other. They form a *core*, whose edge count is
computed in closed form. If only connected components are needed, the core is every set that matches the pivot.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.llm.shingles import build_shingle_sets
from loangauge.operators.joins import lookup_join
from loangauge.operators.ordering import top_n_per_group
from loangauge.session import materialize

# Number of sets sampled to choose a bucket's pivot. The choice affects performance only, never the result.
PIVOT_SAMPLE_SIZE = 7


@dataclass(frozen=True)
class PivotFilter:
    """Compare sets of ``width``-word shingles with bucket pivots for a similarity join at ``threshold``."""

    threshold: float
    width: int
    counts_links: bool

    def differences(self, dense_buckets: DataFrame) -> DataFrame:
        """Return the serialized ``difference`` from the pivot and an ``is_near`` flag for each ``node`` in each bucket."""
        samples = top_n_per_group(
            dense_buckets.select("leader", "key", "text"),
            ["leader"],
            ["key"],
            PIVOT_SAMPLE_SIZE,
        )
        pivots = samples.groupBy("leader").applyInArrow(
            lambda sample: self._elect(sample), "leader long, pivot binary"
        )

        def compute_differences(texts: pa.Array, pivots: pa.Array) -> pa.Array:
            results = [
                self._subtract(text.as_py(), pivot.as_py())
                for text, pivot in zip(texts, pivots)
            ]
            return pa.array(
                results, pa.struct({"difference": pa.binary(), "is_near": pa.bool_()})
            )

        difference_col = F.arrow_udf(
            compute_differences, "struct<difference: binary, is_near: boolean>"
        )("text", "pivot")
        with_differences = lookup_join(dense_buckets, pivots, ["leader"]).withColumn(
            "found", difference_col
        )
        return materialize(with_differences.select("leader", "size", "node", "found.*"))

    def _elect(self, sample: pa.Table) -> pa.Table:
        """Pick the majority shingles as pivot or, for components, the nearest sampled set: only a real set can connect others."""
        shingle_sets = [
            build_shingle_sets([text], self.width)[0]
            for text in sample["text"].to_pylist()
        ]
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        pivot = majority = shingles[2 * counts > len(shingle_sets)]
        if not self.counts_links:
            pivot = min(
                shingle_sets,
                key=lambda s: (
                    len(np.setxor1d(s, majority, assume_unique=True)),
                    s.tobytes(),
                ),
            )
        return pa.table({"leader": sample["leader"][:1], "pivot": [pivot.tobytes()]})

    def _subtract(self, text: str, pivot_bytes: bytes) -> tuple[bytes, bool]:
        shingles = build_shingle_sets([text], self.width)[0]
        pivot = np.frombuffer(pivot_bytes, np.uint64)
        difference = np.setxor1d(shingles, pivot, assume_unique=True)
        distance = 2 * len(difference) / (len(shingles) + len(pivot) + len(difference))
        radius = (1 - self.threshold) / (2 if self.counts_links else 1)
        # Leave sets on the boundary to the exact comparison, which is not affected by rounding error.
        return difference.tobytes(), distance < radius - 1e-9


def assign_cores(differences: DataFrame) -> DataFrame:
    """Assign each node near a pivot to the ``core`` of its largest such bucket, encoded as a negative id."""
    largest_bucket = F.max_by("leader", F.struct("size", "leader"))
    return (
        differences.filter("is_near")
        .groupBy("node")
        .agg((-1 - largest_bucket).alias("core"))
    )

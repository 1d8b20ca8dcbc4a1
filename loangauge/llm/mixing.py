"""Mix sources to target weights using hash thresholds, without sorting any documents.

Every document gets a deterministic pseudo-random rank. Each source is repeated for as many full epochs as its
target allows, plus a partial epoch up to the rank threshold that meets the remainder. The threshold is found
from a histogram of word counts by source and rank, refining only the bucket that contains the boundary.

Ranks do not depend on the budget, so the mix for a smaller budget is a subset of the mix for any larger one.
Only DataFrame expressions are used; no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.llm.frames import pack_row, to_valid_text, unpack_row
from loangauge.operators.joins import null_safe_left_join, lookup_join
from loangauge.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 10
RANK_BITS = 4 * BUCKET_BITS


def weights_by_source(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Column:
    """Look up weights by source name, using ``default_weight`` for unlisted and null sources."""
    return F.coalesce(
        *(F.when(F.col("source") == name, weight) for name, weight in weights.items()),
        F.lit(default_weight),
    )


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(weights)), source_index % len(weights))


@dataclass(frozen=True)
class SourceMixer:
    """Mixes a corpus according to a per-source ``weight``, reading from the configured columns.

    ``weight`` is an expression over ``source`` and its ``source_size`` in words; for example,
    ``F.pow("source_size", 0.3)`` gives temperature sampling. A budget is a multiple of the corpus word count and
    is allocated by weight. Each source is capped at ``max_epochs`` times its size, and any excess is
    redistributed to the other sources, up to their own caps. Sources without a positive weight get nothing.

    Null is its own source, and a null text has zero words. Documents are never split, so a source misses its
    target by at most half a document. Rows with the same ID and text share a rank and count as one document for
    that bound. Other columns are ignored and cannot cause name collisions. Empty input gives empty output.
    """

    weight: Column
    max_epochs: int = 2
    seed: int = 0
    doc_id: str = "doc_id"
    source: str = "source"
    text: str = "text"

    def plan(self, docs: DataFrame, budgets: Sequence[float]) -> DataFrame:
        """Return ``size``, ``source_size``, ``target``, ``copies`` and words ``taken`` for each row and ``budget``."""
        doc_sizes_df = self._sized(docs)
        plan_df = self._with_copies(doc_sizes_df, doc_sizes_df, budgets).withColumn(
            "taken", F.col("copies") * F.col("size")
        )
        columns = "source", "budget", "size", "source_size", "target", "copies", "taken"
        return plan_df.select(F.col("id").alias(self.doc_id), *columns)

    def mix(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy of a document and a 1-based ``epoch`` column."""
        ranked_df = pack_row(docs, source=F.col(self.source), rank=self._rank())
        sampled_df = self._with_copies(ranked_df, self._sized(docs), [budget]).filter(
            "copies > 0"
        )
        return unpack_row(sampled_df, epoch=F.explode(F.sequence(F.lit(1), "copies")))

    def _rank(self) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), self.doc_id, to_valid_text(self.text)),
            64 - RANK_BITS,
        )

    def _sized(self, docs: DataFrame) -> DataFrame:
        word_count = F.regexp_count(to_valid_text(self.text), F.lit(WORD_PATTERN)).cast(
            "long"
        )
        doc_sizes_df = docs.select(self.doc_id, self.source, self._rank(), word_count)
        return materialize(doc_sizes_df.toDF("id", "source", "rank", "size"))

    def _with_copies(
        self, ranked_df: DataFrame, doc_sizes_df: DataFrame, budgets: Sequence[float]
    ) -> DataFrame:
        if not budgets or min(budgets) < 0:
            raise ValueError(
                f"Give at least one budget, and none below zero, not {budgets}"
            )
        histogram_df = materialize(
            _build_rank_histogram(doc_sizes_df, RANK_BITS - BUCKET_BITS)
        )
        targets_df = self._targets(histogram_df, sorted(set(map(float, budgets))))
        rule = F.struct("budget", "source_size", "target", "epochs", "threshold")
        rules_df = (
            _with_thresholds(targets_df, doc_sizes_df, histogram_df)
            .groupBy("source")
            .agg(F.collect_list(rule).alias("rules"))
        )
        copies = F.col("epochs") + (F.col("rank") < F.col("threshold")).cast("int")
        return (
            lookup_join(ranked_df, rules_df, ["source"])
            .select("*", F.inline("rules"))
            .withColumn("copies", copies)
        )

    def _targets(self, histogram_df: DataFrame, budgets: list[float]) -> DataFrame:
        """Compute each source's ``target``, split into full ``epochs`` and a remainder of ``wanted`` words.

        Uses water-filling: sources reach their cap in order of limit / weight. Assuming that all earlier sources
        are capped gives each source a candidate level in words per unit of weight. No candidate exceeds the true
        level, and the maximum equals it. The window functions process only one row per source and budget.
        """
        weight = F.col("weight")
        limit = F.col("limit")
        size = F.col("source_size")
        budget_window = Window.partitionBy("budget")
        asc_window = budget_window.orderBy(F.try_divide(limit, weight), "source")
        capped_words = F.zeroifnull(
            F.sum(limit).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        desc_window = budget_window.orderBy(
            F.try_divide(limit, weight).desc(), F.desc("source")
        )
        level = F.try_divide(
            F.col("budget") * F.sum(size).over(budget_window) - capped_words,
            F.sum(weight).over(desc_window),
        )
        return (
            histogram_df.groupBy("source")
            .agg(F.sum("words").alias("source_size"))
            .withColumn("weight", F.greatest(self.weight.cast("double"), F.lit(0.0)))
            .withColumn(
                "limit", F.when(weight > 0, size * self.max_epochs).otherwise(0)
            )
            .withColumn("budget", F.explode(F.lit(budgets)))
            .withColumn("level", F.zeroifnull(level))
            .withColumn(
                "target", F.least(limit, weight * F.max("level").over(budget_window))
            )
            .selectExpr(
                "source",
                "budget",
                "source_size",
                "target",
                "int(bigint(rint(target)) div greatest(source_size, 1)) AS epochs",
                "bigint(rint(target)) % greatest(source_size, 1) AS wanted",
            )
        )


def _build_rank_histogram(doc_sizes_df: DataFrame, shift: int) -> DataFrame:
    return doc_sizes_df.groupBy(
        "source", F.shiftright("rank", shift).alias("bucket")
    ).agg(F.sum("size").alias("words"))


def _with_thresholds(
    targets_df: DataFrame, doc_sizes_df: DataFrame, histogram_df: DataFrame
) -> DataFrame:
    """Add the rank ``threshold`` below which a source's total word count is closest to ``wanted``."""
    boundaries_df = _refine_boundaries(
        targets_df.withColumn("bucket", F.lit(0).cast("long")), histogram_df
    )
    for shift in reversed(range(0, RANK_BITS - BUCKET_BITS, BUCKET_BITS)):
        boundary_buckets_df = boundaries_df.select(
            "source", "bucket", F.lit(True).alias("is_open")
        ).distinct()
        bucketed_df = doc_sizes_df.select(
            "source",
            "rank",
            "size",
            F.shiftright("rank", shift + BUCKET_BITS).alias("bucket"),
        )
        doc_sizes_df = materialize(
            lookup_join(bucketed_df, boundary_buckets_df, ["source", "bucket"]).filter(
                "is_open"
            )
        )
        boundaries_df = _refine_boundaries(
            boundaries_df, _build_rank_histogram(doc_sizes_df, shift)
        )
    include_boundary = 2 * F.col("wanted") > F.col("words")
    return boundaries_df.withColumn(
        "threshold", F.zeroifnull(F.col("bucket") + include_boundary.cast("int"))
    )


def _refine_boundaries(boundaries_df: DataFrame, histogram_df: DataFrame) -> DataFrame:
    """Narrow each boundary to the sub-bucket where ``wanted`` is reached. Sources without words get a null bucket."""
    sub_buckets_df = histogram_df.filter("words > 0").withColumn(
        "parent", F.shiftright("bucket", BUCKET_BITS)
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source", "parent").orderBy("bucket")
    ) - F.col("words")
    parent_buckets_df = boundaries_df.drop("words").withColumnRenamed(
        "bucket", "parent"
    )
    return materialize(
        null_safe_left_join(
            parent_buckets_df,
            sub_buckets_df.withColumn("below", preceding_words),
            ["source", "parent"],
        )
        .withColumn("wanted", F.col("wanted") - F.col("below"))
        .filter("words IS NULL OR wanted BETWEEN 0 AND words - 1")
        .drop("parent", "below")
    )

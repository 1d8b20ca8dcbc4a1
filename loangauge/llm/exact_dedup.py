"""Skew-resistant exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries summary finds candidate heavy-hitter digests. Their exact counts and the ids to keep are
aggregated and broadcast, so their rows are resolved map-side. Every other digest is guaranteed to be
rare, and goes through a regular shuffle without overloading a task.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as the empty string.
The row with the largest id is kept, with null ids ranked last. Texts are hashed in full regardless of length,
other columns never affect the result whatever their names, and empty input produces empty output.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.llm.frames import pack_row, to_valid_text, unpack_row
from loangauge.operators.ordering import top_n_per_group
from loangauge.session import materialize

NUM_COUNTERS = 4096

# Each task builds one summary and a single task merges them all, so this bounds the input to the merge.
MAX_SUMMARIES = 1024


def text_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 of the text after lowercasing ASCII letters only."""
    text = to_valid_text(text)
    # For pure ASCII, ``lower`` gives the same result as ``translate`` and is many times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(F.when(is_ascii, F.lower(text)).otherwise(translated), 256)


def find_heavy_hitters(digests: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each duplicated ``text_sha256`` in over ``1 / counters`` of the rows.

    ``freqItems`` is Spark's Misra-Gries summary. It returns at most ``counters`` candidates with no false
    negatives, and an exact count then removes the false positives. Spark allows up to 10,000 counters.
    ``digests`` is scanned three times.
    """
    summary = digests.coalesce(MAX_SUMMARIES).freqItems(
        ["text_sha256"], support=1 / counters
    )
    candidates = summary.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    return (
        digests.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, digests.count() / counters))
    )


def find_exact_duplicates(
    docs: DataFrame,
    counters: int = NUM_COUNTERS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, its duplicate group's ``keep_id`` and ``group_size``, a ``kept`` flag and its digest.

    Rows that tie for the largest id in their group, such as fully duplicated rows, are all marked as ``kept``.
    """
    digests = _compute_digests(docs, doc_id, text)
    frequent, rare = _split(digests, find_heavy_hitters(digests, counters))
    by_digest = Window.partitionBy("text_sha256")
    rare_with_stats = rare.withColumns(
        {
            "keep_id": F.max("id").over(by_digest),
            "group_size": F.count("*").over(by_digest),
        }
    )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return frequent.unionByName(rare_with_stats).select(
        F.col("id").alias(doc_id),
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    counters: int = NUM_COUNTERS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest id and breaking ties arbitrarily."""
    heavy_hitters = find_heavy_hitters(_compute_digests(docs, doc_id, text), counters)
    candidates = (
        pack_row(docs, id=F.col(doc_id), text_sha256=text_digest(text))
        .join(F.broadcast(heavy_hitters), "text_sha256", "left")
        .filter("group_size IS NULL OR id <=> keep_id")
    )
    return unpack_row(
        top_n_per_group(candidates, ["text_sha256"], [F.desc_nulls_last("id")], 1)
    )


def _compute_digests(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return materialize(
        docs.select(F.col(doc_id).alias("id"), text_digest(text).alias("text_sha256"))
    )


def _split(digests: DataFrame, heavy_hitters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``digests`` into heavy-hitter rows, joined with their group statistics, and all other rows."""
    heavy_hitters = F.broadcast(materialize(heavy_hitters))
    return digests.join(heavy_hitters, "text_sha256"), digests.join(
        heavy_hitters, "text_sha256", "left_anti"
    )

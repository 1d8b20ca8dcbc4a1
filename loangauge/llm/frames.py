"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.operators.joins import (
    BLOOM_FILTER_WORDS,
    fits_broadcast,
    null_safe_left_join,
    salted_join,
    split_by_bloom_filter,
    stack,
)
from loangauge.session import materialize

# The salts used by a group are stored as a bitmask in a single long.
NUM_SALTS = 64

# At this many keys the Bloom filter's false positive rate is about 40%, which barely justifies the extra scan.
MOST_SIEVED_KEYS = 32 * BLOOM_FILTER_WORDS


def to_valid_text(column: Column | str) -> Column:
    """Replace nulls with the empty string and repair invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text, for use as a join or grouping key."""
    return F.unhex(F.sha2(text, 256))


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with the ``working_cols`` added alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items())
    )


def unpack_row(packed_df: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the columns of the ``row`` struct and append ``new_cols``, which replace columns of the same name."""
    retained_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    combined_df = packed_df.select(
        "row", *(column.alias(name) for name, column in new_cols.items())
    )
    return combined_df.select(
        *(combined_df["row"][name].alias(name) for name in retained_names), *new_cols
    )


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None
) -> DataFrame:
    """Add ``aggregates`` computed per non-null ``key``, keeping only the groups that satisfy ``having``.

    A window function would send an entire group to one task. Instead, groups are partially aggregated before
    the shuffle and joined back with a salt derived from ``salt_by``; Spark can split that join further by size.
    ``rows`` is scanned twice.
    """
    salted = rows.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALTS)))
    groups = salted.groupBy(key).agg(
        *aggregates, F.expr("bit_or(shiftleft(1L, salt))").alias("salt")
    )
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.bit_get("salt", salt) == 1,
    )
    # Regenerate the key with each salt; otherwise Spark could keep both sides partitioned by the key alone.
    salted_keys = F.inline(
        F.transform(used_salts, lambda salt: F.struct(key, salt.alias("salt")))
    )
    replicated_groups = (groups if having is None else groups.filter(having)).select(
        salted_keys, *groups.columns[1:-1]
    )
    return salted.join(replicated_groups, [key, "salt"]).drop("salt")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows whose ``on`` value is in ``keys``, plus Bloom filter false positives, without shuffling ``rows``."""
    return split_by_bloom_filter(rows, keys, on)[0]


def sparse_lookup_join(rows: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Left join wide ``rows``, most of which have no match, to ``lookup_df``, which has one row per key.

    A small lookup table is broadcast. For a larger one, only rows that pass its Bloom filter are shuffled, and
    the rest are filled with nulls map-side. Hot keys are salted. Every strategy produces the same result.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return null_safe_left_join(rows, F.broadcast(lookup_df), [on])
    if lookup_df.count() > MOST_SIEVED_KEYS:
        return salted_join(rows, lookup_df, [on])
    candidates, unmatched = split_by_bloom_filter(rows, lookup_df, on)
    return stack([salted_join(candidates, lookup_df, [on]), unmatched])


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` training examples, each with ``text``, a binary ``label`` and a pseudorandom ``draw``.

    Labels are sampled by id hash, so the result is deterministic and the corpus is not shuffled.
    Null ids and labels other than 0 and 1 are ignored, and a duplicate id counts once per distinct label.
    """
    typed_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).try_cast("int").alias("label")
    )
    valid_labels = (
        typed_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .withColumn("draw", F.xxhash64("id"))
    )
    return (
        docs.select(F.col(doc_id).alias("id"), to_valid_text(text).alias("text"))
        .join(F.broadcast(valid_labels.orderBy("draw", "label").limit(max_rows)), "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )

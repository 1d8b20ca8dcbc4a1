"""Join utilities that handle null keys and data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    StringType,
    StructType,
)

from loangauge.functions.money import total
from loangauge.session import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
BYTES_PER_SLOT = 16
MAX_SALTED_KEYS = 1_000
SALT_BUCKETS = 4_096
# Maximum number of 64-bit words in a broadcast Bloom filter, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**20


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null, so a single aggregation can merge their rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_left_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join on identically named key columns using null-safe equality."""
    key_aliases = {key: f"_right_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        table.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left join a lookup ``table`` with one row per key onto ``rows``, which may be large and skewed.

    The table's size is estimated first. A small table is broadcast to avoid shuffling ``rows``.
    Otherwise both sides are shuffled, with hot keys salted across many tasks.
    """
    table = materialize(table)
    if fits_broadcast(table, broadcast_limit):
        return null_safe_left_join(rows, F.broadcast(table), on)
    return salted_join(rows, table, on)


def prefilter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    count: int | None = None,
) -> DataFrame:
    """Semi-join ``rows`` with ``keys`` to reduce later shuffles, if ``keys`` is small enough to broadcast.

    Otherwise all rows are returned, so callers must not rely on the filter for correctness. ``keys`` is scanned once
    to estimate its size, unless its columns are fixed-width and ``count`` is given, and again for the broadcast.
    """
    if fits_broadcast(keys, broadcast_limit, count):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return rows


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: str, *extra_key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches with ``keys`` and definite non-matches.

    Each key sets one bit of a Bloom filter. The false positive rate is 1.5% at a million keys and grows with the
    key count. ``on`` is the key column; pass the remaining columns of a composite key as ``extra_key_cols``.
    """
    key_hash = F.xxhash64(on, *extra_key_cols)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_index = F.pmod(key_hash, 64).cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("sieve_bits")
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("sieve_word")).agg(bitmask)
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        F.bit_get("sieve_bits", bit_index) == 1
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def fits_broadcast(
    table: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    count: int | None = None,
) -> bool:
    """Return whether the table's estimated size is within the broadcast limit.

    The table is not scanned if its row ``count`` is given and all its columns are fixed-width.
    """
    size_bytes = (
        _size_in_bytes(table)
        if count is None or _texts(table)
        else count * _slot_bytes_per_row(table)
    )
    return size_bytes <= broadcast_limit


def _size_in_bytes(table: DataFrame) -> int:
    """Estimate the table's size as a hash table: one slot per value, plus the length of variable-width values."""
    byte_lengths = (F.zeroifnull(F.octet_length(column)) for column in _texts(table))
    return table.agg(
        total(sum(byte_lengths, F.lit(_slot_bytes_per_row(table))))
    ).first()[0]


def _slot_bytes_per_row(table: DataFrame) -> int:
    return BYTES_PER_SLOT * (len(table.columns) + 1)


def _texts(table: DataFrame) -> list[Column]:
    """Return the variable-width columns, with nested types serialized as JSON."""
    return [
        (
            F.col(field.name)
            if isinstance(field.dataType, StringType | BinaryType)
            else F.to_json(field.name)
        )
        for field in table.schema
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        )
    ]


def salted_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join with hot keys salted in proportion to their frequency, replicating their ``table`` row per salt."""
    hot_keys = rows.groupBy(*on).count().orderBy(F.desc("count")).limit(MAX_SALTED_KEYS)
    key_share = F.col("count") / F.sum("count").over(Window.partitionBy())
    salt_counts = F.broadcast(
        materialize(
            hot_keys.select(*on, F.ceil(key_share * SALT_BUCKETS).alias("_spread"))
        )
    )
    num_salts = F.coalesce("_spread", F.lit(1))
    # Hashing the partition id distributes even identical rows and, unlike a random salt, is stable across task retries.
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *atomic_cols), num_salts)
    salted = null_safe_left_join(rows, salt_counts, on).withColumn("_salt", salt)
    replicated = null_safe_left_join(table, salt_counts, on).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_left_join(
        salted.drop("_spread"), replicated.drop("_spread"), [*on, "_salt"]
    ).drop("_salt")

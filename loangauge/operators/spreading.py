"""Partition sizing and skew handling that keep task sizes stable as the loan tables grow.

Most loan-months have a single row, so map-side aggregation saves little and makes each task buffer its entire
input. Large tables are instead repartitioned first, with a partition count based on their file size.
Size estimates and samples affect only the partitioning, never the results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loangauge.sources.files import Location

# About 300,000 loan rows or postings in Parquet.
BYTES_PER_TASK = 4 * 1024 * 1024
ROWS_PER_TASK = 300_000
# Up to FEW_TASKS, partitioning is left to Spark. Only spark.sql.shuffle.partitions can raise the MOST_TASKS cap.
FEW_TASKS, MOST_TASKS = 16, 20_000
MAX_SAMPLED_FILES = 32

# Hot key threshold, and the sampling fraction used to estimate row counts. Hot keys are reduced before the shuffle.
CROWDED_ROWS, SAMPLED_SHARE = 50_000, 0.001

# Column metadata key marking a table that is bucketed by loan and so needs no repartitioning.
BUCKETED_KEY = "loangauge.bucketed"


def tasks_for(*tables: DataFrame) -> int | None:
    """Return the partition count for the largest of ``tables``, or None if they are small, bucketed or not file-backed."""
    if any(
        BUCKETED_KEY in field.metadata for table in tables for field in table.schema
    ):
        return None
    return _clamp_partition_count(
        tables[0].sparkSession,
        math.ceil(max(map(_estimate_table_bytes, tables)) / BYTES_PER_TASK),
    )


def tasks_for_rows(spark: SparkSession, count: int) -> int | None:
    """Return the partition count for a table of ``count`` rows that is not file-backed, or None if it is small."""
    return _clamp_partition_count(spark, math.ceil(count / ROWS_PER_TASK))


def _clamp_partition_count(spark: SparkSession, needed: int) -> int | None:
    if needed <= FEW_TASKS:
        return None
    max_partitions = max(
        MOST_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(min(needed, max_partitions), spark.sparkContext.defaultParallelism)


def spread(
    rows: DataFrame, tasks: int | None, keys: Sequence[str] = ("loan_id",)
) -> DataFrame:
    """Repartition by non-skewed ``keys`` into ``tasks`` partitions, if set, so grouping by them needs no further shuffle."""
    return rows.repartition(tasks, *keys) if tasks else rows


def reduce_by_loan(
    rows: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    tasks: int | None,
    keys: Sequence[str] = ("loan_id",),
    once_spread: Callable[[DataFrame], DataFrame] | None = None,
    crowded_by: Sequence[str] = ("loan_id",),
) -> DataFrame:
    """Return ``reduce_fn(rows)`` partitioned by ``keys``, which must include the loan and be reduced independently.

    A hot key, such as the suspense account, would overload one task. Only hot-key rows are reduced before
    repartitioning, then unioned with the rest. For the rest, ``once_spread`` may replace ``reduce_fn``: it must
    return the same rows, but can assume that all rows of a key are in one partition. Adding more of the ``keys``
    to ``crowded_by`` isolates only the skewed subsets of a loan's rows.
    """
    if not tasks:
        return reduce_fn(rows)
    once_spread = once_spread or reduce_fn
    # A filter on a plain column is pushed down to the scan, and skips most files if they are sorted by that column.
    skew_key = F.col(*crowded_by) if len(crowded_by) == 1 else F.xxhash64(*crowded_by)
    sample_counts = (
        rows.select(skew_key.alias("loan"))
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy("loan")
        .count()
    )
    hot_keys = [
        row.loan
        for row in sample_counts.filter(
            F.col("count") >= CROWDED_ROWS * SAMPLED_SHARE
        ).collect()
    ]
    if not hot_keys:
        return once_spread(spread(rows, tasks, keys))
    is_hot_key = _null_safe_isin(skew_key, hot_keys)
    non_skewed = once_spread(spread(rows.filter(~is_hot_key), tasks, keys))
    return non_skewed.union(spread(reduce_fn(rows.filter(is_hot_key)), tasks, keys))


def _null_safe_isin(key: Column, values: Sequence[object]) -> Column:
    """Build a null-safe ``isin`` predicate, so that every row matches either the predicate or its negation."""
    is_in_values = key.isin([value for value in values if value is not None])
    return (
        (key.isNull() | is_in_values)
        if None in values
        else (key.isNotNull() & is_in_values)
    )


def deduplicate_rows(rows: DataFrame, tasks: int | None) -> DataFrame:
    """Drop exact duplicates using ``tasks`` partitions, even if all rows belong to one loan and month."""
    all_columns = [f"`{name}`" for name in rows.columns]
    return reduce_by_loan(
        rows, lambda df: df.distinct(), tasks, all_columns, crowded_by=all_columns
    )


@contextmanager
def at_least_tasks(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Temporarily use at least ``tasks`` partitions for large scans and shuffles, for queries that cannot be rewritten.

    Spark still coalesces small shuffle partitions. The original session config is restored on exit.
    """
    if not tasks:
        yield
        return
    conf_overrides = {
        "spark.sql.files.minPartitionNum": tasks,
        "spark.sql.shuffle.partitions": max(
            tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * BYTES_PER_TASK,
    }
    original_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _estimate_table_bytes(table: DataFrame) -> float:
    """Estimate the total size of a table's input files, extrapolating from a sample if there are many."""
    files = sorted(table.inputFiles())
    sample = files[:: len(files) // MAX_SAMPLED_FILES + 1]
    return sum(
        Location(table.sparkSession, unquote(file)).size() * len(files) / len(sample)
        for file in sample
    )

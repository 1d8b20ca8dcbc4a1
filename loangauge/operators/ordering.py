"""Ranking and running aggregates for large or skewed groups that may not fit in one task.

A regular window shuffles a whole group to one task. These operators apply group-wide windows only to reduced data.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.operators.joins import null_safe_left_join, lookup_join
from loangauge.operators.spreading import spread
from loangauge.session import materialize


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark applies the limit inside each task before the shuffle, as long as ``n`` does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so even a skewed group shuffles only ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of the preceding
    partitions. The partitions are materialized first, because recomputing them could sample different boundaries.
    """
    sort_keys = [*within, *order_by]
    offset_keys = [*within, "_range"]
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*within)
    partition_sizes = partitioned.groupBy(offset_keys).agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    offsets = partition_sizes.select(
        *offset_keys,
        (
            F.sum("size").over(group_window.orderBy("_range"))
            - 1
            - F.col("last_serial")
        ).alias("_offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    numbered = lookup_join(partitioned, offsets, offset_keys).withColumn(
        "position", F.col("_serial") + F.col("_offset")
    )
    return numbered.drop("_range", "_serial", "_offset")


def with_quantile_bands(
    df: DataFrame, order_by: Sequence[str], bands: int, name: str
) -> DataFrame:
    """Split the ordered rows into ``bands`` equal-sized quantile bands and add the 1-based band as column ``name``."""
    band = F.expr(f"int({bands:d} * position div group_size + 1)")
    return (
        with_row_number(df, order_by)
        .withColumn(name, band)
        .drop("position", "group_size")
    )


def rank_with_totals(
    df: DataFrame, by: str, totals: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a descending ``rank`` on ``by`` (ties share a rank, nulls last) and each group's ``total_<column>``.

    The window processes one row per distinct amount. Regardless of the row count, the number of distinct
    monetary amounts grows at most with the square root of their sum.
    """
    df = materialize(df)
    group_window = Window.partitionBy(*within)
    value_totals = df.groupBy(*within, F.col(by).alias("_level")).agg(
        F.count("*").alias("tied"), *(F.sum(name).alias(name) for name in totals)
    )
    ranks = value_totals.select(
        *within,
        F.col("_level").alias(by),
        (
            F.sum("tied").over(group_window.orderBy(F.desc_nulls_last("_level")))
            - F.col("tied")
            + 1
        ).alias("rank"),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in totals),
    )
    return null_safe_left_join(df, ranks, [*within, by])


def aggregate_preceding_rows(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    stretch: Column,
    fold: Callable[[str], Column],
    outputs: Mapping[str, str],
    tasks: int | None = None,
) -> DataFrame:
    """Add the aggregate ``fold`` (sum, max or min) over the preceding rows of each group; null for the first row.

    ``outputs`` maps each output column to its source column. ``stretch`` is a bucketing expression, such as the
    minute of an event, and must be non-decreasing along ``order_by``. Each bucket of a group is processed separately,
    starting from a seed row that aggregates the preceding buckets. ``tasks`` is the number of partitions to use.
    """
    source_cols = list(dict.fromkeys(outputs.values()))
    df = df.withColumn("_stretch", stretch)
    preceding_buckets_window = (
        Window.partitionBy(*within)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        df.groupBy(*within, "_stretch")
        .agg(*(fold(name).alias(name) for name in source_cols))
        .withColumns(
            {name: fold(name).over(preceding_buckets_window) for name in source_cols}
        )
        .dropna(how="all", subset=source_cols)
        .withColumn("_is_row", F.lit(False))
    )
    preceding_rows_window = (
        Window.partitionBy(*within, "_stretch")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeded = df.withColumn("_is_row", F.lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    return (
        spread(seeded, tasks, [*within, "_stretch"])
        .withColumns(
            {
                name: fold(source_col).over(preceding_rows_window)
                for name, source_col in outputs.items()
            }
        )
        .filter("_is_row")
        .drop("_stretch", "_is_row")
    )

"""Dominance counting: the match counts of a self-join on two inequalities, without materializing the pairs.

Two distinct integers share a binary prefix and then differ at one bit. For each bit, rows with the same prefix
above it form a block with a low and a high half, so each pair of distinct values is split across the halves of
exactly one block. Running totals over each block, sorted by the second value, count those pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loangauge.functions.money import total
from loangauge.operators.joins import lookup_join
from loangauge.operators.ordering import aggregate_preceding_rows
from loangauge.operators.spreading import tasks_for_rows
from loangauge.session import materialize


def count_inversions(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str, max_x: int
) -> DataFrame:
    """Add the number of rows in the group to each row's ``upper_left`` and ``lower_right``, and the ``group_size``.

    Upper left means a strictly smaller ``x`` and a strictly greater ``y``; ties in either count for neither side.
    ``x`` must be an integer from 0 to ``max_x``, and ``y`` can be any number. Neither may be null.

    Duplicate points are aggregated first, then exploded to one row per bit of ``x``. Blocks are partitioned by
    ``floor(y)``, so no task processes a whole group, and the partition count scales with the number of points.
    """
    df = materialize(df)
    point_keys = [*group_cols, x, y]
    points = materialize(df.groupBy(point_keys).agg(F.count("*").alias("_rows")))
    num_bits = max_x.bit_length() or 1
    is_high = F.bit_get(x, "_bit") == 1
    num_partitions = tasks_for_rows(df.sparkSession, num_bits * points.count())
    exploded = points.withColumn(
        "_bit", F.explode(F.lit(list(range(num_bits))))
    ).withColumns(
        {
            "_block": F.call_function("shiftright", F.col(x), F.col("_bit") + 1),
            "_is_high": is_high,
            "_low": F.when(~is_high, F.col("_rows")),
            "_high": F.when(is_high, F.col("_rows")),
        }
    )
    # The low half sorts first on equal y, so low rows count no tied high rows and high rows count all tied low rows.
    running_sum_cols = {"_low_passed": "_low", "_high_passed": "_high"}
    running_sums = aggregate_preceding_rows(
        exploded,
        [*group_cols, "_bit", "_block"],
        [y, "_is_high"],
        F.floor(y),
        F.sum,
        running_sum_cols,
        num_partitions,
    )
    counts = running_sums.groupBy(point_keys).agg(
        total("_low_passed", F.col("_is_high")).alias("_left_not_above"),
        total("_high_passed", ~F.col("_is_high")).alias("lower_right"),
    )

    group_window = Window.partitionBy(*group_cols)
    row_count = F.sum("_rows")
    counts_by_x = points.groupBy(*group_cols, x).agg(
        (F.sum(row_count).over(group_window.orderBy(x)) - row_count).alias("_left"),
        F.sum(row_count).over(group_window).alias("group_size"),
    )
    upper_left = (F.col("_left") - F.col("_left_not_above")).alias("upper_left")
    counts_by_point = lookup_join(counts, counts_by_x, [*group_cols, x]).select(
        *point_keys, upper_left, "lower_right", "group_size"
    )
    return lookup_join(df, counts_by_point, point_keys)

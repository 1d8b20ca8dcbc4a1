"""Approximate aggregations using mergeable sketches: each task shuffles a fixed-size summary instead of its rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import is_live, is_overdue
from loangauge.functions.months import MONTH_KEYS, month_index
from loangauge.operators.series import expand_to_month_spine

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Each year's frequent-item sketches are merged into this many shards before the final merge.
MERGE_FAN_IN = 256


def approx_distinct_borrowers(loans: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct borrowers and distinct overdue borrowers per geography over the trailing ``months``.

    Each month is sketched once, and its sketch is then merged into every window that covers it.
    """
    id_columns = {
        "borrowers": F.col("customer_id"),
        "overdue_borrowers": F.when(is_overdue(), F.col("customer_id")),
    }
    monthly_sketches = (
        loans.filter(is_live() & F.col("customer_id").isNotNull())
        .groupBy("geography", month_index().alias("sketched"))
        .agg(
            *(
                F.hll_sketch_agg(borrower, HLL_PRECISION_BITS).alias(name)
                for name, borrower in id_columns.items()
            )
        )
    )
    return (
        expand_to_month_spine(
            monthly_sketches, F.col("sketched"), F.col("sketched") + (months - 1)
        )
        .groupBy(*MONTH_KEYS, "geography")
        .agg(
            F.max("sketched").alias("newest"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
        .filter(F.col("newest") == month_index())
        .drop("newest")
    )


def approx_balance_quantiles(loans: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of live balances by month and product; each is an observed balance."""
    amount = F.col("outstanding_amount")
    estimates = F.percentile_approx(
        amount.cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        loans.filter(is_live() & amount.isNotNull())
        .groupBy(*MONTH_KEYS, "product_type")
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_borrowers(loans: DataFrame, share: float = 0.001) -> DataFrame:
    """Find all borrowers with more than ``share`` of a year's live rows, excluding any with less than half that share.

    The sketch is sized to keep the error below a quarter of ``share``, so a threshold of three quarters of
    ``share`` separates the two groups regardless of row order.
    """
    max_items_tracked = F.lit(math.ceil(12 / share))
    top_k = F.lit(math.ceil(2 / share))
    shards = (
        loans.filter(is_live() & F.col("customer_id").isNotNull())
        .select(
            "year",
            "customer_id",
            (F.spark_partition_id() % MERGE_FAN_IN).alias("shard"),
        )
        .groupBy("year", "shard")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("customer_id"), max_items_tracked
            ).alias("sketch"),
        )
    )
    yearly_sketches = shards.groupBy("year").agg(
        F.sum("rows").alias("year_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    frequent_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    candidates = yearly_sketches.select(
        "year", frequent_items.alias("customer_id", "estimated_rows"), "year_rows"
    )
    return candidates.filter(
        F.col("estimated_rows") > 0.75 * share * F.col("year_rows")
    )

"""Test that the skew-handling operators match the equivalent standard window or join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loangauge.operators.joins import fits_broadcast, lookup_join, prefilter_by_keys
from loangauge.operators.ordering import (
    aggregate_preceding_rows,
    with_row_number,
    rank_with_totals,
)
from tests.support import assert_same_rows, collect_stage_metrics, values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data: half the rows share a hot key, a sixth have a null key, and many amounts are tied or null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN NULL ELSE string(id % 17) END AS key"
    return spark.range(3000).selectExpr(
        "id", key_expr, "nullif(id * 7919 % 23, 5) AS amount"
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_with_row_number_matches_window(lopsided, within):
    window = Window.partitionBy(*within)
    expected = lopsided.select(
        "id",
        F.row_number().over(window.orderBy("amount", "id")) - 1,
        F.count("*").over(window),
    )
    numbered = with_row_number(lopsided, ["amount", "id"], within)
    assert_same_rows(values(numbered, "id", "position", "group_size"), values(expected))


def test_with_row_number_spreads_hot_key_across_partitions(lopsided):
    partition_sizes = (
        with_row_number(lopsided, ["amount", "id"], ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(values(partition_sizes, "count")) < lopsided.count() / 4


def test_rank_with_totals_matches_window(lopsided):
    window = Window.partitionBy("key")
    expected = lopsided.select(
        "id", F.rank().over(window.orderBy(F.desc("amount"))), F.sum("id").over(window)
    )
    ranked = rank_with_totals(lopsided, by="amount", totals=["id"], within=["key"])
    assert_same_rows(values(ranked, "id", "rank", "total_id"), values(expected))


@pytest.mark.parametrize("fold", [F.sum, F.max])
def test_aggregate_preceding_rows_matches_window(lopsided, fold):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregated = aggregate_preceding_rows(
        lopsided, ["key"], ["id"], F.floor(F.col("id") / 50), fold, {"before": "amount"}
    )
    assert_same_rows(
        values(aggregated, "id", "before"),
        values(lopsided, "id", fold("amount").over(window)),
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10**6], ids=["salted", "broadcast"])
def test_lookup_join_matches_null_keys_and_keeps_unmatched_rows(
    spark, lopsided, broadcast_limit
):
    labels = {"hot": 1, None: 2, "3": 3, "unused": 4}
    lookup_df = spark.createDataFrame(list(labels.items()), "key string, label int")
    joined = lookup_join(lopsided, lookup_df, ["key"], broadcast_limit)
    assert_same_rows(
        values(joined), [(*row, labels.get(row[1])) for row in values(lopsided)]
    )


def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, lopsided):
    lookup_df = lopsided.groupBy("key").agg(F.max("id").alias("last_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(lopsided, lookup_df, ["key"], broadcast_limit=0)
        partition_sizes = values(
            joined.groupBy(F.spark_partition_id()).agg(
                F.count("last_id").alias("rows")
            ),
            "rows",
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark, lopsided):
    assert prefilter_by_keys(lopsided, spark.range(10)).count() == 10
    assert (
        prefilter_by_keys(lopsided, spark.range(10), broadcast_limit=20).count()
        == lopsided.count()
    )


def test_fits_broadcast_with_known_count_scans_only_variable_width_keys(spark):
    keys_df = spark.range(10)
    fits, stages = collect_stage_metrics(
        spark,
        lambda: [fits_broadcast(keys_df, limit, count=10) for limit in (319, 320)],
    )
    assert (
        fits
        == [fits_broadcast(keys_df, limit) for limit in (319, 320)]
        == [False, True]
        and not stages
    )
    assert not fits_broadcast(keys_df.select(F.lit("x" * 100)), 1000, count=10)

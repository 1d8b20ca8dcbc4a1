"""Cluster loans by repayment behaviour to inform collection strategies."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.functions.lending import paid_ratio
from loangauge.operators.book import monthly_postings
from loangauge.operators.spreading import at_least_tasks, tasks_for
from loangauge.session import run_in_parallel, materialize

FEATURES = ["mean_ratio", "short_share", "missed_share"]


def repayment_profiles(collections: DataFrame, min_bills: int = 6) -> DataFrame:
    """Compute the mean paid ratio and the underpaid and missed bill rates for loans with at least ``min_bills`` bills."""
    paid = F.col("paid")
    return (
        monthly_postings(collections)
        .withColumn("paid", paid_ratio())
        .groupBy("loan_id")
        .agg(
            F.count(paid).alias("bills"),
            F.avg(paid).alias("mean_ratio"),
            F.avg((paid < 1).cast("double")).alias("short_share"),
            F.avg((paid == 0).cast("double")).alias("missed_share"),
        )
        .filter(F.col("bills") >= min_bills)
        .drop("bills")
    )


def repayment_clusters(
    collections: DataFrame, k: int = 4, num_starts: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each repayment profile a ``cluster``, numbered from 0 in descending order of mean paid ratio.

    k-means is fitted on all profiles, with duplicates collapsed into one weighted point. It can converge to
    a poor local optimum, so the lowest-cost model from ``num_starts`` initializations is used.
    """
    # A map task buffers all its postings before shuffling them to hundreds of partitions, so split the scan finer too.
    with at_least_tasks(collections.sparkSession, tasks_for(collections)):
        profiles_df = materialize(repayment_profiles(collections))
    features = array_to_vector(F.array(*FEATURES)).alias("features")
    training_df = materialize(
        profiles_df.groupBy(FEATURES)
        .count()
        .sortWithinPartitions(FEATURES)
        .select(features, "count")
    )
    k = min(k, training_df.count())
    if k < 2:
        return profiles_df.withColumn("cluster", F.lit(0))

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        kmeans = KMeans(
            k=k,
            weightCol="count",
            predictionCol="nearest",
            initSteps=k,
            seed=seed + seed_offset,
        )
        return kmeans.fit(training_df)

    models = run_in_parallel(
        profiles_df.sparkSession,
        *(partial(fit_kmeans, seed_offset) for seed_offset in range(num_starts))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions_df = best_model.transform(profiles_df.select("*", features))
    cluster_means = (
        predictions_df.groupBy("nearest")
        .agg(F.avg("mean_ratio").alias("paid"))
        .collect()
    )
    ranked_cluster_ids = [
        row.nearest
        for row in sorted(cluster_means, key=lambda row: (-row.paid, row.nearest))
    ]
    cluster = (
        F.array_position(
            F.lit(ranked_cluster_ids).cast("array<long>"), F.col("nearest")
        )
        - 1
    )
    return predictions_df.select(
        *profiles_df.columns, cluster.cast("int").alias("cluster")
    )

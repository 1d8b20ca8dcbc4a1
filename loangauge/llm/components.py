"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

The number of iterations is logarithmic in a component's diameter, and the edge count never increases.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loangauge.llm.frames import with_group_aggregates
from loangauge.session import materialize, get_checkpoint_dir
from loangauge.sources.files import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, map each non-root node to its ``root``, the minimum node of its component."""
    spark = edges.sparkSession
    edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    # Write each iteration to Parquet, because a checkpoint would propagate size estimates that square at every join.
    with Scratch(spark, get_checkpoint_dir(spark)) as scratch:
        for iteration in count():
            edges.distinct().write.parquet(f"{scratch.path}/{iteration}")
            edges = spark.read.schema(edges.schema).parquet(
                f"{scratch.path}/{iteration}"
            )
            if _is_star_forest(edges):
                return materialize(edges.toDF("node", "root"))
            edges = _small_star(_large_star(edges))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats_df = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return node_stats_df.filter("degree > 1 AND least < node").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrise_edges(edges), "node", "other", F.min("other").alias("least")
    )
    return (
        neighbours_df.filter("other > node")
        .selectExpr("other AS high", "least(node, least) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = with_group_aggregates(
        edges, "high", "low", F.min("low").alias("least")
    )
    return neighbours_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )

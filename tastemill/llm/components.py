"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.relational import join_aggregates
from tastemill.sources.storage import materialize, materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in the two-column ``edges``; a root is its component's minimum.

    The number of iterations is logarithmic in the longest path. Each is materialized, so losing an executor costs
    only one iteration. Edges of high-degree nodes are only aggregated or joined in ways that can be split across tasks.
    """
    node = F.col("node")
    root = F.col("root")
    smallest = F.col("smallest")
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    current_edges = materialize(oriented.where(node != root).distinct())
    while True:
        endpoints = current_edges.select(
            F.explode(F.array(node, root)).alias("end"), root
        )
        node_stats = endpoints.groupBy("end").agg(
            F.min(root).alias("smallest"), F.count("*").alias("degree")
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        node_stats, metrics = materialize_with_metrics(
            node_stats,
            unsettled=F.count_if((smallest < F.col("end")) & (F.col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            release(node_stats)
            return current_edges
        joined = join_aggregates(
            current_edges,
            node_stats.select(F.col("end").alias("root"), smallest),
            "root",
        )
        large_star = joined.select(node, smallest.alias("root"))
        small_star = join_aggregates(
            large_star,
            large_star.groupBy(node).agg(F.min(root).alias("smallest")),
            "node",
        )
        next_edges = small_star.select(
            F.when(root == smallest, node).otherwise(root).alias("node"),
            smallest.alias("root"),
        )
        previous_edges = current_edges
        current_edges = materialize(next_edges.distinct())
        release(previous_edges, node_stats)

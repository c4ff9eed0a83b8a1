"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tilth.llm.frames import join_summary
from tilth.workspace import pin, checkpoint_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest reachable node.

    ``edges`` is an undirected two-column edge list and may contain duplicates. Self-loops and edges
    with a null endpoint are ignored. The iteration count is logarithmic in the longest path length.
    Neighbours are aggregated rather than collected into lists, so nodes may have any degree.
    """
    valid_edges = edges.toDF("a", "b").where("a != b")
    edges = pin(
        valid_edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
    )
    while True:
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        bounds = adjacency.groupBy("node").agg(
            F.min("other").alias("lo"), F.max("other").alias("hi")
        )
        # At convergence, a node with a smaller neighbour has no other neighbours.
        bounds, n_unconverged = checkpoint_with_metric(
            bounds, expr("count_if(lo < node AND lo != hi)")
        )
        labels = bounds.select("node", least("node", "lo").alias("component"))
        if not n_unconverged:
            return labels
        large_star = edges.join(labels.toDF("low", "component"), "low")
        edges = pin(
            _small_star(large_star.selectExpr("high", "component AS low").distinct())
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_summary(edges, min_neighbours, "high")
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")

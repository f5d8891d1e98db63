"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from featureloom.llm.steps import stored


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `node_pairs` is a two-column edge list. A high-degree node's edges are only aggregated or
    joined, so no task has to hold them all. Converges in O(log^2 n) steps for n nodes.
    """
    oriented_edges = node_pairs.select(
        greatest(*node_pairs.columns).alias("node"),
        least(*node_pairs.columns).alias("root"),
    )
    edges = stored(
        oriented_edges.filter(col("node") != col("root")).distinct(), "links"
    )
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(_symmetrize_edges(edges)).filter(
            col("root") > col("node")
        )
        edges = stored(
            large_star.select("root", "least").toDF("node", "root").distinct(), "links"
        )
        member = when(col("root") == col("least"), col("node")).otherwise(col("root"))
        small_star = _with_min_neighbour(edges).select(member, "least")
        edges = stored(small_star.toDF("node", "root").distinct(), "links")
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a `least` column with the minimum of each edge's node and that node's neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("root"), "node").alias("least")
    )
    return edges.join(stored(min_neighbours, "least-neighbours"), "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("n"), F.min("root").alias("least"))
    )
    return node_stats.filter((col("least") < col("node")) & (col("n") > 1)).isEmpty()

"""Connected components, computed by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink
geometrically, the edge count never grows, and no step collects a node's adjacency list, so a
high-degree node is no harder to process than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.skew import join_dimension
from meterflow.sources.folders import ScratchFolder


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node in its component.

    `input_edges` must have two columns of the same type. Root nodes get no row of their own.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    previous_scratch = None
    while True:
        scratch = ScratchFolder(input_edges.sparkSession, "components")
        edges = scratch.save(edges.filter(F.col("node") != F.col("root")).distinct())
        if previous_scratch:
            previous_scratch.remove()
        if _is_star_forest(edges):
            return edges
        previous_scratch = scratch
        edges = _small_star(_large_star(edges))


def label_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each member with the ID and size of its connected component.

    `members` maps each `member` to a `node` in `edges`; several members may share a node.
    Returns `member`, `component` (the minimum member in the component) and `size` (member count).
    """
    member_roots = join_dimension(
        members, find_component_roots(edges), ["node"], salts=1
    ).select("member", F.coalesce("root", "node").alias("root"))
    components = member_roots.groupBy("root").agg(
        F.min("member").alias("component"), F.count("*").alias("size")
    )
    return join_dimension(member_roots, components, ["root"], salts=1).drop("root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("centre")
    degrees = by_node.agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("neighbour") < F.col("centre")).alias("has_lesser"),
    )
    return degrees.filter(F.col("has_lesser") & (F.col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = join_dimension(edges, min_neighbours, ["root"], salts=1)
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_dimension(edges, min_neighbours, ["node"], salts=1)
    return joined.select(source_node.alias("node"), F.col("least").alias("root"))

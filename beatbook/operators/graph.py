"""Connected components for grouping transitively linked ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from beatbook.operators.skew import join_on
from beatbook.sources.storage import materialize, workspace


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each linked `node` to its `component`, the minimum id it is connected to. That root id has no row.

    `input_edges` has the id columns `a` and `b`. Uses the large-star/small-star algorithm from Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves the path length,
    the edge count never grows, and a node's neighbours are never collected in a single task.
    """
    # Direct each edge from the higher id (node) to the lower id (parent).
    edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    with workspace(input_edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.filter(col("node") != col("parent")).distinct())
        while not _is_star_forest(edges):
            edges = checkpoint(_merge_parents(_skip_to_grandparents(edges)))
        return materialize(edges.withColumnRenamed("parent", "component"))


def with_component(
    df: DataFrame, node_column: str, components: DataFrame, output_column: str
) -> DataFrame:
    """Add the component id of `node_column` as `output_column`. An isolated node is its own component."""
    joined = df.join(components.toDF(node_column, output_column), node_column, "left")
    return joined.withColumn(output_column, coalesce(output_column, node_column))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), bool_or(col("end") == 0).alias("is_child")
    )
    return degrees.filter(col("is_child") & (col("edges") > 1)).isEmpty()


def _min_parent_per_node(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(node_alias)).agg(
        F.min("parent").alias("lowest")
    )


def _skip_to_grandparents(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if one exists."""
    joined = join_on(edges, _min_parent_per_node(edges, "parent"), ["parent"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = join_on(edges, _min_parent_per_node(edges, "node"), ["node"])
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, partially aggregated before the shuffle, and a join in which Spark splits the skewed
partitions of high-degree nodes. No step increases the edge count, and nothing is collected to the driver.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.operators.joins import join_lookup_table
from episurv.workspace import materialize, temporary_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a (``node``, ``other``) edge list to its ``root``, the smallest in its component.

    Self-loops and duplicate edges are ignored. Edges are checkpointed to the shared directory after each iteration,
    and the previous checkpoint is then deleted.
    """
    canonical_edges = input_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    spark = input_edges.sparkSession
    with ExitStack() as stack:
        edges = stack.enter_context(
            temporary_table(
                spark,
                canonical_edges.filter(F.col("node") != F.col("other")).distinct(),
            )
        )
        while not _is_star_forest(edges):
            with stack.pop_all():
                edges = stack.enter_context(
                    temporary_table(spark, _small_star(_large_star(edges)))
                )
        return materialize(edges.withColumnRenamed("other", "root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
    )


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        F.least(F.col("node"), F.min("other")).alias("least")
    )
    return join_lookup_table(edges, min_neighbours, "node", "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    reversed_edges = edges.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    joined = _with_min_neighbour(reversed_edges, _symmetrize_edges(edges))
    return joined.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges, edges)
        .select(source_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("other").alias("least"))
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("links") > 1)
    ).isEmpty()

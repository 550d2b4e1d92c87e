"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.frames import written
from gridmorrow.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` rows for a two-column edge list.

    Each component is identified by its smallest node. That node and isolated nodes are omitted from the result.

    Each iteration takes a node's smallest neighbour as its parent, shortcuts the node to its grandparent
    (pointer jumping), and rewires its other edges to their endpoints' parents (Liu and Tarjan, 2019). The edge
    count never grows, and a path graph converges in O(log n) iterations. Parents are computed with partial
    aggregation, so high-degree nodes do not cause task skew.
    """
    oriented = written(_orient_edges(edges.toDF("one", "other")), "edges")
    while True:
        parents = checkpointed(
            oriented.groupBy("high").agg(F.min("low").alias("parent"))
        )
        with_parents = oriented.join(parents, "high").join(
            parents.toDF("low", "grandparent"), "low", "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        rewired = with_parents.select(
            F.when(is_parent_edge, F.col("high"))
            .otherwise(F.col("parent"))
            .alias("one"),
            F.coalesce("grandparent", "low").alias("other"),
            (~is_parent_edge | F.col("grandparent").isNotNull()).alias("changed"),
        ).transform(written, "edges")
        if not rewired.filter("changed").count():
            return parents.toDF("node", "component")
        oriented = _orient_edges(rewired)


def merge_edges(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the updated components after adding ``new_edges``."""
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``."""
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("one") != F.col("other"))
    return without_self_loops.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )

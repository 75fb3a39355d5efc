"""Find the connected components of an edge list and select one representative per component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has the columns ``node`` and ``other``. In each iteration a node takes its smallest
    neighbour as parent and is repointed to its grandparent, while all other edges move to the parents
    of their endpoints. Path lengths halve, the edge list never grows, and no task loads a whole component.
    """
    current_edges_df = _canonicalize_edges(edges_df)
    while True:
        parents_df = materialise(
            current_edges_df.groupBy("node").agg(F.min("other").alias("parent")),
            "parents",
        )
        neighbour_parents_df = parents_df.select(
            F.col("node").alias("other"), F.col("parent").alias("beyond")
        )
        is_parent_edge = F.col("other") == F.col("parent")
        updated_edges_df = materialise(
            current_edges_df.join(parents_df, "node")
            .join(neighbour_parents_df, "other", "left")
            .select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("node"),
                F.coalesce("beyond", "other").alias("other"),
                (~is_parent_edge | F.col("beyond").isNotNull()).alias("changed"),
            ),
            "links",
        )
        if updated_edges_df.filter("changed").isEmpty():
            return parents_df.union(
                parents_df.select("parent", "parent").distinct()
            ).toDF("node", "root")
        current_edges_df = _canonicalize_edges(updated_edges_df)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return (
        edges_df.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component."""
    members_df = connected_components(edges_df)
    component_ids_df = (
        members_df.join(nodes_df, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled_df = members_df.join(
        materialise(component_ids_df, "components"), "root"
    ).drop("root")
    return nodes_df.join(labelled_df, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )

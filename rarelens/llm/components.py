"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import materialize
from rarelens.operators.joins import join_lookup


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each (``left``, ``right``) edge in both directions as (``doc_id``, ``neighbour``), dropping self-loops."""
    directions = [("left", "right"), ("right", "left")]
    directed = [
        F.struct(F.col(src).alias("doc_id"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.filter(F.col("left") != F.col("right")).select(
        F.inline(F.array(*directed))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each linked ``doc_id`` a ``component``: the minimum ID in its connected component.

    The edge count never grows, paths shrink geometrically, and high-degree nodes are spread across tasks to avoid skew.
    """
    is_smaller_neighbour = F.col("neighbour") < F.col("doc_id")
    is_large_star = True
    while True:
        directed_edges = symmetrize_edges(edges)
        nodes = materialize(
            directed_edges.groupBy("doc_id").agg(
                F.least(F.min("neighbour"), "doc_id").alias("component"),
                (
                    F.bool_or(is_smaller_neighbour)
                    & (F.min("neighbour") != F.max("neighbour"))
                ).alias("inner"),
            )
        )
        n_nodes, n_inner = nodes.agg(F.count("*"), F.count_if("inner")).first()
        if n_inner == 0:
            return nodes.select("doc_id", "component")

        active_edges = directed_edges.filter(
            ~is_smaller_neighbour if is_large_star else is_smaller_neighbour
        )
        joined = join_lookup(active_edges, nodes, ["doc_id"], n_lookup=n_nodes)
        # Reconnect neighbours to the minimum ID in the neighbourhood, preserving the node's own edge to that ID.
        endpoint = F.when(
            F.col("neighbour") == F.col("component"), F.col("doc_id")
        ).otherwise(F.col("neighbour"))
        edges = materialize(
            joined.select(
                F.col("component").alias("left"), endpoint.alias("right")
            ).distinct()
        )
        is_large_star = not is_large_star

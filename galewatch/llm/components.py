"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a distributed aggregation and join, so no task has to hold a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.operators.joins import lookup_join
from galewatch.session import stage_as_table

EDGES_PER_FILE = 250_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("target")
    )
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("target", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("target"))
    source = F.when(F.col("low") == F.col("target"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbours, "high")
        .select(source.alias("high"), F.col("target").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf whose only edge goes to a centre."""
    endpoints = F.array(
        *(
            F.struct(F.col(side).alias("node"), F.lit(side).alias("end"))
            for side in ("high", "low")
        )
    )
    parent_count = F.count_if(F.col("end") == "high")
    violates_star = ((parent_count > 0) & (F.count("*") > 1)).alias("tangled")
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(violates_star)
        .filter("tangled")
        .isEmpty()
    )


def connected_components(links: DataFrame, expected: int | None = None) -> DataFrame:
    """Return ``(node, component)`` for the edges ``(a, b)``, using the smallest node as the component id.

    The smallest node itself has no output row. Edges are deduplicated; self-loops and edges with a null
    endpoint are ignored. The number of iterations is logarithmic in the component size. ``expected`` is
    an approximate edge count, used only to avoid writing a small graph as many small files.
    """

    def stage_edges(edges: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
        return stage_as_table(
            (
                edges
                if expected is None
                else edges.coalesce(expected // EDGES_PER_FILE + 1)
            ),
            replaces,
        )

    valid_links = links.filter(F.col("a") != F.col("b"))
    edges = stage_edges(
        valid_links.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage_edges(_small_star(_large_star(edges)), replaces=edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))

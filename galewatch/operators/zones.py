"""Group neighbouring stations into connected components."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions.geo import chord, unit_vector
from galewatch.operators.joins import lookup_join
from galewatch.operators.spatial import Neighbourhoods
from galewatch.session import discard, materialize, stage_as_table

_CELLS_PER_AXIS = 2**12


def _normalize_edges(
    edges: DataFrame, graph_keys: Sequence[str], replaces: DataFrame | None = None
) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return stage_as_table(
        edges.filter(F.col("node") != F.col("other"))
        .select(*graph_keys, *endpoints)
        .distinct(),
        replaces,
    )


def _relabel_nodes(
    df: DataFrame, column: str, leaders: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its leader (representative node), if it has one."""
    mapping = leaders.select(*graph_keys, F.col("node").alias(column), "leader")
    joined = lookup_join(df, mapping, [*graph_keys, column], "left")
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


def connected_components(
    nodes: DataFrame, edges: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by a representative node.

    Edges connect ``node`` and ``other``, and each value of ``graph_keys`` is a separate graph. Uses
    randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the member of
    its neighbourhood with the smallest hash, using a new hash in each iteration. The graph shrinks
    by a constant factor per iteration, regardless of its diameter.
    """
    edges = _normalize_edges(edges, graph_keys)
    leader_history: list[DataFrame] = []
    while not edges.isEmpty():
        hashes = {
            name: F.xxhash64(name, F.lit(len(leader_history)))
            for name in ("node", "other", "lucky")
        }
        min_hash_node = F.when(
            hashes["node"] <= hashes["other"], F.col("node")
        ).otherwise(F.col("other"))
        candidates = edges.select(
            *graph_keys,
            min_hash_node.alias("lucky"),
            F.explode(F.array("node", "other")).alias("node"),
        )
        leaders = materialize(
            candidates.groupBy(*graph_keys, "node").agg(
                F.min_by("lucky", hashes["lucky"]).alias("leader")
            )
        )
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "node", leaders, graph_keys),
                "other",
                leaders,
                graph_keys,
            ),
            graph_keys,
            edges,
        )
        leader_history.append(leaders)
    discard(edges)

    labelled = nodes.withColumn("component", F.col("node"))
    if not leader_history:
        return labelled
    roots = leader_history.pop()
    for leaders in reversed(leader_history):
        leader_roots = roots.withColumnRenamed("leader", "final").withColumnRenamed(
            "node", "leader"
        )
        roots = lookup_join(leaders, leader_roots, [*graph_keys, "leader"], "left")
        roots = roots.select(
            *graph_keys, "node", F.coalesce("final", "leader").alias("leader")
        )
    return _relabel_nodes(labelled, "component", roots, graph_keys)


def with_zones(
    active: DataFrame, neighbourhoods: Neighbourhoods, time_column: str
) -> DataFrame:
    """Add a ``zone`` to stations with coordinates, identifying their connected component of active neighbours.

    ``active`` has one row per ``time_column`` and ``station_id``, and zones are computed separately
    for each time. A patch's members form a clique, so the stations of each maximal patch are
    contracted into one node up front, and edges between these nodes are deduplicated.
    """
    nodes = materialize(
        lookup_join(
            active,
            neighbourhoods.stations.withColumnRenamed("entry_id", "node"),
            "station_id",
        )
    )
    memberships = lookup_join(
        nodes.select(time_column, "station_id", "node"),
        neighbourhoods.members,
        "station_id",
    )
    representatives = memberships.groupBy(time_column, "patch").agg(
        F.min("node").alias("delegate")
    )
    # Patches are nested, so a station's smallest representative is that of its largest patch.
    candidates = lookup_join(memberships, representatives, [time_column, "patch"])
    cliques = candidates.groupBy(time_column, "node").agg(
        F.min("delegate").alias("leader")
    )
    nodes = materialize(_relabel_nodes(nodes, "node", cliques, [time_column]))
    patch_nodes = lookup_join(
        nodes.select(time_column, "station_id", "node"),
        neighbourhoods.members,
        "station_id",
    )
    patch_nodes = patch_nodes.select(
        time_column, "patch", F.col("node").alias("other")
    ).distinct()
    nearby_patches = (
        lookup_join(
            nodes.select(time_column, "site", "node"), neighbourhoods.cover, "site"
        )
        .drop("site")
        .distinct()
    )
    edges = lookup_join(nearby_patches, patch_nodes, [time_column, "patch"])
    return (
        connected_components(nodes, edges, [time_column])
        .withColumnRenamed("component", "zone")
        .drop("node", "site")
    )


def with_tracks(active: DataFrame, step_column: str, cell_km: float) -> DataFrame:
    """Add a ``track`` to rows with a ``position``, identifying their connected component of active grid cells.

    Cells are connected if they touch and are active in the same or consecutive time steps, as
    numbered by ``step_column``. Each cell has a fixed number of neighbours, regardless of how many
    stations it contains.
    """
    cell_size = chord(cell_km)
    if 1 / cell_size > _CELLS_PER_AXIS / 2 - 2:
        raise ValueError("grid cells must be at least 4 km wide")

    def encode_cell(*indexes):
        return reduce(lambda acc, index: acc * _CELLS_PER_AXIS + index, indexes)

    cell_id = encode_cell(
        F.col(step_column),
        *(F.floor(coordinate / cell_size) for coordinate in unit_vector("position")),
    )
    nodes = materialize(active.withColumn("node", cell_id))
    cells = nodes.select("node").distinct()
    offsets = [
        offset
        for offset in starmap(encode_cell, product((0, 1), *[(-1, 0, 1)] * 3))
        if offset > 0
    ]
    cell_offsets = cells.select(
        "node", F.explode(F.lit(offsets).cast("array<bigint>")).alias("move")
    )
    edges = cell_offsets.select(
        "node", (F.col("node") + F.col("move")).alias("other")
    ).join(cells.withColumnRenamed("node", "other"), "other")
    return (
        connected_components(nodes, edges)
        .withColumnRenamed("component", "track")
        .drop("node")
    )

"""Exact near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Unit vectors with a cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``. If the
dimensions are split into blocks, at least one block is within its proportional share of that distance. A fixed
rotation first spreads the distance evenly across dimensions. Each block is range-joined, and the union of the
candidate pairs is verified on the full vectors. This runs in tiles of bounded size that return link counts and
a spanning forest, so the pairs of even a very large duplicate cluster are never materialized.

The range join recursively splits a tile's vectors at the median and prunes vectors on the other side that are
out of range of a split's bounding box, so most pairs are never compared. At typical thresholds no split is
selective enough to prune whole tiles, so all chunks of a label are paired and the cost is still superlinear
in the number of vectors per label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm import arrays
from galewatch.llm.components import connected_components
from galewatch.llm.frames import assign_tiles_from_counts
from galewatch.operators.joins import lookup_join
from galewatch.session import stage_as_table

# Rotated coordinates are quantized to multiples of 1 / QUANTIZATION_SCALE so all tasks compute the same distances.
QUANTIZATION_SCALE = 1 << 14
LEAF_ROWS = 128
ROW_BATCH_SIZE = 512
TILE_RESULT_SCHEMA = "node long, tag long, links long, root long"

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SubspaceJoin:
    """Similarity join settings. ``cosine`` is the match threshold; the others only affect performance."""

    cosine: float = 0.93
    block_width: int = 8
    tile_rows: int = 16_384

    def blocks(self, n_dims: int) -> list[tuple[slice, float]]:
        """Return each block's dimension slice and squared radius, padded by the maximum quantization error."""
        blocks = []
        for start in range(0, n_dims, self.block_width):
            size = min(self.block_width, n_dims - start)
            radius = QUANTIZATION_SCALE * np.sqrt(
                (2 - 2 * self.cosine) * size / n_dims
            ) + 1.01 * np.sqrt(size)
            blocks.append((slice(start, start + size), radius**2))
        return blocks


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, preserving cosines while avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotation_matrix(n_dims: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(n_dims).standard_normal((n_dims, n_dims))
    )[0]


def _rotate_and_quantize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(
        unit_vectors @ _rotation_matrix(vectors.shape[1]) * QUANTIZATION_SCALE
    ).astype(np.int16)


class _BlockRangeSearch:
    """Range search over one block of a tile's rotated vectors, for pairs within a squared radius.

    Squared distances are computed as dot products of augmented vectors. This is exact for integer
    coordinates, regardless of summation order.
    """

    def __init__(self, points: np.ndarray, sq_radius: float):
        self.points = points.astype(np.float64)
        self.budget = sq_radius
        sq_norms = (self.points**2).sum(axis=1, keepdims=True)
        ones = np.ones((len(points), 1))
        self.left, self.right = np.hstack(
            [-2 * self.points, sq_norms, ones]
        ), np.hstack([self.points, ones, sq_norms])

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (
            np.einsum("ij,ij->i", self.left.take(a, 0), self.right.take(b, 0))
            <= self.budget
        )

    def within(self, rows: np.ndarray) -> PairBatches:
        """Self-join ``rows``, yielding each in-range pair once."""
        if len(rows) <= LEAF_ROWS:
            yield from ((a[a < b], b[a < b]) for a, b in self._compared(rows, rows))
            return
        lower, upper = self._halves(rows)
        yield from chain(
            self.within(lower), self.within(upper), self.between(lower, upper)
        )

    def between(self, left_rows: np.ndarray, right_rows: np.ndarray) -> PairBatches:
        """Yield the in-range pairs between ``left_rows`` and ``right_rows``."""
        if not len(left_rows) or not len(right_rows):
            return
        left_points = self.points.take(left_rows, 0)
        deltas = self.points.take(right_rows, 0)
        deltas -= np.clip(deltas, left_points.min(axis=0), left_points.max(axis=0))
        right_rows = right_rows[np.einsum("ij,ij->i", deltas, deltas) <= self.budget]
        if len(left_rows) <= LEAF_ROWS:
            yield from self._compared(left_rows, right_rows)
            return
        for half in self._halves(left_rows):
            yield from self.between(half, right_rows)

    def _halves(self, rows: np.ndarray) -> list[np.ndarray]:
        points = self.points.take(rows, 0)
        return np.split(
            rows[
                np.argpartition(points[:, points.var(axis=0).argmax()], len(rows) // 2)
            ],
            [len(rows) // 2],
        )

    def _compared(self, left_rows: np.ndarray, right_rows: np.ndarray) -> PairBatches:
        for start in range(0, len(right_rows), ROW_BATCH_SIZE):
            batch = right_rows[start : start + ROW_BATCH_SIZE]
            b, a = np.divmod(
                np.flatnonzero(
                    self.right.take(batch, 0) @ self.left[left_rows].T <= self.budget
                ),
                len(left_rows),
            )
            if len(a):
                yield left_rows[a], batch[b]


def _candidate_pairs(
    blocks: Sequence[_BlockRangeSearch],
    low_rows: np.ndarray,
    high_rows: np.ndarray | None,
) -> PairBatches:
    """Yield candidate pairs between ``low_rows`` and ``high_rows``, or within ``low_rows`` if the latter is None.

    Pairs are deduplicated across blocks: each is emitted only by the first block that matches it.
    """
    for i, block in enumerate(blocks):
        for a, b in (
            block.within(low_rows)
            if high_rows is None
            else block.between(low_rows, high_rows)
        ):
            for prev_block in blocks[:i]:
                is_new = ~prev_block.holds(a, b)
                a, b = a[is_new], b[is_new]
            yield a, b


def _join_tile(tile: pa.Table, settings: SubspaceJoin) -> pa.Table:
    """Run the similarity join on one tile and return each matched vector's link count and union-find root."""
    low, high = (tile[name][0].as_py() for name in ("low", "high"))
    vectors = _rescale_vectors(
        arrays.flatten_list_column(tile["vector"])[0].reshape(len(tile), -1)
    )
    rotated = _rotate_and_quantize(vectors)
    is_low = tile["chunk"].to_numpy() == low
    blocks = [
        _BlockRangeSearch(rotated[:, dims], sq_radius)
        for dims, sq_radius in settings.blocks(vectors.shape[1])
    ]
    norms = np.linalg.norm(vectors, axis=1)
    copy_counts = tile["copies"].to_numpy()

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for a, b in _candidate_pairs(
        blocks, np.flatnonzero(is_low), None if low == high else np.flatnonzero(~is_low)
    ):
        is_match = (
            np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
            >= settings.cosine
        )
        a, b = a[is_match], b[is_match]
        np.add.at(link_counts, a, copy_counts[b])
        np.add.at(link_counts, b, copy_counts[a])
        arrays.union_pairs(roots, a, b)
    linked = np.flatnonzero(link_counts)
    result = tile.select(["node", "tag"]).take(linked)
    return result.append_column("links", pa.array(link_counts[linked])).append_column(
        "root", tile["node"].take(roots[linked])
    )


def _add_join_keys(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``vector``, a ``usable`` flag, the ``group`` join key and two exact-deduplication hashes."""
    is_float32 = (
        embeddings.schema["embedding"].dataType.elementType.simpleString() == "float"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vec_id = F.col("vec_id").cast("long")
    is_valid_vector = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    return embeddings.select(
        vec_id.alias("vec_id"),
        vector.alias("vector"),
        F.coalesce(
            is_valid_vector & vec_id.isNotNull() & F.col("label").isNotNull(),
            F.lit(False),
        ).alias("usable"),
        F.xxhash64("label", F.size(vector)).alias("group"),
        F.xxhash64("label", vector).alias("tag"),
        F.xxhash64(vector, "label").alias("second_tag"),
    )


def find_near_duplicates(
    embeddings: DataFrame, settings: SubspaceJoin = SubspaceJoin()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding, label)`` row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity meets
    the threshold. Each component is identified by its smallest id, which is the one kept. A row has no links
    if its id or label is null, or its vector is null, empty, all zeros, or has a null or non-finite element;
    a row with a null id also has no component. Repeated rows count as ordinary duplicates, and rows with
    the same id share a component. Other columns are ignored, and empty input gives empty output.
    """
    keyed = _add_join_keys(embeddings)
    dedup_keys = ["group", "tag", "second_tag"]
    valid = keyed.filter("usable")
    dedup_aggs = [F.min("vec_id").alias("node"), F.count("*").alias("copies")]
    canonical = stage_as_table(valid.groupBy(*dedup_keys).agg(*dedup_aggs))
    with_sizes = lookup_join(
        valid,
        stage_as_table(canonical.groupBy("group").agg(F.count("*").alias("size"))),
        "group",
    )
    deduped = with_sizes.groupBy(*dedup_keys, "size").agg(
        *dedup_aggs, F.first("vector").alias("vector")
    )
    n_chunks = F.ceil(F.col("size") / settings.tile_rows).cast("int")
    chunk_cols = {"leading": n_chunks, "trailing": F.lit(0), "active": F.lit(True)}
    tiles = assign_tiles_from_counts(
        deduped.withColumns(chunk_cols).drop("size", "second_tag"), F.col("tag")
    ).groupBy("group", "low", "high")
    matches = stage_as_table(
        tiles.applyInArrow(lambda tile: _join_tile(tile, settings), TILE_RESULT_SCHEMA)
    )

    degrees = matches.groupBy("node", "tag").agg(F.sum("links").alias("links"))
    with_degrees = lookup_join(
        valid.select("vec_id", *dedup_keys),
        canonical.join(degrees, ["node", "tag"], "left"),
        dedup_keys,
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    invalid = keyed.filter("not usable").select(
        "vec_id", F.col("vec_id").alias("node"), F.lit(0).cast("long")
    )
    link_counts = stage_as_table(
        with_degrees.select("vec_id", "node", n_links.alias("n_links")).union(invalid),
        replaces=canonical,
    )
    links = (
        matches.select("node", "root")
        .union(link_counts.select("vec_id", "node"))
        .toDF("a", "b")
    )
    components = connected_components(
        links, expected=link_counts.count()
    ).withColumnRenamed("node", "vec_id")
    component_id = F.coalesce("component", "vec_id")
    return link_counts.join(components, "vec_id", "left").select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )

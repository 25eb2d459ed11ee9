"""Near-duplicate document detection with MinHash LSH, exact verification and connected components.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH band.

1. Each document is verified against the hub (bucket representative) it shares the most buckets with. This
   connects most of a duplicate group of any size with one link per member.
2. Members of a bucket that are still in different components are compared by signature. Components with
   similar signatures form a cluster.
3. Within each cluster, every pair with similar signatures is verified on its full shingle sets, unless it is
   already connected. Every link that could merge two components is therefore checked.

Steps 2 and 3 run in tiles bounded by row count and byte size. They return a spanning forest instead of
materializing all pairs. In step 3, each pair belongs to only one tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm import arrays
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.components import connected_components
from galewatch.llm.frames import (
    quoted_columns,
    broadcast_if_small,
    batched_text_udf,
    assign_tiles,
    rebatch_by_group,
)
from galewatch.operators.joins import lookup_join
from galewatch.session import materialize

SKETCH_TYPE = "struct<n_shingles: long, fingerprint: binary, signature: binary, keys: array<long>>"
PROFILE_TYPE = "struct<signature: binary, shingles: binary>"
TILE_KEYS = ["key", "low", "high"]
PAIR_BATCH_SIZE = 1 << 19
SHINGLE_BATCH_SIZE = 1 << 16
BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold, LSH parameters and tile limits for near-duplicate detection.

    With 42 bands of 6 rows, the false negative rate is three in a million at 80% Jaccard similarity and
    two in a billion at 85%. The signature check has a tolerance of five standard deviations. A tile holds
    two chunks, each limited to about ``tile_rows`` documents and ``tile_bytes`` of shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    tile_rows: int = 512
    tile_bytes: int = 16 << 20

    @property
    def size(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        threshold = self.percent / 100
        return math.floor(
            self.size * threshold
            - 5 * math.sqrt(self.size * threshold * (1 - threshold))
        )


def shingle_sets(texts: TextBuffer, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
    words, offsets = texts.lowered().words()
    word_counts = np.diff(offsets)
    # Pad texts shorter than one shingle so that they produce a single shingle of all their words.
    padding = np.where(word_counts > 0, np.maximum(ngram_size - word_counts, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(offsets[1:], padding), 0)
    shingles, offsets = arrays.ngram_hashes(
        word_hashes, arrays.sizes_to_offsets(word_counts + padding), ngram_size
    )
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = arrays.changes(shingles, arrays.parent_indices(np.diff(offsets)))
    return shingles[is_first], arrays.sizes_to_offsets(is_first)[offsets]


def _compute_sketches(texts: TextBuffer, settings: MinHashConfig) -> pa.Array:
    """Compute MinHash sketches with multiply-add hashes. The signature used to filter pairs has one byte per hash."""
    shingles, offsets = shingle_sets(texts, settings.shingle_words)
    non_empty = offsets[1:] > offsets[:-1]
    mixed = arrays.mix64(shingles)
    values = mixed.astype(np.uint32)
    starts = offsets[:-1][non_empty]
    multipliers, increments = (
        arrays.mix64(np.arange(2 * settings.size)).astype(np.uint32).reshape(2, -1)
    )
    minhashes = np.zeros((len(non_empty), settings.size), np.uint32)
    hashed = np.empty_like(values)
    for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
        np.multiply(values, multiplier, out=hashed)
        hashed += increment
        minhashes[non_empty, i] = np.minimum.reduceat(hashed, starts)

    band_keys = np.arange(settings.bands, dtype=np.uint64)
    for i in range(settings.band_rows):
        band_keys = arrays.mix64(band_keys) + minhashes[:, i :: settings.band_rows]
    fingerprints = np.stack(
        [arrays.sums(mixed, offsets), arrays.sums(arrays.mix64(mixed), offsets)], axis=1
    )
    row_offsets = np.arange(len(offsets))
    columns = {
        "n_shingles": np.diff(offsets),
        "fingerprint": arrays.to_binary_array(fingerprints.ravel(), 2 * row_offsets),
        "signature": arrays.to_binary_array(
            arrays.mix64(minhashes.ravel()).astype(np.uint8),
            settings.size * row_offsets,
        ),
        "keys": arrays.to_list_array(
            band_keys.view(np.int64).ravel(), settings.bands * row_offsets
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _compute_profiles(texts: TextBuffer, settings: MinHashConfig) -> pa.Array:
    shingles = arrays.to_binary_array(*shingle_sets(texts, settings.shingle_words))
    signatures = _compute_sketches(texts, settings).field("signature")
    return pa.StructArray.from_arrays([signatures, shingles], ["signature", "shingles"])


def _compare_pairs_batched(
    compare: Callable[..., np.ndarray], table: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Evaluate ``compare(table[a], table[b])`` in batches sized to fit the CPU cache."""
    n_batches = len(a) * table.shape[1] * table.itemsize // (1 << 19) + 1
    batches = zip(np.array_split(a, n_batches), np.array_split(b, n_batches))
    return np.concatenate(
        [compare(table[left], table[right]) for left, right in batches]
    )


class _DocumentBatch:
    """Signatures and, optionally, full shingle sets for a batch of documents within a task."""

    def __init__(self, rows: pa.StructArray, settings: MinHashConfig):
        self.settings = settings
        self.minima = TextBuffer.of(rows.field("signature")).data.reshape(
            len(rows), settings.size
        )
        self.sets = None
        if "shingles" in rows.type.names:
            data, offsets = TextBuffer.of(rows.field("shingles"))
            self.sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)

    def are_close(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n_matches = _compare_pairs_batched(
            lambda left, right: np.count_nonzero(left == right, axis=1),
            self.minima,
            a,
            b,
        )
        return n_matches >= self.settings.least_agreement

    def which_are_linked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Vectorized `are_linked` for many pairs among few documents, processing one hash range at a time.

        Shingles unique to one document are skipped. The rest are packed into bitsets and compared 64 at a time.
        """
        if not len(a):
            return np.zeros(0, bool)
        rows, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
        sets, (a, b) = [self.sets[row] for row in rows], inverse.reshape(2, -1)
        sizes = np.array([len(hashes) for hashes in sets])
        overlap = np.zeros(len(a), np.int64)
        n_ranges = int(sizes.sum()) // SHINGLE_BATCH_SIZE + 1
        range_starts = np.array(
            [(i << 64) // n_ranges for i in range(n_ranges)], np.uint64
        )
        offsets = (
            np.array(
                [[*hashes.searchsorted(range_starts), len(hashes)] for hashes in sets]
            ).T
            + arrays.sizes_to_offsets(sizes)[:-1]
        )
        shingles = np.concatenate(sets)
        for starts, ends in zip(offsets[:-1], offsets[1:]):
            range_shingles = shingles[arrays.concat_ranges(starts, ends - starts)]
            _, bit_idx, doc_freq = np.unique(
                range_shingles, return_inverse=True, return_counts=True
            )
            is_shared = doc_freq[bit_idx] > 1
            doc_idx = arrays.parent_indices(ends - starts)[is_shared]
            bit_idx = np.cumsum(doc_freq > 1)[bit_idx[is_shared]]
            bitsets = np.zeros((len(sets), bit_idx.max(initial=0) // 64 + 1), np.uint64)
            np.add.at(
                bitsets.ravel(),
                doc_idx * bitsets.shape[1] + bit_idx // 64,
                np.uint64(1) << (bit_idx % 64).astype(np.uint64),
            )
            overlap += _compare_pairs_batched(
                lambda left, right: np.bitwise_count(left & right).sum(1, np.int64),
                bitsets,
                a,
                b,
            )
        return (overlap > 0) & (
            100 * overlap >= self.settings.percent * (sizes[a] + sizes[b] - overlap)
        )

    def are_linked(self, a: int, b: int) -> bool:
        left, right = self.sets[a], self.sets[b]
        if not len(left) or not len(right):
            return False
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * overlap >= self.settings.percent * (
            len(left) + len(right) - overlap
        )


def _hub_links(
    members: DataFrame, profiles: DataFrame, seed: int, settings: MinHashConfig
) -> DataFrame:
    """Return verified links from each document to the hub it shares the most buckets with. ``seed`` picks the hubs."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, n_pairs = _DocumentBatch(
                pa.concat_arrays([batch["left"], batch["right"]]), settings
            ), len(batch)
            candidates = np.flatnonzero(
                docs.are_close(np.arange(n_pairs), np.arange(n_pairs) + n_pairs)
            )
            verified = [
                row
                for row in candidates.tolist()
                if docs.are_linked(row, row + n_pairs)
            ]
            yield batch.select(["a", "b"]).take(pa.array(verified, pa.int64()))

    sort_key = F.xxhash64("node", F.lit(seed))
    hubs = members.groupBy("key").agg(
        F.min_by("node", sort_key).alias("b"),
        F.min_by("component", sort_key).alias("own"),
    )
    hub_counts = (
        lookup_join(members, hubs, "key")
        .filter(F.col("component") != F.col("own"))
        .groupBy("node", "b")
        .count()
    )
    pairs = hub_counts.groupBy(F.col("node").alias("a")).agg(
        F.max(F.struct("count", "b")).b.alias("b")
    )
    return lookup_join(
        pairs.join(profiles.toDF("a", "left"), "a"), profiles.toDF("b", "right"), "b"
    ).mapInArrow(verify_pairs, "a long, b long")


def _spanning_forest(
    members: pa.RecordBatch, settings: MinHashConfig
) -> pa.RecordBatch:
    """Return a spanning forest of the components that match within a batch of complete tiles.

    Pairs are compared by signature, then verified on their shingle sets if the batch includes them.
    """
    key, low, high, chunk = (members[name].to_numpy() for name in (*TILE_KEYS, "chunk"))
    docs = _DocumentBatch(members.to_struct_array(), settings)
    tile_offsets = arrays.run_offsets(key, low, high)
    component_ids, component_idx = np.unique(
        members["component"].to_numpy(), return_inverse=True
    )
    tile_idx = arrays.parent_indices(np.diff(tile_offsets))
    roots = np.arange(len(component_ids))

    def union_matches(a: np.ndarray, b: np.ndarray) -> None:
        predicates = [
            lambda a, b: roots[component_idx[a]] != roots[component_idx[b]],
            docs.are_close,
            docs.which_are_linked,
        ]
        for predicate in predicates[: 2 if docs.sets is None else 3]:
            mask = predicate(a, b)
            a, b = a[mask], b[mask]
        arrays.union_pairs(roots, component_idx[a], component_idx[b])

    # Pages from the same template all have similar signatures. Comparing each row with the next few
    # connects them, which avoids enumerating all their pairs.
    for step in (1, 2, 3) if docs.sets is None else ():
        left_idx = np.flatnonzero(tile_idx[:-step] == tile_idx[step:])
        union_matches(left_idx, left_idx + step)
    order = np.lexsort((roots[component_idx], tile_idx))
    tree_offsets = arrays.run_offsets(tile_idx, roots[component_idx[order]])
    tree_ends = np.repeat(tree_offsets[1:], np.diff(tree_offsets))
    pair_counts = tile_offsets[1:][tile_idx] - tree_ends
    for start, end in arrays.portions(
        arrays.sizes_to_offsets(pair_counts), PAIR_BATCH_SIZE
    ):
        span = slice(start, end)
        a, b = (
            np.repeat(order[span], pair_counts[span]),
            order[arrays.concat_ranges(tree_ends[span], pair_counts[span])],
        )
        belongs_to_tile = (low[a] == high[a]) | (chunk[a] != chunk[b])
        union_matches(a[belongs_to_tile], b[belongs_to_tile])
    is_merged = roots != np.arange(len(component_ids))
    return pa.record_batch(
        {"a": component_ids[is_merged], "b": component_ids[roots[is_merged]]}
    )


def _tile_links(
    members: DataFrame, features: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return links between components that share a ``key``, comparing the columns of ``features``."""
    weight = F.lit(1 / settings.tile_rows)
    if "shingles" in features.columns:
        sizes = features.groupBy("node").agg(
            F.sum(F.octet_length("shingles")).alias("bytes")
        )
        members = members.join(sizes, "node")
        weight = F.greatest(weight, F.col("bytes") / settings.tile_bytes)
    tiled = assign_tiles(members, ["key"], F.xxhash64("node"), weight).select(
        *TILE_KEYS, "chunk", "component", "node"
    )
    partitioned = (
        tiled.join(features, "node")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
    )
    return partitioned.mapInArrow(
        lambda batches: (
            _spanning_forest(batch, settings)
            for batch in rebatch_by_group(batches, TILE_KEYS, BATCH_BYTES)
        ),
        "a long, b long",
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain more than one component.

    Members outside a bucket's largest component are marked ``active``, and ``others`` holds their count.
    """
    sizes = members.groupBy("key", "component").count()
    largest = F.max(F.struct("count", "component")).component
    n_others = F.sum("count") - F.max("count")
    buckets = (
        sizes.groupBy("key")
        .agg(largest.alias("largest"), n_others.alias("others"))
        .filter(F.col("others") > 0)
    )
    is_active = (F.col("component") != F.col("largest")).alias("active")
    return materialize(
        lookup_join(members, buckets, "key").select(
            "key", "node", "component", is_active, "others"
        )
    )


def _link_candidates(
    members: DataFrame, profiles: DataFrame, links: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the connected components of ``links`` plus all verified links between bucket members ``(key, node)``."""
    find_components = partial(
        connected_components, expected=profiles.count() + links.count()
    )
    members = members.withColumn("component", F.col("node"))
    prev_skewed_rows = math.inf
    for attempt in count():
        components = find_components(
            links.union(_hub_links(members, profiles, attempt, settings))
        )
        links = components.toDF("a", "b")
        assigned = members.select("key", "node").join(components, "node", "left")
        members = _filter_multi_component_buckets(
            assigned.withColumn("component", F.coalesce("component", "node"))
        )
        # Retry with new hubs as long as each attempt halves the work left in buckets that span several tiles.
        skewed_rows = (
            members.filter(F.col("others") > 2 * settings.tile_rows)
            .agg(F.sum("others"))
            .first()[0]
            or 0
        )
        if not 0 < skewed_rows < prev_skewed_rows / 2:
            break
        prev_skewed_rows = skewed_rows

    signatures = profiles.select("node", "profile.signature")
    similar_components = find_components(
        _tile_links(members, signatures, settings)
    ).toDF("component", "key")
    clusters = similar_components.union(
        similar_components.select("key", "key")
    ).distinct()
    candidates = _filter_multi_component_buckets(
        lookup_join(
            members.select("node", "component").distinct(), clusters, "component"
        )
    )
    return find_components(
        links.union(
            _tile_links(candidates, profiles.select("node", "profile.*"), settings)
        )
    )


def near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle produces
    a single shingle. Two documents are linked if the exact Jaccard similarity of their shingle sets is at
    least ``percent``. Each component is identified by its smallest id, which is the one kept.

    Null or blank texts have no links. Rows with the same id form one node that has the links of all of them.
    A row with a null id is kept and has no component. Other columns are ignored, and empty input gives empty
    output. Texts are never truncated, so each text's shingles must fit in a task's memory.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    sketch_udf = batched_text_udf(
        lambda batch: _compute_sketches(batch, settings),
        SKETCH_TYPE,
        portion_bytes=1 << 18,
    )
    sketches = materialize(
        texts.select("node", sketch_udf("text").alias("sketch")).select(
            "node", "sketch.*"
        )
    )
    valid = sketches.filter(F.col("node").isNotNull() & (F.col("n_shingles") > 0))
    canonical = valid.groupBy("fingerprint").agg(
        F.min("node").alias("first"), F.count("*").alias("rows")
    )
    duplicates = lookup_join(
        valid.select("fingerprint", "node"),
        canonical.filter(F.col("rows") > 1),
        "fingerprint",
    )
    duplicates = materialize(
        duplicates.filter(F.col("node") != F.col("first")).select(
            "fingerprint", "node", "first"
        )
    )
    deduped = valid.join(
        broadcast_if_small(duplicates.drop("first"), value_bytes=16),
        ["fingerprint", "node"],
        "left_anti",
    )

    banded = deduped.select(F.explode("keys").alias("key"), "node")
    shared_buckets = banded.groupBy("key").count().filter(F.col("count") > 1)
    members = materialize(lookup_join(banded, shared_buckets, "key", "left_semi"))
    candidates = texts.join(
        broadcast_if_small(materialize(members.select("node").distinct())),
        "node",
        "left_semi",
    )
    profile_udf = batched_text_udf(
        lambda batch: _compute_profiles(batch, settings),
        PROFILE_TYPE,
        portion_bytes=1 << 18,
    )
    profiles = materialize(
        candidates.select("node", profile_udf("text").alias("profile"))
    )
    components = _link_candidates(
        members, profiles, duplicates.select("node", "first").toDF("a", "b"), settings
    )

    component_id = F.coalesce("component", "node")
    return sketches.join(components, "node", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that `near_duplicates` keeps, deduplicating rows with the same id and text."""
    id_counts = (
        near_duplicates(docs, settings)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_docs = docs.join(
        broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"])).select(
        *quoted_columns(docs)
    )

"""Exact substring deduplication: remove passages that occur earlier in the corpus by merging suffix indexes.

A merge takes one pass per byte of the window, and over a whole corpus each pass would be a shuffle.
The corpus is therefore first partitioned so that identical windows share a bucket (see `anchors`):

1. Hash-partition documents into blocks and count each block's anchors.
2. Shuffle fragments whose anchor occurs more than once to that anchor's bucket. Identical fragments are
   deduplicated before and after the shuffle. Those with a hot anchor are split into windows to avoid skew.
3. In each bucket, merge the Burrows-Wheeler transforms of fragment shards (see `bwt`). Intervals of
   suffixes that share a full window are duplicates, and the earliest occurrence is kept.
4. Send the duplicate spans back to their blocks and remove them from the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from galewatch.llm import anchors, arrays, bwt
from galewatch.llm.anchors import Fragments
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.frames import pack_columns, text_bytes
from galewatch.llm.routing import ADDRESS_SCHEMA, ShuffleRouter

MAX_ID = 2**63 - 1
FOLD_FRAGMENTS = 8192
MERGE_BYTES = 100_000
COUNT_SCHEMA = (
    f"{ADDRESS_SCHEMA}, keys array<long>, counts array<int>, blocks array<int>"
)
SHARED_ANCHOR_SCHEMA = f"{ADDRESS_SCHEMA}, keys array<long>, crowded array<boolean>"
FRAGMENT_SCHEMA = "bucket long, key long, doc_id long, block long, start long, size long, fragment binary"
SPAN_SCHEMA = f"{ADDRESS_SCHEMA}, starts array<long>, ends array<long>"
RESULT_SCHEMA = "kept binary, spans array<struct<start: long, end: long>>"


def _sort_block(block: pa.Table) -> tuple[pa.Table, TextBuffer]:
    """Sort a block deterministically so that its byte offsets are consistent across stages."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block, TextBuffer.of(block["text"])


def _united(
    starts: np.ndarray, ends: np.ndarray, touching: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, and also adjacent spans if ``touching`` is set."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= ends[:-1] + touching
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _count_anchors(length: int, router: ShuffleRouter, block: pa.Table) -> pa.Table:
    batch_counts = (
        np.unique(batch.keys, return_counts=True)
        for batch in anchors.iter_fragment_batches(_sort_block(block)[1], length)
    )
    keys, counts = map(np.concatenate, zip(*batch_counts))
    block_id = block["block"][0].as_py()
    block_ids = np.full(len(keys), block_id, np.int32)
    return router.addressed(
        block_id,
        keys % router.groups,
        keys=keys,
        counts=counts.astype(np.int32),
        blocks=block_ids,
    )


def _find_shared_anchors(
    crowd: int, router: ShuffleRouter, bucket: pa.Table
) -> pa.Table:
    """Return each block's anchors that occur more than once, flagging hot ones with over ``crowd`` occurrences."""
    keys, counts, block_ids = (
        arrays.flatten_list_column(bucket[name])[0]
        for name in ("keys", "counts", "blocks")
    )
    anchor_idx = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(anchor_idx, counts)[anchor_idx]
    bucket_id = bucket["target"][0].as_py()
    is_shared = totals > 1
    return router.addressed(
        bucket_id,
        block_ids[is_shared],
        keys=keys[is_shared],
        crowded=totals[is_shared] > crowd,
    )


def _is_first_occurrence(strings: TextBuffer) -> np.ndarray:
    return arrays.changes(np.maximum.accumulate(strings.distinct()[1]))


def _windows_to_fragments(
    texts: TextBuffer, fragments: Fragments, length: int
) -> Fragments:
    """Split fragments into one fragment per window, keyed by a hash of the whole window."""
    strings = texts.cut(fragments.starts, fragments.sizes)
    window_counts = fragments.sizes - length + 1
    hashes = anchors.substring_hashes(strings.data, length)[
        arrays.concat_ranges(strings.bounds[:-1], window_counts)
    ]
    starts = arrays.concat_ranges(fragments.starts, window_counts)
    return Fragments(
        starts, np.full(len(starts), length), arrays.mix64(hashes).view(np.int64)
    )


def _deduplicate_fragments(
    texts: TextBuffer, fragments: Fragments, duplicates: list[Fragments]
) -> Iterator[Fragments]:
    """Deduplicate fragments in bounded batches, yielding first occurrences and appending the rest to ``duplicates``."""
    fragments = fragments.take(np.lexsort((fragments.starts, fragments.keys)))
    for batch_start in range(0, len(fragments.keys), FOLD_FRAGMENTS):
        batch = fragments.take(slice(batch_start, batch_start + FOLD_FRAGMENTS))
        is_first = _is_first_occurrence(texts.cut(batch.starts, batch.sizes))
        duplicates.append(batch.take(~is_first))
        yield batch.take(is_first)


def _extract_fragments(
    length: int, num_buckets: int, block: pa.Table, shared_anchors: pa.Table
) -> pa.Table:
    """Return the block's candidate duplicate fragments. Rows with a null ``fragment`` are known duplicate spans."""
    block, texts = _sort_block(block)
    block_id = block["block"][0].as_py()
    doc_ids = block["doc_id"].to_numpy()
    keys = arrays.flatten_list_column(shared_anchors["keys"])[0]
    is_hot = arrays.flatten_list_column(shared_anchors["crowded"])[0].astype(bool)

    candidates, duplicate_spans = [], []
    for batch in anchors.iter_fragment_batches(texts, length):
        duplicates = [batch.take(slice(0))]
        candidates += _deduplicate_fragments(
            texts, batch.take(np.isin(batch.keys, keys[~is_hot])), duplicates
        )
        for hot_fragments in _deduplicate_fragments(
            texts, batch.take(np.isin(batch.keys, keys[is_hot])), duplicates
        ):
            candidates += _deduplicate_fragments(
                texts, _windows_to_fragments(texts, hot_fragments, length), duplicates
            )
        starts, sizes, _ = map(np.concatenate, zip(*duplicates))
        duplicate_spans.append(_united(starts, starts + sizes, touching=False))

    def to_table(fragments: Fragments, strings: pa.Array) -> pa.Table:
        return pa.table(
            {
                "bucket": fragments.keys % num_buckets,
                "key": fragments.keys,
                "doc_id": doc_ids[
                    np.searchsorted(texts.bounds, fragments.starts, "right") - 1
                ],
                "block": np.full(len(fragments.keys), block_id),
                "start": fragments.starts,
                "size": fragments.sizes,
                "fragment": strings,
            }
        )

    starts, ends = map(np.concatenate, zip(*duplicate_spans))
    known_duplicates = to_table(
        Fragments(starts, ends - starts, np.full(len(starts), block_id)),
        pa.nulls(len(starts), pa.binary()),
    )
    return pa.concat_tables(
        [
            known_duplicates,
            *(
                to_table(batch, texts.cut(batch.starts, batch.sizes).column())
                for batch in candidates
            ),
        ]
    )


def _find_duplicate_spans(
    length: int, router: ShuffleRouter, bucket: pa.Table
) -> pa.Table:
    """Return the spans of the bucket's windows that have an earlier occurrence, addressed to their blocks."""
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("key", "doc_id", "block", "start")]
    )
    keys, block_ids, starts, sizes = (
        bucket[name].to_numpy() for name in ("key", "block", "start", "size")
    )
    strings = TextBuffer.of(bucket["fragment"])
    is_first = _is_first_occurrence(strings) & (strings.sizes > 0)
    spans = [
        (block_ids[~is_first], starts[~is_first], starts[~is_first] + sizes[~is_first])
    ]

    candidate_rows = np.flatnonzero(is_first)
    group_sizes = np.diff(arrays.run_offsets(keys[candidate_rows]))
    candidate_rows = candidate_rows[np.repeat(group_sizes > 1, group_sizes)]
    group_offsets = arrays.run_offsets(keys[candidate_rows])
    for start_group, end_group in arrays.portions(
        arrays.sizes_to_offsets(sizes[candidate_rows])[group_offsets], MERGE_BYTES
    ):
        batch_rows = candidate_rows[
            group_offsets[start_group] : group_offsets[end_group]
        ]
        string_idx, window_offsets = bwt.find_repeated_windows(
            strings.take(batch_rows), length
        )
        run_offsets = arrays.run_offsets(
            string_idx, window_offsets - np.arange(len(window_offsets))
        )
        span_rows = batch_rows[string_idx[run_offsets[:-1]]]
        span_starts = starts[span_rows] + window_offsets[run_offsets[:-1]]
        spans.append(
            (
                block_ids[span_rows],
                span_starts,
                span_starts + np.diff(run_offsets) + length - 1,
            )
        )
    block_ids, starts, ends = map(np.concatenate, zip(*spans))
    return router.addressed(
        bucket["bucket"][0].as_py(), block_ids, starts=starts, ends=ends
    )


def _is_continuation_byte(texts: TextBuffer, offsets: np.ndarray) -> np.ndarray:
    return texts.data.take(offsets, mode="clip") >> 6 == 0b10


def _remove_spans(whole_characters: bool, block: pa.Table, spans: pa.Table) -> pa.Table:
    arrays.release_memory()
    block, texts = _sort_block(block)
    starts, ends = (
        arrays.flatten_list_column(spans[name])[0].astype(np.int64)
        for name in ("starts", "ends")
    )
    # Shift each span by its document's index so that spans in adjacent documents are not merged.
    shift = np.searchsorted(texts.bounds, starts, "right") - 1
    for _ in range(3 if whole_characters else 0):
        starts = starts - (
            (starts > texts.bounds[shift]) & _is_continuation_byte(texts, starts)
        )
        ends = ends + (
            (ends < texts.bounds[shift + 1]) & _is_continuation_byte(texts, ends)
        )
    starts, ends = _united(starts + shift, ends + shift, touching=True)
    doc_idx = (
        np.searchsorted(texts.bounds + np.arange(len(texts.bounds)), starts, "right")
        - 1
    )
    starts, ends = starts - doc_idx, ends - doc_idx

    run_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    list_offsets = np.searchsorted(doc_idx, np.arange(len(texts.bounds)))
    remaining_texts = TextBuffer(
        texts.data[keep_mask],
        texts.bounds - arrays.sizes_to_offsets(ends - starts)[list_offsets],
    )
    span_structs = pa.StructArray.from_arrays(
        [starts - texts.bounds[doc_idx], ends - texts.bounds[doc_idx]], ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(
        pa.array(list_offsets, pa.int32()), span_structs
    )
    return pa.table(
        {"rest": block["rest"], "kept": remaining_texts.column(), "spans": span_lists}
    )


def find_repeats(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    block_bytes: int = 4 << 20,
    crowd: int = 20_000,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a window of ``length`` bytes that also occurs earlier in the corpus.

    Returns one row per input row: ``rest`` (a struct of all columns except ``text``), ``kept`` (the
    remaining UTF-8 bytes) and ``spans`` (the maximal removed byte ranges, end-exclusive).

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Windows may overlap,
    never cross documents, and are matched against the original input. Null text is treated as empty.
    Rows with the same id are ordered by text, so a duplicate row loses its text; null ids sort last.
    With ``whole_characters``, spans are extended to UTF-8 character boundaries.

    Empty input gives empty output. Texts of any length are processed in slices; a task needs about 50 MB
    plus up to ten times the text size. ``block_bytes``, ``crowd`` (the occurrence count above which an
    anchor is split as a hot key) and ``fan_out`` (see `ShuffleRouter`) only affect task sizes.
    """
    if length < 1 or fan_out < 2:
        raise ValueError("length must be positive, and fan_out at least 2")
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    doc_id = F.col("doc_id").cast("long")
    partition_hash = F.when(doc_id.isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64(doc_id)
    )
    keyed_docs = docs.select(
        F.pmod(partition_hash, F.lit(num_blocks)).alias("block"),
        F.coalesce(doc_id, F.lit(MAX_ID)).alias("doc_id"),
        text_bytes().alias("text"),
        pack_columns(docs.drop("text")).alias("rest"),
    )
    router = ShuffleRouter(num_blocks, fan_out)
    blocks = router.grouped(keyed_docs, "block")
    anchor_counts = blocks.applyInArrow(
        lambda block: _count_anchors(length, router, block), COUNT_SCHEMA
    )
    shared_anchors = router.delivered(anchor_counts).applyInArrow(
        lambda bucket: _find_shared_anchors(crowd, router, bucket), SHARED_ANCHOR_SCHEMA
    )
    fragments = blocks.cogroup(router.delivered(shared_anchors)).applyInArrow(
        lambda block, block_anchors: _extract_fragments(
            length, num_blocks, block, block_anchors
        ),
        FRAGMENT_SCHEMA,
    )
    buckets = router.grouped(fragments, "bucket")
    spans = buckets.applyInArrow(
        lambda bucket: _find_duplicate_spans(length, router, bucket), SPAN_SCHEMA
    )
    result_fields = [
        StructField("rest", keyed_docs.schema["rest"].dataType),
        *StructType.fromDDL(RESULT_SCHEMA),
    ]
    return blocks.cogroup(router.delivered(spans)).applyInArrow(
        lambda block, block_spans: _remove_spans(whole_characters, block, block_spans),
        StructType(result_fields),
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return ``docs`` with the same columns and with repeated passages removed (see `find_repeats`).

    Partially covered characters are removed entirely. Documents reduced to nothing but whitespace are
    dropped; null and empty texts are kept as empty strings. ``n_chars`` is recomputed if present.
    """
    deduplicated = find_repeats(docs, length, whole_characters=True).withColumn(
        "text", F.col("kept").cast("string")
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text")}
    columns = [
        updated_columns.get(field.name, F.col("rest")[field.name]).cast(field.dataType)
        for field in docs.schema
    ]
    return (
        deduplicated.filter((F.size("spans") == 0) | F.col("text").rlike(r"\S"))
        .select(*columns)
        .toDF(*docs.columns)
    )

"""Pack documents into sequences of bounded length, splitting only those that are too long.

Spark computes a histogram of piece lengths, `patterns` turns it into a packing plan, and the n-th piece
of each length is assigned to the plan's n-th slot for that length. The planner only needs the histogram.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm import arrays
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.encoding import BATCH_BYTES, broadcast_encoder
from galewatch.llm.frames import pack_columns, with_salted_rank, text_bytes
from galewatch.llm.patterns import PackingPlan, plan_sequences
from galewatch.session import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SLOT_TYPES = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "first_offset",
        "each",
    )
)
PIECES_PER_TASK = 200_000


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    The first piece holds the remainder and all others are full. ``ids`` are little-endian uint32. A null or
    empty text yields one piece containing only the end id. Rows with null or duplicate ids are processed
    like any other; other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = TextBuffer.of(batch["text"])
            for start, end in arrays.portions(texts.bounds, BATCH_BYTES):
                ids, offsets = get_encoder().encode(texts.between(start, end), end_id)
                piece_counts = -(-np.diff(offsets) // capacity)
                doc_idx = arrays.parent_indices(piece_counts)
                piece_idx = arrays.concat_ranges(
                    np.zeros_like(piece_counts), piece_counts
                )
                piece_offsets = np.append(
                    0,
                    offsets[1:][doc_idx]
                    - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(start + doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_offsets[:-1] - offsets[doc_idx],
                        "length": np.diff(piece_offsets),
                        "ids": arrays.to_binary_array(ids, piece_offsets),
                    }
                )

    return docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).mapInArrow(chunk_batches, PIECE_SCHEMA)


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    """Build one row per (pattern, length) with its range of piece ranks; ``each`` is the count per sequence."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * repeats,
                    sequence_id,
                    offset,
                    per_sequence,
                )
            )
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
    return pa.Table.from_pylist(
        [dict(zip(SLOT_TYPES.names, slot)) for slot in slots], SLOT_TYPES
    )


def assign_pieces_to_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of `tokenize_and_chunk`, or to a digest of it.

    Sequences are numbered from zero and filled contiguously. Existing columns with these two names are
    replaced and all others are preserved. Empty input produces empty output.
    """
    pieces_df = materialize(pieces_df)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        histogram[length] = count
    spark = pieces_df.sparkSession
    # Safe to broadcast: the plan has a few dozen slots per possible length, regardless of the piece count.
    slots_df = F.broadcast(
        spark.createDataFrame(
            _build_slot_table(plan_sequences(histogram))
        ).withColumnRenamed("length", "fits")
    )
    num_salts = max(
        spark.sparkContext.defaultParallelism,
        int(histogram.max()) // PIECES_PER_TASK + 1,
        64,
    )
    keyed_df = pieces_df.select(
        "length",
        "doc_id",
        "piece",
        pack_columns(pieces_df.drop("sequence_id", "offset")).alias("row"),
    )
    rank = F.col("rank")
    rank_in_slot = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("fits"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    return (
        with_salted_rank(keyed_df, "length", ["doc_id", "piece", "row"], num_salts)
        .join(slots_df, join_condition)
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", rank_in_slot, F.col("each"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + rank_in_slot % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, token count and piece metadata."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    grouped_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.ids)
        ).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )

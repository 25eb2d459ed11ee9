"""Write and read a corpus as a single Simple-8b encoded stream of token ids.

A dataset is a directory with two tables. ``segments`` has one file per shard, ordered by document id.
Each row holds consecutive complete documents: their ids and lengths, the row's ``start`` offset within
the shard, and the four fields of `simple8b.PackedIds` as little-endian bytes. ``shards`` holds each
shard's offset within the stream. It is written last, so it also marks the dataset as complete. Parquet
is used only as a container, so that Spark can commit the files safely on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galewatch.llm import arrays, simple8b
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.encoding import BATCH_BYTES, broadcast_encoder
from galewatch.llm.frames import text_bytes
from galewatch.llm.simple8b import PackedIds

SEGMENT_SCHEMA = (
    "shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "words binary, word_offsets binary, escapes binary, escape_offsets binary"
)
SHARD_SCHEMA = "shard int, shard_start long"


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` in ascending ``doc_id`` order into a new dataset at ``path``.

    Each text is encoded without truncation and followed by ``end_id``; a null or empty text yields only
    ``end_id``. Every row is written: duplicate ids are ordered by text, and null ids come last.
    Other columns are ignored. Empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            texts = TextBuffer.of(batch["text"])
            for start_row, end_row in arrays.portions(texts.bounds, BATCH_BYTES):
                token_ids, offsets = get_encoder().encode(
                    texts.between(start_row, end_row), end_id
                )
                packed_fields = zip(
                    PackedIds._fields, simple8b.encode(token_ids).to_bytes()
                )
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][:1],
                        "start": [token_offset],
                        "n_tokens": [len(token_ids)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, end_row - start_row], batch["doc_id"][start_row:end_row]
                        ),
                        "lengths": [offsets[1:] - offsets[:-1]],
                        **{name: [value] for name, value in packed_fields},
                    }
                )
                token_offset += len(token_ids)

    sort_key = F.col("doc_id").asc_nulls_last()
    (
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(encode_partition, SEGMENT_SCHEMA)
        .write.options(**{"compression": "none", "parquet.enable.dictionary": "false"})
        .options(
            **{"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
        )
        .parquet(f"{path}/segments")
    )
    shard_sizes = (
        _segments(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            token_ids = simple8b.decode(
                PackedIds.from_bytes(
                    *(batch[name][row].as_py() for name in PackedIds._fields)
                )
            )
            lengths = batch["lengths"][row].values
            offsets = arrays.sizes_to_offsets(lengths.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][row].values,
                    "start": offsets[:-1] + batch["start"][row].as_py(),
                    "n_tokens": lengths,
                    "ids": arrays.to_binary_array(token_ids, offsets),
                }
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    segments = (
        _segments(spark, path)
        .join(shards, "shard")
        .withColumn("start", F.col("start") + F.col("shard_start"))
    )
    return segments.mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )

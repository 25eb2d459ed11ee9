"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.llm.arrays import TextBuffer, release_memory, run_offsets
from galewatch.operators.joins import lookup_join

WHITE_SPACE = r"\x20\x09-\x0D"
# Maximum total size of the values in a broadcast id table.
BROADCAST_BYTES = 32_000_000


def text_bytes(text: str | Column = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{WHITE_SPACE}]+"), 0
    )


def batched_text_udf(
    func: Callable[[TextBuffer], pa.Array],
    return_type: str,
    portion_bytes: int = 1 << 19,
) -> Callable[[str | Column], Column]:
    """Build an Arrow UDF that applies ``func`` to batches of whole texts, about ``portion_bytes`` at a time."""

    def apply_in_batches(column: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(texts) for texts in TextBuffer.of(column).portions(portion_bytes)]
        )
        release_memory()
        return result

    udf = F.arrow_udf(apply_in_batches, return_type)
    return lambda text: udf(text_bytes(text))


def quoted_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that special characters in their names are safe."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns]


def pack_columns(rows: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's internal columns."""
    return F.struct(*quoted_columns(rows))


def broadcast_if_small(ids: DataFrame, value_bytes: int = 8) -> DataFrame:
    """Add a broadcast hint if ``ids`` fits in ``BROADCAST_BYTES``; otherwise return it as is for a shuffle join.

    This triggers a count, so ``ids`` should be materialized. The size estimate assumes fixed-width values.
    """
    return (
        F.broadcast(ids)
        if ids.count() * len(ids.columns) * value_bytes <= BROADCAST_BYTES
        else ids
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labels deterministically by ``doc_id`` hash and add a broadcast hint."""
    return F.broadcast(
        labels.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(max_rows)
    )


def assign_tiles(
    rows: DataFrame, keys: Sequence[str], hash_col: Column, weight: Column
) -> DataFrame:
    """Partition groups of any size into self-join tiles, each with a total ``weight`` of at most about 2.

    Rows are grouped by ``keys``. Rows with ``active`` set must be compared with all others in their group;
    inactive rows need not be compared with each other. Rows are bucketed into a ``chunk`` by ``hash_col``, and
    tile ``(low, high)`` holds two chunks, or one if ``low == high``. Each required pair belongs to one tile.
    """
    is_active = F.col("active")
    chunk_counts = (
        rows.groupBy(*keys)
        .agg(
            F.ceil(F.sum(F.when(is_active, weight).otherwise(0)))
            .cast("int")
            .alias("leading"),
            F.ceil(F.sum(F.when(is_active, 0).otherwise(weight)))
            .cast("int")
            .alias("trailing"),
        )
        .filter(F.col("leading") > 0)
    )
    return assign_tiles_from_counts(lookup_join(rows, chunk_counts, keys), hash_col)


def assign_tiles_from_counts(rows: DataFrame, hash_col: Column) -> DataFrame:
    """Like `assign_tiles`, given each group's ``leading`` (active) and ``trailing`` (inactive) chunk counts."""
    is_active, n_active, n_inactive, chunk = map(
        F.col, ("active", "leading", "trailing", "chunk")
    )
    chunk_id = F.when(is_active, F.pmod(hash_col, n_active)).otherwise(
        n_active + F.pmod(hash_col, n_inactive)
    )
    partner_chunks = F.sequence(
        F.lit(0), F.when(is_active, n_active + n_inactive).otherwise(n_active) - 1
    )
    return (
        rows.withColumn("chunk", chunk_id.cast("int"))
        .withColumn("partner", F.explode(partner_chunks))
        .withColumns(
            {"low": F.least(chunk, "partner"), "high": F.greatest(chunk, "partner")}
        )
        .drop("leading", "trailing", "partner")
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys``, flushing at a group boundary once ``size`` bytes are buffered."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        slice_rows = max(len(batch) * size // (4 * batch.nbytes + 1), 1)
        for part in (
            batch.slice(start, slice_rows) for start in range(0, len(batch), slice_rows)
        ):
            if sum(buffered.nbytes for buffered in buffer) >= size:
                boundary_keys = pa.concat_batches(
                    [buffer[-1].select(keys)[-1:], part.select(keys)]
                )
                group_end = (
                    run_offsets(
                        *(column.to_numpy() for column in boundary_keys.columns)
                    )[1]
                    - 1
                )
                if group_end < len(part):
                    yield pa.concat_batches([*buffer, part[:group_end]])
                    buffer, part = [], part[group_end:]
            buffer.append(part)
    if buffer:
        yield pa.concat_batches(buffer)


def with_salted_rank(
    rows: DataFrame, key: str, order: Sequence[str], n_salts: int
) -> DataFrame:
    """Add a zero-based row number ``rank`` per ``key``, salting to avoid sending a whole key to one task."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*order), F.lit(n_salts)))
    salt_window = Window.partitionBy(key).orderBy("salt")
    salt_offsets = (
        salted.groupBy(key, "salt")
        .count()
        .select(
            key,
            "salt",
            (F.sum("count").over(salt_window) - F.col("count")).alias("first"),
        )
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(key, "salt").orderBy(*order)) - 1
    )
    ranked = salted.withColumn("rank", local_rank).join(salt_offsets, [key, "salt"])
    return ranked.withColumn("rank", F.col("rank") + F.col("first")).drop(
        "salt", "first"
    )

"""Align two tokenizations of the same texts: A, a byte-level BPE, and B, a SentencePiece model.

Both token sequences cover the same bytes. Two tokens overlap if and only if one contains the start of the other,
so an as-of merge in each direction finds all overlaps. Overlapping tokens that end at the same offset are
*linked* and close a *group*: the shortest runs of tokens on both sides that decode to the same bytes.
Groups are used to transfer a loss or label between tokenizers, and link counts to map between vocabularies.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galewatch.llm import arrays
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.encoding import Encoder
from galewatch.llm.frames import broadcast_if_small, pack_columns, text_bytes
from galewatch.llm.piece_codec import PieceModel, read_vocabulary, with_leading_space
from galewatch.operators.joins import lookup_join
from galewatch.session import stage_as_table

# Encoding benefits from large batches. Alignment does not, and needs far more memory per byte.
ENCODED_BYTES, ALIGNED_BYTES = 3 << 19, 1 << 18
# Token indices are zero-based within each text. Offsets are in bytes and include the leading space.
COLUMN_TYPES = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "array<struct<a: int, b: int, start: int, end: int>>",
    "groups": "array<struct<a_end: int, b_end: int, end: int>>",
    "links": "array<long>",
    "notation": "string",
}


class _TokenizedBatch(NamedTuple):
    """One tokenizer's output for a batch: token ids, per-text bounds into the ids, and per-token byte offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def starts(self, index_col: str) -> pd.DataFrame:
        token_indices = np.arange(len(self.ids), dtype=np.int32)
        columns = {
            "doc": arrays.parent_indices(np.diff(self.bounds)),
            "start": self.offsets[:-1],
            index_col: token_indices,
        }
        return pd.DataFrame(columns, copy=False)


class _Alignment:
    """Token overlaps for a batch of texts, with one method per column in `COLUMN_TYPES`."""

    def __init__(self, a: _TokenizedBatch, b: _TokenizedBatch, digits: np.ndarray):
        self.a, self.b, self.digits = a, b, digits
        a_starts, b_starts = a.starts("a"), b.starts("b")
        forward = pd.merge_asof(a_starts, b_starts, on="start", by="doc")
        backward = pd.merge_asof(b_starts, a_starts, on="start", by="doc")
        # Deduplicate: tokens that start at the same offset are matched by both merges.
        backward = backward[
            backward["start"].to_numpy() != a.offsets[backward["a"].to_numpy()]
        ]
        self.pairs = pd.concat([forward, backward]).sort_values(
            "start", kind="stable", ignore_index=True
        )
        a_ends = a.offsets[1:][self.pairs["a"].to_numpy()]
        b_ends = b.offsets[1:][self.pairs["b"].to_numpy()]
        self.pairs["end"] = np.minimum(a_ends, b_ends)
        self.linked = self.pairs[a_ends == b_ends]
        self.last_a, self.last_b = (
            self.linked["a"].to_numpy(),
            self.linked["b"].to_numpy(),
        )

    def n_a(self) -> np.ndarray:
        return np.diff(self.a.bounds)

    def n_b(self) -> np.ndarray:
        return np.diff(self.b.bounds)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._by_text(self.linked))

    def a_ids(self) -> pa.Array:
        return arrays.to_list_array(self.a.ids, self.a.bounds)

    def b_ids(self) -> pa.Array:
        return arrays.to_list_array(self.b.ids, self.b.bounds)

    def overlaps(self) -> pa.Array:
        return self._lists(self.pairs, **self._within_text(self.pairs))

    def groups(self) -> pa.Array:
        last_pairs = self._within_text(self.linked)
        return self._lists(
            self.linked,
            a_end=last_pairs["a"] + 1,
            b_end=last_pairs["b"] + 1,
            end=last_pairs["end"],
        )

    def links(self) -> pa.Array:
        packed_ids = (
            self.a.ids[self.last_a].astype(np.int64) << 32 | self.b.ids[self.last_b]
        )
        return arrays.to_list_array(packed_ids, self._by_text(self.linked))

    def notation(self) -> pa.Array:
        """Format the ids by group, using a fixed-width cell per id: its digits, NUL padding and a delimiter."""
        run_lengths = np.stack(
            [np.diff(self.last_a, prepend=-1), np.diff(self.last_b, prepend=-1)], axis=1
        ).ravel()
        from_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ids = np.empty(len(from_a), np.int32)
        ids[from_a], ids[~from_a] = self.a.ids, self.b.ids
        cells = self.digits[ids].view(np.uint8).reshape(len(ids), self.digits.itemsize)
        run_ends = np.cumsum(run_lengths) - 1
        bounds = self.a.bounds + self.b.bounds
        delimiters = cells[:, -1]
        delimiters[:], delimiters[run_ends[::2]], delimiters[run_ends[1::2]] = b",|;"
        delimiters[bounds[bounds > 0] - 1] = 0
        texts = (
            cells[start:end].tobytes().translate(None, b"\0")
            for start, end in zip(bounds[:-1], bounds[1:])
        )
        return pa.array(texts, pa.string())

    def _by_text(self, pairs: pd.DataFrame) -> np.ndarray:
        return np.searchsorted(pairs["doc"].to_numpy(), np.arange(len(self.a.bounds)))

    def _within_text(self, pairs: pd.DataFrame) -> dict[str, np.ndarray]:
        text_offsets = self.a.offsets[self.a.bounds]
        base_offsets = {
            "a": self.a.bounds,
            "b": self.b.bounds,
            "start": text_offsets,
            "end": text_offsets,
        }
        return {
            name: pairs[name].to_numpy() - base[pairs["doc"].to_numpy()]
            for name, base in base_offsets.items()
        }

    def _lists(self, pairs: pd.DataFrame, **fields: np.ndarray) -> pa.Array:
        entries = pa.StructArray.from_arrays(
            [values.astype(np.int32) for values in fields.values()], list(fields)
        )
        return pa.ListArray.from_arrays(
            pa.array(self._by_text(pairs), pa.int32()), entries
        )


def _byte_level_token_bytes(vocabulary: dict[str, int]) -> TextBuffer:
    """Decode each token to raw bytes. Printable bytes map to themselves, the rest to code points from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    token_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1", "ignore")
        for token, token_id in vocabulary.items()
    }
    return TextBuffer.of(
        pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)]
        )
    )


class TokenAligner:
    """Runs and aligns both tokenizers inside a task. A's special tokens are treated as plain text."""

    def __init__(self, definition: str, vocabulary: tuple):
        spec = json.loads(definition)
        non_special_tokens = [
            token for token in spec.get("added_tokens", []) if not token["special"]
        ]
        self.encoder = Encoder(json.dumps({**spec, "added_tokens": non_special_tokens}))
        self.model = PieceModel(*vocabulary)
        self.surfaces = (
            _byte_level_token_bytes(self.encoder.tokenizer.get_vocab()),
            self.model.surfaces,
        )
        self.digits = np.arange(
            max(len(token_bytes.bounds) for token_bytes in self.surfaces)
        ).astype("S8")

    def align(
        self, texts: TextBuffer, doc_ids: pa.Array, columns: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        prefixed_texts = with_leading_space(texts)
        ids, bounds = self.encoder.encode(prefixed_texts, end_id=0)
        without_eos = np.delete(ids, bounds[1:] - 1).astype(
            np.int32
        ), bounds - np.arange(len(bounds))
        encodings = without_eos, self.model.encode(texts)
        for start, end in arrays.portions(texts.bounds, ALIGNED_BYTES):
            chunk = [
                (
                    ids[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                )
                for ids, offsets in encodings
            ]
            output_columns = self._columns(
                prefixed_texts.between(start, end), chunk, columns
            )
            yield pa.record_batch({"doc_id": doc_ids[start:end], **output_columns})

    def _columns(
        self,
        prefixed_texts: TextBuffer,
        encodings: Sequence[tuple],
        columns: Sequence[str],
    ) -> dict:
        sides, round_trips = list(zip(encodings, self.surfaces)), np.ones(
            len(prefixed_texts.sizes), bool
        )
        for (ids, bounds), token_bytes in sides:
            decoded = token_bytes.take(ids)
            matches_input = pc.equal(
                TextBuffer(decoded.data, decoded.bounds[bounds]).column(),
                prefixed_texts.column(),
            )
            round_trips &= matches_input.to_numpy(zero_copy_only=False)

        def build_batch(
            ids: np.ndarray, bounds: np.ndarray, token_bytes: TextBuffer
        ) -> _TokenizedBatch:
            ids = ids[np.repeat(round_trips, np.diff(bounds))]
            return _TokenizedBatch(
                ids,
                arrays.sizes_to_offsets(np.diff(bounds) * round_trips),
                arrays.sizes_to_offsets(token_bytes.sizes[ids]),
            )

        alignment = _Alignment(
            *(build_batch(*encoding, token_bytes) for encoding, token_bytes in sides),
            self.digits,
        )
        return {name: getattr(alignment, name)() for name in columns}


def align(
    docs: DataFrame,
    tokenizer_file: str,
    model_file: str,
    columns: Sequence[str] = ("a_ids", "b_ids", "overlaps", "groups"),
) -> DataFrame:
    """Align each row of ``docs``, returning ``doc_id`` and the requested ``columns`` from `COLUMN_TYPES`.

    Both tokenizers encode the text with a leading space. An overlap holds its two token indices and their shared
    byte range. A group holds its end index on each side and its end byte offset. A link is ``a_id * 2**32 + b_id``.
    The ``notation`` lists the ids by group, as in ``a1,a2|b1;a3|b2,b3``.

    A text has no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip through both tokenizers,
    e.g. because it contains B's word boundary marker. Texts are never split or truncated, and a task needs up to
    about 150 bytes of memory per byte of text. Every row is aligned regardless of its id. Other columns are
    ignored, and empty input gives empty output.
    """
    schema = ", ".join(
        ["doc_id long", *(f"{name} {COLUMN_TYPES[name]}" for name in columns)]
    )
    tokenizer_specs = Path(tokenizer_file).read_text(encoding="utf-8"), read_vocabulary(
        model_file
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"files": tokenizer_specs}
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "aligner" not in broadcast_state.value:
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                broadcast_state.value["aligner"] = TokenAligner(
                    *broadcast_state.value["files"]
                )
                arrays.release_memory()
            texts = TextBuffer.of(batch["text"])
            for start, end in arrays.portions(texts.bounds, ENCODED_BYTES):
                chunk = texts.between(start, end), batch["doc_id"][start:end]
                yield from broadcast_state.value["aligner"].align(*chunk, columns)
            arrays.release_memory()

    text = text_bytes(F.try_validate_utf8(F.col("text").cast("string")))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    ).mapInArrow(align_partition, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Return each distinct ``link`` in the corpus with its ``a_id``, ``b_id``, ``count`` and ``best`` flag.

    ``best`` marks the most frequent link for each B id, including ties. One of two linked tokens is always a suffix
    of the other, so the table size is bounded by the suffixes of the two vocabularies, regardless of corpus size.
    """
    link = F.col("link")
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    id_cols = {
        "a_id": F.shiftright(link, 32).cast("int"),
        "b_id": link.bitwiseAND(0xFFFFFFFF).cast("int"),
    }
    return counts.withColumns(id_cols).withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` with frequency statistics from `link_counts`: ``n_links``, ``n_best`` and ``count_sum``.

    The alignment is computed once and materialised. Duplicate rows are each counted, and rows without links get zeros.
    """
    other_cols = pack_columns(aligned.drop("links")).alias("rest")
    staged = stage_as_table(
        aligned.select(
            F.monotonically_increasing_id().alias("row"), other_cols, "links"
        )
    )
    counts = broadcast_if_small(
        stage_as_table(link_counts(staged)).select("link", "count", "best")
    )
    aggregates = {
        "n_links": F.count("*"),
        "n_best": F.count_if("best"),
        "count_sum": F.sum("count"),
    }
    support = (
        lookup_join(
            staged.select("row", F.explode("links").alias("link")), counts, "link"
        )
        .groupBy("row")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    zero_filled_cols = (F.coalesce(name, F.lit(0)).alias(name) for name in aggregates)
    return (
        staged.drop("links")
        .join(support, "row", "left")
        .select("rest.*", *zero_filled_cols)
    )

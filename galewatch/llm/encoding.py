"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

A corpus consists mostly of repeated words. A byte-level tokenizer never merges tokens across certain
boundaries, so texts are split into pieces there, and each worker encodes a piece once and caches the result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from galewatch.llm import arrays
from galewatch.llm.arrays import TextBuffer

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 2 << 20
MAX_CACHED_PIECES = 680_000
MAX_CACHED_PIECE_LENGTH = 48
PIECE_BATCH_SIZE = 4096
PIECES_PER_STRING = 32
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
PUNCTUATION = b"!#$%&*,.:;?"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _can_split_on_words(spec: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, the only kind for which splitting is known to be safe."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and spec["model"].get("type", "BPE") == "BPE"
        and not any(
            map(
                spec["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(pre_tokenizers.ByteLevel.alphabet()) <= spec["model"]["vocab"].keys()
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or len(token["content"].split()) != 1
            for token in spec.get("added_tokens", [])
        )
    )


class Encoder:
    """Caching batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _can_split_on_words(spec)
        self.known: dict[bytes, bytes] = {}
        added_bytes = "".join(
            token["content"] for token in spec.get("added_tokens", [])
        ).encode()
        added_lead_bytes = bytes(
            token["content"].encode()[0] for token in spec.get("added_tokens", [])
        )
        byte_values = np.arange(256)
        self.opens_word = (byte_values > 32) & ~np.isin(
            byte_values, list(UNICODE_SPACE_LEAD_BYTES + added_lead_bytes)
        )
        self.ends_word = np.isin(byte_values, list(set(PUNCTUATION) - set(added_bytes)))
        lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        lengths |= {
            token["id"]: len(token["content"].encode())
            for token in spec.get("added_tokens", [])
        }
        self.token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    def _pieces(self, texts: TextBuffer) -> TextBuffer:
        """Split texts before the last whitespace preceding a word, and between a letter and punctuation."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self.by_words:
            data = texts.data
            space_idx = np.flatnonzero((data[:-1] == 32) | (data[:-1] == 10))
            is_boundary[space_idx] = self.opens_word[data[space_idx + 1]]
            is_boundary[texts.bounds[1:] - 1] = False
            is_letter = ((data | np.uint8(32)) - np.uint8(ord("a"))) < 26
            word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
            is_boundary[word_ends] |= self.ends_word[data[word_ends]]
        is_boundary[texts.bounds] = True
        return TextBuffer(texts.data, np.flatnonzero(is_boundary))

    def _encode_strings(self, strings: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        texts = (
            strings.column().cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), arrays.sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _encode_new(self, pieces: list[bytes]) -> list[bytes]:
        """Encode uncached pieces and cache them, subject to the cache limits.

        Per-call overhead exceeds the cost of encoding a word, so words are concatenated for encoding
        and the resulting ids are split back by byte offset.
        """
        sanitized = TextBuffer.of(
            pa.array([piece.decode(errors="replace") for piece in pieces], pa.string())
        )
        if self.by_words:
            first_byte, second_byte = (
                sanitized.data.take(sanitized.bounds[:-1] + i, mode="clip")
                for i in (0, 1)
            )
            can_concat = (
                (sanitized.sizes > 1)
                & (first_byte == 32)
                & self.opens_word[second_byte]
            )
            can_concat[::PIECES_PER_STRING] = False
            ids, _ = self._encode_strings(
                TextBuffer(
                    sanitized.data, sanitized.bounds[np.append(~can_concat, True)]
                )
            )
            offsets = np.searchsorted(
                arrays.sizes_to_offsets(self.token_bytes[ids]), sanitized.bounds
            )
        else:
            ids, offsets = self._encode_strings(sanitized)
        encoded = (
            arrays.to_binary_array(ids, offsets).to_numpy(zero_copy_only=False).tolist()
        )
        if len(self.known) < MAX_CACHED_PIECES:
            self.known.update(
                entry
                for entry in zip(pieces, encoded)
                if len(entry[0]) <= MAX_CACHED_PIECE_LENGTH
            )
        return encoded

    def encode(self, texts: TextBuffer, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        pieces = self._pieces(texts)
        unique_pieces, inverse = pieces.distinct()
        unique_pieces = unique_pieces.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self.known.get, unique_pieces))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), PIECE_BATCH_SIZE):
            batch_idx = cache_misses[start : start + PIECE_BATCH_SIZE]
            for i, ids in zip(
                batch_idx, self._encode_new([unique_pieces[i] for i in batch_idx])
            ):
                encoded[i] = ids
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        piece_token_ids = np.frombuffer(b"".join(encoded), ID_TYPE)
        ids = piece_token_ids[
            arrays.concat_ranges(
                arrays.sizes_to_offsets(sizes)[inverse], sizes[inverse]
            )
        ]
        offsets = arrays.sizes_to_offsets(sizes[inverse])[
            np.searchsorted(pieces.bounds, texts.bounds)
        ]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's cached encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
            arrays.release_memory()
        return broadcast.value["encoder"]

    return get_encoder

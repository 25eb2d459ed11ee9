"""SentencePiece encoding and decoding of whole texts, matching the output of the library.

The library is only used to load the model. Each task splits its texts into words at byte boundaries that no
piece can span, then merges each distinct word once, in vectorised rounds (`merge_rounds`). No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.llm import arrays
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.frames import text_bytes
from galewatch.llm.merge_rounds import MergeRules

WORD_BOUNDARY_MARKER = "▁"
ORDINARY, BYTE, CONTROL, UNKNOWN = range(4)
NUM_CODE_POINTS = 0x110000
BATCH_BYTES = 1 << 20
BATCH_TOKENS = 1 << 19
# Text that encodes differently if the model applies any normalisation or lacks byte fallback.
PROBE_TEXT = "  Ａ ﬁ é\t\U0010fffd  "

Batches = Iterator[pa.RecordBatch]


class PieceModel:
    """A BPE model with byte fallback that prepends a space to each text and applies no normalisation.

    ``surfaces`` holds the bytes of each token id, with the word boundary marker replaced by a space.
    """

    def __init__(
        self, surfaces: Sequence[bytes], kinds: Sequence[int], scores: Sequence[float]
    ):
        self.kinds = np.array(kinds, np.int8)
        self.replacement = len(surfaces)
        self.unknown = list(kinds).index(UNKNOWN)
        self.surfaces = TextBuffer.of(pa.array([*surfaces, "�".encode()]))
        self.first_bytes = self.surfaces.data[self.surfaces.bounds[:-2]]
        self.byte_ids = np.full(256, self.unknown, np.int32)
        self.byte_ids[self.first_bytes[self.kinds == BYTE]] = np.flatnonzero(
            self.kinds == BYTE
        )

        piece_to_id = {
            surfaces[token_id].decode(): token_id
            for token_id, kind in enumerate(kinds)
            if kind == ORDINARY
        }
        ranks = np.unique(-np.array(scores), return_inverse=True)[1].tolist()
        self.char_ids = np.full(NUM_CODE_POINTS, -1, np.int32)
        rules = {}
        for piece, token_id in piece_to_id.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = token_id
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    rules[piece_to_id[piece[:split]], piece_to_id[piece[split:]]] = (
                        ranks[token_id],
                        token_id,
                    )
        self.rules = MergeRules(rules)

        # Adjacent bytes stay in one word if the second is a UTF-8 continuation byte or the pair occurs in a piece.
        self.joined = np.tile(np.arange(256) >> 6 == 2, 256)
        ordinary_pieces = self.surfaces.take(np.flatnonzero(self.kinds == ORDINARY))
        self.joined[
            np.delete(
                _byte_pairs(ordinary_pieces.data), ordinary_pieces.bounds[1:-1] - 1
            )
        ] = True

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the flattened token ids and per-text offsets."""
        texts = with_leading_space(
            TextBuffer.of(
                pc.replace_substring(texts.column(), WORD_BOUNDARY_MARKER, " ")
            )
        )
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[_byte_pairs(texts.data)]
        is_boundary[texts.bounds] = True
        words = TextBuffer(texts.data, np.flatnonzero(is_boundary))
        distinct_words, word_indices = words.distinct()
        tokens, offsets = self.rules.apply(
            *self._symbols(TextBuffer.of(distinct_words))
        )
        sizes = np.diff(offsets)[word_indices]
        ids = tokens[arrays.concat_ranges(offsets[word_indices], sizes)]
        return (
            ids,
            arrays.sizes_to_offsets(sizes)[np.searchsorted(words.bounds, texts.bounds)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> TextBuffer:
        """Decode lists of token ids into texts. Out-of-vocabulary ids map to the unknown piece."""
        ids = np.where((ids >= 0) & (ids < len(self.kinds)), ids, self.unknown)
        kinds = self.kinds[ids]
        non_control_pos = np.append(np.flatnonzero(kinds != CONTROL), len(ids))
        first_pos = non_control_pos[np.searchsorted(non_control_pos, offsets[:-1])]
        first_pos = first_pos[first_pos < offsets[1:]]
        leading_space_pos = first_pos[
            (kinds[first_pos] == ORDINARY)
            & (self.first_bytes[ids[first_pos]] == ord(" "))
        ]

        ids[self._stray_bytes(ids, np.flatnonzero(kinds == BYTE), offsets)] = (
            self.replacement
        )
        starts = self.surfaces.bounds[ids]
        sizes = self.surfaces.sizes[ids]
        starts[leading_space_pos] += 1
        sizes[leading_space_pos] -= 1
        decoded = self.surfaces.cut(starts, sizes)
        return TextBuffer(decoded.data, decoded.bounds[offsets])

    def _symbols(self, words: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return one id per character (per byte for out-of-vocabulary characters) and per-word offsets."""
        is_lead_byte = words.data >> 6 != 2
        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_ids = self.char_ids[code_points][np.cumsum(is_lead_byte) - 1]
        keep_mask = is_lead_byte | (char_ids < 0)
        return (
            np.where(char_ids < 0, self.byte_ids[words.data], char_ids)[keep_mask],
            arrays.sizes_to_offsets(keep_mask)[words.bounds],
        )

    def _stray_bytes(
        self, ids: np.ndarray, byte_positions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the ``byte_positions`` whose byte pieces do not form valid UTF-8 with their neighbours."""
        run_ids = np.cumsum(
            arrays.changes(
                byte_positions - np.arange(len(byte_positions)),
                np.searchsorted(offsets, byte_positions, "right"),
            )
        )
        delimited = np.zeros(2 * len(byte_positions), np.uint8)
        positions = np.arange(len(byte_positions)) + run_ids
        delimited[positions] = self.first_bytes[ids[byte_positions]]
        sanitised = (
            delimited.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        return byte_positions[
            (np.frombuffer(sanitised, np.uint8) != delimited)[positions]
        ]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def with_leading_space(texts: TextBuffer) -> TextBuffer:
    """Prepend a space to every non-empty text."""
    non_empty = texts.sizes > 0
    return TextBuffer(
        np.insert(texts.data, texts.bounds[:-1][non_empty], ord(" ")),
        texts.bounds + arrays.sizes_to_offsets(non_empty),
    )


def read_vocabulary(model_file: str) -> tuple[list[bytes], list[int], list[float]]:
    """Load the `PieceModel` constructor arguments. Unsupported models are detected by a test encoding and rejected."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def read_entry(token_id: int) -> tuple[bytes, int]:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)]), BYTE
        if processor.is_control(token_id) or processor.is_unknown(token_id):
            return processor.decode([token_id]).encode(), (
                CONTROL if processor.is_control(token_id) else UNKNOWN
            )
        return piece.replace(WORD_BOUNDARY_MARKER, " ").encode(), ORDINARY

    token_ids = range(processor.vocab_size())
    surfaces, kinds = map(list, zip(*map(read_entry, token_ids)))
    scores = [processor.get_score(token_id) for token_id in token_ids]
    test_text = (
        PROBE_TEXT
        + b"".join(
            surface for surface, kind in zip(surfaces, kinds) if kind == ORDINARY
        ).decode()
    )
    ids, _ = PieceModel(surfaces, kinds, scores).encode(
        TextBuffer.of(pa.array([test_text]))
    )
    if ids.tolist() != processor.encode(test_text):
        raise ValueError(
            f"{model_file} is not a BPE model with byte fallback, a leading space and no normalisation"
        )
    return surfaces, kinds, scores


def broadcast_model(spark: SparkSession, model_file: str) -> Callable[[], PieceModel]:
    """Broadcast a model's vocabulary and return a getter that builds and caches one `PieceModel` per worker."""
    broadcast_state = spark.sparkContext.broadcast(
        {"vocabulary": read_vocabulary(model_file)}
    )

    def get_model() -> PieceModel:
        if "model" not in broadcast_state.value:
            broadcast_state.value["model"] = PieceModel(
                *broadcast_state.value["vocabulary"]
            )
        return broadcast_state.value["model"]

    return get_model


def _encode_batches(batches: Batches, model: Callable[[], PieceModel]) -> Batches:
    for batch in batches:
        texts = TextBuffer.of(batch["text"])
        for start, end in arrays.portions(texts.bounds, BATCH_BYTES):
            ids = arrays.to_list_array(*model().encode(texts.between(start, end)))
            yield pa.record_batch({"doc_id": batch["doc_id"][start:end], "ids": ids})
        arrays.release_memory()


def _decode_batches(batches: Batches, model: Callable[[], PieceModel]) -> Batches:
    for batch in batches:
        offsets = arrays.sizes_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        for start, end in arrays.portions(offsets, BATCH_TOKENS):
            sub_batch = batch.slice(start, end - start)
            ids = sub_batch["ids"].flatten().fill_null(-1).to_numpy()
            texts = model().decode(ids, offsets[start : end + 1] - offsets[start])
            yield sub_batch.append_column("text", texts.column().cast(pa.string()))


def _select_texts(docs: DataFrame) -> DataFrame:
    text = text_bytes(F.make_valid_utf8(F.col("text").cast("string")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for each row of ``docs``, without BOS or EOS ids.

    A null or empty text has no ids, and invalid UTF-8 bytes are treated as U+FFFD. When pair scores tie,
    the leftmost pair merges first. Texts are never truncated; a task needs up to about 100 bytes of memory
    per byte of text. Every row is encoded regardless of its id. Other columns are ignored, and empty input
    produces empty output.
    """
    get_model = broadcast_model(docs.sparkSession, model_file)
    return _select_texts(docs).mapInArrow(
        partial(_encode_batches, model=get_model), "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Return each ``(doc_id, ids)`` row with its decoded ``text``.

    A null or empty list decodes to an empty string. Control ids are dropped, null and out-of-vocabulary ids
    map to the unknown piece, and byte pieces that are not valid UTF-8 become U+FFFD. Rows and other
    columns are handled as in `encode`.
    """
    get_model = broadcast_model(encoded_df.sparkSession, model_file)
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("ids").cast("array<int>").alias("ids"),
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, model=get_model),
        "doc_id long, ids array<int>, text string",
    )


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Run `encode` then `decode` in a single pass. Word boundary markers in the input are decoded as spaces."""
    get_model = broadcast_model(docs.sparkSession, model_file)
    return _select_texts(docs).mapInArrow(
        lambda batches: _decode_batches(_encode_batches(batches, get_model), get_model),
        "doc_id long, ids array<int>, text string",
    )

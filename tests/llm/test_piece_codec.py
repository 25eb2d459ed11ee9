from __future__ import annotations

import hashlib
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from galewatch.llm import arrays, piece_codec, queries
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.merge_rounds import MergeRules
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, generate_text

TEXT_FRAGMENTS = [
    *" " * 4,
    "▁",
    "\n",
    "\r",
    ";",
    "a",
    "e",
    "th",
    "in",
    "=",
    "-",
    "é",
    "雨",
    "\U0001f32a",
]
TEXT_FRAGMENTS += ["\x00", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def model(piece_file):
    return piece_codec.PieceModel(*piece_codec.read_vocabulary(piece_file))


def split(values: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [values[start:end].tolist() for start, end in pairwise(offsets)]


def joined(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(
        [token_id for ids in id_lists for token_id in ids], np.int32
    ), arrays.sizes_to_offsets(np.array([*map(len, id_lists)]))


def reference_bpe_merge(word: list[int], rules: dict) -> list[int]:
    while candidates := [
        (rules[pair][0], pos)
        for pos, pair in enumerate(pairwise(word))
        if pair in rules
    ]:
        pos = min(candidates)[1]
        word = [*word[:pos], rules[word[pos], word[pos + 1]][1], *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("window", [1, 3, 64])
def test_merge_rounds_match_sequential_bpe_with_tied_and_unordered_ranks(window):
    for seed in range(60):
        rng = random.Random(seed)
        pairs = rng.sample(list(product(range(6), repeat=2)), rng.randint(1, 20))
        rules = {pair: (rng.randrange(5), rng.randrange(6)) for pair in pairs}
        words = [
            rng.choices(range(rng.randint(1, 4)), k=rng.randrange(40))
            for _ in range(20)
        ]
        assert split(*MergeRules(rules).apply(*joined(words), window)) == [
            reference_bpe_merge(word, rules) for word in words
        ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=90).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_sentencepiece(model, piece_library, texts):
    assert split(*model.encode(TextBuffer.of(pa.array(texts)))) == [
        piece_library.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.data())
def test_decode_matches_sentencepiece(model, piece_library, data):
    edge_case_pieces = [
        "<unk>",
        "<s>",
        "</s>",
        "▁",
        "▁▁",
        "▁the",
        *(f"<0x{byte:02X}>" for byte in b" \xe2\x96\x81\xc3\xa9\xed\xa0"),
    ]
    id_strategy = st.sampled_from(
        list(map(piece_library.piece_to_id, edge_case_pieces))
    ) | st.integers(0, 31_999)
    id_lists = data.draw(
        st.lists(st.lists(id_strategy, max_size=8), min_size=1, max_size=5)
    )
    assert model.decode(*joined(id_lists)).column().to_pylist() == [
        piece_library.decode(ids).encode() for ids in id_lists
    ]


def test_very_long_words_encode_correctly_in_bounded_rounds(
    model, piece_library, monkeypatch
):
    long_word = "".join(filter(str.isalpha, generate_text(1, 40_000)))
    texts = [
        long_word,
        "a" + "x" * 200_000,
        " " * 200_001 + "end",
        "=" * 99_999,
        "ha" * 70_001,
        "雨雪" * 30_000,
    ]
    rounds = []
    original_simultaneous = MergeRules._simultaneous
    monkeypatch.setattr(
        MergeRules,
        "_simultaneous",
        lambda *args: rounds.append(1) or original_simultaneous(*args),
    )
    assert split(*model.encode(TextBuffer.of(pa.array(texts)))) == [
        piece_library.encode(text) for text in texts
    ]
    assert len(rounds) < 1000


def test_dataframe_encode_decode_round_trip(spark, piece_file, piece_library):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 250_000)), (2, "a▁b")]
    docs_df = documents(spark, rows, ["ids", "n_tokens"])
    encoded = [(doc_id, piece_library.encode(text or "")) for doc_id, text in rows]
    expected = sort_rows(
        (*row, (text or "").replace("▁", " ")) for row, (_, text) in zip(encoded, rows)
    )
    assert (
        sort_rows(
            piece_codec.decode(
                piece_codec.encode(docs_df, piece_file), piece_file
            ).collect()
        )
        == expected
    )
    assert sort_rows(piece_codec.round_trip(docs_df, piece_file).collect()) == expected
    assert piece_codec.round_trip(documents(spark, []), piece_file).count() == 0


def test_handles_invalid_utf8_and_token_ids(spark, piece_file, piece_library):
    # Synthetic test data: invalid UTF-8 bytes, and null or out-of-range token IDs.
    invalid_text_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert piece_codec.round_trip(invalid_text_df, piece_file).first().text == "a�b"
    rows = [(1, None, "x"), (2, [None, -1, 32_000], "x")]
    invalid_ids_df = spark.createDataFrame(
        rows, "doc_id long, ids array<int>, text string"
    )
    decoded_df = piece_codec.decode(invalid_ids_df, piece_file).select("doc_id", "text")
    assert sort_rows(decoded_df.collect()) == [
        (1, ""),
        (2, piece_library.decode([0, 0, 0])),
    ]


def test_rejects_model_with_text_normalization(piece_file, monkeypatch):
    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda processor, text: original_encode(processor, text.strip()),
    )
    with pytest.raises(ValueError, match="normalisation"):
        piece_codec.read_vocabulary(piece_file)


def test_query_on_sample_data(spark, sample_dir, sample_texts, piece_library):
    def compute_digests(ids: list[int]) -> tuple:
        texts = ",".join(map(str, ids)), piece_library.decode(ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (doc_id, *compute_digests(piece_library.encode(text or "")))
        for doc_id, text in sample_texts
    ]
    assert sort_rows(
        queries.piece_round_trip(spark, sample_dir).collect()
    ) == sort_rows(expected)

from __future__ import annotations

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from galewatch.llm import queries, simple8b, token_files
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.encoding import Encoder
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, generate_text

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "a",
    "The",
    "é",
    "7",
    "'s",
    "'",
    ".",
    "!",
    "<",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "雨"]), max_size=12
).map("".join)
TOKEN_RUNS = st.tuples(
    st.sampled_from([0, 1, 6, 200, 4000, 32766, 32767, 50256, 2**32 - 1]),
    st.integers(1, 700),
)


@pytest.fixture(scope="module")
def encoder(bpe_file) -> Encoder:
    return Encoder(Path(bpe_file).read_text(encoding="utf-8"))


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(TextBuffer.of(pa.array(texts)), end_id=2)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=1500)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_cached_piece_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 2] for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding(bpe_file):
    spec = json.loads(Path(bpe_file).read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["One.\nTwo, three", ""]
    expected = Tokenizer.from_str(json.dumps(spec)).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(Encoder(json.dumps(spec)), texts) == [
        [*encoding.ids, 2] for encoding in expected
    ]


@settings(deadline=None)
@given(st.lists(TOKEN_RUNS, max_size=8), st.data())
def test_simple8b_round_trip_and_random_access(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    packed = simple8b.PackedIds.from_bytes(*simple8b.encode(ids).to_bytes())
    assert simple8b.decode(packed).tolist() == ids.tolist()
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert simple8b.decode_range(packed, start, end).tolist() == ids[start:end].tolist()


def test_simple8b_words_have_expected_bit_layout():
    packed = simple8b.encode(np.array([4096, 1, 40000, 2, 6], np.uint32))
    assert packed.words.tolist() == [
        12 << 60 | 3 << 45 | 0 << 30 | 2 << 15 | 4097,
        15 << 60 | 7,
    ]
    assert packed.escapes.tolist() == [40000]
    assert [
        word >> 60
        for word in simple8b.encode(np.full(360, 50000, np.uint32)).words.tolist()
    ] == [0, 1]


def expected_stream(rows, tokenize):
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    ):
        ids = np.array([*tokenize(text), 2], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def test_token_files_contain_all_rows_in_order(spark, tmp_path, bpe_file, plain_ids):
    rows = [
        *EDGE_CASE_ROWS,
        (-3, generate_text(0, 30_000)),
        *((7 * seed % 50, generate_text(seed, 40)) for seed in range(50)),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    token_files.write_tokens(
        documents(session, rows, ["shard", "start"]), str(tmp_path), bpe_file, end_id=2
    )
    expected = list(expected_stream(rows, plain_ids))
    assert sort_rows(
        token_files.read_tokens(spark, str(tmp_path)).collect()
    ) == sort_rows(expected)

    files = sorted((tmp_path / "segments").glob("*.parquet"))
    segments = [
        segment for file in files for segment in pq.read_table(file).to_pylist()
    ]
    packed_segments = (
        simple8b.PackedIds.from_bytes(*map(segment.get, simple8b.PackedIds._fields))
        for segment in segments
    )
    assert len(files) > 1
    assert b"".join(
        simple8b.decode(packed).tobytes() for packed in packed_segments
    ) == b"".join(row[3] for row in expected)


def test_empty_input_returns_no_rows(spark, tmp_path, bpe_file):
    token_files.write_tokens(documents(spark, []), str(tmp_path), bpe_file, end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path)).count() == 0


def test_token_stream_query_matches_reference_on_sample(
    spark, sample_dir, sample_texts, plain_ids
):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_stream(sample_texts, plain_ids)
    ]
    assert sort_rows(queries.token_stream(spark, sample_dir).collect()) == sort_rows(
        expected
    )

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from galewatch.llm import alignment, queries
from galewatch.llm.encoding import tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, generate_text


@pytest.fixture(scope="module")
def plain_tokens(bpe_file, piece_library):
    """Return a function giving both libraries' token IDs and byte offsets. A's token bytes come from its rank file."""
    tokenizer = Tokenizer.from_file(bpe_file)
    tokenizer.encode_special_tokens = True
    ranks = map(
        bytes.split,
        Path(tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    a_bytes = {
        int(token_id): base64.b64decode(token_b64) for token_b64, token_id in ranks
    }

    def get_piece_bytes(token_id: int) -> bytes:
        piece = piece_library.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if piece_library.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    b_bytes = list(map(get_piece_bytes, range(piece_library.vocab_size())))

    def tokenize(text: str | None) -> tuple[list[int], ...]:
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids
        b = piece_library.encode(text or "")
        token_bytes = [a_bytes[token_id] for token_id in a], [
            b_bytes[token_id] for token_id in b
        ]
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            return [], [], [0], [0]
        return a, b, *([0, *accumulate(map(len, tokens))] for tokens in token_bytes)

    return tokenize


def reference_alignment_groups(
    a_offsets: list[int], b_offsets: list[int]
) -> list[tuple[int, int, int]]:
    b_ends = {end: count for count, end in enumerate(b_offsets)}
    return [
        (count, b_ends[end], end)
        for count, end in enumerate(a_offsets)
        if count and end in b_ends
    ]


def reference_alignment_report(rows: list[tuple], tokenize) -> list[tuple]:
    aligned = [
        (doc_id, a, b, reference_alignment_groups(*offsets))
        for doc_id, text in rows
        for a, b, *offsets in [tokenize(text)]
    ]
    links = [
        [(a[i - 1], b[j - 1]) for i, j, _ in groups] for _, a, b, groups in aligned
    ]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = Counter()
    report = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, a, b, groups), doc_links in zip(aligned, links):
        segments = [
            (a[i:k], b[j:m]) for (i, j, _), (k, m, _) in pairwise([(0, 0, 0), *groups])
        ]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in segment) for segment in segments
        )
        support = sum(counts[link] == max_counts[link[1]] for link in doc_links), sum(
            counts[link] for link in doc_links
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        report.append(
            (doc_id, len(a), len(b), len(groups), len(doc_links), *support, digest)
        )
    return report


def test_overlaps_and_groups_match_brute_force(
    spark, bpe_file, piece_file, plain_tokens
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 80)),
        (2, "a▁b"),
        (3, " it's  2024\n\n <s> <0x41>\xad"),
    ]
    rows += [(4, " "), (5, "\U0001f32a")]
    expected = []
    for doc_id, text in rows:
        a, b, a_offsets, b_offsets = plain_tokens(text)
        overlaps = [
            (i, j, max(a_start, b_start), min(a_end, b_end))
            for i, (a_start, a_end) in enumerate(pairwise(a_offsets))
            for j, (b_start, b_end) in enumerate(pairwise(b_offsets))
            if a_start < b_end and b_start < a_end
        ]
        expected.append(
            (doc_id, a, b, overlaps, reference_alignment_groups(a_offsets, b_offsets))
        )
    actual = alignment.align(
        documents(spark, rows, ["groups", "links", "start"]), bpe_file, piece_file
    ).collect()
    assert sort_rows(
        (*row[:3], [*map(tuple, row.overlaps)], [*map(tuple, row.groups)])
        for row in actual
    ) == sort_rows(expected)
    assert {row.doc_id for row in actual if not row.a_ids} == {2, 900, 901}


def test_invalid_utf8_produces_no_tokens(spark, bpe_file, piece_file):
    # The invalid UTF-8 bytes are synthetic test data.
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    row = alignment.align(
        invalid_df, bpe_file, piece_file, list(alignment.COLUMN_TYPES)
    ).first()
    assert tuple(row) == (0, 0, 0, 0, [], [], [], [], [], "")


def test_tied_links_are_all_marked_best_and_extra_columns_are_preserved(spark):
    link_1, link_2, link_3 = (a_id << 32 | 7 for a_id in (1, 2, 3))
    rows = [
        ("x", [link_1, link_2]),
        ("x", [link_1, link_2]),
        (None, [link_3]),
        ("y", []),
        ("z", None),
    ]
    aligned_df = spark.createDataFrame(rows, "row string, links array<long>")
    counts_df = alignment.link_counts(aligned_df).select(
        "a_id", "b_id", "count", "best"
    )
    assert sort_rows(counts_df.collect()) == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
    ]
    expected = [
        ("x", 2, 2, 4),
        ("x", 2, 2, 4),
        ("y", 0, 0, 0),
        ("z", 0, 0, 0),
        (None, 1, 0, 1),
    ]
    assert sort_rows(alignment.with_link_support(aligned_df).collect()) == expected


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (1, generate_text(1, 220_000))]],
    ids=["none", "odd and long"],
)
def test_query_on_synthetic_data(spark, tmp_path, plain_tokens, rows):
    documents(spark, rows, ["n_a", "rest"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sort_rows(
        queries.tokenizer_alignment(spark, str(tmp_path)).collect()
    ) == sort_rows(reference_alignment_report(rows, plain_tokens))


def test_query_on_sample_data(spark, sample_dir, sample_texts, plain_tokens):
    actual = queries.tokenizer_alignment(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(
        reference_alignment_report(sample_texts, plain_tokens)
    )

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galewatch.llm import packing, patterns, queries
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, generate_text


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 9, 1000]), min_size=1, max_size=24))
def test_plan_has_one_slot_for_each_piece(counts):
    plan = patterns.plan_sequences(np.array([0, *counts]))
    slots = Counter()
    for pattern, repeats in plan.items():
        assert 0 < sum(pattern) <= len(counts) and list(pattern) == sorted(
            pattern, reverse=True
        )
        for length in pattern:
            slots[length] += repeats
    assert slots == Counter(dict(enumerate(counts, 1)))


def test_plan_beats_best_fit_when_tight_packing_requires_triples():
    lengths = np.random.default_rng(0).integers(100, 275, 50_000)
    histogram = np.bincount(lengths, minlength=513)
    n_sequences = sum(patterns.plan_sequences(histogram).values())
    assert (
        n_sequences
        <= 1.005 * lengths.sum() / 512
        < 0.97 * sum(patterns.best_fit_decreasing(histogram).values())
    )


@pytest.mark.parametrize("depth", [2, 3, 4, 5, 6])
def test_exact_patterns_match_brute_force_for_each_shape(depth):
    lengths = [30, 21, 15, 12, 9, 8, 7, 6, 5, 3, 2, 0]
    shape = {2: "ab", 3: "abc", 4: "abbc", 5: "aabcc", 6: "aabbcc"}[depth]
    candidates = (
        pattern
        for pattern in combinations_with_replacement(lengths, depth)
        if len({*zip(shape, pattern)}) == len({*shape})
    )
    actual = patterns.enumerate_exact_patterns(np.isin(np.arange(31), lengths), depth)
    assert sorted(map(tuple, actual.T.tolist())) == sorted(
        pattern for pattern in candidates if sum(pattern) == 30
    )


@pytest.mark.parametrize(("shortest", "longest"), [(400, 600), (380, 440), (300, 380)])
def test_deeper_patterns_beat_best_fit_when_triples_cannot_fill_a_sequence(
    shortest, longest
):
    lengths = np.random.default_rng(0).integers(shortest, longest, 200_000)
    histogram = np.bincount(lengths, minlength=2049)
    n_sequences = patterns.plan_sequences(histogram).total()
    assert (
        n_sequences
        <= 1.02 * lengths.sum() / 2048
        < 0.95 * patterns.best_fit_decreasing(histogram).total()
    )


def test_uniform_lengths_need_no_more_sequences_than_best_fit():
    histogram = np.bincount(np.random.default_rng(0).integers(1, 513, 50_000))
    assert (
        patterns.plan_sequences(histogram).total()
        <= patterns.best_fit_decreasing(histogram).total()
    )


def test_fit_reaches_the_least_squares_optimum_over_all_patterns():
    histogram = np.append(0, np.random.default_rng(1).integers(1, 400, 16))
    exact_patterns = [
        pattern
        for pattern in combinations_with_replacement(range(17), 3)
        if sum(pattern) == 16
    ]
    scale = np.sqrt(np.arange(17))
    columns = [scale * np.bincount(pattern, minlength=17) for pattern in exact_patterns]
    repeats = np.zeros(len(exact_patterns))
    residuals = scale * histogram
    for _ in range(2000):
        for i, column in enumerate(columns):
            delta = max(column @ residuals / (column @ column), -repeats[i])
            repeats[i] += delta
            residuals -= delta * column
    selected_patterns, fitted_repeats = patterns.fit_repeat_counts(
        patterns.enumerate_exact_patterns(histogram > 0), histogram
    )
    slot_counts = sum(
        count * np.bincount(pattern, minlength=17)
        for pattern, count in zip(selected_patterns.T, fitted_repeats)
    )
    assert np.abs(residuals).max() > 10 and np.allclose(
        scale * (histogram - slot_counts), residuals, atol=0.5
    )


def test_assignment_preserves_columns_that_collide_with_internal_names(spark):
    schema = "doc_id long, piece int, length long, rank string, salt string, row string, offset string"
    assigned_df = packing.assign_pieces_to_sequences(
        spark.createDataFrame([(1, 0, 2, "a", "b", "c", "d")] * 2, schema), 4
    )
    assert sort_rows(assigned_df.collect()) == [
        (1, 0, 2, "a", "b", "c", 0, offset) for offset in (0, 2)
    ]


def expected_pieces(rows, tokenize, capacity):
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 0], "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def group_by_sequence(assigned_rows, capacity) -> dict[int, list]:
    by_sequence = defaultdict(list)
    for row in sorted(assigned_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(other.length for other in by_sequence[row.sequence_id])
            <= capacity - row.length
        )
        by_sequence[row.sequence_id].append(row)
    return by_sequence


def test_every_token_is_packed_once(spark, bpe_file, plain_ids):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " a" * 63),
        (2, " a" * 64),
        (3, " a" * 127),
        (4, generate_text(0, 9000)),
    ]
    rows += [(10 + i, generate_text(i % 40, 1 + i % 13)) for i in range(200)]
    pieces_df = packing.tokenize_and_chunk(
        documents(spark, rows, ["length", "rank", "salt"]), bpe_file, 64, end_id=0
    )
    assigned_df = packing.assign_pieces_to_sequences(pieces_df, 64).cache()
    assert sort_rows(row[:5] for row in assigned_df.collect()) == sort_rows(
        expected_pieces(rows, plain_ids, 64)
    )
    expected = {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in group_by_sequence(assigned_df.collect(), 64).items()
    }
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(assigned_df).collect()
    } == expected
    assigned_df.unpersist()


def test_empty_table(spark, bpe_file):
    assert (
        packing.assign_pieces_to_sequences(
            packing.tokenize_and_chunk(documents(spark, []), bpe_file, 64, end_id=0), 64
        ).count()
        == 0
    )


def test_query_on_sample_data(spark, sample_dir, sample_texts, plain_ids):
    actual = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(sample_texts, plain_ids, 2048)
    ]
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert (
        len(group_by_sequence(actual, 2048))
        <= 1.005 * sum(row.length for row in actual) / 2048
    )

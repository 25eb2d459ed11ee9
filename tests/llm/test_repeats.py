from __future__ import annotations

import hashlib
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galewatch.llm import anchors, bwt, queries, repeats, routing
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.routing import ShuffleRouter
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    mutate_text,
    generate_text,
)

BYTE_STRING_LISTS = st.lists(
    st.text("ab\x00é", max_size=30).map(str.encode), min_size=1, max_size=8
)


def make_texts(strings) -> TextBuffer:
    return TextBuffer.of(pa.array(strings, pa.binary()))


def brute_force_dedup(rows, length):
    """Return ``(doc_id, kept, spans)`` per document, removing every previously seen byte window."""
    seen, result = set(), []
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, data in sorted(
        encoded, key=lambda row: (row[0] is None, row[0] or 0, row[1])
    ):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"\x01" * length
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                deduplicated,
                [run.span() for run in re.finditer(b"\x01+", duplicate_mask)],
            )
        )
    return sort_rows(result)


def collect_dedup_results(docs_df, length, **options):
    rows = repeats.find_repeats(docs_df, length, **options).collect()
    return sort_rows(
        (row.rest.doc_id, bytes(row.kept), [tuple(span) for span in row.spans])
        for row in rows
    )


@settings(deadline=None)
@given(BYTE_STRING_LISTS, st.integers(1, 40))
def test_merged_shards_match_bwt_of_full_input(strings, shard_bytes):
    merged, lcp = bwt.merge(
        [bwt.transform(shard) for shard in make_texts(strings).portions(shard_bytes)],
        64,
    )
    symbols = [
        symbol for i, data in enumerate(strings) for symbol in (*data, i - len(strings))
    ]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert merged.starts.tolist() == suffix_array
    assert merged.before.tolist() == [
        max(symbols[start - 1] + 1, 0) for start in suffix_array
    ]
    expected_lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


@settings(deadline=None)
@given(BYTE_STRING_LISTS, st.integers(1, 24), st.sampled_from([3, 1000]))
def test_duplicate_windows_share_a_key_but_not_a_fragment(strings, length, batch_size):
    texts = make_texts(strings)
    key_by_window, starts = {}, []
    for start, size, key in (
        fragment
        for batch in anchors.iter_fragment_batches(texts, length, batch_size)
        for fragment in zip(*batch)
    ):
        window_starts = range(start, start + size - length + 1)
        windows = {
            texts.data[offset : offset + length].tobytes() for offset in window_starts
        }
        assert len(windows) == len(window_starts)
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
        starts += window_starts
    expected = [
        np.arange(text_start, text_end - length + 1)
        for text_start, text_end in zip(texts.bounds, texts.bounds[1:])
    ]
    assert starts == np.concatenate(expected).tolist()


def make_corpus():
    passage = generate_text(1, 60)
    base = generate_text(2, 400)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {passage} {generate_text(-doc_id - 500, 9)}",
        )
        for doc_id in range(10, 40)
    ]
    rows += [(50 + i, mutate_text(base, i, i)) for i in range(8)]
    rows += [
        (60, "ab" * 400),
        (61, "b" * 100),
        (62, "b" * 99),
        (63, "c" * 101),
        (64, generate_text(3, 20_000) * 2),
    ]
    return [
        *rows,
        (-5, passage[:150]),
        (65, base[:700]),
        (66, base[700:]),
        (None, base),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (100, {}),
        (100, {"block_bytes": 9000, "crowd": 3, "fan_out": 4}),
        (7, {"crowd": 50}),
    ],
)
def test_dedup_matches_brute_force(spark, length, sizes):
    docs_df = documents(
        spark, make_corpus(), clashing=["block", "rest", "kept", "spans", "a.b"]
    )
    assert collect_dedup_results(docs_df, length, **sizes) == brute_force_dedup(
        make_corpus(), length
    )


def test_rows_per_sender_are_bounded_by_fan_out():
    receivers = np.random.default_rng(0).integers(0, 25_000_000, 100_000)
    assert (
        len(ShuffleRouter(25_000_000).addressed(0, receivers, keys=receivers))
        <= ShuffleRouter.fan_out
    )


@pytest.mark.parametrize(("groups", "fan_out"), [(36, 32), (70, 8)])
def test_relay_input_is_at_most_twice_sender_output(
    spark, monkeypatch, groups, fan_out
):
    make_relay = routing._relay

    def make_checked_relay(width):
        relay = make_relay(width)

        def check_load_and_relay(rows):
            assert len(rows["receivers"].combine_chunks().flatten()) <= 2 * groups
            return relay(rows)

        return check_load_and_relay

    monkeypatch.setattr(routing, "_relay", make_checked_relay)
    router = ShuffleRouter(groups, fan_out)
    receivers = np.arange(groups)
    sent = pa.concat_tables(
        router.addressed(sender, receivers, keys=sender * groups + receivers)
        for sender in range(groups)
    )
    received_df = router.delivered(spark.createDataFrame(sent)).agg(
        F.sort_array(F.flatten(F.collect_list("keys")))
    )
    assert dict(received_df.collect()) == {
        receiver: (receivers * groups + receiver).tolist() for receiver in range(groups)
    }


@pytest.mark.parametrize("groups", [1025, 2400, 2**20 + 1])
def test_relay_batches_are_balanced_and_sorted_by_receiver(groups):
    receivers = np.random.default_rng(0).integers(0, groups, 100_000)
    batches = (
        ShuffleRouter(groups)
        .addressed(0, receivers, keys=receivers)["receivers"]
        .to_pylist()
    )
    assert max(map(len, batches)) < len(receivers) / 25
    assert np.array_equal(np.concatenate(batches), np.sort(receivers))


def test_long_single_character_run_stays_within_memory_limit():
    size = 8 << 20
    block = pa.table({"block": [0], "doc_id": [1], "text": [b"a" * size], "rest": [0]})
    tracemalloc.start()
    shared_anchors = repeats._find_shared_anchors(
        20_000, ShuffleRouter(1), repeats._count_anchors(100, ShuffleRouter(1), block)
    )
    spans = repeats._find_duplicate_spans(
        100, ShuffleRouter(1), repeats._extract_fragments(100, 1, block, shared_anchors)
    )
    deduplicated = repeats._remove_spans(False, block, spans)["kept"].to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert deduplicated == [b"a"] and peak_bytes < (50 << 20) + 2 * size


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_dedup_preserves_schema_and_utf8_boundaries(spark):
    passage = generate_text(4, 40)
    rows = [
        (1, f"é{passage}é"),
        (2, f"new ©{passage}è text"),
        (3, f"é{passage}é"),
        (4, None),
        (5, "short"),
    ]
    docs_df = documents(spark, rows, clashing=["spans", "n_chars"])
    deduplicated_df = repeats.remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_texts = {1: rows[0][1], 2: "new  text", 4: "", 5: "short"}
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (doc_id, text, "spans", str(len(text)))
        for doc_id, text in expected_texts.items()
    )


def test_suffix_dedup_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = (
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = []
    for doc_id, deduplicated, spans in brute_force_dedup(rows, 100):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(deduplicated) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert sort_rows(queries.suffix_dedup(spark, sample_dir).collect()) == sort_rows(
        expected
    )

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from galewatch.llm import frames, minhash, queries
from galewatch.llm.components import connected_components
from galewatch.llm.minhash import MinHashConfig
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    mutate_text,
    generate_text,
    smallest_reachable,
)


def shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_dedup(rows, shingle_size):
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(
            [row for row in doc_shingles if row[0] is not None and row[1]], 2
        )
        if 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]
    component = smallest_reachable([doc_id for doc_id, _ in rows], edges)
    return sort_rows(
        (doc_id, len(shingle_set), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    )


def make_corpus():
    base_text = generate_text(1, 200)
    edit_chain = [generate_text(2, 300)]
    for step in range(25):
        edit_chain.append(mutate_text(edit_chain[-1], step, 5))
    unique_words = [f"w{i}" for i in range(101)]
    rows = [(100 + 37 * i % 26, text) for i, text in enumerate(edit_chain)]
    rows += [(200 + i, mutate_text(base_text, i, 1 + i % 11)) for i in range(150)]
    rows += [
        (400 + i, f"{generate_text(3, 80)} {generate_text(50 + i, 12)}")
        for i in range(60)
    ]
    rows += [
        (1, " ".join(unique_words)),
        (2, " ".join(unique_words[:81])),
        (3, " ".join(unique_words[21:])),
    ]
    rows += [
        (4, "Word"),
        (5, " wORD\n"),
        (6, "É"),
        (7, "é"),
        (8, "a b a b"),
        (9, "b a b"),
        (10, generate_text(4, 30_000)),
    ]
    return [
        *rows,
        (11, mutate_text(generate_text(4, 30_000), 0, 300)),
        (None, base_text),
        (12, None),
        (13, "and here is the other"),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "settings",
    [MinHashConfig(shingle_words=2), MinHashConfig(shingle_words=5, tile_rows=4)],
)
def test_matches_brute_force(spark, settings):
    docs_df = documents(spark, make_corpus(), ["node", "key", "component_id", "kept"])
    assert sort_rows(
        minhash.near_duplicates(docs_df, settings).collect()
    ) == brute_force_dedup(make_corpus(), settings.shingle_words)


def test_templated_pages_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    template = generate_text(7, 1500)
    rows = [(i, f"{template} {generate_text(100 + i, 150 + 2 * i)}") for i in range(70)]
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    actual = minhash.near_duplicates(
        documents(spark, rows), MinHashConfig(tile_bytes=100_000)
    ).collect()
    assert (
        sort_rows(actual) == brute_force_dedup(rows, 5)
        and 10 < sum(row.kept for row in actual) < 60
    )


def test_tiles_are_bounded_by_weight_and_cover_each_pair_once(spark):
    members_df = spark.range(60).select(
        "id", F.lit(0).alias("key"), F.lit(True).alias("active")
    )
    grouped_by_tile = frames.assign_tiles(
        members_df, ["key"], F.col("id"), F.lit(1 / 8)
    ).groupBy("low", "high")
    tiles = grouped_by_tile.agg(
        F.collect_list(F.struct("id", "chunk")).alias("rows")
    ).collect()
    pairs = [
        (a.id, b.id)
        for low, high, rows in tiles
        for a, b in itertools.combinations(sorted(rows), 2)
        if low == high or a.chunk != b.chunk
    ]
    assert (
        sorted(pairs) == list(itertools.combinations(range(60), 2))
        and max(len(tile.rows) for tile in tiles) <= 16
    )


@pytest.mark.parametrize("size", [1, 100, 10_000])
def test_rebatching_splits_only_at_group_boundaries(size):
    keys = np.sort(np.random.default_rng(0).integers(0, 40, 300) ** 2 // 100)
    batches = pa.table({"key": keys}).to_batches(max_chunksize=37)
    batch_keys = [
        batch["key"].to_pylist()
        for batch in frames.rebatch_by_group(iter(batches), ["key"], size)
    ]
    assert sum(batch_keys, []) == keys.tolist() and (len(batch_keys) == 1) == (
        size == 10_000
    )
    assert all(
        first[-1] < second[0] for first, second in itertools.pairwise(batch_keys)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (1, generate_text(1, 200)),
        (2, mutate_text(generate_text(1, 200), 0, 1)),
        (2, generate_text(1, 200)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows, ["kept", "count"]).select(
        "text", "kept", "doc_id", "count"
    )
    deduped_df = minhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        {rows[0], *EDGE_CASE_ROWS}
    )


def test_empty_table(spark):
    assert minhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = [(97 * step % 301, 97 * (step + 1) % 301) for step in range(300)]
    star = [(5000, 1000 + leaf) for leaf in range(200)]
    edges_df = spark.createDataFrame(
        [*path, *star, *star, (-1, -1), (None, 7)], "a long, b long"
    )
    expected = smallest_reachable(
        {node for edge in path + star for node in edge}, path + star
    )
    assert sort_rows(connected_components(edges_df).collect()) == sort_rows(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_query_on_sample_data(spark, sample_dir, sample_texts):
    assert sort_rows(
        queries.text_duplicates(spark, sample_dir).collect()
    ) == brute_force_dedup(sample_texts, 2)

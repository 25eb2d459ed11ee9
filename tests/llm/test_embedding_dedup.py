from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from galewatch.llm import embedding_dedup, queries
from galewatch.llm.embedding_dedup import SubspaceJoin, find_near_duplicates
from tests.llm.samples import sort_rows, smallest_reachable


def brute_force_dedup(rows):
    def is_valid(vec_id, vector, label):
        return (
            None not in (vec_id, label, *(vector or [None]))
            and all(map(math.isfinite, vector))
            and any(vector)
        )

    normalized = {
        i: np.array(row[1]) / max(map(abs, row[1]))
        for i, row in enumerate(rows)
        if is_valid(*row)
    }
    normalized = {
        i: vector / np.linalg.norm(vector) for i, vector in normalized.items()
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(normalized, 2)
        if rows[a][2] == rows[b][2]
        and len(normalized[a]) == len(normalized[b])
        and normalized[a] @ normalized[b] >= 0.93
    ]
    degree = Counter(node for edge in edges for node in edge)
    component = smallest_reachable(
        [row[0] for row in rows], [(rows[a][0], rows[b][0]) for a, b in edges]
    )
    return sort_rows(
        (row[0], degree[i], component[row[0]], component[row[0]] == row[0])
        for i, row in enumerate(rows)
    )


def make_embedding_rows(dim):
    rng = np.random.default_rng(dim)
    centroids = rng.standard_normal((12, dim))
    assigned_centroids = centroids[rng.integers(0, 12, 500) ** 2 // 12]
    embeddings = assigned_centroids + rng.uniform(
        0, 0.5, (500, 1)
    ) * rng.standard_normal((500, dim))
    rows = [
        (i, vector.astype(np.float32).tolist(), i % 5 // 3)
        for i, vector in enumerate(embeddings)
    ]
    base_vector = rows[0][1]
    edge_cases = [
        None,
        [],
        [0.0] * dim,
        [None, *base_vector[1:]],
        [math.nan, *base_vector[1:]],
        [math.inf, *base_vector[1:]],
        base_vector[:3],
        base_vector[:3],
        base_vector,
        base_vector,
    ]
    rows += [(600 + i, vector, 0) for i, vector in enumerate(edge_cases)]
    return [
        *rows,
        (700, base_vector, None),
        (701, base_vector, None),
        (None, base_vector, 0),
        rows[1],
        (2, rows[40][1], 0),
        (-1, [8 * x for x in base_vector], 0),
    ]


@pytest.mark.parametrize(
    ("element", "width", "join"),
    [
        pytest.param("float", 64, SubspaceJoin(), id="one tile"),
        pytest.param("float", 64, SubspaceJoin(tile_rows=40), id="several tiles"),
        pytest.param(
            "double", 10, SubspaceJoin(block_width=4, tile_rows=9), id="uneven blocks"
        ),
        pytest.param("float", 16, SubspaceJoin(tile_rows=160), id="split ranges"),
    ],
)
def test_matches_brute_force(spark, element, width, join):
    schema = f"vec_id long, embedding array<{element}>, label int, node string, vector string"
    embeddings_df = spark.createDataFrame(
        [(*row, "x", "y") for row in make_embedding_rows(width)], schema
    )
    assert sort_rows(
        find_near_duplicates(embeddings_df, join).collect()
    ) == brute_force_dedup(make_embedding_rows(width))


def test_range_join_prunes_comparisons_without_missing_pairs(monkeypatch):
    axes, squared_radius = SubspaceJoin().blocks(64)[0]
    points = embedding_dedup._rotate_and_quantize(
        np.random.default_rng(0).standard_normal((6000, 64))
    )[:, axes].astype(np.int64)
    neighbors = (
        np.flatnonzero(((points[:b] - points[b]) ** 2).sum(axis=1) <= squared_radius)
        for b in range(len(points))
    )
    expected = sorted(
        [a, b] for b, indices in enumerate(neighbors) for a in indices.tolist()
    )

    range_search = embedding_dedup._BlockRangeSearch(points, squared_radius)
    comparison_counts = []
    original_compare = range_search._compared
    monkeypatch.setattr(
        range_search,
        "_compared",
        lambda a, b: comparison_counts.append(len(a) * len(b))
        or original_compare(a, b),
    )
    actual = np.hstack(
        [
            np.sort(pairs, axis=0)
            for pairs in range_search.within(np.arange(len(points)))
        ]
    )
    assert sorted(actual.T.tolist()) == expected
    assert 0 < len(expected) < sum(comparison_counts) < 0.3 * math.comb(len(points), 2)


def test_cosine_threshold_and_extreme_magnitudes(spark):
    def make_vector(cosine, scale):
        return [scale * cosine, scale * math.sqrt(1 - cosine**2)]

    rows = [
        (1, make_vector(1, 1e300), 0),
        (2, make_vector(0.93 + 1e-12, 1e-300), 0),
        (3, make_vector(1, 1.0), 1),
        (4, make_vector(0.93 - 1e-12, 1), 1),
    ]
    result_df = find_near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )
    assert sort_rows(result_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_empty_table(spark):
    assert (
        find_near_duplicates(
            spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
        ).count()
        == 0
    )


def test_query_on_sample_data(spark, sample_dir):
    rows = (
        queries.table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert sort_rows(
        queries.embedding_duplicates(spark, sample_dir).collect()
    ) == brute_force_dedup(rows)

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from galewatch.llm import queries, spelling
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    prefix_len = len(os.path.commonprefix([shorter, longer]))
    return (
        shorter != longer
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_spelling_groups(counts: dict[str, int], pairs=None) -> list[tuple]:
    neighbors = {word: [] for word in counts}
    for word, other in combinations(counts, 2) if pairs is None else pairs:
        if is_one_edit_apart(word, other):
            neighbors[word].append(other)
            neighbors[other].append(word)
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbors.items()
        if counts[other] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_rows(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def reference_letter_runs(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall("[a-zÀ-ÿ]+", lowered)


def create_occurrences_df(spark, counts: dict):
    counts_df = spark.createDataFrame(
        list(counts.items()), "word string, n int"
    ).repartition(3)
    return counts_df.select(
        F.explode(F.array_repeat("word", F.col("n"))).alias("word"),
        "n",
        F.lit(0).alias("root"),
    )


@pytest.mark.parametrize("bucket_rows", [2, 64])
def test_variant_groups_match_brute_force(spark, bucket_rows):
    rng = random.Random(bucket_rows)
    words = {
        "".join(rng.choices("aabé\U0001f32a", k=rng.randint(1, 9))) for _ in range(1500)
    }
    counts = {
        word: rng.choice([1, 1, 1, 9, 10, 10, 100, 100, 1000]) for word in sorted(words)
    }
    variants_df = spelling.group_variants(
        create_occurrences_df(spark, {**counts, None: 3, "": 3}),
        1,
        1,
        bucket_rows=bucket_rows,
    )
    assert sort_rows(variants_df.collect()) == reference_spelling_groups(counts)


def test_variant_chains_tie_breaking_and_frequency_threshold(spark):
    counts = {
        "weathers": 2000,
        "weather": 200,
        "weathor": 20,
        "wearhor": 2,
        "feather": 21,
        "leather": 1,
        "eather": 50,
    }
    counts |= {"raining": 2, "rainéng": 30, "rainzng": 30, "ranining": 2, "riainng": 2}
    assert sort_rows(
        spelling.group_variants(create_occurrences_df(spark, counts)).collect()
    ) == [
        ("feather", None, "feather", 21, 1, None),
        ("raining", "rainzng", "rainzng", 2, 3, 30),
        ("rainzng", None, "rainzng", 30, 2, None),
        ("rainéng", None, "rainéng", 30, 2, None),
        ("ranining", None, "ranining", 2, 1, None),
        ("riainng", None, "riainng", 2, 0, None),
        ("wearhor", "weathor", "weathers", 2, 1, 20),
        ("weather", "weathers", "weathers", 200, 3, 2000),
        ("weathers", None, "weathers", 2000, 1, None),
        ("weathor", "weather", "weathers", 20, 2, 200),
    ]


def test_shared_prefix_does_not_overflow_buckets(spark):
    rng = random.Random(0)
    words = {
        "sharedstem" + "".join(rng.choices(string.ascii_lowercase, k=6))
        for _ in range(5000)
    }
    counts_df = spark.createDataFrame(
        [(word, 2) for word in words], "word string, n long"
    )
    bucket_sizes_df = (
        spelling._bucket_words(counts_df, spelling.MAX_BUCKET_ROWS)
        .groupBy(*spelling.BUCKET_KEYS)
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= spelling.MAX_BUCKET_ROWS


def test_handles_edge_case_documents_and_very_long_words(spark, tmp_path):
    long_word = "".join(random.Random(0).choices("abc", k=60_000))
    rows = [
        *EDGE_CASE_ROWS,
        (1, "WITHOUT2without ÉTÉÉTÉS étéétés Ā×÷ÀÿÀÿÀ " * 2),
        (2, f"{long_word} " * 20 + f"{long_word[1:]} " * 2),
    ]
    counts = Counter(word for _, text in rows for word in reference_letter_runs(text))
    documents(spark, rows, ["word", "run", "n"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.spelling_variants(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == reference_spelling_groups(
        {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    )
    assert {row.word: row.root for row in actual}[long_word[1:]] == long_word


def test_empty_input_returns_no_rows(spark):
    assert (
        spelling.group_variants(spelling.extract_words(documents(spark, []))).count()
        == 0
    )

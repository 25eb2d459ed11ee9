"""Group rare spellings under a frequent word at edit distance 1, using an exact asymmetric q-chunk join.

For each pair, the shorter word (either one, for equal lengths) is split into two disjoint chunks. A single
edit leaves one chunk intact, so it matches a positional gram of the other word, shifted by at most one position.
The word lengths determine the shift, so only grams at positions that can match a chunk are extracted and shuffled.

A chunk shared by many words, such as a common suffix, causes skew. The remaining substrings must also be at
edit distance 1, so oversized buckets are split recursively by the same rule instead of being compared pairwise.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.llm.frames import broadcast_if_small
from galewatch.operators.columns import explode_records
from galewatch.operators.joins import lookup_join
from galewatch.session import stage_as_table

LETTERS = r"A-Za-zÀ-ÿ"
MAX_BUCKET_ROWS = 64
# Verification is quadratic in string length, so longer remainders are split like oversized buckets.
MAX_VERIFIED_LENGTH = 4096
# A word is its matched ``context`` with the remainder ``rest`` inserted at ``start``. The remainder has
# ``width`` characters on the chunk side and ``width + extra`` on the gram side, where ``extra`` is 0 or 1.
BUCKET_KEYS = ["context", "start", "width"]


def extract_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` `LETTERS`, lowercasing A-Z.

    Null or empty texts yield no words, and long texts are not truncated. Every row is processed regardless
    of its id, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}"), 0
    )
    lowercased = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each ``word`` that meets the length and count thresholds, with its count ``n``. Nulls are dropped."""
    filtered_df = occurrences.filter(F.length("word") >= max(min_length, 1))
    return (
        filtered_df.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def _insert_into_context(substring: Column | str) -> Column:
    return F.overlay("context", substring, F.col("start") + 1, 0)


def _split_entries(entries: DataFrame) -> DataFrame:
    """Split each entry in two, moving either the first or the second chunk or gram of ``rest`` into ``context``."""
    start = F.col("start")
    width = F.col("width")
    half = F.shiftright("width", 1)
    shifted_half = half + F.col("extra")
    prefix_match = {
        "context": _insert_into_context(F.left("rest", half)),
        "rest": F.substr("rest", half + 1),
    }
    suffix_match = {
        "context": _insert_into_context(F.substr("rest", shifted_half + 1)),
        "rest": F.left("rest", shifted_half),
    }
    splits = {**prefix_match, "start": start + half, "width": width - half}, {
        **suffix_match,
        "start": start,
        "width": half,
    }
    return entries.select("n", "extra", explode_records(*splits))


def _bucket_words(words: DataFrame, bucket_rows: int) -> DataFrame:
    """Split word entries until each bucket is small enough or only one character can still differ."""
    unsplit_df = words.select(
        "n", F.col("word").alias("rest"), F.explode(F.lit([0, 1])).alias("extra")
    )
    entries = unsplit_df.withColumns(
        {
            "context": F.lit(""),
            "start": F.lit(0),
            "width": F.length("rest") - F.col("extra"),
        }
    )
    row_count = F.col("count")
    width = F.col("width")
    completed_dfs = []
    needs_split = ((row_count > bucket_rows) & (width > 1)) | (
        (row_count > 1) & (width > MAX_VERIFIED_LENGTH)
    )
    while True:
        entries = _split_entries(entries).withColumn("bucket", F.xxhash64(*BUCKET_KEYS))
        oversized_buckets = stage_as_table(
            entries.groupBy("bucket", "width")
            .count()
            .filter(needs_split)
            .select("bucket")
        )
        if oversized_buckets.isEmpty():
            return stage_as_table(
                reduce(DataFrame.unionByName, [*completed_dfs, entries]).drop("bucket")
            )
        oversized_buckets = broadcast_if_small(oversized_buckets)
        completed_dfs.append(
            lookup_join(entries, oversized_buckets, "bucket", "left_anti")
        )
        entries = stage_as_table(
            lookup_join(entries, oversized_buckets, "bucket", "left_semi").drop(
                "bucket"
            )
        )


def find_one_edit_pairs(
    words: DataFrame, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return ``(word, n, other, other_n)`` once per pair of words at edit distance 1.

    ``words`` is the materialized output of `count_words`. An edit inserts, deletes or replaces one code point.
    Each gram is verified against at most ``bucket_rows`` chunks, or one per letter of the alphabet, so the
    cost is linear in the number of words.
    """
    entries = _bucket_words(words, bucket_rows)
    chunks = entries.filter(F.col("extra") == 0).drop("extra")
    grams = entries.withColumnsRenamed({"rest": "other_rest", "n": "other_n"})
    rest = F.col("rest")
    other_rest = F.col("other_rest")
    # A doubled letter puts a pair in several buckets. Deduplicate by keeping the one where the words first differ.
    is_first_difference = ~other_rest.startswith(rest) | (
        F.col("start") == F.length("context")
    )
    is_canonical_pair = F.when(F.col("extra") == 0, rest < other_rest).otherwise(
        is_first_difference
    )
    verified_df = chunks.join(grams, BUCKET_KEYS).filter(
        is_canonical_pair & (F.levenshtein(rest, other_rest) == 1)
    )
    return verified_df.select(
        _insert_into_context(rest).alias("word"),
        "n",
        _insert_into_context(other_rest).alias("other"),
        "other_n",
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the root of each ``form`` chain by pointer jumping. Counts grow geometrically, so chains are short."""
    roots = forms_df.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        edges = roots.select("word", "root")
        joined_df = lookup_join(edges, edges.toDF("root", "beyond"), "root", "left")
        root_changed = F.col("beyond").isNotNull().alias("moved")
        roots = stage_as_table(
            joined_df.select(
                "word", F.coalesce("beyond", "root").alias("root"), root_changed
            ),
            replaces=roots,
        )
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word from `count_words`.

    ``n_near`` is the number of words at edit distance 1. The most frequent of them (ties go to the smallest by
    code point) becomes the word's ``form`` if it is at least ``ratio`` times as frequent; otherwise ``form`` and
    ``form_n`` are null. ``root`` identifies the group and is the last word in the chain of forms. Words may have
    any length. Duplicate rows are all counted, other columns are ignored, and empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms could run in circles"
        )
    words = stage_as_table(count_words(occurrences, min_length, min_count))
    symmetric_pairs = (
        {
            "word": F.col(word_col),
            "near": F.struct(
                (-F.col(count_col)).alias("rarity"), F.col(neighbour_col).alias("word")
            ),
        }
        for word_col, neighbour_col, count_col in (
            ("word", "other", "other_n"),
            ("other", "word", "n"),
        )
    )
    neighbour_stats = (
        find_one_edit_pairs(words, bucket_rows)
        .select(explode_records(*symmetric_pairs))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    )
    best_form = F.when(-F.col("best.rarity") >= ratio * F.col("n"), F.col("best"))
    columns = {
        "form": best_form["word"],
        "form_n": -best_form["rarity"],
        "n_near": F.coalesce("n_near", F.lit(0)),
    }
    forms_df = stage_as_table(
        words.join(neighbour_stats, "word", "left").withColumns(columns).drop("best"),
        replaces=words,
    )
    return forms_df.join(_resolve_roots(forms_df), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )

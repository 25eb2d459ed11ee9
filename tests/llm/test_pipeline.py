from __future__ import annotations

from itertools import compress

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from galewatch.llm import mixing, queries
from galewatch.llm.arrays import TextBuffer
from galewatch.session import stage_as_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    mutate_text,
    generate_text,
)
from tests.llm.test_packing import expected_pieces, group_by_sequence


def iter_stage_outputs(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage_as_table(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_takes_effect(spark, sample_dir):
    source_df = queries.table(spark, sample_dir, "documents")
    high_quality_df = source_df.join(
        queries.table(spark, sample_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    first, second = (
        high_quality_df.filter("n_chars between 2000 and 4000")
        .orderBy("doc_id")
        .take(2)
    )
    # Synthetic test data: a near-duplicate, a document that quotes another, and spam.
    synthetic_rows = [
        (5001, mutate_text(first.text, 0, 2)),
        (5002, f"{second.text[::-1]} {first.text[:900]}"),
        (5003, "BUY!! $$$ " * 80),
    ]
    docs_df = source_df.unionByName(
        documents(spark, [*synthetic_rows, *EDGE_CASE_ROWS[:1]]),
        allowMissingColumns=True,
    )
    *text_stage_dfs, pieces_df = iter_stage_outputs(spark, docs_df, sample_dir)
    assert all(df.dtypes == source_df.dtypes for df in text_stage_dfs)
    filtered, deduped, passage_deduped, mixed = (
        {row.doc_id: row for row in df.collect()} for df in text_stage_dfs
    )
    assert (
        5003 not in filtered
        and 5001 in filtered
        and 5001 not in deduped
        and first.doc_id in deduped
    )
    assert (
        first.text[:900] in deduped[5002].text
        and first.text[300:400] not in passage_deduped[5002].text
    )
    assert (
        len(filtered)
        > len(deduped)
        >= len(passage_deduped)
        > len(mixed)
        > len(filtered) / 3
    )
    assert all(
        row == passage_deduped[doc_id] and row.n_chars == len(row.text)
        for doc_id, row in mixed.items()
    )
    assert {row.doc_id for row in pieces_df.select("doc_id").collect()} == mixed.keys()
    assert pieces_df.agg(F.max(F.col("offset") + F.col("length"))).first()[0] == 2048


EDGE_CASE_AND_LONG_ROWS = [
    *EDGE_CASE_ROWS,
    (907, generate_text(1, 120_000)),
    (908, generate_text(1, 120_000) + " again"),
]
CONFLICTING_COLUMNS = ["score", "kept", "block", "copies", "length"]


def after(stage, spark, data_dir) -> list[tuple]:
    docs_df = documents(spark, EDGE_CASE_AND_LONG_ROWS, CONFLICTING_COLUMNS)
    result_df = stage(spark, docs_df, data_dir)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and all(
        list(row[2:]) == CONFLICTING_COLUMNS for row in rows
    )
    return sort_rows(row[:2] for row in rows)


def test_quality_stage_on_edge_case_and_long_rows(spark, sample_dir):
    texts = TextBuffer.of(pa.array([text for _, text in EDGE_CASE_AND_LONG_ROWS]))
    quality_mask = (
        queries.train_quality_model(spark, sample_dir).probabilities(texts)
        >= queries.QUALITY_THRESHOLD
    )
    assert quality_mask.any()
    assert after(corpus_pipeline.keep_good_quality, spark, sample_dir) == sort_rows(
        compress(EDGE_CASE_AND_LONG_ROWS, quality_mask)
    )


def test_near_duplicate_stage_on_edge_case_and_long_rows(spark, sample_dir):
    assert after(corpus_pipeline.drop_near_duplicates, spark, sample_dir) == sort_rows(
        set(EDGE_CASE_AND_LONG_ROWS[:-1])
    )


def test_passage_dedup_stage_on_edge_case_and_long_rows(spark, sample_dir):
    changed_texts = {900: "", 905: "x", 908: " again"}
    expected = sort_rows(
        (doc_id, changed_texts.get(doc_id, text))
        for doc_id, text in EDGE_CASE_AND_LONG_ROWS
    )
    assert (
        after(corpus_pipeline.remove_repeated_passages, spark, sample_dir) == expected
    )


@pytest.mark.filterwarnings("ignore::galewatch.llm.mixing.MissedTargetWarning")
def test_mixing_stage_on_edge_case_and_long_rows(spark, sample_dir):
    examples_df = queries.sample_domain_examples(spark, sample_dir)
    plan = mixing.plan_mix(
        documents(spark, EDGE_CASE_AND_LONG_ROWS),
        examples_df,
        queries.DOMAIN_TARGETS,
        max_rate=1,
    ).collect()
    expected_ids = [
        (row.identity.doc_id,) for row in plan for _ in range(row.rows * row.copies)
    ]
    mixed = after(corpus_pipeline.mix_domains, spark, sample_dir)
    assert (
        expected_ids
        and sort_rows(row[:1] for row in mixed) == sort_rows(expected_ids)
        and set(mixed) <= set(EDGE_CASE_AND_LONG_ROWS)
    )


def test_packing_stage_on_edge_case_and_long_rows(spark, sample_dir, plain_ids):
    pieces = corpus_pipeline.pack_sequences(
        spark,
        documents(spark, EDGE_CASE_AND_LONG_ROWS, CONFLICTING_COLUMNS),
        sample_dir,
    ).collect()
    assert sort_rows(row[:5] for row in pieces) == sort_rows(
        expected_pieces(EDGE_CASE_AND_LONG_ROWS, plain_ids, 2048)
    )
    assert group_by_sequence(pieces, 2048)


def test_empty_input_tables(spark, tmp_path):
    documents(spark, [], ["lang"]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

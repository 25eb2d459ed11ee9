"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the columns of ``docs``. Handling of null or empty text, null or duplicate ids, extra
columns and empty tables is defined by each stage's underlying operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from galewatch.llm import minhash, mixing, packing, quality_classifier, queries, repeats
from galewatch.llm.encoding import tokenizer_path
from galewatch.session import build_session, stage_as_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return quality_classifier.filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per cluster."""
    return minhash.drop_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=5, percent=80)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes and drop any documents left empty."""
    return repeats.remove_repeats(docs, length=100)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample without replacement that matches the target domain weights."""
    plan = mixing.plan_mix(
        docs,
        queries.sample_domain_examples(spark, sf_dir),
        queries.DOMAIN_TARGETS,
        max_rate=1,
    )
    return mixing.apply_mix(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and sequence position, as input for `packing.assemble_sequences`."""
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path(queries.BYTE_BPE_FILE), queries.SEQUENCE_TOKENS, end_id=0
    )
    return packing.assign_pieces_to_sequences(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_dedup", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("domain_mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read by the next stage."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_table(stage(spark, docs, sf_dir), replaces=docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus-pipeline"), args.data)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()

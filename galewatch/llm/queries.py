"""Queries that run each operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.llm import (
    alignment,
    embedding_dedup,
    minhash,
    mixing,
    packing,
    piece_codec,
    quality_classifier,
    quality_rules,
    repeats,
    reply_trees,
    spelling,
    token_counts,
    token_files,
)
from galewatch.llm.chat_template import parse_chat_column
from galewatch.llm.encoding import tokenizer_path
from galewatch.llm.frames import sample_labels
from galewatch.session import get_run_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
DOMAIN_TARGETS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
DOMAIN_SAMPLE_ROWS = 10_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of document ids whose labels are held out from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    train_labels = table(spark, data_dir, "labels").filter(~held_out())
    return quality_classifier.fit_classifier(
        table(spark, data_dir, "documents"), train_labels
    )


def sample_domain_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to `DOMAIN_SAMPLE_ROWS` documents listed in ``labels``, using their language as the domain."""
    sampled_ids = sample_labels(
        table(spark, data_dir, "labels").select("doc_id"), DOMAIN_SAMPLE_ROWS
    )
    sampled_docs = table(spark, data_dir, "documents").join(
        sampled_ids, "doc_id", "left_semi"
    )
    return sampled_docs.select("text", F.col("lang").alias("domain"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether it meets `QUALITY_THRESHOLD`."""
    docs = table(spark, data_dir, "documents")
    score = quality_classifier.quality_score(docs, train_quality_model(spark, data_dir))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text covered by its loss mask."""
    chats = reply_trees.conversations_from_turns(turns)
    parsed = chats.select(
        "conv_id",
        "text",
        parse_chat_column(F.col("text"), F.col("loss_spans")).alias("read"),
    )
    lines = F.transform(
        "read.turns",
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("read.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("read.loss_text").cast("long").alias("loss_chars"),
        F.sha2("read.loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine similarity threshold of 0.93, and its connected component."""
    return embedding_dedup.find_near_duplicates(
        table(spark, data_dir, "embeddings"), embedding_dedup.SubspaceJoin(0.93)
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as encoded token ids, then read back each document's offset, token count and checksum."""
    path = get_run_folder(spark, "tokens")
    token_files.write_tokens(
        table(spark, data_dir, "documents"),
        path,
        tokenizer_path(BYTE_BPE_FILE),
        end_id=2,
    )
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a packed sequence of up to 2048 tokens."""
    docs = table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path(BYTE_BPE_FILE), SEQUENCE_TOKENS, end_id=0
    )
    return packing.assign_pieces_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, linking documents that share 80% of their word bigrams."""
    return minhash.near_duplicates(
        table(spark, data_dir, "documents"),
        minhash.MinHashConfig(shingle_words=2, percent=80),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and the combined result of the rules."""
    evaluated, _ = quality_rules.apply_quality_rules(
        table(spark, data_dir, "documents")
    )
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*base_columns, "p_good")


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation over the SentencePiece vocabulary."""
    log_probs = token_counts.load_piece_log_probs(tokenizer_path(PIECE_MODEL_FILE))
    return token_counts.count_tokens(table(spark, data_dir, "documents"), log_probs)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 100 bytes and return each document's removal counts and a hash of the remaining text."""
    deduplicated = repeats.find_repeats(
        table(spark, data_dir, "documents").select("doc_id", "text"), length=100
    )
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "rest.doc_id",
        (F.octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posterior and how often it is sampled in a mix targeting `DOMAIN_TARGETS`."""
    plan = mixing.plan_mix(
        table(spark, data_dir, "documents"),
        sample_domain_examples(spark, data_dir),
        DOMAIN_TARGETS,
    )
    row = F.struct(
        "identity.doc_id", "n_tokens", "domain", "posterior", "rate", "copies"
    )
    return plan.select(F.inline(F.array_repeat(row, F.col("rows").cast("int"))))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's much more frequent spelling at edit distance 1, and its variant group."""
    return spelling.group_variants(
        spelling.extract_words(table(spark, data_dir, "documents"))
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's SentencePiece ids and of the text decoded from them."""
    return piece_codec.round_trip(
        table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL_FILE)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent its alignment links are."""
    tokenizer_paths = map(tokenizer_path, (BYTE_BPE_FILE, PIECE_MODEL_FILE))
    count_columns = ("n_a", "n_b", "n_groups")
    aligned = alignment.align(
        table(spark, data_dir, "documents"),
        *tokenizer_paths,
        (*count_columns, "links", "notation"),
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("notation", 256)).otherwise("")
    scored = alignment.with_link_support(
        aligned.withColumn("groups_sha256", digest).drop("notation")
    )
    return scored.select(
        "doc_id", *count_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )

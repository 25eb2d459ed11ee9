from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from galewatch.llm import quality_classifier, quality_rules, queries
from galewatch.llm.arrays import TextBuffer
from galewatch.llm.quality_rules import ABSTAIN, BAD, GOOD
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(seed: int) -> str:
    """Generate synthetic spam text from a seed."""
    return (
        generate_text(seed, 90).upper().replace(" ", "!! ")
        if seed % 2
        else generate_text(seed, 90).replace(" ", "$$$ ")
    )


@pytest.fixture(scope="module")
def sample_labels(spark, sample_dir) -> dict[int, int]:
    return dict(
        queries.table(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )


def test_classifier_generalizes_to_unseen_texts_and_scores_edge_cases(spark):
    rows = [
        (
            doc_id,
            generate_spam(doc_id) if doc_id % 3 == 0 else generate_text(doc_id, 90),
        )
        for doc_id in range(240)
    ]
    docs_df = documents(
        spark,
        [*rows, *EDGE_CASE_ROWS, (999, generate_text(0, 100_000))],
        ["score", "quality", "order"],
    )
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows[:9], (1, 0), (2, None), (None, 1), (4, 7), (5000, 0)],
        LABELS_SCHEMA,
    )
    model = quality_classifier.fit_classifier(docs_df, labels_df)
    scores = docs_df.select(
        "doc_id", quality_classifier.quality_score(docs_df, model)
    ).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == dict(scores)[901]
    filtered_df = quality_classifier.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} & set(range(150, 240)) == {
        n for n in range(150, 240) if n % 3
    }


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.5, 1), ([(1, 0), (2, 0)], 0, 0.5)],
)
def test_classifier_handles_empty_or_single_class_labels(spark, labels, low, high):
    docs_df = documents(
        spark, [(1, generate_text(1, 20)), (2, generate_text(2, 20)), (3, None)]
    )
    model = quality_classifier.fit_classifier(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert all(
        low <= score <= high
        for [score] in docs_df.select(
            quality_classifier.quality_score(docs_df, model)
        ).collect()
    )
    assert (
        quality_classifier.filter_by_quality(documents(spark, []), model).count() == 0
    )


def test_dual_descent_converges_to_unit_margin():
    rows = [np.array([i % 2, 2 + i % 7]) for i in range(200)]
    is_good = np.arange(200) % 2 == 1
    model = quality_classifier.fit_linear_svm(rows, is_good, cost=1.0, epochs=100)
    assert np.allclose(
        [model.margin(row) for row in rows], np.where(is_good, 1, -1), atol=0.05
    )


def plain_features(text: str) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode())
    affixes = [word[:1] + (word * 2)[-2:] for word in words]
    shapes = [
        re.sub(
            rb"\d",
            b"0",
            re.sub(rb"[A-Z]", b"A", re.sub(rb"[a-z\x80-\xff]", b"a", affix)),
        )
        for affix in affixes
    ]
    ngram_specs = [
        ("word", words, 1),
        ("word", words, 2),
        *(("shape", shapes, size) for size in (1, 2, 3)),
    ]
    ngrams = {
        (kind, *tokens[i : i + size])
        for kind, tokens, size in ngram_specs
        for i in range(len(tokens) - size + 1)
    }
    adjacent_repeats = sum(
        first == second for first, second in itertools.pairwise(words)
    )
    levels = {
        "short": 16 - int(2 * math.log2(len(words) + 1)),
        "stutter": 20 * adjacent_repeats // (len(words) + 1),
    }
    return ngrams | {
        (kind, level) for kind, count in levels.items() for level in range(count)
    }


def test_hashed_feature_overlap_matches_reference():
    texts = [
        "",
        "a",
        "so so so so good",
        "Room 101, É!",
        generate_text(1, 40),
        generate_text(1, 25),
        generate_spam(1)[:150],
    ]
    features, offsets = quality_classifier.extract_binary_features(
        TextBuffer.of(pa.array(texts))
    )
    hashed = [set(doc_features) for doc_features in np.split(features, offsets[1:-1])]
    reference = list(map(plain_features, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_log_count_ratios_and_hinge_loss_match_dense_primal_fit():
    rng, cost = np.random.default_rng(0), 0.5
    is_good = rng.random(120) < 0.6
    features = rng.random((120, 12)) < np.where(
        is_good[:, None], np.linspace(0.3, 0.7, 12), 0.5
    )
    model = quality_classifier.fit_linear_svm(
        [np.flatnonzero(row) for row in features], is_good, cost, epochs=200
    )
    bad_rate, good_rate = (
        features[mask].sum(axis=0) * (features.sum() + 2) / (features[mask].sum() + 1)
        + 20
        for mask in (~is_good, is_good)
    )
    scaled = features * np.log(good_rate / bad_rate)
    assert np.allclose(features * model.ratios[:12], scaled, atol=1e-5)

    design_matrix = np.hstack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones((120, 1))]
    )
    signed = np.where(is_good, 1, -1)[:, None] * design_matrix
    primal_weights = np.zeros(13)
    for step in range(1, 20_000):
        primal_weights -= (
            primal_weights - cost * signed[signed @ primal_weights < 1].sum(axis=0)
        ) / step

    def loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 + cost * np.maximum(1 - signed @ weights, 0).sum()

    assert loss(np.append(model.weights[:12], model.bias)) == pytest.approx(
        loss(primal_weights), rel=5e-3
    )


def test_classifier_accuracy_on_held_out_sample(spark, sample_dir, sample_labels):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    is_correct = [
        row.predicted == sample_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in sample_labels
    ]
    assert np.mean(is_correct) >= 0.93


def reference_base_metrics(doc_id, text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_rule_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "\n", "\n", "\r", "<#>", "🌧 ", "\xa0"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (1000, "a a a"),
        (1001, "a a a a"),
        (1002, generate_text(0, 40_000) * 2),
        (1003, "go " * 100_000),
    ]
    scored_df, _ = quality_rules.apply_quality_rules(
        documents(spark, rows, ["words", "lines", "kept"])
    )
    assert sort_rows(scored_df.select(*BASE_METRIC_COLUMNS).collect()) == sort_rows(
        reference_base_metrics(*row) for row in rows
    )
    assert scored_df.filter("base_failed and kept").count() == 0
    plan = (
        quality_rules.measures(documents(spark, rows))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Python" not in plan.toString()


def test_label_model_recovers_accuracies():
    accuracies = (0.95, 0.9, 0.85, 0.55)
    counts = Counter()
    for votes in itertools.product((BAD, ABSTAIN, GOOD), repeat=4):
        for label, prior in ((GOOD, 0.8), (BAD, 0.2)):
            likelihoods = [
                0.3 if vote == ABSTAIN else 0.7 * (a if vote == label else 1 - a)
                for vote, a in zip(votes, accuracies)
            ]
            counts[votes] += round(1e6 * prior * np.prod(likelihoods))
    model = quality_rules.fit_label_model(counts, 4)
    assert np.allclose(
        [model.good_share, *map(model.accuracy, range(4))],
        [0.8, *accuracies],
        atol=0.01,
    )


def test_single_unreliable_rule_does_not_drop_documents(spark):
    rows = [
        (
            doc_id,
            (
                generate_spam(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 90 + doc_id % 2)
            ),
        )
        for doc_id in range(300)
    ]
    noisy_rule = quality_rules.Rule("arbitrary", "n_lines", "n_words", 0.04, 0.05)
    scored_df, model = quality_rules.apply_quality_rules(
        documents(spark, rows), [*quality_rules.RULES, noisy_rule]
    )
    assert {row.doc_id for row in scored_df.filter("kept").collect()} == {
        doc_id for doc_id in range(300) if doc_id % 5
    }
    assert model.accuracy(len(quality_rules.RULES)) < 0.8 < model.accuracy(0)


def test_posterior_matches_bayes_rule(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (seed, generate_spam(seed) if seed % 5 < 2 else generate_text(seed, 90))
            for seed in range(60)
        ),
    ]
    scored_df, model = quality_rules.apply_quality_rules(documents(spark, rows))
    for votes, p_good in scored_df.select(
        F.array(*(rule.vote() for rule in quality_rules.RULES)), "p_good"
    ).collect():
        bad_likelihood, good_likelihood = (
            math.prod(probs[label][vote] for probs, vote in zip(model.chances, votes))
            for label in (0, 1)
        )
        assert p_good == pytest.approx(
            1
            / (
                1
                + (1 - model.good_share)
                * bad_likelihood
                / (model.good_share * good_likelihood)
            )
        )


def test_rules_handle_empty_input(spark):
    assert quality_rules.apply_quality_rules(documents(spark, []))[0].count() == 0


def test_rule_metrics_and_accuracy_on_sample(
    spark, sample_dir, sample_texts, sample_labels
):
    verdicts_df = queries.rule_verdicts(spark, sample_dir)
    assert sort_rows(verdicts_df.select(*BASE_METRIC_COLUMNS).collect()) == sort_rows(
        reference_base_metrics(*row) for row in sample_texts
    )
    eval_rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in sample_labels and not row.base_failed
    ]
    assert np.mean([row.kept == sample_labels[row.doc_id] for row in eval_rows]) >= 0.93

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from galewatch.llm import mixing, queries
from galewatch.llm.mixing import MissedTargetWarning
from galewatch.llm.rates import DescentConfig, fit_sampling_rates
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows, documents, generate_text

VOCABULARIES = {"news": ["ka", "lo", "mi"], "code": ["x", "fn", "q"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 200, vocab), domain)
        for domain, vocab in VOCABULARIES.items()
        for seed in range(20)
    ]
    return spark.createDataFrame(
        [*rows, (None, "news"), ("stray", None), ("stray", "other")],
        "text string, domain string",
    )


def expected_tokens(plan) -> np.ndarray:
    return sum(
        np.array(row.posterior) * row.rate * row.rows * row.n_tokens for row in plan
    )


def make_corpus():
    rows = [
        (i, generate_text(i, 60, VOCABULARIES["news" if i % 5 else "code"]))
        for i in range(400)
    ]
    return [
        *rows,
        (
            500,
            generate_text(1, 30, VOCABULARIES["news"])
            + " "
            + generate_text(2, 30, VOCABULARIES["code"]),
        ),
        *EDGE_CASE_ROWS,
    ]


def test_mix_meets_targets_and_samples_whole_rows(spark, labelled):
    docs_df = documents(spark, make_corpus(), ["copies", "identity", "row"])
    with pytest.warns(MissedTargetWarning, match="cannot meet.*{'absent': 6667}"):
        plan_df = mixing.plan_mix(
            docs_df, labelled, {"news": 1, "code": 1, "absent": 1}, total_tokens=20_000
        )
    rows = plan_df.collect()
    assert rows[0].residuals == pytest.approx(
        {"news": 0, "code": 0, "absent": 20_000 / 3}, abs=10
    )
    assert sum(row.rows for row in rows) == len(make_corpus())
    assert np.allclose(expected_tokens(rows), [10_000, 10_000, 0], atol=40)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    by_id = {row.identity.doc_id: row for row in rows}
    assert (
        by_id[1].domain,
        by_id[5].domain,
        by_id[904].n_tokens,
        by_id[900].n_tokens,
    ) == ("news", "code", 5, 0)
    assert (
        min(by_id[1].rate, by_id[5].rate)
        < by_id[500].rate
        < max(by_id[1].rate, by_id[5].rate)
    )

    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_counts = Counter()
    for row in rows:
        expected_counts[row.identity.doc_id] += row.copies * row.rows
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def fitted(spark, token_counts, posteriors, *args, **kwargs):
    """Fit sampling rates and return the fit with the expected tokens per domain, recomputed from those rates."""
    rows = [
        (1, int(count), list(map(float, probs)))
        for count, probs in zip(token_counts, posteriors)
    ]
    posteriors_df = (
        spark.createDataFrame(rows, "rows long, n_tokens long, posterior array<double>")
        .coalesce(1)
        .checkpoint()
    )
    fit = fit_sampling_rates(posteriors_df, *args, **kwargs)
    return fit, expected_tokens(posteriors_df.withColumn("rate", fit.rate).collect())


def solve_by_coordinate_descent(
    token_counts, posteriors, targets, max_rate
) -> np.ndarray:
    """Solve bounded least squares for the document rates. Return the domain totals, which are unique at the optimum."""
    columns = token_counts[:, None] * posteriors
    rates = np.zeros(len(token_counts))
    residuals = np.array(targets, float)
    for _ in range(400):
        for i, column in enumerate(columns):
            delta = (
                min(max(rates[i] + column @ residuals / (column @ column), 0), max_rate)
                - rates[i]
            )
            rates[i] += delta
            residuals -= delta * column
    return targets - residuals


@pytest.mark.parametrize(("total", "feasible"), [(30_000, True), (120_000, False)])
def test_totals_match_reference_solver(spark, total, feasible):
    rng = np.random.default_rng(0)
    weights = np.array([0.2, 0.4, 0.4])
    posteriors = rng.dirichlet([0.9, 0.3, 0.2], 300)
    token_counts = rng.integers(1, 500, 300)
    fit, totals = fitted(spark, token_counts, posteriors, weights, total, max_rate=2)
    assert np.allclose(
        totals,
        solve_by_coordinate_descent(token_counts, posteriors, total * weights, 2),
        rtol=2e-3,
    )
    assert np.allclose(fit.residuals, total * weights - totals)
    assert fit.converged and fit.missed.any() != feasible


@pytest.mark.parametrize("max_rate", [1, 4])
def test_soft_posteriors_meet_uniform_targets(spark, max_rate):
    probs = np.random.default_rng(0).normal(0.6, 0.08, 500)
    fit, totals = fitted(
        spark,
        [100] * 500,
        np.stack([probs, 1 - probs], axis=1),
        [1, 1],
        max_rate=max_rate,
    )
    max_feasible_tokens = (
        100 * max_rate * np.count_nonzero(np.cumsum(np.sort(probs) - 0.5) <= 0)
    )
    assert not fit.missed.any() and totals / totals.sum() == pytest.approx(
        0.5, abs=1e-3
    )
    assert totals.sum() > 0.94 * min(max_feasible_tokens, 100 * 500)


def test_rare_domain_meets_target_weight(spark):
    fit, totals = fitted(
        spark, [10_000] * 100 + [10], [(1, 0)] * 100 + [(0, 1)], [0.9, 0.1]
    )
    assert not fit.missed.any() and np.allclose(totals, [342, 38], rtol=1e-3)


def test_distinguishes_infeasible_targets_from_non_convergence(spark, labelled):
    fit, _ = fitted(spark, [100, 100], [(0.7, 0.3), (0.9, 0.1)], [1, 1])
    assert (
        fit.converged and fit.missed.all() and fit.residuals[0] < 0 < fit.residuals[1]
    )
    with pytest.warns(MissedTargetWarning, match="ran out of steps"):
        mixing.plan_mix(
            documents(spark, make_corpus()),
            labelled,
            {"news": 1, "code": 1},
            descent=DescentConfig(max_steps=0),
        )


def test_posteriors_match_reference_naive_bayes(spark):
    examples = {
        "news": ["rain falls on town", "town hall"],
        "code": ["fn main on on x"],
    }
    rows = [
        (1, "town on"),
        (2, "x fn unseen"),
        (3, None),
        (4, "on rain " * 100_000),
        (4, "on rain " * 100_000),
    ]
    counts_by_domain = {
        domain: Counter(" ".join(texts).split()) for domain, texts in examples.items()
    }
    global_counts = sum(counts_by_domain.values(), Counter())
    smoothing = mixing.WORD_BUCKETS / 16

    def compute_posterior(text: str | None) -> np.ndarray:
        words, scores = (text or "").split(), []
        for domain, counts in counts_by_domain.items():
            smoothed_counts = (
                (counts[word] + smoothing * global_counts[word] / global_counts.total())
                for word in words
                if word in global_counts
            )
            log_likelihood = math.fsum(
                math.log(count / (counts.total() + smoothing))
                for count in smoothed_counts
            )
            scores.append(
                math.log(len(examples[domain]))
                + log_likelihood / math.sqrt(max(len(words), 1))
            )
        exp_scores = np.exp(np.array(scores) - max(scores))
        return exp_scores / exp_scores.sum()

    examples_df = spark.createDataFrame(
        [(text, domain) for domain in examples for text in examples[domain]],
        ["text", "domain"],
    )
    actual = mixing.compute_posteriors(
        documents(spark, rows), mixing.fit_domain_model(examples_df, list(examples))
    ).collect()
    assert sort_rows((row.identity.doc_id, row.rows, row.n_tokens) for row in actual)[
        -1
    ] == (4, 2, 200_000)
    assert all(
        np.allclose(row.posterior, compute_posterior(dict(rows)[row.identity.doc_id]))
        for row in actual
    )


def test_smallest_domain_limits_mix_size_without_oversampling(spark, labelled):
    plan = mixing.plan_mix(
        documents(spark, make_corpus()), labelled, {"news": 1, "code": 1}, max_rate=1
    ).collect()
    assert np.allclose(expected_tokens(plan), 0.95 * 80 * 60, rtol=0.02)
    assert max(row.copies for row in plan) == 1


def test_empty_tables(spark, labelled):
    empty_df = documents(spark, [])
    assert (
        mixing.apply_mix(
            empty_df, mixing.plan_mix(empty_df, labelled, {"news": 1})
        ).count()
        == 0
    )
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    mixed_df = mixing.apply_mix(
        docs_df, mixing.plan_mix(docs_df, labelled.limit(0), {"news": 1, "code": 1})
    )
    assert sort_rows(mixed_df.collect()) == sort_rows(docs_df.collect())


def test_query_on_sample_data(spark, sample_dir):
    docs_df = queries.table(spark, sample_dir, "documents")
    mix_df = queries.domain_mix(spark, sample_dir).join(docs_df, "doc_id")
    assert (
        mix_df.count() == docs_df.count()
        and mix_df.filter("domain = lang").count() > 0.97 * docs_df.count()
    )
    tokens_by_lang = dict(
        mix_df.groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_tokens"))).collect()
    )
    shares = {
        lang: count / sum(tokens_by_lang.values())
        for lang, count in tokens_by_lang.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_TARGETS, abs=0.01)

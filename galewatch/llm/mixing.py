"""Mix a corpus to target weights when the domain of a document is only likely, in built-in functions.

A Naive Bayes classifier, learnt from a table of labelled texts, gives each document a posterior over
the domains. Each document then gets a rate, such that the expected tokens of each domain meet its
target in the least-squares sense (see `rates`).
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.llm.frames import pack_columns, split_words
from galewatch.llm.rates import DescentConfig, fit_sampling_rates
from galewatch.session import materialize

# The classifier has one row per bucket of words at most, which bounds what is broadcast.
WORD_BUCKETS = 1 << 16


class MissedTargetWarning(UserWarning):
    """A mix does not have the weights that were asked for."""


@dataclass(frozen=True)
class DomainModel:
    """Log-priors by domain, and a table of log-likelihoods with a column for each."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    log_likelihoods: DataFrame


def _word_bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).alias("bucket")


def _document_key(rows: DataFrame) -> Column:
    """What tells documents apart even if ids are null or repeated."""
    return F.struct(
        rows["doc_id"].alias("doc_id"), F.xxhash64(rows["text"]).alias("digest")
    )


def fit_domain_model(labelled: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Multinomial Naive Bayes from rows ``(text, domain)``. Rows of other domains, or none, are ignored.

    A domain without a labelled word gets no share of any document. If that holds for all, they share evenly.
    """
    numbers = range(len(domains))
    words = labelled.filter(F.col("domain").isin(*domains)).select(
        "domain", F.posexplode(split_words(F.col("text"))).alias("place", "word")
    )
    inside = [F.col("domain") == domain for domain in domains]
    counts = materialize(
        words.groupBy(_word_bucket("word")).agg(
            *(F.count_if(inside[k]).alias(f"words_{k}") for k in numbers),
            *(
                F.count_if(inside[k] & (F.col("place") == 0)).alias(f"texts_{k}")
                for k in numbers
            ),
        )
    )
    totals = counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns[1:])
    ).first()
    all_words = sum(totals[f"words_{k}"] for k in numbers)
    # Smoothing towards the word's overall rate keeps small domains from claiming all rare words.
    overall = sum(F.col(f"words_{k}") for k in numbers) / max(all_words, 1)
    likelihoods = [
        F.log(
            (F.col(f"words_{k}") + WORD_BUCKETS / 16 * overall)
            / (totals[f"words_{k}"] + WORD_BUCKETS / 16)
        )
        for k in numbers
    ]
    table = counts.select(
        "bucket", *(value.alias(f"domain_{k}") for k, value in enumerate(likelihoods))
    )
    texts = [totals[f"texts_{k}"] if all_words else 1 for k in numbers]
    priors = [math.log(count) if count else -math.inf for count in texts]
    return DomainModel(tuple(domains), priors, table)


def compute_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Per distinct ``identity``: its ``rows``, the ``n_tokens`` (words) of one, and its ``posterior``.

    Words are not independent, so their evidence is divided by the square root of their number. That
    keeps short and mixed texts soft. A text without known words gets the prior.
    """
    numbers = range(len(model.domains))
    keyed = docs.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        split_words(F.col("text")).alias("words"),
    )
    words = keyed.select(
        "doc_id", "digest", F.posexplode_outer("words").alias("place", "word")
    )
    known = words.withColumn(
        "bucket", F.when(F.col("word").isNotNull(), _word_bucket("word"))
    )
    summed = (
        known.join(F.broadcast(model.log_likelihoods), "bucket", "left")
        .groupBy("doc_id", "digest")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("rows"),
            F.count("word").alias("words"),
            *(
                F.sum(F.coalesce(f"domain_{k}", F.lit(0.0))).alias(f"domain_{k}")
                for k in numbers
            ),
        )
    )
    n_tokens = F.call_function("div", F.col("words"), F.col("rows"))
    damping = F.col("rows") * F.sqrt(F.greatest(n_tokens, F.lit(1)))
    scores = F.array(
        *(model.log_priors[k] + F.col(f"domain_{k}") / damping for k in numbers)
    )
    scored = summed.withColumns(
        {
            "identity": F.struct("doc_id", "digest"),
            "n_tokens": n_tokens,
            "scores": scores,
        }
    )
    odds = [F.exp(F.col("scores")[k] - F.array_max("scores")) for k in numbers]
    return scored.select(
        "identity",
        "rows",
        "n_tokens",
        F.array(*(one / sum(odds) for one in odds)).alias("posterior"),
    )


def plan_mix(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
    descent: DescentConfig = DescentConfig(),
) -> DataFrame:
    """`posteriors` with the likeliest ``domain``, the ``rate`` of `fit_rates`, and the ``copies`` drawn of each row.

    ``copies`` is the rate rounded up or down by a hash of the document, so a rerun draws the same mix.
    ``residuals`` holds, by domain, the expected tokens that the mix lacks. Any target that is missed also
    raises a `MissedTargetWarning`, which a warnings filter can turn into an error.

    Equal rows share one plan, and of tied domains the first in ``targets`` is named. A null or empty text has
    no tokens, and a rate by the prior. A text of any length is read whole, as long as a task can hold its
    words. Other columns are ignored, and no rows give no rows.
    """
    if not targets or min(targets.values()) < 0 or max_rate <= 0:
        raise ValueError(
            "targets must be non-negative weights by domain, and max_rate positive"
        )
    domains = F.lit(list(targets))
    members = materialize(
        compute_posteriors(docs, fit_domain_model(labelled, list(targets)))
    )
    rates = fit_sampling_rates(
        members, list(targets.values()), total_tokens, max_rate, descent
    )
    if rates.missed.any():
        lacking = {
            name: round(gap)
            for name, gap, missed in zip(targets, rates.residuals, rates.missed)
            if missed
        }
        cause = (
            "the corpus cannot meet the targets"
            if rates.converged
            else "the fit ran out of steps"
        )
        warnings.warn(
            f"{cause}; tokens lacking by domain: {lacking}",
            MissedTargetWarning,
            stacklevel=2,
        )
    chance = F.pmod(F.xxhash64("identity", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    likeliest = F.array_position("posterior", F.array_max("posterior")).cast("int")
    return members.withColumn("rate", rates.rate).withColumns(
        {
            "domain": F.element_at(domains, likeliest),
            "copies": F.floor(F.col("rate") + chance).cast("int"),
            "residuals": F.map_from_arrays(domains, F.lit(rates.residuals.tolist())),
        }
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``docs``, with all its columns, as many times as `plan_mix` has drawn it."""
    drawn = plan.filter(F.col("copies") > 0).select("identity", "copies")
    joined = docs.select(
        _document_key(docs).alias("identity"), pack_columns(docs).alias("row")
    ).join(drawn, "identity")
    return joined.select(F.inline(F.array_repeat("row", F.col("copies"))))

"""Fit sampling rates to per-domain token targets using projected-gradient least squares.

A document's per-token gradient of the squared error is the dot product of its posterior and a vector with one
entry per domain. All steps therefore accumulate into one such vector, ``shift``, and each rate is
``base_rate + dot(posterior, shift)`` clipped to the allowed range. Rates are never stored or collected: each step
runs a few aggregations over all documents using built-in functions, and only per-domain sums reach the driver.

Plain gradient descent would converge slowly with soft posteriors and rare domains. Each step is therefore
preconditioned by the domain overlap among documents whose rates are not clipped, and sized by a line search. A ridge
penalty keeps the shift finite when the targets are infeasible, and decays until it no longer affects the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP_LENGTHS = np.append(0, 2.0 ** np.arange(-20, 4))
SEARCH_PASSES = 6


@dataclass(frozen=True)
class DescentConfig:
    """Stopping criteria: a ``tolerance`` relative to each target, however small, and a limit of ``max_steps``."""

    tolerance: float = 1e-3
    max_steps: int = 500


@dataclass(frozen=True)
class SamplingRates:
    """The fitted ``rate`` expression, with per-domain expected ``tokens``, ``residuals`` and ``missed`` flags.

    If the fit has ``converged`` and a target is still missed, no rates in the allowed range come closer.
    """

    rate: Column
    tokens: np.ndarray
    residuals: np.ndarray
    missed: np.ndarray
    steps: int
    converged: bool


class _CorpusAggregator:
    """Computes token-weighted sums over a DataFrame with columns ``(rows, n_tokens, posterior)``."""

    def __init__(self, docs: DataFrame, num_domains: int, max_rate: float):
        self.members = docs
        self.max_rate = float(max_rate)
        self.shares = [f"posterior[{k}]" for k in range(num_domains)]

    def stock(self) -> np.ndarray:
        return self._sums(self.shares)

    def rate(self, base_rate: float, shift: np.ndarray) -> Column:
        return F.expr(self._projected(self._linear(shift, base_rate)))

    def measure(
        self, base_rate: float, shift: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected tokens per domain and their Jacobian with respect to the shift."""
        num_domains = len(shift)
        upper_indices = np.triu_indices(len(shift))
        overlap_terms = (
            f"if(rate = free, {self.shares[j]} * {self.shares[k]}, 0)"
            for j, k in zip(*upper_indices)
        )
        terms = [*(f"rate * {share}" for share in self.shares), *overlap_terms]
        sums = self._sums(
            terms,
            free=F.expr(self._linear(shift, base_rate)),
            rate=self.rate(base_rate, shift),
        )
        jacobian = np.zeros((num_domains, num_domains))
        jacobian[upper_indices] = jacobian.T[upper_indices] = sums[num_domains:]
        return sums[:num_domains], jacobian

    def gains(
        self,
        base_rate: float,
        shift: np.ndarray,
        direction: np.ndarray,
        step_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the change in per-domain tokens along ``direction`` for each step size, in a single aggregation."""
        terms = (
            f"pull * ({self._projected(f'free + {step_size}D * pull')} - rate)"
            for step_size in step_sizes
        )
        columns = {
            "free": F.expr(self._linear(shift, base_rate)),
            "pull": F.expr(self._linear(direction)),
        }
        return self._sums(terms, rate=self.rate(base_rate, shift), **columns)

    def _linear(self, coefs: np.ndarray, intercept: float = 0.0) -> str:
        return " + ".join(
            [
                f"{intercept}D",
                *(f"{coef}D * {share}" for coef, share in zip(coefs, self.shares)),
            ]
        )

    def _projected(self, expr: str) -> str:
        return f"least(greatest({expr}, 0D), {self.max_rate}D)"

    def _sums(self, terms: Iterable[str], **columns: Column) -> np.ndarray:
        agg_exprs = (f"coalesce(sum(rows * n_tokens * {term}), 0D)" for term in terms)
        return np.array(
            self.members.withColumns(columns).selectExpr(*agg_exprs).first()
        )


def _line_search(
    corpus: _CorpusAggregator,
    base_rate: float,
    shift: np.ndarray,
    direction: np.ndarray,
    slope: float,
    ridge: float,
):
    """Find the step size at which the ``slope`` along ``direction`` reaches zero, narrowing the bracket on each pass."""
    step_sizes = STEP_LENGTHS
    for _ in range(SEARCH_PASSES):
        slopes = (
            slope
            - corpus.gains(base_rate, shift, direction, step_sizes)
            - ridge * step_sizes * (direction @ direction)
        )
        upper_idx = np.clip(np.count_nonzero(slopes > 0), 1, len(step_sizes) - 1)
        best_step_size = np.interp(0, -slopes, step_sizes)
        if (
            slopes[upper_idx] > 0
            or min(slopes[upper_idx - 1], -slopes[upper_idx]) < slope / 20
        ):
            break
        step_sizes = np.linspace(
            step_sizes[upper_idx - 1], step_sizes[upper_idx], len(step_sizes)
        )
    return best_step_size


def _run_descent(
    corpus: _CorpusAggregator,
    corpus_tokens: float,
    targets: np.ndarray,
    descent: DescentConfig,
    steps: int,
) -> SamplingRates:
    """Fit rates starting from the uniform rate that gives the target total. ``steps`` counts those used by earlier fits."""
    base_rate = min(targets.sum() / corpus_tokens, corpus.max_rate)
    shift = np.zeros(len(targets))
    allowed_error = descent.tolerance * np.where(targets > 0, targets, targets.sum())
    ridge = descent.tolerance / 100 * targets.sum()
    while True:
        tokens, jacobian = corpus.measure(base_rate, shift)
        residuals = targets - tokens
        missed = np.abs(residuals) > allowed_error
        max_residual = np.abs(residuals).max()
        # Compare an upper bound on the ridge's contribution to the squared error with the error itself.
        ridge_negligible = (
            ridge * corpus.max_rate * targets.sum()
            <= descent.tolerance * max_residual**2 / 10
        )
        gradient_norm = np.abs(residuals - ridge * shift).max()
        if gradient_norm <= max_residual / 100 and not ridge_negligible:
            ridge /= 10
        gradient = residuals - ridge * shift
        converged = not missed.any() or (
            ridge_negligible and gradient_norm <= descent.tolerance * max_residual
        )
        if converged or steps >= descent.max_steps:
            return SamplingRates(
                corpus.rate(base_rate, shift),
                tokens,
                residuals,
                missed,
                steps,
                bool(converged),
            )
        direction = np.linalg.solve(jacobian + ridge * np.eye(len(shift)), gradient)
        shift = shift + direction * _line_search(
            corpus, base_rate, shift, direction, gradient @ direction, ridge
        )
        steps += 1


def fit_sampling_rates(
    docs: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    descent: DescentConfig = DescentConfig(),
) -> SamplingRates:
    """Fit sampling rates between 0 and ``max_rate`` so that each domain's share of tokens matches its weight.

    ``docs`` should be materialized and have columns ``(rows, n_tokens, posterior)``. Of all rates that minimize
    the squared error in tokens, the most uniform are returned. Without ``total_tokens``, the mix is as large as
    the corpus, or within 5% of the largest mix that satisfies the weights. A domain with less than one token
    in the corpus is marked as missed, and its weight is redistributed among the other domains.
    """
    corpus = _CorpusAggregator(docs, len(weights), max_rate)
    weights = np.array(weights, float)
    domain_tokens = corpus.stock()
    is_absent = (weights > 0) & (domain_tokens < 1)
    shares = np.where(is_absent, 0, weights)
    if not shares.any() or total_tokens == 0:
        residuals = (
            (domain_tokens.sum() if total_tokens is None else total_tokens)
            * weights
            / (weights.sum() or 1)
        )
        return SamplingRates(
            F.lit(0.0), np.zeros(len(weights)), residuals, residuals > 0, 0, True
        )
    shares /= shares.sum()
    target_total = total_tokens or min(
        domain_tokens.sum(),
        *(0.95 * max_rate * domain_tokens[shares > 0] / shares[shares > 0]),
    )
    initial_fit = fit = _run_descent(
        corpus, domain_tokens.sum(), target_total * shares, descent, 0
    )
    while total_tokens is None and fit.converged and fit.missed.any():
        # The best fit maximizes the projection of tokens onto the residuals, which bounds the size of a feasible mix.
        max_projection = fit.residuals @ fit.tokens
        if (
            max_projection
            <= descent.tolerance * np.abs(fit.residuals).max() * target_total
        ):
            break
        target_total = 0.95 * max_projection / (fit.residuals @ shares)
        fit = _run_descent(
            corpus, domain_tokens.sum(), target_total * shares, descent, fit.steps
        )
    if fit.missed.any():
        fit = replace(initial_fit, steps=fit.steps, converged=fit.converged)
    requested_tokens = (fit.tokens + fit.residuals).sum() * weights / weights.sum()
    return replace(
        fit,
        residuals=np.where(is_absent, requested_tokens, fit.residuals),
        missed=fit.missed | is_absent,
    )

"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

A pattern is a combination of lengths that fills a sequence exactly; its depth is the number of lengths.
The plan's size depends only on the capacity, not on the document count, so it is computed on the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np

from galewatch.llm import arrays

PackingPlan = Counter[tuple[int, ...]]
MAX_PRICING_ROUNDS = 40
DESCENT_STEPS = 60
# Within a schedule, each depth is fitted to the residual of the previous ones. Depth 3 suits most histograms, but
# can exhaust the short pieces needed to pair with long ones, and if all pieces are short only deeper patterns exist.
DEPTH_SCHEDULES = ((3, 4, 5, 6), (2,))


def enumerate_exact_patterns(present: np.ndarray, depth: int = 3) -> np.ndarray:
    """Enumerate patterns of the lengths marked in ``present``, each sorted descending and zero-padded to ``depth``.

    The enumeration is exhaustive up to depth 3. Deeper patterns repeat three lengths, as in ``a, a, b, c, c``,
    so that the number of patterns does not grow with the depth.
    """
    capacity = len(present) - 1
    n_outer = (depth - 1) // 2
    n_high, n_middle, n_low = (
        (n_outer, depth - 2 * n_outer, n_outer) if depth > 2 else (1, 1, 0)
    )
    usable = np.append(True, present[1:])
    shortest = np.flatnonzero(usable[: capacity // depth + 1 if n_low else 1])
    n_choices = (capacity - n_low * shortest) // (n_high + n_middle) - shortest + 1
    low = np.repeat(shortest, n_choices)
    middle = arrays.concat_ranges(shortest, n_choices)
    high, remainder = np.divmod(capacity - n_low * low - n_middle * middle, n_high)
    lengths = np.stack([high, middle, low])
    exact_fits = lengths[:, usable[lengths].all(axis=0) & (remainder == 0)].astype(
        np.int32
    )
    return np.repeat(exact_fits, (n_high, n_middle, n_low), axis=0)


def _count_used_lengths(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.tile(repeats, len(patterns)), size)


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select patterns and fit their repeat counts so that the lengths used match the histogram.

    An active-set method keeps the solution sparse, which rounding requires. Each round adds the best-scoring
    pattern for every length, then runs accelerated projected gradient descent on the active set. Errors
    are weighted by length, because a long leftover piece wastes more space than a short one.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    active = np.zeros(0, np.intp)
    repeats = np.zeros(0)
    tie_breakers = 1 + 1e-3 * (arrays.mix64(np.arange(patterns.shape[1])) / 2.0**64)
    for _ in range(MAX_PRICING_ROUNDS):
        residual = weights * (
            histogram
            - _count_used_lengths(patterns[:, active], repeats, len(histogram))
        )
        # Among patterns that reduce the error, prefer those with no exhausted length.
        min_remaining = np.where(
            patterns > 0, (residual / np.maximum(weights, 1e-9))[patterns], np.inf
        ).min(axis=0)
        scores = np.where(
            residual[patterns].sum(axis=0) > 1e-3,
            np.maximum(min_remaining, 1e-3) * tie_breakers,
            0,
        )
        scores[active] = 0
        best_scores = np.zeros(len(histogram))
        np.maximum.at(best_scores, patterns[0], scores)
        entering = np.flatnonzero((scores > 0) & (scores == best_scores[patterns[0]]))
        active = np.append(active, entering)
        repeats = np.append(repeats, np.zeros(len(entering)))

        active_patterns = patterns[:, active]
        lookahead = repeats
        curvature = (
            weights
            * _count_used_lengths(active_patterns, np.ones(len(active)), len(histogram))
        )[active_patterns].sum(axis=0)
        for step in range(DESCENT_STEPS):
            residual = weights * (
                histogram
                - _count_used_lengths(active_patterns, lookahead, len(histogram))
            )
            updated = np.maximum(
                lookahead + residual[active_patterns].sum(axis=0) / curvature, 0
            )
            lookahead = updated + step / (step + 3) * (updated - repeats)
            repeats = updated
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns[:, active], repeats


def _round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[PackingPlan, np.ndarray]:
    """Round repeat counts to integers without exceeding the histogram; return the plan and the residual histogram."""
    plan = PackingPlan()
    remaining = histogram.tolist()
    for pattern_idx in np.argsort(-repeats, kind="stable"):
        pattern = tuple(int(length) for length in patterns[:, pattern_idx] if length)
        count = min(
            int(repeats[pattern_idx] + 0.01),
            *(remaining[length] // pattern.count(length) for length in pattern),
        )
        if count:
            plan[pattern] = count
            for length in pattern:
                remaining[length] -= count
    return plan, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Pack a histogram with best-fit decreasing, processing sequences with the same pattern as one group."""
    capacity = len(histogram) - 1
    plan, bins = PackingPlan(), []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            bin_idx = bisect_left(bins, (length,))
            free_space, pattern, count = (
                bins.pop(bin_idx) if bin_idx < len(bins) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if pattern and n_filled < count:
                insort(bins, (free_space, pattern, count - n_filled))
            remaining -= per_sequence * n_filled
    for _, pattern, count in bins:
        plan[pattern] += count
    return plan


def _candidate_plans(histogram: np.ndarray) -> Iterator[PackingPlan]:
    """Yield the cumulative plan after each fit in `DEPTH_SCHEDULES`, packing the residual with `best_fit_decreasing`."""
    for depths in DEPTH_SCHEDULES:
        plan, remaining = PackingPlan(), histogram
        for depth in depths:
            fitted, remaining = _round_repeat_counts(
                *fit_repeat_counts(
                    enumerate_exact_patterns(remaining > 0, depth), remaining
                ),
                remaining,
            )
            plan += fitted
            yield plan + best_fit_decreasing(remaining)


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Return the repeat count of each pattern needed to pack ``histogram[n]`` pieces of each length ``n``.

    The candidate with the fewest sequences is chosen. The search stops early once a candidate's total
    padding is less than one sequence.
    """
    total_tokens = int(histogram @ np.arange(len(histogram)))
    capacity = len(histogram) - 1
    candidates = []
    for plan in _candidate_plans(histogram):
        candidates.append(plan)
        if plan.total() * capacity - total_tokens < capacity:
            break
    return min(candidates, key=Counter.total)

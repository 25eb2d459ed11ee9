"""Vectorized byte-pair encoding (BPE) merges, applied in rounds to many words in flat symbol arrays.

The result matches sequential BPE, which always merges the leftmost lowest-ranked pair. No assumptions are
made about the ranks: they may tie, and a merge may enable another merge with a lower rank.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from galewatch.llm import arrays

# A word can take up to one round per symbol, so words longer than this are merged in windows.
WINDOW = 64
END = NO_RANK = np.iinfo(np.int32).max
MERGED_SYMBOL = -1


class MergeRules:
    """Lookup table from each mergeable symbol pair to its rank and resulting symbol."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        self.pairs = pd.Index([left << 32 | right for left, right in rules], np.int64)
        # Looking up a pair without a rule returns -1, which indexes the sentinel entry appended here.
        self.ranks, self.results = np.array(
            [*rules.values(), (NO_RANK, END)], np.int32
        ).T.copy()

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray, window: int = WINDOW
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words ``symbols[offsets[i]:offsets[i + 1]]`` and return their tokens and per-word offsets.

        A tokenization is correct if and only if every pair of adjacent tokens is unchanged when re-merged
        in isolation. This already holds within a window. Where it fails at a window boundary,
        progressively wider spans around the boundary are re-merged until it holds.
        """
        n_splits = np.maximum(np.diff(offsets) - 1, 0) // window
        splits = np.repeat(offsets[:-1], n_splits) + window * arrays.concat_ranges(
            np.ones_like(n_splits), n_splits
        )
        window_offsets = np.sort(np.concatenate([offsets, splits]), kind="stable")
        tokens = self._rounds(symbols, window_offsets[:-1], window_offsets[1:])
        radius = 2
        while len(splits):
            token_starts = np.append(
                np.flatnonzero(tokens != MERGED_SYMBOL), len(tokens)
            )
            token_idx = np.searchsorted(token_starts, splits)
            token_idx = token_idx[
                self._differ(
                    symbols,
                    tokens,
                    token_starts[token_idx - 1],
                    token_starts[token_idx + 1],
                )
            ]
            if not len(token_idx):
                break
            word_idx = np.searchsorted(offsets, token_starts[token_idx], "right")
            starts = np.maximum(
                token_starts.take(token_idx - radius, mode="clip"),
                offsets[word_idx - 1],
            )
            ends = np.minimum(
                token_starts.take(token_idx + radius, mode="clip"), offsets[word_idx]
            )
            is_disjoint = starts[1:] >= ends[:-1]
            starts = starts[np.append(True, is_disjoint)]
            ends = ends[np.append(is_disjoint, True)]
            tokens[arrays.concat_ranges(starts, ends - starts)] = self._rounds(
                symbols, starts, ends
            )
            splits = np.setdiff1d(np.concatenate([starts, ends]), offsets)
            radius = 4 * radius
        is_token_start = tokens != MERGED_SYMBOL
        return tokens[is_token_start], arrays.sizes_to_offsets(is_token_start)[offsets]

    def _rule(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )

    def _differ(
        self,
        symbols: np.ndarray,
        tokens: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return, for each span, whether re-merging it in isolation changes its tokens."""
        mismatches = (
            self._rounds(symbols, starts, ends)
            != tokens[arrays.concat_ranges(starts, ends - starts)]
        )
        return np.logical_or.reduceat(
            mismatches, arrays.sizes_to_offsets(ends - starts)[:-1]
        )

    def _rounds(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Merge each span and return the token starting at each concatenated position, or `MERGED_SYMBOL`."""
        symbols = np.insert(
            symbols[arrays.concat_ranges(starts, ends - starts)],
            np.cumsum(ends - starts),
            END,
        )
        tokens = np.full(len(symbols), MERGED_SYMBOL, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        rules = self._rule(symbols, np.roll(symbols, -1))
        while len(symbols):
            offsets = np.append(0, np.flatnonzero(symbols == END) + 1)
            ranks = self.ranks[rules]
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != NO_RANK
            tokens[positions[~is_active]] = symbols[~is_active]

            merge_idx = self._simultaneous(
                np.flatnonzero(is_active & (ranks == min_ranks)),
                symbols,
                rules,
                offsets,
            )
            symbols[merge_idx], is_active[merge_idx + 1] = (
                self.results[rules[merge_idx]],
                False,
            )
            keep_idx = np.flatnonzero(is_active)
            symbols = symbols[keep_idx]
            positions = positions[keep_idx]
            rules = rules[keep_idx]
            merge_idx = np.searchsorted(keep_idx, merge_idx)
            stale_idx = np.concatenate([merge_idx - 1, merge_idx])
            rules[stale_idx] = self._rule(symbols[stale_idx], symbols[stale_idx + 1])
        return tokens[tokens != END]

    def _simultaneous(
        self,
        candidates: np.ndarray,
        symbols: np.ndarray,
        rules: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Filter the positions of each word's lowest-ranked pairs to those that can merge in the same round.

        When two pairs overlap, the left one takes precedence. If a merge creates a pair of equal or lower
        rank, that pair must merge next, so later merges in the same word are deferred.
        """
        run_start = np.maximum.accumulate(
            np.where(
                arrays.changes(candidates - np.arange(len(candidates))), candidates, 0
            )
        )
        candidates = candidates[(candidates - run_start) % 2 == 0]
        word_idx = np.searchsorted(offsets, candidates, "right")
        merged = self.results[rules[candidates]]
        non_last = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        positions = candidates[non_last]
        left = np.where(
            candidates[non_last - 1] == positions - 2,
            merged[non_last - 1],
            symbols[positions - 1],
        )
        new_ranks = (
            self.ranks[self._rule(left, merged[non_last])],
            self.ranks[self._rule(merged[non_last], symbols[positions + 2])],
        )
        blocking = non_last[np.minimum(*new_ranks) <= self.ranks[rules[positions]]]
        cutoffs = np.full(len(offsets), len(symbols))
        np.minimum.at(cutoffs, word_idx[blocking], candidates[blocking])
        return candidates[candidates <= cutoffs[word_idx]]

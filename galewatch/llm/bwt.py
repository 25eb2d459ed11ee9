"""Build a Burrows-Wheeler transform (BWT) per shard and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). Longest common prefix (LCP) lengths are derived from the pass
in which each block splits, as in Egidi and Manzini (2017). Each string ends in a unique terminator
that sorts before all bytes, so a common prefix never crosses a string boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from galewatch.llm.arrays import TextBuffer, changes, parent_indices, run_offsets

TERMINATOR = 0
SHARD_BYTES = 24_000


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol (BWT) and start position (suffix array) of each suffix, in sorted suffix order."""

    before: np.ndarray
    starts: np.ndarray


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by generalised prefix doubling, packing the position and as many ranks as fit into a 64-bit key."""
    is_terminator = symbols == TERMINATOR
    rank = np.where(
        is_terminator, np.cumsum(is_terminator), symbols + is_terminator.sum()
    ).astype(np.uint64)
    bits = max(len(symbols), int(rank.max())).bit_length()
    ranks_per_key, span = 64 // bits - 1, 1
    if ranks_per_key < 2:
        raise ValueError("a shard holds two million symbols at most")
    while True:
        keys = rank << bits
        for step in range(1, ranks_per_key):
            next_ranks = rank[step * span :]
            keys[: len(next_ranks)] |= next_ranks
            keys <<= bits
        keys = np.sort(keys | np.arange(len(symbols), dtype=np.uint64))
        order = (keys & ((1 << bits) - 1)).astype(np.intp)
        is_new_rank = changes(keys >> bits)
        if is_new_rank.all():
            return order
        rank[order] = np.cumsum(is_new_rank)
        span *= ranks_per_key


def transform(strings: TextBuffer) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard. Positions include the terminators."""
    symbols = np.insert(strings.data + np.uint16(1), strings.bounds[1:], TERMINATOR)
    suffix_array = _build_suffix_array(symbols)
    return BurrowsWheelerTransform(symbols[suffix_array - 1], suffix_array)


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Merge shard BWTs, ordering suffixes by their first ``depth`` bytes without comparing them directly.

    Also returns the LCP array, capped at ``depth``. The interleave starts as the concatenation of the shards.
    Each pass stable-sorts it by preceding symbol, which extends the sorted prefix by one byte and splits
    blocks of suffixes that were previously tied.
    """
    lf_mapping = []
    starts = []
    terminators = []
    offset = 0
    for shard in shards:
        shard_lf = np.empty(len(shard.before), np.intp)
        shard_lf[np.argsort(shard.before, kind="stable")] = np.arange(
            offset, offset + len(shard_lf)
        )
        lf_mapping.append(shard_lf)
        starts.append(shard.starts + offset)
        terminators.append(
            np.arange(offset, offset + np.count_nonzero(shard.before == TERMINATOR))
        )
        offset += len(shard_lf)
    bwt = np.concatenate([shard.before for shard in shards])
    lf_mapping, starts, terminators = map(
        np.concatenate, (lf_mapping, starts, terminators)
    )

    in_alphabet = np.bincount(bwt) > 0
    symbols = (np.cumsum(in_alphabet) - 1).astype(
        np.min_scalar_type(in_alphabet.sum() - 1)
    )[bwt]
    is_bucket_start = changes(np.sort(symbols, kind="stable"))
    is_bucket_start[: len(terminators)] = True
    interleave = np.arange(offset)
    block_ids = np.zeros(offset, np.int32)
    lcp = np.zeros(offset, np.min_scalar_type(depth))
    for _ in range(depth):
        order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave).take(order)
        interleave[: len(terminators)] = terminators
        is_block_start = changes(block_ids.take(order)) | is_bucket_start
        if is_block_start.all():
            break
        lcp += ~is_block_start
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
    return BurrowsWheelerTransform(bwt[interleave], starts[interleave]), lcp


def find_repeated_windows(
    strings: TextBuffer, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and offset of every ``window_size``-byte window that also occurs earlier in ``strings``."""
    merged, lcp = merge(
        [transform(shard) for shard in strings.portions(SHARD_BYTES)], window_size
    )
    intervals = run_offsets(np.cumsum(lcp < window_size))
    first_occurrences = np.minimum.reduceat(merged.starts, intervals[:-1])
    duplicate_starts = np.sort(
        merged.starts[
            merged.starts > first_occurrences[parent_indices(np.diff(intervals))]
        ]
    )
    string_starts = strings.bounds + np.arange(len(strings.bounds))
    string_indices = np.searchsorted(string_starts, duplicate_starts, "right") - 1
    return string_indices, duplicate_starts - string_starts[string_indices]

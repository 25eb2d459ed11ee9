"""Split texts into fragments so that identical windows always land in fragments with the same key.

A window's anchor is its minimiser: the leftmost fixed-length substring with the smallest hash. It therefore
depends only on the window's bytes. A fragment is a run of consecutive windows that share an anchor.
Hashes are only used as partition keys, so a collision affects performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from galewatch.llm.arrays import GOLDEN_GAMMA, TextBuffer, changes, mix64

# Number of windows hashed at a time, small enough to fit in the CPU cache.
CHUNK_SIZE = 1 << 15
FRAGMENT_BATCH_SIZE = 1 << 18


class Fragments(NamedTuple):
    """Byte ranges in a text buffer, with their partition keys."""

    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Fragments:
        return Fragments(self.starts[indices], self.sizes[indices], self.keys[indices])


def substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte substring at every position, using prefix doubling."""
    span = 8 if width >= 8 else 1
    hashes = (
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,)) * GOLDEN_GAMMA
    )
    hashes ^= hashes >> 29
    while span < width:
        step = min(span, width - span)
        hashes = hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * span)) + hashes[step:]
        span += step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the hash of each new anchor."""
    positions, keys = [], []
    for chunk_start in range(0, len(data) - window_size + 1, CHUNK_SIZE):
        read_start = max(chunk_start - 1, 0)
        hashes = substring_hashes(
            data[read_start : chunk_start + CHUNK_SIZE + window_size - 1], anchor
        )
        minima = _sliding_minima(hashes, window_size - anchor + 1)
        anchor_changed = changes(minima)
        anchor_changed[1:] |= hashes[: len(minima) - 1] == minima[:-1]
        anchor_changed[0] = chunk_start == 0
        positions.append(np.flatnonzero(anchor_changed) + read_start)
        keys.append(minima[anchor_changed])
    return np.concatenate(positions), np.concatenate(keys)


def split_into_fragments(texts: TextBuffer, window_size: int) -> Fragments:
    """Return fragments that cover each ``window_size``-byte window once. No fragment contains duplicate windows."""
    long_enough = texts.sizes >= window_size
    range_starts = texts.bounds[:-1][long_enough]
    range_ends = texts.bounds[1:][long_enough] - window_size + 1
    if not len(range_starts):
        return Fragments(range_starts, range_starts, range_starts)
    anchor_changes, keys = _find_anchor_changes(
        texts.data, window_size, anchor=max(1, 2 * window_size // 5)
    )
    split_points = np.sort(np.concatenate((anchor_changes, range_starts, range_ends)))
    split_points = split_points[changes(split_points)]
    text_indices = np.searchsorted(range_starts, split_points[:-1], "right") - 1
    in_text = (text_indices >= 0) & (split_points[:-1] < range_ends[text_indices])
    starts = split_points[:-1][in_text]
    keys = mix64(keys[np.searchsorted(anchor_changes, starts, "right") - 1]).view(
        np.int64
    )
    return Fragments(starts, np.diff(split_points)[in_text] + window_size - 1, keys)


def iter_fragment_batches(
    texts: TextBuffer, window_size: int, batch_size: int = FRAGMENT_BATCH_SIZE
) -> Iterator[Fragments]:
    """Run `split_into_fragments` on overlapping slices, yielding fewer than ``2 * batch_size`` fragments at a time.

    Batching bounds memory use, since a run of one repeated character produces one fragment per byte.
    """
    pending: list[Fragments] = []
    for start in range(0, len(texts.data) + 1, batch_size):
        end = min(start + batch_size + window_size - 1, len(texts.data))
        fragments = split_into_fragments(
            TextBuffer(texts.data[start:end], texts.bounds.clip(start, end) - start),
            window_size,
        )
        pending.append(
            Fragments(fragments.starts + start, fragments.sizes, fragments.keys)
        )
        if (
            start + batch_size > len(texts.data)
            or sum(len(chunk.keys) for chunk in pending) >= batch_size
        ):
            yield Fragments(*map(np.concatenate, zip(*pending)))
            pending = []

"""Array helpers for executor-side code: contiguous text buffers and ragged lists."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the bijective SplitMix64 finaliser."""
    bits = values.astype(np.uint64) + GOLDEN_GAMMA
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    non_empty = bounds[1:] > bounds[:-1]
    totals = np.zeros(len(non_empty), values.dtype)
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def portions(bounds: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of whole lists totalling at most ``max_size`` elements. A longer list gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. Paths must be fully compressed on entry, and remain so on return."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the size of each list."""
    column = combine_chunks(column)
    return (
        column.flatten().to_numpy(zero_copy_only=False),
        column.value_lengths().to_numpy(),
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array in which each value holds the raw bytes of one list."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


class TextBuffer(NamedTuple):
    """Byte strings in one contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = combine_chunks(column.cast(pa.large_binary())).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return TextBuffer(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def column(self) -> pa.Array:
        return to_binary_array(self.data, self.bounds)

    def between(self, start: int, end: int) -> TextBuffer:
        bounds = self.bounds[start : end + 1]
        return TextBuffer(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def portions(self, max_size: int) -> Iterator[TextBuffer]:
        return (
            self.between(start, end) for start, end in portions(self.bounds, max_size)
        )

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> TextBuffer:
        return TextBuffer(
            self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def take(self, indices: np.ndarray) -> TextBuffer:
        return self.cut(self.bounds[indices], self.sizes[indices])

    def lowered(self) -> TextBuffer:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return TextBuffer(self.data | (is_upper.view(np.uint8) << 5), self.bounds)

    def words(self) -> tuple[TextBuffer, np.ndarray]:
        """Split on ASCII whitespace, returning the words and the bounds of each text's words."""
        non_whitespace = (self.data != 32) & ((self.data - np.uint8(9)) > 4)
        is_word_start = non_whitespace & changes(non_whitespace)
        text_starts = self.bounds[:-1][self.sizes > 0]
        is_word_start[text_starts] = non_whitespace[text_starts]
        word_bytes = self.data[non_whitespace]
        bounds = np.append(
            np.flatnonzero(is_word_start[non_whitespace]), len(word_bytes)
        )
        return TextBuffer(word_bytes, bounds), np.searchsorted(
            np.flatnonzero(is_word_start), self.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit multilinear hash of each string."""
        sizes = self.sizes
        weights = mix64(np.arange(sizes.max(initial=0)))[
            concat_ranges(np.zeros_like(sizes), sizes)
        ]
        return mix64(sums(weights * (self.data + np.uint64(1)), self.bounds))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct strings in order of first appearance, and each string's index into them."""
        encoded = self.column().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams within each list, and their per-list bounds."""
    counts = np.maximum(np.diff(bounds) - ngram_size + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    ngrams = hashes[starts]
    for step in range(1, ngram_size):
        ngrams = mix64(ngrams) + hashes[starts + step]
    return ngrams, sizes_to_offsets(counts)

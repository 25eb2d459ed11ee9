"""Simple-8b word-aligned encoding of token ids (Anh and Moffat, 2010), in independent blocks.

The top 4 bits of each word hold a selector, which gives the number of equal-width values packed into the other
60 bits, lowest bits first. Each value is an id plus one. Zero is an escape code for an id too large to pack four
to a word; such ids are stored in a separate array. Words never cross a block of `IDS_PER_BLOCK` ids, and each
block's word and escape offsets are recorded, so any block can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from galewatch.llm import arrays

# Values per word and bits per value for each of the 16 selectors.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
IDS_PER_BLOCK = 1024
MIN_ESCAPED_ID = (1 << 15) - 1
PART_DTYPES = ("<u8", "<u4", "<u4", "<u4")


class PackedIds(NamedTuple):
    """Encoded token ids. Both offset arrays have one entry per block, plus a final end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray

    def to_bytes(self) -> list[bytes]:
        return [part.astype(dtype).tobytes() for part, dtype in zip(self, PART_DTYPES)]

    @staticmethod
    def from_bytes(*parts: bytes) -> PackedIds:
        return PackedIds(*map(np.frombuffer, parts, PART_DTYPES))


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most values from there without crossing a block boundary."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    # Pad each block with a sentinel too large for any multi-value selector, so words cannot cross block boundaries.
    padded_blocks = np.full(
        (-(-len(values) // IDS_PER_BLOCK), IDS_PER_BLOCK + 1), 1 << 16, np.int32
    )
    padded_blocks[:, :-1] = np.pad(
        values, (0, -len(values) % IDS_PER_BLOCK), constant_values=1 << 16
    ).reshape(-1, IDS_PER_BLOCK)
    window_max, window_size = padded_blocks.ravel(), 1
    for count, width in zip(COUNTS[-2::-1], WIDTHS[-2::-1].tolist()):
        step = count - window_size
        window_max[:-step] = np.maximum(window_max[:-step], window_max[step:])
        window_size = count
        fits = window_max.reshape(padded_blocks.shape)[:, :-1] < 1 << min(width, 16)
        if not fits.any():
            break
        selectors -= fits.ravel()[: len(values)]
    return selectors


def encode(ids: np.ndarray) -> PackedIds:
    """Encode ids from 0 to 2**32 - 1, filling each word greedily. Vectorized across blocks."""
    is_escaped = ids >= MIN_ESCAPED_ID
    values = np.where(is_escaped, 0, ids + 1).astype(np.int32)
    selectors = _choose_selectors(values)
    block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    is_word_start = np.zeros(len(ids), bool)
    positions = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions, block_ends = (
            positions[positions < block_ends],
            block_ends[positions < block_ends],
        )

    word_starts = np.flatnonzero(is_word_start)
    word_selectors = selectors[word_starts]
    words = word_selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(word_selectors)):
        word_idx = np.flatnonzero(word_selectors == selector)
        value_starts = word_starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[value_starts + slot].astype(np.uint64) << slot * int(
                WIDTHS[selector]
            )
        words[word_idx] |= payload
    escape_positions = np.flatnonzero(is_escaped)
    return PackedIds(
        words,
        np.searchsorted(word_starts, block_offsets),
        ids[escape_positions],
        np.searchsorted(escape_positions, block_offsets),
    )


def decode(
    packed: PackedIds, first_block: int = 0, end_block: int | None = None
) -> np.ndarray:
    """Decode the ids in blocks ``[first_block, end_block)``, or in all blocks by default."""
    end_block = len(packed.word_offsets) - 1 if end_block is None else end_block
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    word_selectors = (words >> 60).astype(np.uint8)
    value_offsets = arrays.sizes_to_offsets(COUNTS[word_selectors])
    values = np.empty(value_offsets[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(word_selectors)):
        word_idx = np.flatnonzero(word_selectors == selector)
        width = int(WIDTHS[selector])
        value_starts = value_offsets[word_idx]
        payload = words[word_idx]
        for slot in range(COUNTS[selector]):
            values[value_starts + slot] = (payload >> slot * width) & ((1 << width) - 1)
    ids = values - np.uint32(1)
    ids[values == 0] = packed.escapes[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    return ids


def decode_range(packed: PackedIds, start: int, end: int) -> np.ndarray:
    """Return the ids at positions ``[start, end)``, decoding only the blocks that contain them."""
    first_block = start // IDS_PER_BLOCK
    return decode(packed, first_block, -(-end // IDS_PER_BLOCK))[
        start - first_block * IDS_PER_BLOCK : end - first_block * IDS_PER_BLOCK
    ]

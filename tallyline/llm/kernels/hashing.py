"""Vectorised 64-bit hashing of integers, words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.kernels.ragged import (
    lengths_to_offsets,
    concat_ranges,
    unpack_binary,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash the bytes of each non-null string or binary value. Empty values hash to 0."""
    data, offsets = unpack_binary(values)
    lengths = np.diff(offsets)
    non_empty = np.flatnonzero(lengths)
    hashes = np.zeros(len(lengths), np.uint64)
    hashes[non_empty] = _hash_ranges(data, offsets[non_empty], lengths[non_empty])
    return hashes


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts, split on ASCII whitespace with A-Z lowercased.

    ``starts`` are positions in the texts' concatenated bytes; ``offsets`` group words by text.
    """

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> HashedWords:
        data, text_offsets = unpack_binary(pc.ascii_lower(texts))
        in_word = (data != 32) & ((data < 9) | (data > 13))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        hashes = _hash_ranges(data, starts, lengths)
        return cls(starts, lengths, hashes, np.searchsorted(starts, text_offsets))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``width``-word shingle and the per-text offsets.

        A text shorter than ``width`` words yields one shingle; a text with no words yields none.
        """
        word_counts = np.diff(self.offsets)
        padded_offsets = lengths_to_offsets(word_counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = self.hashes
        combined = np.zeros(padded_offsets[-1], np.uint64)
        for i in range(width):
            combined *= GOLDEN_RATIO_64
            combined += padded[i : i + padded_offsets[-1]]
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        return mix64(
            combined[concat_ranges(padded_offsets[:-1], sizes)]
        ), lengths_to_offsets(sizes)


def count_values_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts and the row offsets."""
    values = values.copy()
    bounds = offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    run_bounds = np.flatnonzero(is_boundary)
    return (
        values[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, offsets),
    )


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty byte ranges by summing the hashes of their eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    num_blocks = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, num_blocks)
    remaining = np.repeat(lengths, num_blocks) - block_offsets
    blocks = (
        windows[np.repeat(starts, num_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    block_hashes = mix64(mix64(blocks) + remaining.astype(np.uint64))
    return np.add.reduceat(block_hashes, lengths_to_offsets(num_blocks)[:-1])

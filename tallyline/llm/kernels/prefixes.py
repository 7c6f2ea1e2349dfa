"""Document shingling and adaptive prefix filtering for set similarity joins.

Prefix selection is based on Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyline.llm.kernels.hashing import HashedWords, count_values_per_row
from tallyline.llm.kernels.ragged import lengths_to_offsets

# Maximum number of matches that an extended prefix can require.
MAX_MATCHES = 8

# Set intersection cost per shingle, relative to the cost of joining one posting.
_VERIFY_COST = 1 / 16

_HALF_BITS = np.uint64(32)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and the per-text offsets."""
    shingles, _, offsets = count_values_per_row(*HashedWords.of(texts).shingles(width))
    return shingles, offsets


def counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each shingle's counter key: a bucket (high 32 bits) and a fingerprint (low 32 bits).

    Key collisions only overestimate shingle frequencies, so they cannot cause missed pairs.
    """
    bucket = (shingles >> _HALF_BITS) * np.uint64(num_buckets) >> _HALF_BITS
    return bucket << _HALF_BITS | shingles & np.uint64(2**32 - 1)


def choose_prefix(
    frequencies: np.ndarray, set_size: int, threshold: Fraction
) -> tuple[int, int]:
    """Return the required match count with the lowest estimated cost, and its prefix length.

    Args:
        frequencies: Document frequencies of the set's shared shingles, ascending. Shingles unique
            to this set sort first, and are excluded from both this array and the prefix.
        set_size: Total number of shingles in the set.
    """
    min_overlap = math.ceil(threshold * set_size)
    matches = np.arange(1, min(MAX_MATCHES, min_overlap) + 1)

    # Estimate costs for candidates of equal size, which need a larger overlap and therefore
    # only match in the leading part of the prefix.
    equal_size_overlap = math.ceil(2 * threshold / (1 + threshold) * set_size)
    prefix_lengths = np.clip(
        len(frequencies) - equal_size_overlap + matches, 0, len(frequencies)
    )
    postings = lengths_to_offsets(frequencies[: prefix_lengths[-1]] - 1)[prefix_lengths]
    # A candidate uses one posting per required match, in this prefix and in every shorter one.
    candidates = np.minimum.accumulate(postings // matches)
    required_matches = (
        int(np.argmin(postings + candidates * set_size * _VERIFY_COST)) + 1
    )
    return required_matches, len(frequencies) - min_overlap + required_matches

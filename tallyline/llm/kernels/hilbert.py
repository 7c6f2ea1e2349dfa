"""Hilbert curve sort keys for documents, computed from random projections of token counts."""

from __future__ import annotations

import numpy as np

from tallyline.llm.kernels.hashing import mix64
from tallyline.llm.kernels.ragged import owners

HASHED_FEATURES = 1024


def curve_keys(ids: np.ndarray, offsets: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute a non-negative key per non-empty row of token ids. Similar rows get nearby keys."""
    num_rows = len(offsets) - 1
    feature_by_id = (
        mix64(np.arange(int(ids.max()) + 1)) % np.uint64(HASHED_FEATURES)
    ).astype(np.int64)
    flat_indices = owners(offsets) * HASHED_FEATURES + feature_by_id[ids]
    counts = np.bincount(flat_indices, minlength=num_rows * HASHED_FEATURES).reshape(
        num_rows, -1
    )

    # Integer-valued weights and signs keep the sums exact, so keys do not depend on batching.
    weights = np.floor(16 * np.sqrt(counts))
    sign_bits = mix64(~np.arange(HASHED_FEATURES * dimensions)) & np.uint64(1)
    signs = np.where(sign_bits, 1.0, -1.0).reshape(HASHED_FEATURES, dimensions)
    projected = weights @ signs / np.linalg.norm(weights, axis=1, keepdims=True)

    # Projections are roughly standard normal; a logistic CDF approximation maps them to (0, 1).
    uniform = 1 / (1 + np.exp(-1.702 * projected))
    bits = min(63 // dimensions, 31)
    coords = np.minimum(uniform * 2**bits, 2**bits - 1).astype(np.int64)
    return hilbert_keys(coords, bits)


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates.

    Based on J. Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each with the previous decoded bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys

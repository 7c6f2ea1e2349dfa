"""Split texts into tiles so that identical windows fall in tiles with the same anchor.

A window's *anchor* is its minimizer: the substring of length ``anchor_bytes`` with the smallest
hash, leftmost on ties. A *tile* is the text covered by consecutive windows that share an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tallyline.llm.kernels.ragged import concat_ranges, run_offsets, unpack_binary

_MAX_ANCHOR_BYTES = 64

# Windows are hashed in blocks that fit in the CPU cache.
_BLOCK_SIZE = 2**15
_MULTIPLIER = np.uint32(0x9E3779B1)


def anchor_bytes(window: int) -> int:
    """Return the anchor length: a power of two, at most half the window size where possible."""
    return min(_MAX_ANCHOR_BYTES, 2 ** max(window.bit_length() - 2, 0))


def split_into_tiles(texts: pa.Array, window: int) -> dict[str, np.ndarray | list]:
    """Split each text into tiles.

    Returns:
        The text's ``row`` index, the tile's ``start`` and ``length``, the number of bytes before
        its anchor (``lead``), the anchor hash (``anchor``) and a 128-bit digest (``tile``).
        Consecutive identical tiles, as in periodic text, are run-length encoded with their count
        in ``run``.
    """
    data, offsets = unpack_binary(texts)
    anchor_size = anchor_bytes(window)
    changes, anchors = _find_anchor_changes(data, window, anchor_size)

    # Anchors are computed over the concatenated texts; keep only windows contained in one text.
    rows = np.flatnonzero(np.diff(offsets) >= window)
    text_starts = offsets[rows]
    window_stops = offsets[rows + 1] - window + 1
    first_change = np.searchsorted(changes, text_starts, "right") - 1
    tile_counts = np.searchsorted(changes, window_stops) - first_change
    change_indices = concat_ranges(first_change, tile_counts)
    text_starts = np.repeat(text_starts, tile_counts)
    window_stops = np.repeat(window_stops, tile_counts)
    starts = np.maximum(changes[change_indices], text_starts)
    ends = np.minimum(changes[change_indices + 1], window_stops) + window - 1
    anchors = anchors[change_indices]

    raw = data.tobytes()
    digests = [
        xxhash.xxh3_128_digest(raw[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    run_bounds = run_offsets(np.rec.fromarrays([text_starts, np.array(digests, "S16")]))
    run_starts = run_bounds[:-1]
    anchor_hashes = [
        xxhash.xxh3_64_intdigest(raw[pos : pos + anchor_size])
        for pos in anchors[run_starts].tolist()
    ]
    return {
        "row": np.repeat(rows, tile_counts)[run_starts],
        "start": (starts - text_starts)[run_starts],
        "length": (ends - starts)[run_starts],
        "lead": (anchors - starts)[run_starts],
        "run": np.diff(run_bounds),
        "anchor": np.array(anchor_hashes, np.uint64).view(np.int64),
        "tile": [digests[i] for i in run_starts.tolist()],
    }


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, and the new anchor positions.

    The offsets end with a ``len(data)`` sentinel.
    """
    changes = []
    anchors = [np.empty(0, np.int64)]
    previous = -1
    for block_start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        positions = block_start + _find_minimizer_positions(
            data[block_start : block_start + _BLOCK_SIZE + window - 1],
            window,
            anchor_size,
        )
        change_indices = np.flatnonzero(np.diff(positions, prepend=previous))
        changes.append(block_start + change_indices)
        anchors.append(positions[change_indices])
        previous = positions[-1]
    return np.concatenate([*changes, [len(data)]]), np.concatenate(anchors)


def _find_minimizer_positions(
    block: np.ndarray, window: int, anchor_size: int
) -> np.ndarray:
    """Return each window's anchor position. Hashes and minima are computed by span doubling."""
    hashes, span = block.astype(np.uint32), 1
    while span < anchor_size:
        hashes = (hashes[:-span] + np.uint32(1)) * _MULTIPLIER + hashes[span:]
        hashes ^= hashes >> np.uint32(15)
        span *= 2
    sort_keys = np.empty((len(hashes), 2), "<u4")
    sort_keys[:, 0], sort_keys[:, 1] = np.arange(len(hashes)), hashes * _MULTIPLIER

    minima, span = sort_keys.view("<u8").ravel(), 1
    while step := min(span, window - anchor_size + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima.view("<u4")[::2].astype(np.int64)

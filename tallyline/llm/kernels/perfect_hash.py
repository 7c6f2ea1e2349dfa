"""A minimal perfect hash function over distinct digests, using about 3.3 bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys move to
the next, smaller array. A key's slot is its bit's rank: the number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyline.llm.kernels.hashing import mix64

_BITS_PER_UNPLACED_KEY = 2
_MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """The packed ``bits`` of all levels, with sizes in ``levels``. Keys are rows of uint64."""

    levels: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash function that maps ``n`` distinct keys one-to-one onto ``0 .. n - 1``."""
        levels, bits = [], b""
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = -(-_BITS_PER_UNPLACED_KEY * len(keys) // 8) * 8
            positions = _places(keys, len(levels), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            levels.append(size)
            bits += np.packbits(is_unique).tobytes()
            keys = keys[~is_unique[positions]]
        return cls(levels, bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Keys outside the build set get -1 or an arbitrary valid slot."""
        is_set = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(is_set) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.levels):
            positions = level_offset + _places(keys[pending], level, size)
            is_hit = is_set[positions]
            slots[pending[is_hit]] = ranks[positions[is_hit]]
            pending = pending[~is_hit]
            level_offset = level_offset + size
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(np.array([level]))
    for word in keys.T:
        hashes = mix64(hashes ^ word)
    return (hashes % np.uint64(size)).astype(np.int64)

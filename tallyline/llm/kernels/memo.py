"""Size-bounded caches for memoising per-word computations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.kernels.hashing import hash_values
from tallyline.llm.kernels.ragged import unpack_binary

_ENTRY_OVERHEAD_BYTES = 130


class WordCache(dict):
    """A cache of ``compute`` results keyed by word, limited to roughly ``max_bytes``.

    When full, it evicts the newer half, since frequent words tend to be cached early.
    """

    def __init__(self, compute: Callable[[str], object], max_bytes: int) -> None:
        super().__init__()
        self._compute = compute
        self._max_bytes = max_bytes
        self._used = 0

    def __missing__(self, word: str) -> object:
        return self._remember(word, self._compute(word))

    def _remember(self, word: str, result: object) -> object:
        if self._used > self._max_bytes:
            while self._used > self._max_bytes // 2:
                self._used -= _ENTRY_OVERHEAD_BYTES + 3 * len(self.popitem()[0])
        self._used += _ENTRY_OVERHEAD_BYTES + 3 * len(word)
        self[word] = result
        return result


class PackedWordCache:
    """A batched ``WordCache`` for binary results, backed by flat arrays totalling ``max_bytes``.

    Each word hashes to a slot that points to a stored word and its result. Lookups compare the
    stored word, so a hash collision only causes a recomputation.
    """

    def __init__(
        self, compute_all: Callable[[pa.Array], pa.Array], max_bytes: int
    ) -> None:
        self._compute_all = compute_all
        self._slots = np.zeros(max_bytes // 16, np.int32)
        self._offsets = np.zeros(max_bytes // 24, np.int32)
        self._data = np.empty(
            max_bytes - self._slots.nbytes - self._offsets.nbytes, np.uint8
        )
        # Words and results are interleaved. Empty slots point to a sentinel pair that never matches.
        self._values = 2

    def get_all(self, words: pa.Array) -> pa.Array:
        """Return the results for distinct words, computing all cache misses in one batch."""
        keys = words.cast(pa.binary())
        slots = (hash_values(keys) % len(self._slots)).astype(np.intp)
        positions = self._slots[slots]
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        stored = pa.Array.from_buffers(pa.binary(), self._values, buffers)
        is_miss = pc.or_(pc.not_equal(stored.take(positions), keys), positions == 0)
        cached = stored.take(positions + 1)
        if not is_miss.true_count:
            return cached
        miss_indices = pc.indices_nonzero(is_miss).to_numpy()
        computed = self._compute_all(words.take(miss_indices))
        self._remember(slots[miss_indices], keys.take(miss_indices), computed)
        return pc.replace_with_mask(cached, is_miss, computed)

    def _remember(self, slots: np.ndarray, words: pa.Array, results: pa.Array) -> None:
        interleaved = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = unpack_binary(
            pa.concat_arrays([words, results]).take(interleaved)
        )
        if self._room_for(offsets) < len(interleaved):
            self._values = max(2, self._values // 4 * 2)
            self._slots *= self._slots < self._values
        first = self._values
        count = self._room_for(offsets)
        start = self._offsets[first]
        self._data[start : start + offsets[count]] = data[: offsets[count]]
        self._offsets[first : first + count + 1] = start + offsets[: count + 1]
        self._values += count
        self._slots[slots[: count // 2]] = np.arange(first, self._values, 2)

    def _room_for(self, offsets: np.ndarray) -> int:
        """Return how many values fit in the remaining capacity, rounded down to whole pairs."""
        free_bytes = len(self._data) - self._offsets[self._values]
        max_values = int(np.searchsorted(offsets, free_bytes, "right")) - 1
        return min(max_values, len(self._offsets) - 1 - self._values) // 2 * 2

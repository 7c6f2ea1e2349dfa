"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999), in batched passes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyline.llm.kernels.hashing import GOLDEN_RATIO_64
from tallyline.llm.kernels.ragged import lengths_to_offsets, run_offsets
from tallyline.llm.kernels.tokenizer import ID_TYPE

# A rule costs as much storage as four 16-bit symbols, so replacing rarer pairs saves nothing.
MIN_PAIR_COUNT = 5

# The pair count threshold is divided by this factor on each pass.
_PASS_FACTOR = 4

# At the minimum threshold, stop once a pass shrinks the sequence by less than this fraction.
_MIN_SAVING = 0.01

_SLOT_BITS = 20


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of ``symbols`` that expands to the original token ids.

    A symbol ``s < len(terminals)`` represents the id ``terminals[s]``; any other represents the
    pair of symbols ``rules[s - len(terminals)]``. Symbol ``s`` expands to ``lengths[s]`` ids.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Replace the most frequent pairs until savings are too small or symbol ids run out."""
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used).astype(ID_TYPE)
        symbol_type = _symbol_dtype(len(terminals))
        symbols = (np.cumsum(is_used) - 1).astype(symbol_type)[ids]
        rules = np.empty((0, 2), symbol_type)
        lengths = np.ones(len(terminals), ID_TYPE)
        threshold = len(symbols)
        while (max_new_rules := np.iinfo(symbol_type).max + 1 - len(lengths)) and len(
            symbols
        ) > 1:
            pairs = _encode_adjacent_pairs(symbols)
            candidates, threshold = _select_frequent_pairs(pairs, threshold)
            symbols, new_rules = _replace_pairs(
                symbols, pairs, candidates[:max_new_rules], len(lengths)
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=ID_TYPE)]
            )
            if threshold == MIN_PAIR_COUNT and len(symbols) > (1 - _MIN_SAVING) * len(
                pairs
            ):
                break
        return cls(terminals, rules, lengths, symbols)

    @classmethod
    def from_bytes(
        cls, terminals: bytes, rules: bytes, lengths: bytes, symbols: bytes
    ) -> Grammar:
        """Deserialise a grammar from the output of ``to_bytes``."""
        symbol_type = _symbol_dtype(len(terminals) // ID_TYPE.itemsize)
        return cls(
            np.frombuffer(terminals, ID_TYPE),
            np.frombuffer(rules, symbol_type).reshape(-1, 2),
            np.frombuffer(lengths, ID_TYPE),
            np.frombuffer(symbols, symbol_type),
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialise as little-endian. Symbols are 16-bit for up to 2**15 terminals, else 32-bit."""
        return {
            name: getattr(self, name).tobytes() for name in self.__dataclass_fields__
        }

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only rules that overlap the range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.symbols[first:last]
        positions = self._offsets[first:last] - start
        ids = np.empty(stop - start, ID_TYPE)
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + self.lengths[symbols] > 0)
            is_terminal = symbols < len(self.terminals)
            resolved = np.flatnonzero(in_range & is_terminal)
            pending = np.flatnonzero(in_range & ~is_terminal)
            ids[positions[resolved]] = self.terminals[symbols[resolved]]
            left, right = self.rules.take(
                symbols[pending] - len(self.terminals), axis=0
            ).T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[pending], positions[pending] + self.lengths[left]]
            )
        return ids

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths[self.symbols])


def _symbol_dtype(num_terminals: int) -> np.dtype:
    return np.dtype("<u2" if num_terminals <= 2**15 else "<u4")


def _encode_adjacent_pairs(symbols: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer."""
    pair_type = np.dtype(f"<u{2 * symbols.itemsize}")
    return np.ndarray(
        len(symbols) - 1, pair_type, symbols, strides=symbols.strides
    ).copy()


def _replace_pairs(
    symbols: np.ndarray, pairs: np.ndarray, candidates: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the new rules."""
    positions, ranks = _remove_overlaps(*_find_pair_occurrences(pairs, candidates))

    # Recount, since removing overlaps can drop a pair below the minimum count.
    is_frequent = np.bincount(ranks, minlength=len(candidates)) >= MIN_PAIR_COUNT
    to_replace = np.flatnonzero(is_frequent[ranks])
    positions = positions[to_replace]
    ranks = ranks[to_replace]
    rewritten = symbols.copy()
    rewritten[positions] = (next_symbol + np.cumsum(is_frequent) - 1)[ranks]
    return np.delete(rewritten, positions + 1), candidates[is_frequent].view(
        symbols.dtype
    ).reshape(-1, 2)


def _select_frequent_pairs(
    pairs: np.ndarray, prev_threshold: int
) -> tuple[np.ndarray, int]:
    """Return this pass's candidate pairs, most frequent first, and the count threshold used."""
    sorted_pairs = np.sort(pairs)
    offsets = run_offsets(sorted_pairs)
    counts = np.diff(offsets)
    threshold = max(MIN_PAIR_COUNT, min(prev_threshold, counts.max()) // _PASS_FACTOR)
    frequent = np.flatnonzero(counts >= threshold)
    return (
        sorted_pairs[offsets[frequent[np.argsort(-counts[frequent], kind="stable")]]],
        threshold,
    )


def _find_pair_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the candidate pairs and their ranks in ``candidates``.

    On a hash collision, the less frequent candidate is deferred to the next pass.
    """
    bit_width = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(int(GOLDEN_RATIO_64) >> (64 - bit_width))
    slots, ranks = np.unique(
        candidates * multiplier >> (bit_width - _SLOT_BITS), return_index=True
    )
    is_occupied = np.zeros(2**_SLOT_BITS, bool)
    rank_by_slot = np.zeros(2**_SLOT_BITS, np.int32)
    is_occupied[slots], rank_by_slot[slots] = True, ranks

    slots = pairs * multiplier >> (bit_width - _SLOT_BITS)
    positions = np.flatnonzero(is_occupied.take(slots))
    ranks = rank_by_slot.take(slots[positions])
    matches = np.flatnonzero(candidates.take(ranks) == pairs[positions])
    return positions[matches], ranks[matches]


def _remove_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the more frequent of overlapping pairs, or alternate pairs in a run of one symbol."""
    precedence = 2 * ranks + (positions & 1)
    overlaps_next = np.diff(positions) == 1
    prefer_next = precedence[1:] < precedence[:-1]
    is_dropped = np.zeros(len(positions), bool)
    is_dropped[:-1] = overlaps_next & prefer_next
    is_dropped[1:] |= overlaps_next & ~prefer_next
    keep_indices = np.flatnonzero(~is_dropped)
    return positions[keep_indices], ranks[keep_indices]

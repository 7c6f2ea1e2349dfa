"""Repeat detection using the LCP-interval tree of an enhanced suffix array.

The stack-based traversal is from Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with
enhanced suffix arrays" (2004). Here the array holds only the suffixes that start at one anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class AnchorContext(NamedTuple):
    """The ``suffix`` starting at an anchor, the reversed bytes ``before`` it and their owner id."""

    suffix: bytes
    before: bytes
    owner: int


class Repeat(NamedTuple):
    """A match across ``owners``: ``left`` bytes before the anchor and ``right`` starting at it."""

    left: int
    right: int
    owners: frozenset[int]


def common_prefix(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (difference.bit_length() + 7) // 8


def lcp_intervals(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, int, slice]]:
    """Yield the internal nodes of the LCP-interval tree in post-order.

    Each node is a tuple of its LCP length, its parent's LCP length (-1 for the root) and the
    slice of strings it covers.
    """
    lcp = [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1]
    stack = [(-1, 0)]
    for stop, lcp_length in enumerate(lcp, 1):
        start = stop - 1
        while lcp_length < stack[-1][0]:
            depth, start = stack.pop()
            yield depth, max(lcp_length, stack[-1][0]), slice(start, stop)
        if lcp_length > stack[-1][0]:
            stack.append((lcp_length, start))


def find_repeats(contexts: Sequence[AnchorContext], window: int) -> list[Repeat]:
    """Find the maximal repeat for each set of contexts that exclusively share ``window`` bytes.

    A suffix array interval is already right-maximal. It is extended to the left while all its
    members have the same preceding byte. Where they diverge, the repeat is maximal, and members
    that still match continue as smaller groups.
    """
    suffix_array, repeats = sorted(contexts), {}
    for right, parent_right, interval in lcp_intervals(
        [ctx.suffix for ctx in suffix_array]
    ):
        # Windows ending in this interval's own depth range start this many bytes before the anchor.
        min_left, max_left = window - right, window - parent_right - 1
        members = [ctx for ctx in suffix_array[interval] if len(ctx.before) >= min_left]
        members.sort(key=lambda ctx: ctx.before)
        for left, parent_left, left_interval in lcp_intervals(
            [ctx.before for ctx in members]
        ):
            if left >= min_left and parent_left < max_left:
                group = members[left_interval]
                owners = frozenset(ctx.owner for ctx in group)
                lcp_length = common_prefix(min(group).suffix, max(group).suffix)
                repeats[owners] = Repeat(left, lcp_length, owners)
    return list(repeats.values())

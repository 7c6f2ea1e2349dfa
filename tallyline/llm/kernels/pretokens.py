"""Pre-tokenization, stitching of pre-tokens across chunk boundaries, and byte-level BPE."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from tallyline.llm.kernels.memo import WordCache
from tallyline.llm.kernels.ragged import pack_binary, unpack_binary
from tallyline.llm.kernels.tokenizer import ID_TYPE

# The split pattern used with the rank files. It matches every character and has no lookbehind,
# so two scans that share a boundary produce identical pre-tokens after it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A chunk boundary can truncate the last pre-token, and can split "'ll" into two pre-tokens.
UNSTABLE_PRETOKENS = 2

_SPLITTER = regex.compile(SPLIT_PATTERN)
_CACHE_BYTES = 32 * 2**20


def split(text: str) -> list[str]:
    """Split text into pre-tokens."""
    normalized = _align_character_classes(text)
    pretokens = _SPLITTER.findall(normalized)
    if normalized == text:
        return pretokens
    return [text[a:b] for a, b in pairwise(accumulate(map(len, pretokens), initial=0))]


def stitch_pretokens(
    text: str, chunks: Iterable[tuple[int, Sequence[int]]]
) -> Iterator[list[str]]:
    """Yield the pre-tokens of ``text`` in batches, reusing the boundaries found in its chunks.

    Each chunk is a start offset and its pre-token lengths. A chunk may start inside a pre-token,
    so it is only used from a boundary that it shares with the output so far. If the overlap has
    no shared boundary, the text is rescanned until one is reached.
    """
    normalized = _align_character_classes(text)
    cursor = 0
    for start, lengths in chain(chunks, [(len(text), [])]):
        chunk_bounds = list(accumulate(lengths, initial=start))
        index_by_boundary = {boundary: i for i, boundary in enumerate(chunk_bounds)}
        bounds = [cursor]
        while bounds[-1] < chunk_bounds[-1] and bounds[-1] not in index_by_boundary:
            bounds.append(_SPLITTER.match(normalized, bounds[-1]).end())
        if bounds[-1] in index_by_boundary:
            bounds += chunk_bounds[index_by_boundary[bounds[-1]] + 1 :]
        cursor = bounds[-1]
        yield [text[a:b] for a, b in pairwise(bounds)]


class Vocabulary:
    """A BPE vocabulary loaded from a rank file. Ranks are both merge priorities and token ids."""

    def __init__(self, ranks_file: str) -> None:
        entries = map(
            bytes.split, filter(None, Path(ranks_file).read_bytes().splitlines())
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._known = WordCache(self._merge, _CACHE_BYTES)

    def encode(self, pretokens: Iterable[str]) -> bytes:
        """Encode each pre-token independently and return the packed token ids."""
        return b"".join(map(self._known.__getitem__, pretokens))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of packed token ids into the concatenated bytes of its tokens."""
        ids, offsets = unpack_binary(encoded, ID_TYPE)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = unpack_binary(tokens)
        return pack_binary(data, token_offsets[offsets])

    def _merge(self, pretoken: str) -> bytes:
        return np.array(self._merger.encode_ordinary(pretoken), ID_TYPE).tobytes()

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return _build_encoding(r"[\s\S]+", self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Tokens indexed by id, with a trailing null for out-of-range ids."""
        token_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(token_by_id.get, range(max(token_by_id) + 2)), pa.binary())


@lru_cache(maxsize=1)
def vocabulary(ranks_file: str) -> Vocabulary:
    """Load a vocabulary from a rank file, cached across tasks in the same worker process."""
    return Vocabulary(ranks_file)


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _align_character_classes(text: str) -> str:
    """Replace characters that ``regex`` and tiktoken classify differently."""
    candidate_pattern, replacements = _find_unicode_mismatches()
    return candidate_pattern.sub(lambda match: match[0].translate(replacements), text)


@lru_cache(maxsize=1)
def _find_unicode_mismatches() -> tuple[re.Pattern, dict[int, str]]:
    """Compare character classes in ``regex`` and tiktoken, whose Unicode versions may differ."""
    code_points = np.r_[:0xD800, 0xE000:0x110000]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([value]): value for value in range(256)}
    tiktoken_classes, regex_classes = np.full((2, 0x110000), "#")
    for pattern, placeholder in ((r"\p{L}", "x"), (r"\p{N}", "0")):
        matched = bytes(
            _build_encoding(pattern, byte_ranks).encode_ordinary(all_chars)
        ).decode()
        tiktoken_classes[list(map(ord, matched))] = placeholder
        regex_classes[
            list(map(ord, "".join(regex.findall(f"{pattern}+", all_chars))))
        ] = placeholder
    replacements = {
        int(cp): str(tiktoken_classes[cp])
        for cp in np.flatnonzero(tiktoken_classes != regex_classes)
    }
    return (
        re.compile(f"[{chr(min(replacements, default=0x10FFFF))}-\U0010ffff]+"),
        replacements,
    )

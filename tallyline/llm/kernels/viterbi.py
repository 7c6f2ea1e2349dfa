"""Count the pieces in a text's best unigram (Viterbi) segmentation without materializing them."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa

from tallyline.llm.kernels.memo import WordCache
from tallyline.llm.kernels.ragged import pack_binary, row_sums, unpack_binary

# The marker that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "\u2581"

# Unigram tokenizers score an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0

_CACHE_BYTES = 160 * 2**20


class PieceCounter:
    """Counts the pieces that a unigram tokenizer with the given ``scores`` would produce.

    Selects the segmentation with the highest total score, summed in double precision. Ties go to
    the longer last piece, then the longer piece before it, and so on. With ``byte_fallback``, an
    unknown character counts once per byte; otherwise each run of unknown characters counts once.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._letters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._words_are_apart = SPACE_MARK in scores and not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
        )
        self._known = WordCache(self.count, _CACHE_BYTES)

    def count(self, text: str) -> int:
        """Count the pieces in one normalized text."""
        best_scores = [0.0] + [-math.inf] * len(text)
        piece_counts = [0] * (len(text) + 1)
        unknown_run_end = -1
        for last_pos, (length, score) in self._matches(text):
            end = last_pos + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                best_scores[end] = path_score
                piece_counts[end] = piece_counts[end - length] + 1
                if score == self._unknown_score:
                    if self._byte_fallback:
                        piece_counts[end] += len(text[last_pos].encode()) - 1
                    elif unknown_run_end == last_pos:
                        piece_counts[end] -= 1
                    unknown_run_end = end
        return piece_counts[-1]

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Count the pieces in each text. Counts are cached per word if no piece spans two words."""
        if not self._words_are_apart:
            return np.array([self.count(text) for text in texts.to_pylist()], np.int64)
        data, text_offsets = unpack_binary(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = pack_binary(data, word_offsets).view(pa.string()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        counts = np.fromiter(map(self._known.__getitem__, distinct_words), np.int64)
        return row_sums(
            counts[words.indices.to_numpy()],
            np.searchsorted(word_offsets, text_offsets),
        )

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float]]]:
        """Iterate over ``(last position, (length, score))`` by position, longest match first."""
        vocab_matches = self._automaton.iter(text)
        if self._letters.issuperset(text):
            return vocab_matches
        unknown_matches = (
            (pos, (1, self._unknown_score))
            for pos, char in enumerate(text)
            if char not in self._letters
        )
        return heapq.merge(vocab_matches, unknown_matches, key=itemgetter(0))


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word offsets, splitting at ``text_offsets`` and before each run of space markers."""
    marker = SPACE_MARK.encode()
    marker_starts = np.flatnonzero(data == marker[0])
    marker_starts = marker_starts[
        (data[marker_starts + 1] == marker[1]) & (data[marker_starts + 2] == marker[2])
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_starts] = True
    is_boundary[marker_starts + len(marker)] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

"""Language-independent text quality features, computed over the full text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tallyline.llm.kernels.hashing import HashedWords, mix64, count_values_per_row
from tallyline.llm.kernels.ragged import owners, concat_ranges, row_sums, unpack_binary

# Byte classes, keyed by the feature that reports their fraction. Later classes take precedence.
_BYTE_CLASSES = {
    "space_bytes": bytes(range(128)),
    "non_ascii_bytes": bytes(range(128, 256)),
    "line_break_bytes": b"\n",
    "lower_case_bytes": string.ascii_lowercase.encode(),
    "upper_case_bytes": string.ascii_uppercase.encode(),
    "digit_bytes": string.digits.encode(),
    "symbol_bytes": string.punctuation.encode(),
    "stop_bytes": b".,;:?",
}

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "words_starting_with_a_letter",
    "distinct_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, mostly fractions. Empty texts yield all zeros."""
    data, text_offsets = unpack_binary(texts)
    words = HashedWords.of(texts)
    n_words = np.diff(words.offsets)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.offsets) / np.maximum(n_words, 1)

    _, word_counts, distinct_offsets = count_values_per_row(words.hashes, words.offsets)
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, owners(distinct_offsets), word_counts)
    first_bytes = data[words.starts] | np.uint8(32)
    return np.column_stack(
        [
            _byte_class_fractions(data, text_offsets),
            np.log1p(n_words),
            mean_over_words(words.lengths),
            mean_over_words(words.lengths <= 3),
            mean_over_words(words.lengths > 15),
            mean_over_words(
                (first_bytes >= ord("a")) & (first_bytes <= ord("z"))
                | (first_bytes >= 128)
            ),
            np.diff(distinct_offsets) / np.maximum(n_words, 1),
            max_word_counts / np.maximum(n_words, 1),
            _duplicate_fraction(*words.shingles(3)),
            _duplicate_fraction(*_line_hashes(data, words)),
        ]
    )


def _byte_class_fractions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        class_by_byte[list(members)] = class_id
    n_rows = len(offsets) - 1
    n_classes = len(_BYTE_CLASSES)
    bin_indices = (
        np.repeat(np.arange(n_rows) * n_classes, np.diff(offsets)) + class_by_byte[data]
    )
    counts = np.bincount(bin_indices, minlength=n_rows * n_classes).reshape(
        n_rows, n_classes
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _line_hashes(data: np.ndarray, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of the words in each non-blank line, and the per-text offsets."""
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    is_line_start[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = (
        True
    )
    is_line_start[words.offsets] = True
    line_offsets = np.flatnonzero(is_line_start)
    positional_hashes = mix64(
        words.hashes + concat_ranges(0, np.diff(line_offsets)).astype(np.uint64)
    )
    return np.add.reduceat(positional_hashes, line_offsets[:-1]), np.searchsorted(
        line_offsets, words.offsets
    )


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_total = np.diff(offsets)
    n_distinct = np.diff(count_values_per_row(hashes, offsets)[2])
    return (n_total - n_distinct) / np.maximum(n_total, 1)

"""Batch encoding of texts to token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyline.llm.kernels.memo import PackedWordCache
from tallyline.llm.kernels.ragged import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)

# Operators output token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 128 * 2**20
_WORDS_PER_CALL = 128
_WHITESPACE_PROBE = " It's  a\ttest ,\n\n1 2 !\r\n! e \u0301\x0bz\x0c 's "

# Separators for batching words into one tokenizer call, cheapest first. A digit needs no
# surrounding whitespace if the tokenizer always splits on it, and whitespace is slow to normalise.
_SEPARATORS = ("7", " ~ ")
_SEPARATOR_PROBE = [*_WHITESPACE_PROBE.split(), "19", "0", "th", "_", "é", "字", "%"]


class TextEncoder:
    """Encodes texts without adding the tokenizer's special tokens.

    If the tokenizer splits on whitespace and drops it, each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        separators = [
            separator for separator in _SEPARATORS if self._divides(separator)
        ]
        self._known = PackedWordCache(
            partial(self._ids_of_words, separators), _CACHE_BYTES
        )
        per_word_ids = b"".join(map(self._ids, _WHITESPACE_PROBE.split()))
        self._by_word = (
            self._ids(_WHITESPACE_PROBE) == per_word_ids
            and _SEPARATORS[-1] in separators
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and the per-text offsets."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            distinct_word_ids = self._known.get_all(dict_encoded.dictionary)
            ids, offsets = unpack_binary(
                distinct_word_ids.take(dict_encoded.indices), ID_TYPE
            )
            offsets = offsets[lengths_to_offsets(words.value_lengths().to_numpy())]
        else:
            ids, offsets = unpack_binary(self._ids_of_each(texts), ID_TYPE)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> bytes:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, ID_TYPE).tobytes()

    def _ids_of_each(self, texts: pa.Array) -> pa.Array:
        return pa.array([self._ids(text) for text in texts.to_pylist()], pa.binary())

    def _divides(self, separator: str) -> bool:
        """Return whether ``separator`` is one token and leaves adjacent words' ids unchanged."""
        separator_id = self._ids(separator)
        per_word_ids = separator_id.join(map(self._ids, _SEPARATOR_PROBE))
        joined_ids = self._ids(separator.join(_SEPARATOR_PROBE))
        return len(separator_id) == ID_TYPE.itemsize and joined_ids == per_word_ids

    def _ids_of_words(self, separators: list[str], words: pa.Array) -> pa.Array:
        """Encode each word using the first separator it does not contain, or else individually."""
        if not separators or not len(words):
            return self._ids_of_each(words)
        has_separator = pc.match_substring(words, separators[0].strip()).to_numpy(
            zero_copy_only=False
        )
        batch_indices = np.flatnonzero(~has_separator)
        fallback_indices = np.flatnonzero(has_separator)
        encoded = [
            self._ids_between(separators[0], words.take(batch_indices)),
            self._ids_of_words(separators[1:], words.take(fallback_indices)),
        ]
        return pa.concat_arrays(encoded).take(
            np.concatenate([batch_indices, fallback_indices]).argsort(kind="stable")
        )

    def _ids_between(self, separator: str, words: pa.Array) -> pa.Array:
        """Encode words in batches joined by ``separator``.

        Falls back to one call per word if a batch yields the wrong number of separator tokens.
        """
        separator_id = np.frombuffer(self._ids(separator), ID_TYPE)
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        joined = pc.binary_join(
            to_list_array(words, batch_offsets), pa.scalar(separator, words.type)
        )
        chunks = []
        lengths = np.empty(len(words), np.int64)
        for start, stop, text in zip(
            batch_offsets, batch_offsets[1:], joined.to_pylist()
        ):
            ids = np.frombuffer(self._ids(f"{separator}{text}{separator}"), ID_TYPE)
            separator_positions = np.flatnonzero(ids == separator_id)
            if len(separator_positions) == stop - start + 1:
                ids = ids[ids != separator_id]
                offsets = separator_positions - np.arange(len(separator_positions))
            else:
                ids, offsets = unpack_binary(
                    self._ids_of_each(words[start:stop]), ID_TYPE
                )
            chunks.append(ids)
            lengths[start:stop] = np.diff(offsets)
        return pack_binary(
            np.frombuffer(b"".join(chunks), ID_TYPE), lengths_to_offsets(lengths)
        )


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """Return the cached encoder for a tokenizer file, shared by all tasks in a worker process."""
    return TextEncoder(tokenizer_file)


def narrowest_id_type(tokenizer_file: str, end_id: int) -> np.dtype:
    """Return uint16 if every token id fits in it, otherwise uint32."""
    max_id = max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
    return np.dtype("<u2") if max_id < 2**16 else ID_TYPE

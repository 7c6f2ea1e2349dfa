"""Tests for Hilbert-ordered sequence packing, using the tokenizers library as the reference."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import queries
from tallyline.llm.kernels.hilbert import hilbert_keys
from tallyline.llm.kernels.memo import WordCache
from tallyline.llm.kernels.tokenizer import text_encoder
from tallyline.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    read_sample_rows,
    count_row_occurrences,
    get_word_tokenizer_file,
)


def pack_rows(spark, rows, sequence_length, partitions=3):
    return pack_documents(
        documents(spark, rows, partitions),
        get_word_tokenizer_file(),
        2,
        sequence_length,
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    grid = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text("".join(filter(None, EDGE_CASE_TEXTS))) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    tokenizer_file = queries.resolve_tokenizer_path(name)
    ids, offsets = text_encoder(tokenizer_file).encode(pa.array(texts), 2)
    ids_per_text = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert ids_per_text == [reference_token_ids(text, tokenizer_file) for text in texts]


def test_word_cache_is_bounded_and_returns_correct_values():
    cache = WordCache(str.upper, max_bytes=2000)
    assert all(cache[f"w{i}"] == f"W{i}" for i in range(500))
    assert len(cache) < 20


def test_packs_each_edge_case_token_once_into_full_sequences(spark):
    rows, sequence_length = make_edge_case_rows(), 100
    pieces_df = pack_rows(spark, rows, sequence_length)
    reassembled, token_counts = [], Counter()
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        if piece.start == 0:
            reassembled.append((piece.doc_id, piece.doc_tokens, b""))
        doc_id, doc_tokens, ids = reassembled.pop()
        assert (piece.start, piece.offset) == (
            len(ids) // 4,
            token_counts[piece.sequence_id],
        )
        reassembled.append((doc_id, doc_tokens, ids + piece.ids))
        token_counts[piece.sequence_id] += piece.length

    expected = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    assert Counter(reassembled) == Counter(
        (doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected
    )
    assert all(
        token_counts[sequence_id] == sequence_length
        for sequence_id in range(len(token_counts) - 1)
    )
    assert count_row_occurrences(
        pack_rows(spark, rows[::-1], sequence_length, partitions=1)
    ) == count_row_occurrences(pieces_df)


def test_packing_clusters_documents_by_topic(spark):
    rng = random.Random(3)
    topics = [
        ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(40)]
        for _ in range(6)
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 6], k=300)))
        for doc_id in range(180)
    ]
    first_pieces = (
        pack_rows(spark, rows, 4096)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert [piece.curve_key for piece in first_pieces] == sorted(
        piece.curve_key for piece in first_pieces
    )
    assert (
        sum(a.doc_id % 6 != b.doc_id % 6 for a, b in itertools.pairwise(first_pieces))
        < 30
    )


@pytest.mark.parametrize("words, padding", [(10, 5), (11, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    text = "word " * words
    sequences_df = assemble_sequences(
        pack_rows(spark, [(7, text)], 8), pad_id=9, sequence_length=8
    )
    first, last = sequences_df.orderBy("sequence_id").collect()
    assert first.ids + last.ids == pack_token_ids(
        reference_token_ids(text) + [9] * padding
    )
    assert (last.n_tokens, last.doc_ids, last.offsets) == (words - 7, [7], [0])


def test_empty_input_returns_no_pieces(spark):
    assert pack_rows(spark, [], 8).isEmpty()


def test_query_packs_every_document(spark, small_corpus):
    ids_by_doc = {
        doc_id: reference_token_ids(text)
        for doc_id, text in read_sample_rows(small_corpus)
    }
    pieces = queries.packed_pieces(spark, small_corpus).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(pack_token_ids(expected_ids))
        assert piece.offset + piece.length <= 4096

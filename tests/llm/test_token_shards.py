"""Grammar-compressed token shards: exact round trips and random access."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallyline.llm import queries
from tallyline.llm.kernels.grammar import Grammar
from tallyline.llm.token_shards import read_shards, write_shards
from tests.llm.corpora import (
    pack_token_ids,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    read_sample_rows,
    get_word_tokenizer_file,
)
from tests.support.compare import rows as sorted_rows


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 7, 70_000]), min_size=1),
    st.integers(1, 40),
    st.data(),
)
def test_serialized_grammar_round_trips_any_range(pattern, repeats, data):
    ids = np.array(pattern * repeats + pattern[::-1], np.uint32)
    grammar = Grammar.from_bytes(**Grammar.compress(ids).to_bytes())
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_compress_builds_nested_rules_with_expansion_lengths():
    grammar = Grammar.compress(np.full(2**16, 5, np.uint32))
    assert len(grammar.symbols) == 8
    assert grammar.rules.tolist() == [[symbol, symbol] for symbol in range(13)]
    assert grammar.lengths.tolist() == [2**depth for depth in range(14)]


@pytest.mark.parametrize("alphabet", [2**15, 2**15 + 1])
def test_compresses_large_alphabets_at_symbol_width_boundary(alphabet):
    rng = np.random.default_rng(1)
    ids = np.tile(np.concatenate([rng.permutation(alphabet) for _ in range(3)]), 6)
    grammar = Grammar.from_bytes(**Grammar.compress(ids.astype(np.uint32)).to_bytes())
    assert (grammar.extract(0, len(ids)) == ids).all()
    assert len(grammar.symbols) < 0.7 * len(ids)


def test_edge_case_rows_round_trip_in_order_for_full_and_range_reads(spark, tmp_path):
    rows = make_edge_case_rows()
    path = str(tmp_path / "tokens")
    write_shards(
        documents(spark, rows), path, get_word_tokenizer_file(), 2, shard_tokens=600
    )
    stored_rows = read_shards(spark, path).orderBy("start").collect()
    expected = Counter(
        (doc_id, pack_token_ids(reference_token_ids(text))) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.ids) for row in stored_rows) == expected
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))

    stream = b"".join(row.ids for row in stored_rows)
    assert all(
        stream[4 * row.start :][: 4 * row.n_tokens] == row.ids for row in stored_rows
    )
    for start, stop in ((3, 2000), (len(stream) // 4 - 700, 10**9), (5, 5)):
        range_rows = read_shards(spark, path, start, stop).orderBy("start").collect()
        assert b"".join(row.ids for row in range_rows) == stream[4 * start : 4 * stop]


def test_empty_corpus_is_readable_and_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_shards(documents(spark, []), path, get_word_tokenizer_file(), 2)
    assert read_shards(spark, path).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, []), path, get_word_tokenizer_file(), 2)


def test_query_round_trips_every_document(spark, small_corpus):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows(small_corpus)):
        ids = reference_token_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert sorted_rows(queries.stored_token_ids(spark, small_corpus)) == expected

"""Tests for chunked byte-level BPE, using tiktoken on unchunked texts as the reference."""

import base64
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import byte_bpe, queries
from tallyline.llm.kernels.pretokens import (
    SPLIT_PATTERN,
    UNSTABLE_PRETOKENS,
    split,
    stitch_pretokens,
    vocabulary,
)
from tests.llm.corpora import (
    pack_token_ids,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    count_row_occurrences,
)


@pytest.fixture(scope="module")
def ranks_file():
    return queries.resolve_tokenizer_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def library_ids(ranks_file):
    lines = (
        line.partition(b" ") for line in Path(ranks_file).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(encoding.encode_ordinary(text or ""))


@settings(deadline=None, max_examples=1500)
@given(
    st.text("''llres  \n1.é\U0001e6c0", max_size=60),
    st.integers(1, 9),
    st.integers(0, 12),
)
def test_stitched_pretokens_match_unchunked_split(text, step, overlap):
    chunks = [
        (
            start,
            [
                len(pretoken)
                for pretoken in split(text[start:][: step + overlap])[
                    :-UNSTABLE_PRETOKENS
                ]
            ],
        )
        for start in range(0, len(text), step)
    ]
    assert [
        pretoken for run in stitch_pretokens(text, chunks) for pretoken in run
    ] == split(text)


def test_unicode_splitting_matches_tiktoken(ranks_file, library_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x34000, 7)]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert vocabulary(ranks_file).encode(split(text)) == library_ids(text)


@pytest.mark.parametrize("chunking", [(), (50, 16), (7, 0)], ids=str)
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, ranks_file, library_ids, chunking
):
    rows = [
        *make_edge_case_rows(9000),
        (40, "an" * 20_000 + " " * 300 + "end"),
        (41, "'ll" * 99),
    ]
    encoded_df = byte_bpe.encode(documents(spark, rows), ranks_file, *chunking)
    expected = Counter(
        (doc_id, library_ids(text), (text or "").encode()) for doc_id, text in rows
    )
    assert count_row_occurrences(byte_bpe.decode(encoded_df, ranks_file)) == expected


def test_decode_preserves_partial_characters_and_rejects_unknown_ids(
    ranks_file, library_ids
):
    ids = library_ids("\U00010d50")
    fragments = vocabulary(ranks_file).decode(pa.array([ids[:4], ids[4:]])).to_pylist()
    assert all(fragments) and b"".join(fragments).decode() == "\U00010d50"
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary(ranks_file).decode(pa.array([pack_token_ids([99_999])]))


def test_empty_input_returns_no_rows(spark, ranks_file):
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), ranks_file), ranks_file
    ).isEmpty()


def test_query_matches_reference_for_every_document(spark, small_corpus, library_ids):
    expected = Counter()
    for doc_id, text in read_sample_rows(small_corpus):
        ids = library_ids(text)
        digests = (sha256(data).hexdigest() for data in (ids, text.encode()))
        expected[(doc_id, len(ids) // 4, *digests)] += 1
    assert (
        count_row_occurrences(queries.byte_pair_round_trip(spark, small_corpus))
        == expected
    )

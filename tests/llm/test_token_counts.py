"""Compare count-only Viterbi with the Unigram tokenizer from the tokenizers library."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallyline.llm import queries
from tallyline.llm.kernels.viterbi import PieceCounter
from tallyline.llm.token_counts import count_tokens, get_piece_scores, token_totals
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    count_row_occurrences,
)


def make_reference_counter(scores, byte_fallback):
    min_score = min(scores.values())
    reserved = ["<unknown>", *(f"<0x{value:02X}>" for value in range(256))]
    model = Unigram(
        [*((piece, min_score) for piece in reserved), *scores.items()], 0, byte_fallback
    )
    return lambda text: len(model.tokenize(text))


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def counted(model_file):
    model = SentencePieceProcessor(model_file=model_file)
    count = make_reference_counter(get_piece_scores(model), byte_fallback=True)

    def get_expected_counts(rows):
        texts = ((doc_id, text or "") for doc_id, text in rows)
        return Counter(
            (doc_id, len(t.encode()), count(model.normalize(t))) for doc_id, t in texts
        )

    return get_expected_counts


# With so few distinct scores, most texts have several equally good segmentations.
@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.lists(st.text("aaabb▁é", max_size=14), min_size=1, max_size=4),
    st.booleans(),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    counts = PieceCounter(scores, byte_fallback).count_all(pa.array(texts))
    assert counts.tolist() == list(
        map(make_reference_counter(scores, byte_fallback), texts)
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1, "b": -1, "cd": -2, "abc": -3, "c": -9, "d": -1}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3


def test_counts_edge_case_rows_without_truncation(spark, model_file, counted):
    rows = [*make_edge_case_rows(), (40, "an" * 20_000)]
    assert count_row_occurrences(
        count_tokens(documents(spark, rows), model_file)
    ) == counted(rows)
    assert count_tokens(documents(spark, []), model_file).isEmpty()


def test_totals_include_null_group(spark, model_file, counted):
    docs = documents(spark, [(1, "the"), (2, "the the"), (3, None), (4, "the")])
    docs_with_source = docs.withColumn("source", when(col("doc_id") < 4, "web"))
    ((_, _, tokens_per_word),) = counted([(1, "the")])
    totals = count_row_occurrences(
        token_totals(docs_with_source, model_file, ["source"])
    )
    assert totals == Counter(
        [("web", 3, 10, 3 * tokens_per_word), (None, 1, 3, tokens_per_word)]
    )


def test_query_counts_tokens_for_every_document(spark, small_corpus, counted):
    result = queries.unigram_token_counts(spark, small_corpus)
    assert count_row_occurrences(result) == counted(read_sample_rows(small_corpus))

"""Tests for exact deduplication using the perfect hash index."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length, sha2, unhex

from tallyline.llm import exact_dedup, queries
from tallyline.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_duplicates,
    find_duplicates_in_corpus,
)
from tallyline.llm.kernels.perfect_hash import PerfectHash
from tallyline.llm.queries_sql import EXACT_COPIES
from tests.llm.corpora import (
    documents,
    run_documents_sql,
    make_edge_case_rows,
    count_row_occurrences,
)
from tests.support.compare import assert_results_equal, without_broadcasts

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_dedup(rows) -> Counter:
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize("size", [1, 2, 1000, 100_000])
def test_hash_function_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (2 * size, 4), np.uint64)
    perfect_hash = PerfectHash.build(keys[:size])
    assert sorted(perfect_hash.slots(keys[:size])) == list(range(size))
    assert perfect_hash.slots(keys[size:]).max() < size
    assert 8 * len(perfect_hash.bits) <= 4 * size + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_deduplicates_edge_cases_and_hot_key_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_KEYS", 16)
    rows = make_edge_case_rows() + [
        (doc_id, "hot" if doc_id % 3 else f"{doc_id % 100}")
        for doc_id in range(-300, -1)
    ]
    with without_broadcasts(spark):
        assert count_row_occurrences(
            find_duplicates_in_corpus(documents(spark, rows)), *DEDUP_COLUMNS
        ) == reference_dedup(rows)


def test_digest_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    length_digest = unhex(sha2(length("text").cast("string"), 256))
    monkeypatch.setattr(exact_dedup, "text_digest", lambda: length_digest)
    rows = list(enumerate(["xxx", "yyy", "xxx", "ab", "cd", "ab", "cd", "ef", "ab"]))
    assert count_row_occurrences(
        find_duplicates_in_corpus(documents(spark, rows)), *DEDUP_COLUMNS
    ) == reference_dedup(rows)


def test_deduplicates_new_batch_against_saved_index(spark, tmp_path):
    history_df = documents(spark, [(1, "old"), (2, "old"), (3, None)])
    path = str(tmp_path / "index")
    DigestIndex.build(history_df).save(path)
    batch_df = documents(
        spark, [(10, "old"), (11, "new"), (12, "new"), (13, ""), (14, "Old")]
    )
    assert sorted(
        count_row_occurrences(
            find_duplicates(batch_df, DigestIndex.load(spark, path), history_df),
            *DEDUP_COLUMNS,
        )
    ) == [
        (10, 2, 1, False),
        (11, 12, 2, False),
        (12, 12, 2, True),
        (13, 3, 1, False),
        (14, 14, 1, True),
    ]


def test_extending_index_adds_shards_and_preserves_keep_ids(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_KEYS", 4)
    first_df = documents(spark, [(1, "text 0"), (None, "without an id")])
    second_df = documents(spark, [(100 + i, f"text {i}") for i in range(60)])
    third_df = documents(
        spark, [(200, "text 0"), (201, "text 7"), (202, "without an id"), (203, "z")]
    )
    index = DigestIndex.build(first_df)
    extended_index = index.extended(find_duplicates(second_df, index, first_df))
    assert extended_index.n_shards > index.n_shards
    assert count_row_occurrences(
        find_duplicates(third_df, extended_index, first_df.union(second_df)),
        *DEDUP_COLUMNS,
    ) == Counter(
        [
            (200, 1, 1, False),
            (201, 107, 1, False),
            (202, None, 1, False),
            (203, 203, 1, True),
        ]
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "c"), (None, "c")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert count_row_occurrences(deduped_df, "doc_id", "text") == Counter(
        [(2, "a"), (2, "b"), (None, "c")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_duplicates_in_corpus(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_corpus):
    result_df = queries.exact_copies(spark, medium_corpus)
    assert_results_equal(result_df, run_documents_sql(medium_corpus, EXACT_COPIES))

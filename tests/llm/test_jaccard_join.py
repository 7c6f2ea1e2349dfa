"""Tests for the adaptive prefix join, using an all-pairs comparison as the reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import jaccard_join, queries
from tallyline.llm.jaccard_join import JaccardJoin
from tallyline.llm.kernels.prefixes import choose_prefix, shingle_sets
from tallyline.llm.queries_sql import NEAR_COPY_GROUPS
from tallyline.llm.shingle_sets import build_ordered_shingle_sets
from tests.llm.corpora import (
    documents,
    run_documents_sql,
    make_edge_case_rows,
    generate_prose,
    count_row_occurrences,
)
from tests.support.compare import assert_results_equal, without_broadcasts

GROUP = ("doc_id", "n_shingles", "component_id")


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(rows, threshold=Fraction(3, 4), width=5):
    sets = [shingles(text, width) for _, text in rows]
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            yield a, b, overlap / len(left | right)


def reference_groups(rows) -> Counter:
    groups = [{row} for row in range(len(rows))]
    for a, b, _ in reference_similar_pairs(rows):
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups = [
                groups[a] if row in groups[a] else group
                for row, group in enumerate(groups)
            ]
    min_ids = (
        min({rows[row][0] for row in group} - {None}, default=None) for group in groups
    )
    return Counter(
        (doc_id, len(shingles(text)), min_id)
        for (doc_id, text), min_id in zip(rows, min_ids)
    )


def apply_random_edits(rng, words, num_edits, novel=1000):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [f"new{rng.randrange(novel)}"]
    return " ".join(words)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("aAbÉé\0 \n\x0b\xa0", max_size=40), min_size=2, max_size=5))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts):
    hashes, offsets = shingle_sets(pa.array(texts), 2)
    hashed = [set(part.tolist()) for part in np.split(hashes, offsets[1:-1])]
    unhashed = [shingles(text, 2) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


def test_prefix_is_extended_only_while_cost_is_low():
    threshold = Fraction(3, 4)
    low_frequencies = np.full(400, 3)
    assert choose_prefix(low_frequencies, 400, threshold) == (8, 108)
    assert choose_prefix(np.where(np.arange(400) < 60, 3, 10**6), 400, threshold) == (
        3,
        103,
    )
    assert choose_prefix(low_frequencies[:1], 1, threshold) == (1, 1)


def test_partial_count_aggregation_gives_same_ordered_sets(spark, monkeypatch):
    rng = random.Random(3)
    bases = [
        generate_prose(seed, 60).split() + generate_prose(99, 20).split()
        for seed in range(12)
    ]
    texts = (
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 3), novel=3)
        for _ in range(200)
    )
    docs_df = documents(spark, [*make_edge_case_rows(), *enumerate(texts, 100)])

    def collect_sets():
        return sorted(
            build_ordered_shingle_sets(docs_df, 5, Fraction(3, 4))
            .drop("node")
            .collect()
        )

    baseline = collect_sets()
    monkeypatch.setattr("tallyline.llm.shingle_sets.DISTRICT_BLOCKS", 3)
    assert collect_sets() == baseline and sum(row.prefix > 0 for row in baseline) > 100


@pytest.mark.parametrize("threshold, width", [(0.75, 5), (0.5, 1)])
def test_finds_all_similar_pairs_near_threshold(spark, monkeypatch, threshold, width):
    monkeypatch.setattr(jaccard_join, "LIST_PIECE", 5)
    rng = random.Random(width)
    bases = [
        generate_prose(seed, size).split()
        for seed, size in enumerate([2, 7, 12, 40, 40, 90, 200])
    ]
    texts = {
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 4), novel=2)
        for _ in range(300)
    }
    rows = list(enumerate(sorted(texts)))
    expected = Counter(reference_similar_pairs(rows, Fraction(threshold), width))
    with without_broadcasts(spark):
        assert (
            count_row_occurrences(
                JaccardJoin(documents(spark, rows), threshold, width).pairs()
            )
            == expected
        )


def test_components_for_edge_cases_chain_and_dense_cluster_with_outliers(
    spark, monkeypatch
):
    rng = random.Random(8)
    cluster_words = generate_prose(10, 120).split()
    chain_words = generate_prose(11, 400).split()
    texts = [
        apply_random_edits(rng, cluster_words, rng.choice([1] * 8 + [2, 3, 4]))
        for _ in range(400)
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += ["a b c d e f g", "A B C D E F G h", "a b c d e f g i j", "É", "é", "X"]
    rows = [
        *make_edge_case_rows(),
        *zip(rng.sample(range(100, 9000), len(texts)), texts),
    ]

    candidate_counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(join, candidates):
        edges, num_candidates = original_verified(join, candidates)
        candidate_counts.append(num_candidates)
        return edges, num_candidates

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    assert count_row_occurrences(
        JaccardJoin(documents(spark, rows)).components(), *GROUP
    ) == reference_groups(rows)
    assert sum(candidate_counts) < 0.1 * len(list(reference_similar_pairs(rows)))


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_query_matches_reference_sql(spark, medium_corpus):
    result_df = queries.near_copy_groups(spark, medium_corpus)
    assert_results_equal(result_df, run_documents_sql(medium_corpus, NEAR_COPY_GROUPS))

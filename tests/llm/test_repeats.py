"""Tests for repeated substring detection, using sliding-window counts as the reference."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import queries
from tallyline.llm.kernels.interval_tree import (
    AnchorContext,
    find_repeats,
    lcp_intervals,
)
from tallyline.llm.kernels.tiles import split_into_tiles
from tallyline.llm.repeats import RepeatIndex
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    count_row_occurrences,
)
from tests.support.compare import without_broadcasts


def find_repeated_windows(texts, window_size):
    occurrences_by_window = defaultdict(list)
    for row, text in enumerate(texts):
        for start in range(len(text) - window_size + 1):
            occurrences_by_window[text[start : start + window_size]].append(
                (row, start)
            )
    return [
        occurrences
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    ]


def reference_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    masks = [bytearray(len(text)) for text in texts]
    for occurrences in find_repeated_windows(texts, min_length):
        for row, start in occurrences:
            masks[row][start : start + min_length] = b"\1" * min_length
    for (doc_id, _), text, mask in zip(rows, texts, masks):
        retained_bytes = bytes(
            byte for byte, is_repeat in zip(text, mask) if not is_repeat
        )
        yield doc_id, len(text), sum(mask), sum(
            is_repeat for is_repeat, _ in groupby(mask)
        ), retained_bytes


def reference_maximal_repeats(texts, min_length):
    groups = set()
    for occurrences in find_repeated_windows(texts, min_length):
        left = len(
            commonprefix([texts[row][:start][::-1] for row, start in occurrences])
        )
        right = len(commonprefix([texts[row][start:] for row, start in occurrences]))
        groups.add(
            frozenset((row, start - left, left + right) for row, start in occurrences)
        )
    return groups


def test_lcp_intervals_yields_internal_nodes_in_post_order():
    assert list(lcp_intervals([b"aab", b"aac", b"ab", b"b", b"b"])) == [
        (2, 1, slice(0, 2)),
        (1, 0, slice(0, 3)),
        (1, 0, slice(3, 5)),
        (0, -1, slice(0, 5)),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.text("ab", max_size=4).map(str.encode)] * 2), max_size=12)
)
def test_find_repeats_returns_owners_of_every_repeated_window(context_pairs):
    contexts = [
        AnchorContext(b"|" + after, before, n)
        for n, (before, after) in enumerate(context_pairs)
    ]
    owners_by_window = defaultdict(set)
    for suffix, before, owner in contexts:
        for left in range(max(5 - len(suffix), 0), len(before) + 1):
            owners_by_window[before[:left], suffix[: 5 - left]].add(owner)
    repeats = find_repeats(contexts, 5)
    assert {r.owners for r in repeats} == {
        frozenset(o) for o in owners_by_window.values() if len(o) > 1
    }
    for left, right, owners in repeats:
        assert left == len(commonprefix([contexts[owner].before for owner in owners]))
        assert right == len(commonprefix([contexts[owner].suffix for owner in owners]))


def test_periodic_text_produces_few_tiles():
    assert (
        len(split_into_tiles(pa.array(["a" * 200_000, "spam " * 40_000]), 400)["tile"])
        <= 4
    )


def test_repeat_removal_handles_edge_cases_and_min_length_boundary(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=1300))
    rows = make_edge_case_rows() + [
        (50, f"<{passage[:400]}> <{passage[500:899]}> é{passage[900:1299]}"),
        (51, f"({passage[:400]}) ({passage[500:899]}) ©{passage[900:1299]}"),
        (52, "z" * 400),
        (53, "y" * 401),
        (54, f"start {'spam ' * 3000}end"),
        (55, generate_prose(2, 30_000)[32_000:34_000]),
    ]
    deduped_df = RepeatIndex(documents(spark, rows)).without_repeats()
    assert count_row_occurrences(deduped_df.drop("kept_ranges")) == Counter(
        reference_remove_repeats(rows, 400)
    )


@pytest.mark.parametrize("max_group", [4096, 2])
def test_overlapping_repeats_match_reference_when_skewed_anchors_are_split(
    spark, max_group
):
    rng = random.Random(4)
    parts = [
        "".join(rng.choices("ab", k=rng.choice([3, 11, 20, 30, 150])))
        for _ in range(14)
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(40)] + [
        "abc" * 30
    ]
    rows = list(enumerate(texts))
    index = RepeatIndex(documents(spark, rows), 24, max_group)
    with without_broadcasts(spark):
        deduped_rows = count_row_occurrences(
            index.without_repeats().drop("kept_ranges")
        )
    assert deduped_rows == Counter(reference_remove_repeats(rows, 24))

    groups = defaultdict(set)
    for repeat_id, length, doc_id, start in index.maximal_repeats().collect():
        groups[repeat_id].add((doc_id, start, length))
    expected = reference_maximal_repeats([text.encode() for text in texts], 24)
    assert Counter(map(frozenset, groups.values())) == Counter(expected)


def test_empty_input_returns_no_repeats(spark):
    index = RepeatIndex(documents(spark, []))
    assert index.without_repeats().isEmpty() and index.maximal_repeats().isEmpty()


def test_query_matches_reference_for_every_document(spark, small_corpus):
    reference_rows = reference_remove_repeats(read_sample_rows(small_corpus), 400)
    expected = Counter(
        (*fields, sha256(retained_bytes).hexdigest())
        for *fields, retained_bytes in reference_rows
    )
    assert (
        count_row_occurrences(queries.repeated_passages(spark, small_corpus))
        == expected
    )

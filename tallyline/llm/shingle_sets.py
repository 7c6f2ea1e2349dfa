"""Build each distinct text's shingle set, ordered by corpus-wide document frequency.

Texts are hashed into blocks of a few megabytes. Each block shuffles its partial counts, packed at
about four bytes per shingle, to buckets that sum them. Totals are returned only for shingles that
occur in at least two texts. Even a shingle found in a third of the corpus therefore costs just one
entry per block. If there are too many blocks for one task to read an entry from each, counts are
pre-aggregated by block group (the ``district`` column).
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from tallyline.llm.documents import text_digest, select_id_and_text
from tallyline.llm.kernels.prefixes import choose_prefix, counter_keys, shingle_sets
from tallyline.llm.kernels.ragged import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    row_sums,
    run_offsets,
    unpack_binary,
)
from tallyline.llm.tasks import ColumnDict, map_cogroups, map_groups
from tallyline.operators.skew import get_shuffle_partitions
from tallyline.scratch import materialize_step

BLOCK_BYTES = 3 * 2**20

# Maximum fan-in (blocks per bucket) and fan-out (buckets per block).
DISTRICT_BLOCKS = 2**14

# Blocks are hash-partitioned, so partitions are only balanced if each gets several blocks.
_MIN_BLOCKS_PER_PARTITION = 2

_COUNTS_SCHEMA = "block int, bucket int, names binary, counts binary"
_SETS_SCHEMA = (
    "node long, digest binary, first_id long, size long, matches int, prefix int, "
    "shared array<long>"
)


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build one frequency-ordered shingle set per distinct text.

    Returns:
        A unique ``node``, the text's ``digest`` and minimum id ``first_id``, and the ``size`` of
        its set. ``shared`` lists the shingles that may occur in other texts, rarest first. The
        first ``prefix`` of them are used in the join, and at least ``matches`` of those must match.
        ``shared`` is empty if the text shares too few shingles to reach the threshold with any
        other text.
    """
    distinct_texts = materialize_step(
        docs.sparkSession, lambda: _deduplicate_texts(docs)
    )
    total_bytes = distinct_texts.select(zeroifnull(F.sum("n_bytes"))).first()[0]
    min_blocks = _MIN_BLOCKS_PER_PARTITION * get_shuffle_partitions(docs)
    n_blocks = max(min_blocks, math.ceil(total_bytes / BLOCK_BYTES))
    block = pmod(xxhash64("digest"), lit(n_blocks)).cast("int")
    blocks = distinct_texts.withColumn("block", block).groupBy("block")

    n_block_groups = math.ceil(n_blocks / DISTRICT_BLOCKS)
    n_buckets = math.ceil(n_blocks / n_block_groups)
    counts = map_groups(
        blocks, partial(_count_block_shingles, width, n_buckets), _COUNTS_SCHEMA
    )
    totals = _aggregate_corpus_counts(counts, n_block_groups).filter("names <> X''")
    order_fn = partial(_order_block_shingles, width, n_buckets, threshold)
    return map_cogroups(blocks, totals.groupBy("block"), order_fn, _SETS_SCHEMA)


def _aggregate_corpus_counts(counts: DataFrame, n_block_groups: int) -> DataFrame:
    """Return corpus totals for each block. A pre-aggregated block group acts as one large block."""
    if n_block_groups == 1:
        return map_groups(counts.groupBy("bucket"), _aggregate_bucket, _COUNTS_SCHEMA)
    block_group = col("block") % n_block_groups
    grouped_counts = counts.withColumn("district", block_group).groupBy(
        "district", "bucket"
    )
    subtotals = map_groups(
        grouped_counts,
        partial(_aggregate_block_group, n_block_groups),
        f"{_COUNTS_SCHEMA}, part int",
    )
    totals = map_groups(
        subtotals.groupBy("bucket", "part"), _aggregate_bucket, _COUNTS_SCHEMA
    )
    return map_cogroups(
        grouped_counts,
        totals.groupBy("block", "bucket"),
        _propagate_totals,
        _COUNTS_SCHEMA,
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    return (
        select_id_and_text(docs)
        .groupBy(text_digest().alias("digest"))
        .agg(F.min("doc_id").alias("first_id"), first("text").alias("text"))
        .withColumns(
            {"node": monotonically_increasing_id(), "n_bytes": octet_length("text")}
        )
    )


def _count_block_shingles(width: int, buckets: int, block: pa.Table) -> ColumnDict:
    keys = np.sort(counter_keys(shingle_sets(block["text"], width)[0], buckets))
    runs = run_offsets(keys)
    fingerprints, bucket_ids = keys[runs[:-1]].view("<u4").reshape(-1, 2).T.copy()
    bucket_offsets = run_offsets(bucket_ids)
    return {
        "block": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
        "bucket": bucket_ids[bucket_offsets[:-1]].astype(np.int32),
        "names": pack_binary(fingerprints, bucket_offsets),
        "counts": pack_binary(np.diff(runs).astype("<u4"), bucket_offsets),
    }


def _aggregate_bucket(sent: pa.Table) -> ColumnDict:
    fingerprints, offsets = unpack_binary(sent["names"], "<u4")
    order, runs, sums = _sum_by_fingerprint(fingerprints, sent["counts"])
    totals = np.empty(len(fingerprints), "<u4")
    totals[order] = np.repeat(sums, np.diff(runs))
    return _totals_by_sender(sent, fingerprints, offsets, totals)


def _aggregate_block_group(n_parts: int, sent: pa.Table) -> ColumnDict:
    """Sum one block group's counts for one bucket.

    The sums are range-partitioned by fingerprint so each part receives about one block of data.
    """
    fingerprints, _ = unpack_binary(sent["names"], "<u4")
    order, runs, sums = _sum_by_fingerprint(fingerprints, sent["counts"])
    fingerprints = fingerprints[order[runs[:-1]]]
    part_ids = (fingerprints.astype(np.int64) * n_parts >> 32).astype(np.int32)
    part_offsets = run_offsets(part_ids)
    return {
        "block": pa.repeat(sent["district"][0], len(part_offsets) - 1),
        "bucket": pa.repeat(sent["bucket"][0], len(part_offsets) - 1),
        "names": pack_binary(fingerprints, part_offsets),
        "counts": pack_binary(sums, part_offsets),
        "part": part_ids[part_offsets[:-1]],
    }


def _propagate_totals(sent: pa.Table, answers: pa.Table) -> ColumnDict:
    """Propagate corpus totals from a block group to its individual blocks."""
    fingerprints, offsets = unpack_binary(sent["names"], "<u4")
    keys = np.uint64(sent["bucket"][0].as_py() << 32) | fingerprints
    return _totals_by_sender(
        sent, fingerprints, offsets, _lookup_frequencies(keys, answers).astype("<u4")
    )


def _sum_by_fingerprint(
    fingerprints: np.ndarray, counts: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices, the offsets of runs of equal fingerprints, and each run's sum."""
    order = np.argsort(fingerprints)
    runs = run_offsets(fingerprints[order])
    sums = row_sums(unpack_binary(counts, "<u4")[0][order], runs)
    return order, runs, np.minimum(sums, 2**32 - 1).astype("<u4")


def _totals_by_sender(
    sent: pa.Table, fingerprints: np.ndarray, offsets: np.ndarray, totals: np.ndarray
) -> ColumnDict:
    """Return each source block's shingles that occur at least twice, with their totals."""
    shared_indices = np.flatnonzero(totals > 1)
    block_offsets = np.searchsorted(shared_indices, offsets)
    return {
        "block": sent["block"],
        "bucket": sent["bucket"],
        "names": pack_binary(fingerprints[shared_indices], block_offsets),
        "counts": pack_binary(totals[shared_indices], block_offsets),
    }


def _order_block_shingles(
    width: int, buckets: int, threshold: Fraction, block: pa.Table, answers: pa.Table
) -> ColumnDict:
    shingles, offsets = shingle_sets(block["text"], width)
    frequencies = _lookup_frequencies(counter_keys(shingles, buckets), answers)
    sizes = np.diff(offsets)
    n_shared = row_sums(frequencies > 1, offsets)
    n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0

    shared = [np.empty(0, np.uint64)]
    min_matches, prefix_lengths = np.zeros((2, len(block)), np.int32)
    for row in np.flatnonzero(n_shared):
        start, stop = offsets[row : row + 2]
        # Each set is sorted by hash, so a stable sort breaks ties consistently across sets.
        rarest_first = (
            start + np.argsort(frequencies[start:stop], kind="stable")[-n_shared[row] :]
        )
        shared.append(shingles[rarest_first])
        prefix_plan = choose_prefix(
            frequencies[rarest_first], int(sizes[row]), threshold
        )
        min_matches[row], prefix_lengths[row] = prefix_plan
    return {
        **{name: block[name] for name in ("node", "digest", "first_id")},
        "size": sizes,
        "matches": min_matches,
        "prefix": prefix_lengths,
        "shared": to_list_array(
            np.concatenate(shared).view(np.int64), lengths_to_offsets(n_shared)
        ),
    }


def _lookup_frequencies(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Look up each counter key's corpus total in ``answers``, defaulting to 1 if it is missing."""
    fingerprints, offsets = unpack_binary(answers["names"], "<u4")
    if not len(fingerprints):
        return np.ones(len(keys), np.int64)
    buckets = np.repeat(
        answers["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    known_keys = buckets << np.uint64(32) | fingerprints
    order = np.argsort(known_keys)
    known_keys = known_keys[order]
    totals = unpack_binary(answers["counts"], "<u4")[0][order].astype(np.int64)
    indices = np.minimum(np.searchsorted(known_keys, keys), len(known_keys) - 1)
    return np.where(known_keys[indices] == keys, totals[indices], 1)

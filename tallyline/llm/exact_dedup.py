"""Remove exact duplicates using a perfect hash index of previously seen documents.

The distinct SHA-256 digests of the historical documents are hash-partitioned into shards. Each
shard has a minimal perfect hash function, and each slot stores a full digest and the id of the
canonical document (the one to keep). A lookup checks the slot's digest, and each match is then
compared byte for byte with the canonical text. Documents whose digests are not in the index are
deduplicated against each other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tallyline.llm.documents import (
    select_by_id_and_digest,
    text_digest,
    select_id_and_text,
)
from tallyline.llm.kernels.perfect_hash import PerfectHash
from tallyline.llm.kernels.ragged import pack_binary, unpack_binary
from tallyline.llm.tasks import (
    ColumnDict,
    map_cogroups,
    map_groups,
    map_slices,
    write_large_rows,
)
from tallyline.operators.skew import skew_aware_join, get_shuffle_partitions
from tallyline.scratch import materialize, materialize_measuring, materialize_step

# Approximate number of digests a task holds at once, for each of the index and probe sides.
SHARD_KEYS = 2**18

_DIGEST_WORDS = 4
_SHARD_SCHEMA = (
    "shard int, levels array<int>, bits binary, digests binary, winners array<long>"
)
_GROUPS_SCHEMA = (
    "digest binary, group_size long, last_id long, keep_id long, indexed boolean"
)


@dataclass(frozen=True)
class DigestIndex:
    """A digest index split into ``n_shards`` shards, stored as one row per non-empty shard."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, history: DataFrame) -> DigestIndex:
        """Index each distinct text in ``history``, with its largest ``doc_id`` as canonical."""
        by_text = select_id_and_text(history).groupBy(text_digest().alias("digest"))
        return cls._of_members(
            by_text.agg(F.max("doc_id").alias("winner")), history.count()
        )

    @classmethod
    def _of_members(cls, members: DataFrame, max_entries: int) -> DigestIndex:
        n_shards = max(
            get_shuffle_partitions(members), math.ceil(max_entries / SHARD_KEYS)
        )
        by_shard = members.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
        return cls(
            materialize(map_groups(by_shard, _build_shard, _SHARD_SCHEMA)), n_shards
        )

    def extended(self, dedup_results: DataFrame) -> DigestIndex:
        """Return a new index that adds the rows ``find_duplicates`` kept from a later batch.

        The index is rebuilt from the stored digests, so no text is reread. Digests that are already
        indexed keep their canonical id.
        """
        existing = map_slices(
            self.shards, "digests", _list_shard_entries, "digest binary, winner long"
        )
        incoming = dedup_results.filter("kept").selectExpr(
            "digest", "doc_id AS winner", "1 AS age"
        )
        members = (
            incoming.unionByName(existing.withColumn("age", lit(2)))
            .groupBy("digest")
            .agg(max_by("winner", "age").alias("winner"))
        )
        n_existing = self.shards.select(zeroifnull(F.sum(size("winners")))).first()[0]
        return self._of_members(members, n_existing + incoming.count())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load a saved index from ``path``."""
        stored = spark.read.schema(f"{_SHARD_SCHEMA}, n_shards int").parquet(path)
        return cls(
            stored.drop("n_shards"), stored.select(F.max("n_shards")).first()[0] or 1
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, for deduplicating later batches."""
        write_large_rows(self.shards.withColumn("n_shards", lit(self.n_shards)), path)

    def winners(self, digests: DataFrame, n_rows: int) -> DataFrame:
        """Group ``n_rows`` rows of ``doc_id`` and ``digest``, and look up each digest once.

        Returns:
            ``digest``, ``group_size``, ``last_id`` (the group's largest id), an ``indexed`` flag,
            and ``keep_id``: the index's canonical id if indexed, otherwise ``last_id``.
        """
        n_blocks = max(1, math.ceil(n_rows / self.n_shards / SHARD_KEYS))
        block_id = pmod(F.hash("digest"), lit(n_blocks))
        probes = (
            digests.groupBy("digest")
            .agg(count("*").alias("group_size"), F.max("doc_id").alias("last_id"))
            .withColumns({"shard": _shard_id(self.n_shards), "block": block_id})
        )
        shards = self.shards.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        grouped = (df.groupBy("shard", "block") for df in (probes, shards))
        return map_cogroups(*grouped, _probe_shard, _GROUPS_SCHEMA)


def find_duplicates(
    docs: DataFrame, index: DigestIndex, earlier: DataFrame | None = None
) -> DataFrame:
    """Flag whether to keep each row of ``docs`` and identify its canonical document.

    Indexed texts use the index's canonical id. Other texts use the largest ``doc_id`` among their
    duplicates, with null ids ranked lowest. Null and empty texts are equal. If the canonical row is
    itself duplicated, only one copy is kept. A row is treated as unindexed if it matches the
    canonical document by digest only (a hash collision) or if the canonical text is unavailable.

    Args:
        earlier: Indexed documents that are not in ``docs``, used for byte-for-byte comparison.

    Returns:
        ``doc_id``, ``keep_id``, ``kept``, the text's ``digest``, and ``group_size``, the number
        of rows in ``docs`` with that text.
    """
    return materialize_step(
        docs.sparkSession, lambda: _resolve_duplicates(docs, index, earlier)
    )


def find_duplicates_in_corpus(docs: DataFrame) -> DataFrame:
    """Run ``find_duplicates`` within a single corpus, keeping the largest ``doc_id`` per text.

    The upper half of the id range is indexed as history, as it always outranks the lower half.
    """
    min_id, max_id = (
        select_id_and_text(docs).select(F.min("doc_id"), F.max("doc_id")).first()
    )
    mid_id = ((min_id or 0) + (max_id or 0)) // 2
    return find_duplicates(
        docs, DigestIndex.build(select_id_and_text(docs).filter(col("doc_id") > mid_id))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the full rows kept by ``find_duplicates_in_corpus``."""
    return select_by_id_and_digest(docs, find_duplicates_in_corpus(docs).filter("kept"))


def _resolve_duplicates(
    docs: DataFrame, index: DigestIndex, earlier: DataFrame | None
) -> DataFrame:
    all_docs = select_id_and_text(docs).withColumn("judged", lit(True))
    if earlier is not None:
        all_docs = all_docs.unionByName(
            select_id_and_text(earlier).withColumn("judged", lit(False))
        )
    all_docs = all_docs.withColumn("digest", text_digest())
    digests, n_rows = materialize_measuring(all_docs.drop("text"), count_if("judged"))
    groups = materialize(index.winners(digests.filter("judged"), n_rows))

    is_unique = expr("group_size = 1 AND keep_id <=> last_id")
    duplicate_groups = groups.filter(~is_unique).select("digest", "keep_id")
    candidates = skew_aware_join(
        all_docs, duplicate_groups, "digest", spread_by="doc_id", keys_from=digests
    )
    unique_docs = groups.filter(is_unique).selectExpr(
        "last_id AS doc_id", "keep_id", "group_size", "true AS kept", "digest"
    )
    return unique_docs.unionByName(_verify_text_matches(candidates))


def _verify_text_matches(candidates: DataFrame) -> DataFrame:
    """Verify candidates against the canonical text, regrouping mismatches by their own text."""
    candidates = materialize(
        candidates.withColumn("row", monotonically_increasing_id())
    )
    canonical_texts = (
        candidates.filter("doc_id <=> keep_id")
        .groupBy("digest")
        .agg(F.max("text").alias("winning"))
    )
    compared = materialize(
        skew_aware_join(
            candidates.filter("judged"),
            canonical_texts,
            "digest",
            "left",
            spread_by="row",
        ).selectExpr(
            "row",
            "doc_id",
            "keep_id",
            "struct(digest, IF(text = winning, NULL, text) AS other_text) AS content",
        )
    )
    content_groups = compared.groupBy("content").agg(
        count("*").alias("group_size"),
        F.max(expr("struct(doc_id <=> keep_id AS is_winner, doc_id, row)")).alias(
            "best"
        ),
    )
    return (
        skew_aware_join(compared, content_groups, "content", spread_by="row")
        .withColumn(
            "keep_id", expr("IF(content.other_text IS NULL, keep_id, best.doc_id)")
        )
        .withColumn("kept", expr("doc_id <=> keep_id AND row = best.row"))
        .select("doc_id", "keep_id", "group_size", "kept", "content.digest")
    )


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(n_shards)).cast("int")


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    return unpack_binary(digests, "<u8")[0].reshape(-1, _DIGEST_WORDS)


def _build_shard(members: pa.Table) -> ColumnDict:
    keys = _digests_to_keys(members["digest"])
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    shard = {
        "shard": members["shard"][0].as_py(),
        "levels": perfect_hash.levels,
        "bits": perfect_hash.bits,
        "digests": keys[slot_order].tobytes(),
        "winners": members["winner"].take(slot_order).to_pylist(),
    }
    return {name: [value] for name, value in shard.items()}


def _list_shard_entries(shards: pa.RecordBatch) -> ColumnDict:
    keys = _digests_to_keys(shards["digests"])
    digests = pack_binary(keys.ravel(), np.arange(len(keys) + 1) * _DIGEST_WORDS)
    return {"digest": digests, "winner": pc.list_flatten(shards["winners"])}


def _probe_shard(probes: pa.Table, shard: pa.Table) -> ColumnDict:
    keep_id = probes["last_id"]
    indexed = np.zeros(len(probes), bool)
    if len(shard) and len(probes):
        keys = _digests_to_keys(probes["digest"])
        slots = PerfectHash(shard["levels"][0].as_py(), shard["bits"][0].as_py()).slots(
            keys
        )
        slots = np.maximum(slots, 0)
        indexed = (_digests_to_keys(shard["digests"])[slots] == keys).all(axis=1)
        keep_id = pc.if_else(indexed, shard["winners"][0].values.take(slots), keep_id)
    passthrough = {name: probes[name] for name in ("digest", "group_size", "last_id")}
    return {**passthrough, "keep_id": keep_id, "indexed": indexed}

"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

If two sets must share ``overlap`` shingles, the first ``m`` of those lie within the first
``size - overlap + m`` of each. A longer prefix thus costs more postings, but lets the join require
``m`` matches before it verifies a pair. Each document uses the ``m`` with the lowest estimated
cost, and a pair uses the smaller of its two values.

Identical texts are deduplicated before the join. To cluster near-duplicates without enumerating all
pairs, documents are first compared only with a few representatives (heads) of each posting list.
The exhaustive join then covers only pairs that are still in different connected components, so no
edge that would merge two components is missed.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tallyline.llm.documents import (
    select_by_id_and_digest,
    text_digest,
    select_id_and_text,
)
from tallyline.llm.shingle_sets import build_ordered_shingle_sets
from tallyline.operators.graph import connected_components
from tallyline.operators.skew import limit_partitions, skew_aware_join
from tallyline.scratch import materialize, materialize_measuring, materialize_step

# Switch to the exhaustive join once there are at most this many candidate pairs per posting.
PAIRS_PER_POSTING = 8

# Longer posting lists are salted into buckets of about this size for the join.
LIST_PIECE = 1024

# Number of random heads per posting list, in addition to the text with the fewest unique shingles.
_RANDOM_HEADS = 2


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``width`` consecutive
    words, or all words of a shorter text, and is identified by a 64-bit hash. A null text, or one
    without words, has an empty set and matches nothing. Every row is treated as a separate
    document, even if its id is duplicated or null.
    """

    def __init__(
        self, docs: DataFrame, threshold: float = 0.75, width: int = 5
    ) -> None:
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        if not 0 < self._threshold <= 1 or width < 1:
            raise ValueError("threshold must be within (0, 1] and width positive")
        self._spark = docs.sparkSession
        self._rows = materialize(
            select_id_and_text(docs).select("doc_id", text_digest().alias("digest"))
        )
        self._sets = materialize_step(
            self._spark,
            lambda: build_ordered_shingle_sets(docs, width, self._threshold),
        )
        self._linkable = self._sets.filter("prefix > 0")
        totals = self._linkable.select(F.count("*"), zeroifnull(F.sum("prefix")))
        self._n_linkable, self._n_postings = totals.first()

    def components(self) -> DataFrame:
        """Label every row with its connected component in the similarity graph.

        Returns:
            ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component), the
            text's ``digest``, and ``first_id`` (the smallest id with the same text). A null id is
            used only when there is no non-null id.
        """
        labels = materialize_step(self._spark, self._labels)
        members = self._sets.select("node", "digest", "first_id", "size").join(
            labels, "node", "left"
        )
        component_id = expr("IF(size = 0, doc_id, coalesce(component_id, first_id))")
        return skew_aware_join(
            self._rows, members, "digest", spread_by="doc_id"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            "first_id",
            "digest",
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct texts, identifying each text by its ``first_id``.

        The number of pairs is quadratic in component size; ``components`` avoids that cost.

        Returns:
            ``doc_a`` and ``doc_b``, the smaller id first, and their ``jaccard`` similarity.
        """
        postings = self._postings(None)
        edges, _ = self._verified(
            self._all_candidates(postings, *self._lists(postings, seed=0))
        )
        for side, other_side in ("ab", "ba"):
            ids = self._sets.selectExpr(f"node AS {side}", f"first_id AS id_{side}")
            edges = skew_aware_join(edges, ids, side, spread_by=other_side)
        ids = sort_array(array("id_a", "id_b"))
        return edges.select(ids[0].alias("doc_a"), ids[1].alias("doc_b"), "jaccard")

    def _labels(self) -> DataFrame:
        """Return the ``component_id`` of every ``node`` with at least one edge."""
        nodes = self._connect().join(self._linkable.select("node", "first_id"), "node")
        nodes = materialize(limit_partitions(nodes, self._n_linkable))
        min_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labels = skew_aware_join(nodes, min_ids, "component", spread_by="node").select(
            "node", "component_id"
        )
        return limit_partitions(labels, self._n_linkable)

    def _connect(self) -> DataFrame:
        """Match against heads while that halves the remaining pairs, then join exhaustively."""
        components, prev_n_pairs = None, math.inf
        for seed in count():
            postings = self._postings(components)
            posting_lists, n_pairs = self._lists(postings, seed)
            is_last = (
                n_pairs <= PAIRS_PER_POSTING * self._n_postings
                or n_pairs > prev_n_pairs / 2
            )
            if is_last:
                new_edges, n_edges = self._verified(
                    self._all_candidates(postings, posting_lists, n_pairs)
                )
            else:
                new_edges, n_edges = self._verified(
                    self._best_heads(postings, posting_lists)
                )
            if n_edges or components is None:
                edges = new_edges.select("a", "b")
                edges = edges if components is None else edges.union(components)
                merged = connected_components(edges, n_edges + self._n_linkable)
                components = materialize(limit_partitions(merged, self._n_linkable))
            if is_last:
                return components
            prev_n_pairs = n_pairs

    def _postings(self, components: DataFrame | None) -> DataFrame:
        """Return one row per prefix shingle; ``rest`` counts this shingle and those after it."""
        sets = self._linkable.selectExpr(
            "node",
            "size",
            "matches",
            "size(shared) n_shared",
            "slice(shared, 1, prefix) shingles",
        )
        component = col("node")
        if components is not None:
            sets = sets.join(components, "node", "left")
            component = coalesce("component", "node")
        return (
            sets.withColumn("component", component)
            .selectExpr("*", "posexplode(shingles) AS (place, shingle)")
            .withColumn("rest", col("n_shared") - col("place"))
            .drop("shingles", "place")
        )

    def _lists(self, postings: DataFrame, seed: int) -> tuple[DataFrame, float]:
        """Return the posting lists that could still merge components, and an estimated pair count.

        ``least_size`` is the minimum set size among entries that can be the smaller side of a pair.
        """
        can_be_smaller = self._reaches(expr("rest + matches - 1"), 2 * col("size"))
        hashes = [xxhash64("node", lit(seed), lit(i)) for i in range(_RANDOM_HEADS + 1)]
        scores = [col("n_shared") / col("size") + hashes.pop() / 2.0**90, *hashes]
        head_indices = range(len(scores))
        posting_lists = (
            postings.withColumns({f"merit{n}": scores[n] for n in head_indices})
            .groupBy("shingle", "component")
            .agg(
                F.count("*").alias("length"),
                F.min(when(can_be_smaller, col("size"))).alias("least_size"),
                *(max_by("node", f"merit{n}").alias(f"head{n}") for n in head_indices),
                *(F.max(f"merit{n}").alias(f"merit{n}") for n in head_indices),
            )
            .groupBy("shingle")
            .agg(
                F.sum("length").alias("length"),
                F.max("length").alias("in_largest"),
                max_by("component", "length").alias("largest"),
                F.min("least_size").alias("least_size"),
                array(*(max_by(f"head{n}", f"merit{n}") for n in head_indices)).alias(
                    "heads"
                ),
            )
            .filter("in_largest < length AND least_size IS NOT NULL")
        )
        n_pairs = zeroifnull(F.sum(expr("double(length - in_largest) * length")))
        return materialize_measuring(
            limit_partitions(posting_lists, self._n_postings), n_pairs
        )

    def _best_heads(self, postings: DataFrame, posting_lists: DataFrame) -> DataFrame:
        """Pair each text outside a list's largest component with its best-matching heads."""
        candidates = (
            skew_aware_join(postings, posting_lists, "shingle", spread_by="node")
            .filter("component <> largest OR in_largest = 1")
            .selectExpr("node", "matches", "posexplode(heads) AS (kind, head)")
            .filter("head <> node")
            .groupBy("node", "matches", "kind", "head")
            .agg(F.count("*").alias("found"))
            .filter("found >= matches")
            .groupBy("node", "kind")
            .agg(max_by("head", "found").alias("head"))
            .selectExpr("greatest(node, head) AS a", "least(node, head) AS b")
        )
        return limit_partitions(
            candidates.distinct(), (_RANDOM_HEADS + 1) * self._n_linkable
        )

    def _all_candidates(
        self, postings: DataFrame, posting_lists: DataFrame, n_pairs: float
    ) -> DataFrame:
        """Return all cross-component pairs whose prefixes share enough shingles.

        At least one side of each pair is outside its list's largest component. Only those entries
        are replicated to every salt bucket, so pairs within the largest component are never formed.
        """
        entries = (
            skew_aware_join(postings, posting_lists, "shingle", spread_by="node")
            .filter(
                self._reaches(expr("rest + matches - 1"), expr("size + least_size"))
            )
            .selectExpr(
                "shingle",
                "struct(size, node, component, matches, rest) AS entry",
                "component = largest AS is_in_largest",
                f"ceil(length / {LIST_PIECE}) AS pieces",
            )
        )
        entries = materialize(limit_partitions(entries, self._n_postings))
        salted = entries.withColumn("piece", pmod(xxhash64("entry.node"), "pieces"))
        replicated = entries.filter("NOT is_in_largest").selectExpr(
            "shingle", "entry AS other", "explode(sequence(0, pieces - 1)) AS piece"
        )
        max_overlap = expr("least(least(a.rest, b.rest) + matches - 1, b.size)")
        candidates = (
            salted.join(replicated, ["shingle", "piece"])
            .filter("entry.component <> other.component")
            .filter("is_in_largest OR entry.node < other.node")
            .selectExpr("greatest(entry, other) AS a", "least(entry, other) AS b")
            .withColumn("matches", least("a.matches", "b.matches"))
            .filter(self._reaches(max_overlap, expr("a.size + b.size")))
            .selectExpr("a.node AS a", "b.node AS b", "matches")
            .groupBy("a", "b", "matches")
            .agg(F.count("*").alias("found"))
            .filter("found >= matches")
        )
        return limit_partitions(candidates.select("a", "b"), n_pairs)

    def _verified(self, candidates: DataFrame) -> tuple[DataFrame, int]:
        """Return the candidates that meet the threshold, with ``jaccard``, and their count."""
        candidates, n_candidates = materialize_measuring(candidates, F.count("*"))
        pairs = candidates
        for side, other_side in ("ab", "ba"):
            sets = self._linkable.selectExpr(
                f"node AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
            )
            pairs = skew_aware_join(
                pairs, sets, side, spread_by=other_side, keys_from=candidates
            )
        overlap = size(array_intersect("shared_a", "shared_b")).alias("common")
        overlaps = pairs.select("a", "b", overlap, expr("size_a + size_b AS sizes"))
        # A pair of sets is about the same size as the postings of two texts.
        estimated_size = (
            2 * n_candidates / max(self._n_linkable, 1) + 1
        ) * self._n_postings
        is_similar = self._reaches(col("common"), col("sizes"))
        overlaps = limit_partitions(overlaps, estimated_size)
        overlaps, n_edges = materialize_measuring(overlaps, count_if(is_similar))
        jaccard = expr("common / (sizes - common) AS jaccard")
        return overlaps.filter(is_similar).select("a", "b", jaccard), n_edges

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator) >= total_size * numerator
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each ``JaccardJoin`` component."""
    components = JaccardJoin(docs, threshold, width).components()
    return select_by_id_and_digest(docs, components.filter("doc_id <=> component_id"))

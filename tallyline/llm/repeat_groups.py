"""Extend repeats that are maximal within their tiles to repeats that are maximal in the corpus.

A long repeat is detected as a chain of overlapping fragments. Fragments that occur in the same
documents at the same relative offsets share a *layout*. Each fragment is positioned by its
``origin``, the minimum start offset of its occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    count_if,
    left,
    length,
    lit,
    reverse,
    when,
    xxhash64,
)

from tallyline.llm.spans import with_span_bytes
from tallyline.operators.skew import skew_aware_join
from tallyline.scratch import materialize, materialize_measuring


def extend_repeats(
    occurrences: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Merge fragments and extend each side until the occurrences differ or a text ends.

    Args:
        occurrences: Distinct fragment occurrences (``repeat``, ``doc``, ``start``, ``length``).
        texts: Each ``doc`` with its binary ``text``.
        context_bytes: Initial number of bytes to compare on each side. Doubles every iteration.
    """
    fragments, members = _group_by_layout(occurrences)
    finished = fragments.limit(0)
    pending = fragments
    pending_count = True
    while pending_count:
        extended = _extend_pieces(
            _merge_overlapping(pending), members, texts, context_bytes
        )
        extended, pending_count = materialize_measuring(extended, count_if("may_grow"))
        finished = finished.unionByName(
            extended.filter("NOT may_grow").drop("may_grow")
        )
        pending = extended.filter("may_grow").drop("may_grow")
        context_bytes = 2 * context_bytes
    return (
        finished.distinct()
        .join(members, "layout")
        .selectExpr(
            "xxhash64(layout, origin) AS repeat_id",
            "bigint(length) AS length",
            "doc.doc_id",
            "bigint(origin + distance) AS start",
        )
    )


def _group_by_layout(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return fragments ``(layout, origin, length)`` and members ``(layout, doc, distance)``."""
    origins = occurrences.groupBy("repeat").agg(F.min("start").alias("origin"))
    positions = skew_aware_join(occurrences, origins, "repeat", spread_by="doc")
    positions = materialize(
        positions.withColumn("distance", col("start") - col("origin"))
    )
    hashes = (bit_xor(xxhash64(lit(seed), "doc", "distance")) for seed in range(2))
    fragments = materialize(
        positions.groupBy("repeat", "origin", "length").agg(
            array(*hashes).alias("layout")
        )
    )
    members = skew_aware_join(
        positions, fragments.select("repeat", "layout"), "repeat", spread_by="doc"
    )
    members = members.select("layout", "doc", "distance").distinct()
    return fragments.drop("repeat"), materialize(members)


def _merge_overlapping(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent fragments within each layout.

    All fragments of a layout occur in one text, which bounds the window partition size.
    """
    layout_window = Window.partitionBy("layout").orderBy("origin", "length")
    end = col("origin") + col("length")
    prev_max_end = F.max(end).over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("is_apart", col("origin") > prev_max_end)
        .withColumn("chain", count_if("is_apart").over(layout_window))
        .groupBy("layout", "chain")
        .agg(
            F.min("origin").alias("origin"),
            (F.max(end) - F.min("origin")).alias("length"),
        )
        .drop("chain")
    )


def _extend_pieces(
    fragments: DataFrame, members: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Extend each fragment by up to ``context_bytes`` per side while all its occurrences match.

    The common prefix of a set of strings equals that of its minimum and maximum, so it can be
    computed with an aggregation.
    """
    key_cols = ["layout", "origin", "length"]
    context_expr = f"""stack(2,
        true, greatest(origin + distance - {context_bytes}, 0), origin + distance,
        false, origin + distance + length, origin + distance + length + {context_bytes}
    ) AS (is_left, start, end)"""
    contexts = with_span_bytes(
        fragments.join(members, "layout").selectExpr(*key_cols, "doc", context_expr),
        texts,
    )
    left_hex = when(col("is_left"), reverse(F.hex("bytes")))
    right_hex = when(~col("is_left"), F.hex("bytes"))
    bounds = contexts.groupBy(*key_cols).agg(
        array(F.min(left_hex), F.max(left_hex)).alias("left"),
        array(F.min(right_hex), F.max(right_hex)).alias("right"),
    )
    extensions = {
        side: _common_prefix_length(col(side), context_bytes)
        for side in ("left", "right")
    }
    return bounds.withColumns(extensions).selectExpr(
        "layout",
        "origin - `left` AS origin",
        "length + `left` + `right` AS length",
        f"{context_bytes} IN (`left`, `right`) AS may_grow",
    )


def _common_prefix_length(pair: Column, max_bytes: int) -> Column:
    """Return the common prefix length, in bytes, of two hex strings using binary search."""

    def advance(prefix_length: Column, step: Column) -> Column:
        n_digits = 2 * (prefix_length + step)
        is_match = left(pair[0], n_digits) == left(pair[1], n_digits)
        return when(
            is_match & (length(pair[0]) >= n_digits), prefix_length + step
        ).otherwise(prefix_length)

    steps = [2**power for power in reversed(range(max_bytes.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)

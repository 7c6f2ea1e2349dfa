"""Find and remove long byte strings that occur more than once in a corpus.

Uses a sparse suffix array partitioned by prefix. Only suffixes that start at an anchor are indexed
(see ``kernels.tiles``), and suffixes with the same anchor are sorted and scanned together.
Identical windows have the same anchor, so no repeat is missed.

1. Split all texts into tiles, keeping only their hashes and positions.
2. Drop tiles with a unique anchor. Count identical tiles and fetch their bytes once.
3. Lengthen hot anchors, those shared by too many distinct tiles, until the groups are small enough.
4. Run a stack-based scan over each anchor's suffixes to list repeats and the tiles containing them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    md5,
    struct,
    unhex,
    xxhash64,
)

from tallyline.llm.documents import select_id_and_text
from tallyline.llm.kernels.interval_tree import AnchorContext, find_repeats
from tallyline.llm.kernels.tiles import anchor_bytes, split_into_tiles
from tallyline.llm.repeat_groups import extend_repeats
from tallyline.llm.spans import extract_byte_ranges, gaps, with_span_bytes
from tallyline.llm.tasks import ColumnDict, arrow_schema, map_slices
from tallyline.operators.skew import skew_aware_join, repartition_small_input
from tallyline.scratch import materialize, materialize_measuring, materialize_step

_TILES_SCHEMA = (
    "doc struct<doc_id: long, content: long>, start int, length int, lead int, run int, "
    "anchor long, tile binary"
)
_TILE_REPEATS_SCHEMA = (
    "tile binary, repeats array<struct<repeat: binary, start: int, end: int>>"
)

# Each time an anchor is lengthened, the number of windows per tile shrinks by this factor.
_SPLIT_FACTOR = 8
_TILES_PER_BATCH = 2048


class RepeatIndex:
    """Index of substrings of at least ``min_bytes`` that repeat within or across texts.

    Texts are compared as UTF-8 bytes, and matches never cross text boundaries. Occurrences may
    overlap. Each row is a separate text, so duplicate rows count as repeats of each other. A null
    id is treated like any other id. ``max_group`` limits how many tiles a task sorts at a time and
    does not affect the result.
    """

    def __init__(
        self, docs: DataFrame, min_bytes: int = 400, max_group: int = 4096
    ) -> None:
        if min_bytes < 1 or max_group < 1:
            raise ValueError("min_bytes and max_group must be positive")
        self._window = min_bytes
        # The byte offset between consecutive tiles in a run equals the number of windows per tile.
        self._stride = col("length") - min_bytes + 1
        doc_key = struct("doc_id", xxhash64("text").alias("content"))
        self._texts = select_id_and_text(docs).select(
            doc_key.alias("doc"), col("text").cast("binary")
        )

        spark = docs.sparkSession
        self._places = materialize_step(spark, self._places_of_repeated_anchors)
        tiles = self._split_hot_anchors(
            materialize_step(spark, self._distinct_tiles), max_group
        )
        by_anchor = tiles.repartition("anchor").sortWithinPartitions("anchor")
        scan_fn = partial(_scan_anchors, min_bytes, arrow_schema(_TILE_REPEATS_SCHEMA))
        self._held = materialize_step(
            spark, lambda: by_anchor.mapInArrow(scan_fn, _TILE_REPEATS_SCHEMA)
        )

    def without_repeats(self) -> DataFrame:
        """Return every row with all occurrences of repeats removed, including the first.

        Returns:
            ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (the number of removed spans),
            ``kept_ranges`` as ``(start, end)`` pairs, and the ``kept`` bytes. A span can start or
            end inside a character, so ``kept`` may not be valid UTF-8.
        """
        # Every repeat in a tile contains the tile's anchor, so their union is a single range.
        covered_ranges = self._held.selectExpr(
            "tile",
            "array_min(repeats.start) AS first",
            "array_max(repeats.end) AS last",
        )
        span = expr(
            "struct(start + first AS start, start + (run - 1) * stride + last AS end)"
        )
        spans = materialize(
            skew_aware_join(self._places, covered_ranges, "tile", spread_by="doc")
            .groupBy("doc")
            .agg(collect_set(span).alias("spans"))
        )
        kept_ranges = gaps(coalesce("spans", array()), length("text"))
        segments = extract_byte_ranges(col("text"), col("kept_ranges")).cast(
            "array<string>"
        )
        return (
            self._texts.join(spans, "doc", "left")
            .withColumn("kept_ranges", kept_ranges)
            .withColumn("kept", array_join(segments, "").cast("binary"))
            .selectExpr(
                "doc.doc_id",
                "bigint(length(text)) AS n_bytes",
                "bigint(length(text) - length(kept)) AS n_removed",
                "bigint(size(kept_ranges) - 1) AS n_spans",
                "kept_ranges",
                "kept",
            )
        )

    def maximal_repeats(self) -> DataFrame:
        """Extend each repeated window for as long as all its occurrences match.

        Returns:
            One row per occurrence, with the group's ``repeat_id`` and ``length`` and the
            occurrence's ``doc_id`` and ``start``. Input rows with the same id and text are
            reported once.
        """
        occurrences = (
            skew_aware_join(self._places, self._held, "tile", spread_by="doc")
            .selectExpr(
                "*",
                "explode(sequence(start, start + (run - 1) * stride, stride)) AS at",
            )
            .selectExpr("doc", "at", "inline(repeats)")
            .selectExpr("repeat", "doc", "at + start AS start", "end - start AS length")
        )
        return extend_repeats(
            materialize(occurrences.distinct()), self._texts, self._window
        )

    def _places_of_repeated_anchors(self) -> DataFrame:
        tile_fn = partial(_tile_batch, self._window)
        tiles = materialize(
            map_slices(
                repartition_small_input(self._texts, "doc"),
                "text",
                tile_fn,
                _TILES_SCHEMA,
            )
        )
        anchor_counts = tiles.groupBy("anchor").agg(F.sum("run").alias("uses"))
        repeated_anchors = materialize(
            anchor_counts.filter("uses > 1").select("anchor")
        )
        positions = skew_aware_join(
            tiles, repeated_anchors, "anchor", "left_semi", spread_by="doc"
        )
        return positions.withColumn("stride", self._stride)

    def _distinct_tiles(self) -> DataFrame:
        position = expr("struct(doc, start, start + length AS end, lead)")
        representatives = (
            self._places.groupBy("anchor", "tile")
            .agg(F.sum("run").alias("copies"), F.min(position).alias("place"))
            .select("anchor", "tile", "copies", "place.*")
        )
        return with_span_bytes(representatives, self._texts).select(
            "anchor", "tile", "copies", "lead", "bytes"
        )

    def _split_hot_anchors(self, tiles: DataFrame, max_group: int) -> DataFrame:
        """Split the tiles of hot anchors into narrower subtiles and update their positions.

        In the worst case an anchor grows to a full window, which is unique to one distinct tile.
        """
        finished_tiles = tiles.limit(0)
        width = self._window - anchor_bytes(self._window) + 1
        while width > 1:
            hot_anchors = (
                tiles.groupBy("anchor").count().filter(col("count") > max_group)
            )
            hot_anchors, n_hot = materialize_measuring(
                hot_anchors.select("anchor"), count("*")
            )
            if not n_hot:
                break
            width = math.ceil(width / _SPLIT_FACTOR)
            cold_tiles, hot_tiles = (
                skew_aware_join(tiles, hot_anchors, "anchor", how, spread_by="tile")
                for how in ("left_anti", "left_semi")
            )
            subtiles = materialize(
                _split_tiles_into_bands(hot_tiles, self._window, width)
            )
            self._places = materialize(
                _resolve_subtile_positions(self._places, subtiles)
            )
            finished_tiles = finished_tiles.unionByName(cold_tiles)
            by_subtile = subtiles.groupBy("anchor", "tile", "lead", "bytes")
            tiles = materialize(by_subtile.agg(F.sum("copies").alias("copies")))
        return finished_tiles.unionByName(tiles)


def _split_tiles_into_bands(tiles: DataFrame, window: int, width: int) -> DataFrame:
    """Group each tile's windows into bands of ``width`` by their start offset from the anchor.

    The bytes covered by every window in a band become that band's anchor.
    """
    return (
        tiles.withColumn("least", col("lead") - length("bytes") + window)
        .selectExpr(
            "*", f"explode(sequence(least - least % {width}, lead, {width})) AS band"
        )
        .selectExpr("*", f"least(lead, band + {width - 1}) AS most")
        .selectExpr(
            "tile AS parent",
            "copies",
            "lead - most AS shift",
            "most - band AS lead",
            f"xxhash64(anchor, band, substr(bytes, lead - band + 1, {window - width + 1})) anchor",
            f"substr(bytes, lead - most + 1, most - greatest(least, band) + {window}) AS bytes",
        )
        .withColumn("tile", unhex(md5(concat(lit(f"{width}:".encode()), "bytes"))))
    )


def _resolve_subtile_positions(positions: DataFrame, subtiles: DataFrame) -> DataFrame:
    by_parent = subtiles.groupBy(col("parent").alias("whole")).agg(
        collect_list(struct("tile", "shift")).alias("parts")
    )
    positions = positions.withColumnRenamed("tile", "whole")
    return (
        skew_aware_join(positions, by_parent, "whole", "left", spread_by="doc")
        .selectExpr(
            "*", "inline(coalesce(parts, array(struct(whole AS tile, 0 AS shift))))"
        )
        .selectExpr("doc", "start + shift AS start", "run", "stride", "tile")
    )


def _tile_batch(window: int, batch: pa.RecordBatch) -> ColumnDict:
    tiles = split_into_tiles(batch["text"], window)
    return {"doc": batch["doc"].take(tiles.pop("row")), **tiles}


def _scan_anchors(
    window: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    groups = (list(group) for _, group in groupby(rows, itemgetter("anchor")))
    tile_repeats = (
        tile for group in groups for tile in _repeats_by_tile(group, window)
    )
    while chunk := list(islice(tile_repeats, _TILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _repeats_by_tile(tiles: list[dict], window: int) -> Iterator[dict]:
    contexts = []
    for index, tile in enumerate(tiles):
        data, lead = tile["bytes"], tile["lead"]
        # Two entries are enough to detect a duplicated tile, regardless of its copy count.
        contexts += [AnchorContext(data[lead:], data[:lead][::-1], index)] * min(
            tile["copies"], 2
        )

    tile_repeats: dict[int, list] = {}
    for left, right, tile_indices in find_repeats(contexts, window):
        digest = None
        for tile_index in tile_indices:
            start = tiles[tile_index]["lead"] - left
            end = tiles[tile_index]["lead"] + right
            digest = digest or xxhash.xxh3_128_digest(
                tiles[tile_index]["bytes"][start:end]
            )
            tile_repeats.setdefault(tile_index, []).append((digest, start, end))
    return (
        {"tile": tiles[tile_index]["tile"], "repeats": repeats}
        for tile_index, repeats in tile_repeats.items()
    )

"""Approximate nearest neighbours by cosine similarity, using a kd-tree over random projections.

The top of the tree is fitted on a bounded sample and partitions the vectors into cells; each task
builds the subtree for its cell. A query first searches its own cell. A chi-square test converts
the k-th best similarity found there into a radius in the projected space that is likely to contain
any better match. The query then probes only the cells within that radius. All scores are computed
on the full vectors.

Identical vectors score the same for every query, and ties go to the smaller id. Only the k + 1
smallest ids of each duplicate group are indexed, which gives the same results for any group size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallyline.llm.kernels.kdtree import KdCells
from tallyline.llm.kernels.projection import CellSearch, RandomProjection, Vectors
from tallyline.llm.tasks import ColumnDict, map_cogroups
from tallyline.scratch import materialize, materialize_measuring, materialize_step
from tallyline.workers import ship_package

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    Attributes:
        dimensions: Number of random projections. Must be even.
        confidence: Minimum probability of finding each true neighbour.
        sample_rows: Maximum number of projected points used to fit the top of the tree.
        cell_rows: Approximate number of vectors, and of queries, that a task holds at a time. A
            cell with more of either is split into blocks.
        seed: Random seed for the projection.
    """

    dimensions: int = 12
    confidence: float = 0.98
    sample_rows: int = 200_000
    cell_rows: int = 16_384
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by cosine similarity, or all if fewer.

    Both inputs have ``vec_id`` and ``embedding``; a query is never matched with its own id. A row
    is dropped if its id is null, or its vector is null, is zero, has a null or non-finite
    component, or differs from the most common length in ``vectors``. The remaining rows are
    deduplicated by id, keeping the lexicographically largest vector.

    Returns:
        ``query_id``, 1-based ``rank`` with ties broken by smaller id, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dim_counts = vectors.groupBy(size("embedding").alias("width")).count()
    most_common = dim_counts.orderBy(desc("count"), "width").first()
    if most_common is None:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    ship_package(spark)
    embedding_dim = most_common["width"]
    vectors, queries = _limit_duplicate_vectors(
        _deduplicate_by_id(vectors, embedding_dim), k
    ), _deduplicate_by_id(queries, embedding_dim)
    return materialize_step(
        spark, lambda: _VectorIndex(vectors, embedding_dim, settings).search(queries, k)
    )


class _VectorIndex:
    """An index of vectors of length ``embedding_dim``, each assigned to a kd-tree cell."""

    def __init__(
        self, vectors: DataFrame, embedding_dim: int, settings: SearchSettings
    ):
        self._cell_rows = settings.cell_rows
        self._dimensions = settings.dimensions
        self._projection = RandomProjection(
            embedding_dim, self._dimensions, settings.confidence, settings.seed
        )

        def fit_and_assign_cells() -> DataFrame:
            materialized, n_rows = materialize_measuring(vectors, count("*"))
            self._cells = self._fit(materialized, n_rows, settings.sample_rows)
            return self._placed(materialized)

        self._vectors = materialize_step(vectors.sparkSession, fit_and_assign_cells)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Search each query's own cell, then probe the other cells within its search radius."""
        queries = materialize(self._placed(queries)).withColumnRenamed(
            "vec_id", "query_id"
        )
        unbounded = lit(-math.inf)
        local_top_k = materialize(
            _select_top_k(self._visit(queries.withColumn("floor", unbounded), k), k)
        )
        kth_scores = local_top_k.filter(col("rank") == k).select("query_id", "score")
        find_cells = partial(_find_candidate_cells, self._projection, self._cells)
        find_cells_udf = arrow_udf(
            lambda embeddings, floors: find_cells(embeddings, floors), "array<int>"
        )
        # Materialize before exploding the cell list so that each query is stored only once.
        routed_queries = materialize(
            queries.join(kth_scores, "query_id", "left")
            .withColumn("floor", coalesce("score", unbounded))
            .withColumn(
                "others",
                array_remove(find_cells_udf("embedding", "floor"), col("cell")),
            )
        )
        probes = routed_queries.selectExpr(
            "query_id", "embedding", "floor", "explode(others) AS cell"
        )
        return _select_top_k(
            local_top_k.drop("rank").unionByName(self._visit(probes, k)), k
        )

    def _fit(self, vectors: DataFrame, n_rows: int, sample_rows: int) -> KdCells:
        projection = self._projection
        project_udf = arrow_udf(
            lambda embeddings: pa.array(list(projection.points(Vectors(embeddings)))),
            "array<double>",
        )
        sample = (
            vectors.select(xxhash64("vec_id", "embedding").alias("draw"), "embedding")
            .filter(col("draw") / 2.0**64 + 0.5 <= (sample_rows + 1000) / n_rows)
            .select("draw", project_udf("embedding").alias("point"))
        )
        points = (
            materialize(sample).orderBy("draw").limit(sample_rows).toArrow()["point"]
        )
        leaf_size = math.ceil(len(points) * self._cell_rows / n_rows)
        return KdCells(
            pc.list_flatten(points).to_numpy().reshape(-1, self._dimensions), leaf_size
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        projection, cells = self._projection, self._cells
        assign_cell_udf = arrow_udf(
            lambda embeddings: pa.array(
                cells.locate(projection.points(Vectors(embeddings)))
            ),
            "int",
        )
        return df.withColumn("cell", assign_cell_udf("embedding"))

    def _visit(self, probes: DataFrame, k: int) -> DataFrame:
        """Search every pair of query block and vector block within each cell."""

        def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(count("*") / self._cell_rows).alias(output_col)
            )

        # Safe to broadcast: one row per cell, and there are no more cells than sampled points.
        block_counts = materialize(
            count_blocks(self._vectors, "stored").join(
                count_blocks(probes, "asked"), "cell"
            )
        )

        def group_by_block_pair(
            df: DataFrame, id_col: str, salt_col: str, replicate_col: str
        ) -> GroupedData:
            return (
                df.join(broadcast(block_counts), "cell")
                .withColumn(salt_col, pmod(xxhash64(id_col), salt_col))
                .withColumn(
                    replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
                )
                .groupBy("cell", "stored", "asked")
            )

        query_blocks = group_by_block_pair(probes, "query_id", "asked", "stored")
        vector_blocks = group_by_block_pair(self._vectors, "vec_id", "stored", "asked")
        return map_cogroups(
            query_blocks,
            vector_blocks,
            partial(_search_block, self._projection, k),
            _CANDIDATES_SCHEMA,
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # NaN sorts above infinity, and a null component makes the predicate null.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    typed = df.select(col("vec_id").cast("long"), "embedding")
    return typed.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_by_id(df: DataFrame, embedding_dim: int) -> DataFrame:
    valid_vectors = df.filter(size("embedding") == embedding_dim)
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per distinct vector, plus one since self-matches are excluded.

    Spark also applies the rank limit before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _find_candidate_cells(
    projection: RandomProjection, cells: KdCells, embeddings: pa.Array, floors: pa.Array
) -> pa.Array:
    queries = zip(projection.points(Vectors(embeddings)), floors.to_numpy())
    candidate_cells = [
        np.flatnonzero(cells.gaps(point) <= projection.reach(min_score))
        for point, min_score in queries
    ]
    return pa.array(
        [cell_ids.astype(np.int32) for cell_ids in candidate_cells],
        pa.list_(pa.int32()),
    )


def _search_block(
    projection: RandomProjection, k: int, asked: pa.Table, stored: pa.Table
) -> ColumnDict:
    if not len(asked) or not len(stored):
        return {"query_id": [], "vec_id": [], "score": []}
    search = CellSearch(
        stored["vec_id"].to_numpy(), Vectors(stored["embedding"]), projection, k
    )
    query_ids = asked["query_id"].to_numpy()
    queries = Vectors(asked["embedding"])
    points = projection.points(queries)
    min_scores = asked["floor"].to_numpy()
    results = map(
        search.nearest, query_ids, queries.values, queries.norms, points, min_scores
    )
    neighbour_ids, scores = zip(*results)
    repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
    return {
        "query_id": repeated_query_ids,
        "vec_id": np.concatenate(neighbour_ids),
        "score": np.concatenate(scores),
    }

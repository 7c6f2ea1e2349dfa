"""Tests for the random-projection kd-tree search, using brute-force search as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import neighbours, queries
from tallyline.llm.kernels.kdtree import KdCells, KdTree
from tallyline.llm.kernels.projection import (
    CellSearch,
    RandomProjection,
    Vectors,
    chi_square_quantile,
)
from tallyline.llm.neighbours import SearchSettings, nearest_neighbours
from tests.llm.corpora import read_sample_rows
from tests.support.compare import rows as sorted_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'extra' AS cell", "'extra' AS score")


def check_scores_and_get_recall(results, rows, k=5):
    ids = np.array([row[0] for row in rows])
    values = np.array([row[1] for row in rows])
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    query_ids, hits = ids[ids % 50 == 0], 0
    for query_id in query_ids:
        cosines = dict(
            zip(
                ids,
                np.where(
                    ids == query_id, -2, unit_vectors @ unit_vectors[ids == query_id][0]
                ),
            )
        )
        top_k = [row[1:] for row in results if row[0] == query_id]
        assert [rank for rank, *_ in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row[2], row[1]))
        assert all(abs(score - cosines[vec_id]) < 1e-12 for _, vec_id, score in top_k)
        hits += sum(score > sorted(cosines.values())[-k] - 1e-12 for *_, score in top_k)
    return hits / (k * len(query_ids))


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_kdtree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(0).normal(size=(3000, 4)).round(1)
    rows, distances = map(
        np.concatenate, zip(*KdTree(points, 8).nearest_first(points[0] + 0.03))
    )
    assert sorted(rows) == list(range(len(points))) and (np.diff(distances) >= 0).all()
    cells = KdCells(points[:500], 20)
    assert all(
        cells.gaps(point)[cell] == 0
        for point, cell in zip(points, cells.locate(points))
    )


def test_search_stops_early_on_well_separated_clusters(monkeypatch):
    rng = np.random.default_rng(1)
    values = np.repeat(rng.normal(size=(500, 32)), 10, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    vectors = Vectors(pa.array(list(values)))
    projection = RandomProjection(32, 12, 0.98, seed=0)
    visited_rows = []
    original_nearest_first = KdTree.nearest_first

    def spy_nearest_first(tree, point):
        for rows, distances in original_nearest_first(tree, point):
            visited_rows.extend(rows)
            yield rows, distances

    monkeypatch.setattr(KdTree, "nearest_first", spy_nearest_first)
    query = vectors.values[0], vectors.norms[0], projection.points(vectors)[0]
    ids, _ = CellSearch(np.arange(5000), vectors, projection, 5).nearest(
        0, *query, -math.inf
    )
    assert set(ids) < set(range(1, 10)) and len(visited_rows) < 200


def test_recall_across_many_cells_with_one_third_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.3, (3000, 16)
    )
    values[::3] = values[0]
    rows = list(enumerate(values.tolist()))
    df = make_vectors_df(spark, rows)
    settings = SearchSettings(sample_rows=500, cell_rows=200)
    results = sorted_rows(
        nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 5, settings)
    )
    assert check_scores_and_get_recall(results, rows) >= 0.9
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 150] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_duplicate_vectors_avoid_all_pairs_comparison(spark, monkeypatch):
    values = np.random.default_rng(3).normal(size=(3000, 8))
    values[:2000] = values[0]
    candidate_counts = []
    original_visit = neighbours._VectorIndex._visit

    def spy_visit(index, visits, k):
        candidate_counts.append(visits.join(index._vectors, "cell").count())
        return original_visit(index, visits, k)

    monkeypatch.setattr(neighbours._VectorIndex, "_visit", spy_visit)
    df = make_vectors_df(spark, list(enumerate(values.tolist())))
    result_df = nearest_neighbours(
        df, df.filter("vec_id < 2000"), 2, SearchSettings(cell_rows=50)
    )
    assert sorted_rows(result_df, "query_id", "vec_id") == [
        (query_id, vec_id)
        for query_id in range(2000)
        for vec_id in sorted({0, 1, 2} - {query_id})[:2]
    ]
    assert sum(candidate_counts) < 2000 * 200


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3e300, 4e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 3)]
    )
    results = sorted_rows(nearest_neighbours(df, df, 5, SearchSettings(cell_rows=1)))
    assert [(*row[:3], round(row[3], 12)) for row in results] == [
        (0, 1, 1, 0.6),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.6),
        (1, 2, 2, -0.6),
        (2, 1, 1, -0.6),
        (2, 2, 0, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]], ids=len)
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    df = make_vectors_df(spark, rows)
    assert nearest_neighbours(df, df.filter("vec_id = 0"), 5).isEmpty()


def test_query_recall_is_at_least_90_percent(spark, large_corpus):
    results = sorted_rows(queries.nearest_embeddings(spark, large_corpus))
    rows = read_sample_rows(large_corpus, "embeddings", ("vec_id", "embedding"))
    assert check_scores_and_get_recall(results, rows) >= 0.9

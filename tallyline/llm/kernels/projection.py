"""Approximate cosine similarity search using Gaussian projections and a chi-square stopping test.

Based on SRS, from Sun et al., "Solving c-approximate nearest neighbor queries in high
dimensional Euclidean space with a tiny index" (2014).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.kernels.kdtree import KdTree, squared_norms

# Tolerance that keeps vectors differing only by rounding error within the search radius.
_EPSILON = 1e-12


class Vectors:
    """Non-empty, equal-length embeddings stored as a float64 matrix."""

    def __init__(self, embeddings: pa.Array | pa.ChunkedArray) -> None:
        values = (
            pc.list_flatten(embeddings)
            .to_numpy()
            .astype(float)
            .reshape(len(embeddings), -1)
        )
        # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self.values = np.ldexp(values, -exponents)
        self.norms = np.sqrt(squared_norms(self.values))


class RandomProjection:
    """A 2-stable projection of unit vectors from ``input_dim`` to an even ``output_dim``.

    Squared distances are scaled by a chi-square variable with ``output_dim`` degrees of freedom,
    so with probability ``confidence`` the scale factor is at most the corresponding quantile.
    """

    def __init__(
        self, input_dim: int, output_dim: int, confidence: float, seed: int
    ) -> None:
        if output_dim < 2 or output_dim % 2 or not 0 < confidence < 1:
            raise ValueError(
                "dimensions must be even and positive, and confidence within (0, 1)"
            )
        self._matrix = np.random.default_rng(seed).standard_normal(
            (input_dim, output_dim)
        )
        self._stretch = chi_square_quantile(confidence, output_dim)

    def points(self, vectors: Vectors) -> np.ndarray:
        """Project the vectors, normalised to unit length."""
        return vectors.values @ self._matrix / vectors.norms[:, None]

    def reach(self, score: float) -> float:
        """Return the squared projected radius beyond which a cosine of ``score`` is unlikely."""
        return self._stretch * (max(2 - 2 * score, 0) + _EPSILON)


class CellSearch:
    """Approximate k-nearest-neighbour search over the vectors in one cell."""

    def __init__(
        self, ids: np.ndarray, vectors: Vectors, projection: RandomProjection, k: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._k = k
        self._tree = KdTree(projection.points(vectors))

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        norm: float,
        point: np.ndarray,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine scores of the top ``k`` matches at or above ``min_score``.

        Candidates are verified by projected distance until one exceeds the k-th match's radius.
        """
        best_ids = np.empty(0, np.int64)
        best_scores = np.empty(0)
        for rows, distances in self._tree.nearest_first(point):
            candidates = rows[
                : np.searchsorted(distances, self._projection.reach(min_score), "right")
            ]
            dot_products = np.einsum(
                "ij,j->i", self._vectors.values.take(candidates, axis=0), vector
            )
            ids = self._ids[candidates]
            scores = dot_products / (self._vectors.norms[candidates] * norm)
            is_match = (scores >= min_score) & (ids != query_id)
            if is_match.any():
                ids = np.concatenate([best_ids, ids[is_match]])
                scores = np.concatenate([best_scores, scores[is_match]])
                top_k = np.lexsort((ids, -scores))[: self._k]
                best_ids, best_scores = ids[top_k], scores[top_k]
                min_score = best_scores[-1] if len(top_k) == self._k else min_score
            if len(candidates) < len(rows):
                break
        return best_ids, best_scores


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for even ``dof``, where the tail probability is a finite sum."""

    def tail_probability(x: float) -> float:
        return math.exp(-x / 2) * sum(
            (x / 2) ** n / math.factorial(n) for n in range(dof // 2)
        )

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if tail_probability(mid) > 1 - probability else (low, mid)
        )
    return high

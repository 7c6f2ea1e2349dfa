"""A kd-tree for incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyline.llm.kernels.ragged import lengths_to_offsets, concat_ranges

_INITIAL_BATCH_SIZE = 32


class KdCells:
    """The leaves of a kd-tree over ``points``, split at the median of the highest-variance axis.

    The leaves' bounding boxes, from ``low`` to ``high``, partition the entire space.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.members: list[np.ndarray] = []
        self._boxes: list[tuple[np.ndarray, np.ndarray]] = []
        unbounded = np.full(points.shape[1], np.inf)
        self._root = self._grow(
            points, np.arange(len(points)), -unbounded, unbounded, leaf_size
        )
        self.low, self.high = map(np.array, zip(*self._boxes))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        leaves = np.empty(len(points), np.int32)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaves[rows] = node
            elif len(rows):
                axis, split, left, right = node
                is_left = points[rows, axis] < split
                stack += [(left, rows[is_left]), (right, rows[~is_left])]
        return leaves

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return squared_norms(np.clip(point, self.low, self.high) - point)

    def _grow(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        leaf_size: int,
    ) -> int | tuple:
        if len(rows) <= leaf_size:
            self.members.append(rows)
            self._boxes.append((low, high))
            return len(self.members) - 1
        axis = int(points[rows].var(axis=0).argmax())
        mid = len(rows) // 2
        rows = rows[np.argpartition(points[rows, axis], mid)]
        split = points[rows[mid], axis]
        axis_mask = np.arange(len(low)) == axis
        left = self._grow(
            points, rows[:mid], low, np.where(axis_mask, split, high), leaf_size
        )
        right = self._grow(
            points, rows[mid:], np.where(axis_mask, split, low), high, leaf_size
        )
        return axis, split, left, right


class KdTree:
    """A ``KdCells`` index together with its points, stored contiguously by leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64) -> None:
        self._cells = KdCells(points, leaf_size)
        self._sizes = np.array([len(rows) for rows in self._cells.members])
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._rows = np.concatenate(self._cells.members)
        self._points = points[self._rows]

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances, nearest first, in growing batches.

        Leaves are visited nearest first, and a point is yielded once no unvisited leaf is closer.
        """
        leaf_distances = self._cells.gaps(point)
        unvisited = np.argsort(leaf_distances)
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        num_leaves, batch_size = 1, _INITIAL_BATCH_SIZE
        while len(unvisited):
            leaves = unvisited[:num_leaves]
            unvisited = unvisited[num_leaves:]
            num_leaves = 4 * num_leaves
            new_candidates = concat_ranges(self._starts[leaves], self._sizes[leaves])
            candidates = np.concatenate([candidates, new_candidates])
            new_distances = squared_norms(
                self._points.take(new_candidates, axis=0) - point
            )
            distances = np.concatenate([distances, new_distances])

            is_ready = distances <= (
                leaf_distances[unvisited[0]] if len(unvisited) else np.inf
            )
            ready = np.flatnonzero(is_ready)
            ready = ready[np.argsort(distances[ready])]
            while len(ready):
                batch = ready[:batch_size]
                ready = ready[batch_size:]
                batch_size += len(batch) // 2
                yield self._rows[candidates[batch]], distances[batch]
            candidates = candidates[~is_ready]
            distances = distances[~is_ready]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)

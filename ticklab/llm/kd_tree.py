"""A kd-tree for low-dimensional points. All distances are squared Euclidean distances."""

import math
from collections.abc import Iterator

import numpy as np

from ticklab.llm import ragged

_LEAF_SIZE = 64
_INITIAL_BATCH_SIZE = 16


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class KdTree:
    """Partitions all of space into boxes, splitting each at the median of its highest-variance axis.

    Node 1 is the root, and node ``n`` has the children ``2n`` and ``2n + 1``.
    """

    def __init__(self, points: np.ndarray, min_leaves: float) -> None:
        self.depth = math.ceil(math.log2(max(min_leaves, 1)))
        self.n_leaves = 1 << self.depth
        self._axis, self._cut = np.zeros(self.n_leaves, int), np.full(
            self.n_leaves, np.inf
        )
        self._high = np.full((2 * self.n_leaves, points.shape[1]), np.inf)
        self._low = -self._high
        points_by_node = {1: points}
        for node in range(1, self.n_leaves):
            subset = points_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            if len(subset):
                self._axis[node] = subset.var(axis=0).argmax()
                self._cut[node] = np.median(subset[:, self._axis[node]])
            axis, split = self._axis[node], self._cut[node]
            points_by_node[left], points_by_node[right] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
            self._low[[left, right]], self._high[[left, right]] = (
                self._low[node],
                self._high[node],
            )
            self._high[left, axis], self._low[right, axis] = (
                min(split, self._high[node, axis]),
                split,
            )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self._axis[node]] > self._cut[node])
        return node - self.n_leaves

    def leaves_within(
        self, point: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves within ``radius`` of a point, nearest first, and their distances."""
        nodes, distances = np.ones(1, int), np.zeros(1)
        for _ in range(self.depth):
            nodes = np.append(2 * nodes, 2 * nodes + 1)
            axis_deltas = np.maximum(
                self._low[nodes] - point, point - self._high[nodes]
            )
            distances = _squared_lengths(np.maximum(axis_deltas, 0))
            nodes = nodes[distances <= radius]
            distances = distances[distances <= radius]
        order = np.argsort(distances, kind="stable")
        return nodes[order] - self.n_leaves, distances[order]


class PointIndex:
    """Nearest-neighbour index that groups points by the leaves of a kd-tree built from them."""

    def __init__(self, points: np.ndarray) -> None:
        self._points = points
        self._tree = KdTree(points, len(points) / _LEAF_SIZE)
        leaf_ids = self._tree.leaf_of(points)
        self._by_leaf = np.argsort(leaf_ids, kind="stable")
        self._counts = np.bincount(leaf_ids, minlength=self._tree.n_leaves)
        self._offsets = ragged.offsets_from_lengths(self._counts)

    def nearest_first(
        self, point: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield the points within ``radius`` by increasing distance (Hjaltason and Samet, 1999).

        Row indices are yielded in growing batches, each with a lower bound on the distance of all
        later points. Leaves are scanned lazily as the caller iterates.
        """
        leaves, leaf_distances = self._tree.leaves_within(point, radius)
        pending, distances = np.zeros(0, int), np.zeros(0)
        n_visited, batch_size = 0, _INITIAL_BATCH_SIZE
        while len(next_leaves := leaves[n_visited : 2 * n_visited + 1]):
            n_visited += len(next_leaves)
            rows = self._by_leaf[
                ragged.concat_ranges(
                    self._offsets[next_leaves], self._counts[next_leaves]
                )
            ]
            pending = np.append(pending, rows)
            distances = np.append(
                distances, _squared_lengths(self._points.take(rows, 0) - point)
            )
            lower_bound = (
                leaf_distances[n_visited] if n_visited < len(leaves) else radius
            )
            ready = np.flatnonzero(distances <= lower_bound)
            ready = ready[np.argsort(distances[ready], kind="stable")]
            while len(ready) > batch_size:
                yield pending[ready[:batch_size]], distances[ready[batch_size]]
                ready = ready[batch_size:]
                batch_size = 2 * batch_size
            yield pending[ready], lower_bound
            pending = pending[distances > lower_bound]
            distances = distances[distances > lower_bound]

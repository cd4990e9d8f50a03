"""A balanced kd-tree with incremental nearest-neighbour search."""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tillcast.llm.buffers import concat_ranges

_LEAF_SIZE = 64


def compute_tree_order(points: np.ndarray) -> np.ndarray:
    """Return the point order ``KdTree`` expects, splitting each node along its widest axis."""
    order = np.arange(len(points))
    bounds = _leaf_bounds(len(points))
    leaves_per_node = len(bounds) - 1
    while leaves_per_node > 1:
        for start, end in pairwise(bounds[::leaves_per_node]):
            node_points = points[order[start:end]]
            split_axis = np.ptp(node_points, axis=0).argmax()
            order[start:end] = order[start:end][
                np.argsort(node_points[:, split_axis], kind="stable")
            ]
        leaves_per_node //= 2
    return order


class KdTree:
    """A kd-tree over points ordered by ``compute_tree_order``. Node n has children 2n, 2n + 1."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._bounds = _leaf_bounds(len(points))
        self._lows, self._highs = self._corners(np.minimum), self._corners(np.maximum)

    def nearest_first(
        self, query: np.ndarray, limit: float = np.inf
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of point indices and squared distances to ``query``, nearest first.

        Uses best-first search up to a squared distance of ``limit``. A point is yielded once no
        unvisited node can contain a closer one.
        """
        box_offsets = np.clip(query, self._lows, self._highs) - query
        box_distances = np.einsum("ij,ij->i", box_offsets, box_offsets).tolist()
        n_leaves = len(self._bounds) - 1
        sizes = np.diff(self._bounds)
        heap, batch_size = [(box_distances[1], 1)], 2
        indices = np.empty(0, np.int64)
        distances = np.empty(0)
        while heap:
            leaves = []
            while heap and len(leaves) < batch_size:
                _, node = heapq.heappop(heap)
                if node >= n_leaves:
                    leaves.append(node - n_leaves)
                    continue
                for child in (2 * node, 2 * node + 1):
                    if box_distances[child] <= limit:
                        heapq.heappush(heap, (box_distances[child], child))
            new_indices = concat_ranges(self._bounds[leaves], sizes[leaves])
            offsets = self._points[new_indices] - query
            indices = np.concatenate([indices, new_indices])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", offsets, offsets)]
            )
            is_ready = distances <= (heap[0][0] if heap else limit)
            ready = np.flatnonzero(is_ready)
            ready = ready[np.argsort(distances[ready])]
            yield indices[ready], distances[ready]
            indices = indices[~is_ready]
            distances = distances[~is_ready]
            batch_size = 2 * batch_size

    def _corners(self, reducer: np.ufunc) -> np.ndarray:
        levels = [reducer.reduceat(self._points, self._bounds[:-1])]
        while len(levels[0]) > 1:
            levels.insert(0, reducer(levels[0][::2], levels[0][1::2]))
        return np.concatenate([levels[0], *levels])


def _leaf_bounds(n_points: int) -> np.ndarray:
    n_leaves = 2 ** ((n_points - 1) // _LEAF_SIZE).bit_length()
    return np.arange(n_leaves + 1) * n_points // n_leaves

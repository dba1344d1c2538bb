"""A forest of random-projection trees over unit vectors."""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

_REFINEMENTS = 3


class RandomProjectionForest:
    """A forest of ``trees`` complete binary trees of equal ``depth``, fitted to a ``sample``.

    Each node projects its points onto the line through two randomly chosen ones, refined by a few 2-means
    iterations, and splits at the median. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.
    Leaf ids are consecutive across the whole forest.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int):
        self.trees = trees
        self.depth = depth
        self.width = 1 << depth
        self._normals = np.zeros((trees, self.width, sample.shape[1]))
        self._offsets = np.zeros((trees, self.width))
        rng = np.random.default_rng(seed)
        for tree in range(trees):
            points_by_node = {1: sample}
            for node in range(1, self.width):
                points = points_by_node.pop(node)
                if len(points) > 1:
                    self._normals[tree, node], self._offsets[tree, node] = (
                        _fit_split_hyperplane(points, rng)
                    )
                above = points @ self._normals[tree, node] > self._offsets[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[~above],
                    points[above],
                )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        nodes = np.ones((self.trees, len(vectors)), np.int64)
        for tree, node in enumerate(nodes):
            for _ in range(self.depth):
                node += node + (
                    np.einsum("ij,ij->i", vectors, self._normals[tree, node])
                    > self._offsets[tree, node]
                )
        return nodes.T + (np.arange(self.trees) - 1) * self.width

    def search(self, vector: np.ndarray) -> Iterator[int]:
        """Yield every leaf id in the forest, in best-first order.

        A single priority queue holds the unexplored branches of all trees. The cost of a branch is the sum
        of the squared distances from the vector to the hyperplanes that must be crossed to reach it.
        """
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            cost, tree, node = heappop(queue)
            while node < self.width:
                margin = float(
                    vector @ self._normals[tree, node] - self._offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * self.width


def _fit_split_hyperplane(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    first, second = points[rng.choice(len(points), 2, replace=False)]
    normal = first - second + rng.normal(scale=1e-6, size=len(first))
    for _ in range(_REFINEMENTS):
        projections = points @ normal
        above = projections > np.median(projections)
        if (
            above.any()
            and (
                centroid_diff := points[above].mean(axis=0)
                - points[~above].mean(axis=0)
            ).any()
        ):
            normal = centroid_diff
    normal /= np.linalg.norm(normal)
    # Offset the hyperplane slightly so that rounding errors do not decide which side the median point is on.
    return normal, float(np.median(points @ normal)) + 1e-9

"""A hierarchical k-means tree with best-bin-first search.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (2014).
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 10


class KMeansTree:
    """A k-means tree with depth-first node ids, so leaves with close ids are spatially close."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: float):
        self._splits: dict[int, tuple[np.ndarray, list[int]]] = {}
        self.size = 0
        rng = np.random.default_rng(0)
        stack = [(sample, [])]
        while stack:
            points, siblings = stack.pop()
            siblings.append(self.size)
            self.size += 1
            if len(points) <= leaf_size:
                continue
            num_clusters = min(branching, math.ceil(len(points) / leaf_size))
            centres, labels = _fit_kmeans(points, num_clusters, rng)
            if len(centres) > 1:
                self._splits[self.size - 1] = centres, (children := [])
                stack += [(points[labels == i], children) for i in range(len(centres))][
                    ::-1
                ]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centre at each level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node in self._splits and len(rows):
                centres, children = self._splits[node]
                labels = _find_nearest_centres(vectors[rows], centres)
                stack += [
                    (child, rows[labels == i]) for i, child in enumerate(children)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the node whose centre has the largest inner product."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node in self._splits:
                centres, children = self._splits[node]
                for branch in zip((-(centres @ query)).tolist(), children):
                    heapq.heappush(queue, branch)
            else:
                yield node


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return centres and labels. Empty clusters are dropped, so identical points get one centre."""
    centres = points[rng.choice(len(points), num_clusters, replace=False)]
    centres[-1] = points[np.square(points - centres[0]).sum(axis=1).argmax()]
    for _ in range(_LLOYD_ITERATIONS):
        _, labels = np.unique(
            _find_nearest_centres(points, centres), return_inverse=True
        )
        membership = labels == np.arange(labels.max() + 1)[:, None]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return centres, labels


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - np.square(centres).sum(axis=1) / 2).argmax(axis=1)

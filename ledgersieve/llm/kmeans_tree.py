"""A hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class Branch:
    """An internal node. Each child is either another branch or a leaf id."""

    centres: np.ndarray
    children: list["Branch | int"]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with leaves numbered depth-first, so leaves with nearby ids tend to be close in space."""

    root: Branch | int
    leaves: int

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Recursively split the sample with k-means until each cluster fits ``leaf_size`` or cannot be split."""
        rng, num_leaves = np.random.default_rng(0), 0

        def build_subtree(points: np.ndarray) -> Branch | int:
            nonlocal num_leaves
            if len(points) > leaf_size:
                centroids = _k_means(
                    points, min(branching, -(-2 * len(points) // leaf_size)), rng
                )
                non_empty, nearest = np.unique(
                    _distances(points, centroids).argmin(axis=1), return_inverse=True
                )
                if len(non_empty) > 1:
                    return Branch(
                        centroids[non_empty],
                        [
                            build_subtree(points[nearest == child])
                            for child in range(len(non_empty))
                        ],
                    )
            num_leaves += 1
            return num_leaves - 1

        return cls(build_subtree(sample), num_leaves)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by following the nearest centroid at each level."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, Branch):
                nearest = _distances(points[rows], node.centres).argmin(axis=1)
                stack += [
                    (node.children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaf_ids[rows] = node
        return leaf_ids

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order. The search descends to a leaf, adding skipped branches
        to a priority queue keyed by distance, then resumes from the nearest queued branch.
        """
        queue, push_count = [(0.0, 0, self.root)], 0
        while queue:
            node = heapq.heappop(queue)[2]
            while isinstance(node, Branch):
                distances = _distances(point, node.centres)
                nearest = distances.argmin()
                for child, distance in enumerate(distances.tolist()):
                    if child != nearest:
                        heapq.heappush(
                            queue,
                            (
                                distance,
                                push_count := push_count + 1,
                                node.children[child],
                            ),
                        )
                node = node.children[nearest]
            yield node


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, omitting each point's squared norm."""
    return np.einsum("ij,ij->i", centroids, centroids) - 2 * (points @ centroids.T)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[rng.permutation(len(unique_points))[:k]]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _distances(points, centroids).argmin(axis=1)
        membership = nearest == np.unique(nearest)[:, None]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids

"""The in-memory part of a posting-list index: balanced centroids and a graph for nearest-centroid search."""

import heapq

import numpy as np

from clickloom.llm.vectors import top_k_points

SPLIT_STEPS = 4
REFINING_STEPS = 2
GRAPH_DEGREE = 32


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's `k` nearest centroids (or all, if there are fewer), nearest first."""
    mean = centroids.mean(axis=0)
    centroids = centroids - mean
    return top_k_points(
        vectors - mean,
        centroids,
        min(k, len(centroids)),
        np.sum(centroids**2, axis=1) / 2,
    )


def fit_balanced_centroids(
    sample: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit at most `n_clusters` distinct centroids that split the sample into clusters of nearly equal size.

    The sample is bisected recursively by 2-means with fixed cluster sizes. A few iterations of standard k-means then
    refine the boundaries left by the early splits.
    """
    centroids = np.array(
        _fit_bisecting_kmeans(sample, min(n_clusters, len(sample)), rng)
    )
    for _ in range(REFINING_STEPS):
        _, labels, sizes = np.unique(
            find_nearest_centroids(sample, centroids, 1),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.column_stack(
            [np.bincount(labels.ravel(), values) / sizes for values in sample.T]
        )
    return centroids


class CentroidGraph:
    """Nearest-neighbour graph of centroids, with long-range edges so that searches can cross between clusters.

    Centroids are in bisection order, so index strides of 1, 2, 4 and so on reach increasingly distant regions.
    """

    def __init__(self, centroids: np.ndarray):
        self._centroids = centroids
        strides = 2 ** np.arange(len(centroids).bit_length())
        long_edges = (
            np.arange(len(centroids))[:, None] + np.r_[strides, -strides]
        ) % len(centroids)
        self._links = np.column_stack(
            [
                find_nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1),
                long_edges.astype(np.int32),
            ]
        )

    def search(
        self, query: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam_width` nearest centroids found by best-first search and their distances, nearest first."""
        visited = np.zeros(len(self._centroids), bool)
        frontier, nearest = [], []
        candidates = np.arange(0, len(self._centroids), GRAPH_DEGREE)
        while True:
            unvisited = np.unique(candidates[~visited[candidates]])
            visited[unvisited] = True
            for distance, node in zip(
                np.linalg.norm(self._centroids[unvisited] - query, axis=1).tolist(),
                unvisited.tolist(),
            ):
                if len(nearest) < beam_width or distance < -nearest[0][0]:
                    heapq.heappush(frontier, (distance, node))
                    (
                        heapq.heappush
                        if len(nearest) < beam_width
                        else heapq.heapreplace
                    )(nearest, (-distance, node))
            if not frontier or (
                len(nearest) == beam_width and frontier[0][0] > -nearest[0][0]
            ):
                neg_distances, nodes = zip(*sorted(nearest, reverse=True))
                return np.array(nodes), -np.array(neg_distances)
            candidates = self._links[heapq.heappop(frontier)[1]]


def _fit_bisecting_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if n_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(SPLIT_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _fit_bisecting_kmeans(left, n_clusters // 2, rng) + _fit_bisecting_kmeans(
        right, n_clusters - n_clusters // 2, rng
    )

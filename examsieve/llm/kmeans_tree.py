"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

LLOYD_ITERATIONS = 15


class KMeansTree:
    """Recursive k-means clustering of a sample into leaves of at most ``leaf_size`` vectors.

    Identical vectors cannot be split, so their leaf may be larger. Leaf ids are assigned depth
    first, so leaves with adjacent ids are close in the vector space.
    """

    def __init__(
        self, sample: np.ndarray, leaf_size: int, branching: int, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        self.dimension = sample.shape[1]
        self._children: dict[int, range] = {}
        self._leaf_at: dict[int, int] = {}
        centroids = [np.zeros(self.dimension)]
        radii = [0.0]
        stack = [(0, sample)]
        while stack:
            node, vectors = stack.pop()
            clusters = _run_kmeans(
                vectors, min(branching, math.ceil(len(vectors) / leaf_size)), rng
            )
            if len(clusters) < 2:
                self._leaf_at[node] = len(self._leaf_at)
                continue
            self._children[node] = range(len(centroids), len(centroids) + len(clusters))
            stack += zip(self._children[node], clusters)
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            # The maximum of n normal samples is about sqrt(2 ln n) std devs above their mean.
            radii += [
                np.sqrt(2 * np.log(len(cluster)) * cluster.var(axis=0).mean())
                for cluster in clusters
            ]
        self._centres = np.array(centroids)
        self._reach = np.array(radii)
        self.leaves = len(self._leaf_at)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, descending to the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node in self._leaf_at:
                leaf_ids[indices] = self._leaf_at[node]
            elif len(indices):
                children = self._children[node]
                assignments = _find_nearest_centroids(
                    vectors[indices], self._centres[children]
                )
                stack += [
                    (child, indices[assignments == i])
                    for i, child in enumerate(children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, prioritising branches by their estimated maximum inner product."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node in self._leaf_at:
                yield self._leaf_at[node]
                continue
            children = self._children[node]
            child_slice = slice(children.start, children.stop)
            scores = (
                self._centres[child_slice] @ query
                + query_norm * self._reach[child_slice]
            )
            for entry in zip((-scores).tolist(), children):
                heapq.heappush(queue, entry)


def _run_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to ``n_clusters`` clusters using Lloyd's algorithm with k-means++ seeding."""
    if n_clusters < 2:
        return [vectors]
    centroids = vectors[rng.integers(len(vectors), size=1)]
    min_sq_dists = np.full(len(vectors), np.inf)
    while len(centroids) < n_clusters:
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(vectors - centroids[-1]).sum(axis=1)
        )
        if not 0 < min_sq_dists.sum() < np.inf:
            break
        centroids = np.vstack(
            [centroids, rng.choice(vectors, p=min_sq_dists / min_sq_dists.sum())]
        )
    for _ in range(LLOYD_ITERATIONS):
        assignments = _find_nearest_centroids(vectors, centroids)
        cluster_masks = assignments == np.unique(assignments)[:, None]
        centroids = cluster_masks @ vectors / cluster_masks.sum(axis=1, keepdims=True)
    return [vectors[mask] for mask in cluster_masks]


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * (vectors @ centroids.T)).argmin(
        axis=1
    )

"""Balanced k-means centroids for a bounded sample of vectors, and a nearest-neighbour graph for searching them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallgrove.llm.arrays import positions_in_runs, run_start_mask

_BRANCHING_FACTOR = 32
_KMEANS_STEPS = 8
_GRAPH_DEGREE = 16
_BEAM_WIDTH = 12
# Limits on the size of a search's visited table and on the number of pairwise differences computed per batch.
_MAX_VISITED_CELLS = 1 << 23
_PAIR_BATCH_SIZE = 1 << 13


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices."""
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def fit_balanced_centroids(
    sample: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``n_centroids`` centroids with similar cluster sizes, keeping those of each branch contiguous.

    The sample is split by hierarchical k-means, and each cluster is allocated centroids in proportion to its size.
    """
    if n_centroids <= 1 or len(sample) <= 1:
        return sample.mean(axis=0, keepdims=True)
    n_clusters = min(
        len(sample),
        (
            n_centroids
            if n_centroids <= _BRANCHING_FACTOR
            else min(_BRANCHING_FACTOR, -(-n_centroids // _BRANCHING_FACTOR))
        ),
    )
    centroids = sample[rng.choice(len(sample), n_clusters, replace=False)]
    for _ in range(_KMEANS_STEPS):
        labels = squared_distances(sample, centroids).argmin(axis=1)
        clusters = [sample[labels == label] for label in np.unique(labels)]
        centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
    if len(clusters) == 1:
        return centroids
    quotas = np.diff(
        np.round(np.cumsum([0, *map(len, clusters)]) * n_centroids / len(sample))
    ).astype(int)
    return np.vstack(
        [
            fit_balanced_centroids(cluster, quota, rng)
            for cluster, quota in zip(clusters, quotas)
            if quota
        ]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph of centroids, with skip links at index offsets 1, 2, 4, ... to keep it connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph for the given centroids."""
        n_centroids = len(centroids)
        degree = min(_GRAPH_DEGREE + 1, n_centroids)
        blocks = (
            squared_distances(centroids[start : start + 256], centroids)
            for start in range(0, n_centroids, 256)
        )
        nearest = np.vstack(
            [
                np.argpartition(block, degree - 1, axis=1)[:, :degree].copy()
                for block in blocks
            ]
        )
        skip_links = (
            np.arange(n_centroids)[:, None] + 2 ** np.arange(n_centroids.bit_length())
        ) % n_centroids
        return cls(centroids, np.hstack([nearest, skip_links]))

    @property
    def batch_rows(self) -> int:
        """The recommended number of vectors per :meth:`search` call."""
        return max(1, min(1024, _MAX_VISITED_CELLS // len(self.centroids)))

    def search(
        self, vectors: np.ndarray, ratio: float, beam_width: int = _BEAM_WIDTH
    ) -> tuple[np.ndarray, ...]:
        """Find each vector's ``beam_width`` nearest centroids and all within ``ratio`` times the minimum squared distance.

        Returns row indices, centroid indices and squared distances, sorted by row and then distance. The beam search
        is vectorized over all rows: each step visits the neighbours of new candidates, until no new centroid qualifies.
        """
        n_centroids = len(self.centroids)
        entry_points = np.unique(
            np.linspace(0, n_centroids - 1, _GRAPH_DEGREE).astype(np.int64)
        )
        is_visited = np.zeros(len(vectors) * n_centroids, bool)
        candidates = np.zeros(0, np.int64)
        distances = np.zeros(0, np.float32)
        frontier = (
            np.arange(len(vectors))[:, None] * n_centroids + entry_points
        ).ravel()
        while len(frontier):
            is_visited[frontier] = True
            n_previous = len(candidates)
            candidates = np.concatenate([candidates, frontier])
            distances = np.concatenate(
                [distances, self.distances(vectors, *np.divmod(frontier, n_centroids))]
            )
            # Non-negative floats sort in the same order as their bit patterns, so row and distance fit one integer key.
            order = np.argsort(
                (candidates // n_centroids) << 32 | distances.view(np.int32),
                kind="stable",
            )
            rows = candidates[order] // n_centroids
            sorted_distances = distances[order]
            is_within_ratio = (
                sorted_distances <= ratio * sorted_distances[run_start_mask(rows)][rows]
            )
            order = order[
                is_within_ratio
                | (positions_in_runs(rows) < max(beam_width, _BEAM_WIDTH))
            ]
            candidates = candidates[order]
            distances = distances[order]
            rows, new_centroids = np.divmod(
                candidates[order >= n_previous], n_centroids
            )
            neighbours = (
                rows[:, None] * n_centroids + self.links[new_centroids]
            ).ravel()
            neighbours = np.sort(neighbours[~is_visited[neighbours]])
            frontier = neighbours[run_start_mask(neighbours)]
        return *np.divmod(candidates, n_centroids), distances

    def distances(
        self, vectors: np.ndarray, row_indices: np.ndarray, centroid_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the squared distance for each (row, centroid) pair."""
        result = np.empty(len(row_indices), np.float32)
        for start in range(0, len(row_indices), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            differences = (
                vectors[row_indices[batch]] - self.centroids[centroid_indices[batch]]
            )
            result[batch] = np.einsum("ij,ij->i", differences, differences)
        return result

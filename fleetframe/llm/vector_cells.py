"""Cluster unit vectors into a large number of cells using two small codebooks.

A cell's centre is a coarse centroid plus a fine centroid fitted to the residuals, so two codebooks of k entries
give k * k cells (Chen et al., "Approximate Nearest Neighbor Search by Residual Vector Quantization", 2010).
"""

from typing import NamedTuple

import numpy as np

_ITERATIONS = 8
_SAMPLES_PER_CENTROID = 8
_BATCH_ROWS = 512


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _fit_k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[
        np.random.default_rng(n_clusters).choice(len(points), n_clusters, replace=False)
    ]
    for _ in range(_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=n_clusters)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def deduplicate_vectors(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Drop vectors whose cosine similarity to any earlier vector is at least ``threshold``.

    Otherwise k-means would assign many centroids to a large group of near duplicates, splitting the pairs being
    searched for across cells.
    """
    vectors_f32 = vectors.astype(np.float32)
    duplicate_masks = []
    for start in range(0, len(vectors_f32), _BATCH_ROWS):
        similarities = (
            vectors_f32[start : start + _BATCH_ROWS]
            @ vectors_f32[: start + _BATCH_ROWS].T
        )
        duplicate_masks.append(
            np.tril(similarities >= threshold, start - 1).any(axis=1)
        )
    return vectors[~np.concatenate(duplicate_masks)]


class Cells(NamedTuple):
    coarse: np.ndarray
    fine: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> "Cells":
        """Fit codebooks for approximately ``n_cells`` cells, or as many as the sample size supports."""
        n_coarse = min(
            int(np.ceil(n_cells**0.5)), max(len(sample) // _SAMPLES_PER_CENTROID, 1)
        )
        coarse = _fit_k_means(sample, n_coarse)
        residuals = sample - coarse[_find_nearest_centroids(sample, coarse)]
        return cls(
            coarse, _fit_k_means(residuals, min(-(-n_cells // n_coarse), n_coarse))
        )

    def nearest(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells, sorted by id, probing only its nearest coarse centroids."""
        coarse_half_sq_norms, fine_half_sq_norms = (
            (codebook**2).sum(axis=1) / 2 for codebook in self
        )
        fine_costs = self.coarse @ self.fine.T + fine_half_sq_norms
        cell_ids = []
        for batch in np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1):
            rows = np.arange(len(batch))[:, None]
            coarse_scores = batch @ self.coarse.T - coarse_half_sq_norms
            top_coarse = np.argsort(-coarse_scores, axis=1)[:, :n_probes]
            scores = (
                coarse_scores[rows, top_coarse, None]
                + (batch @ self.fine.T)[:, None]
                - fine_costs[top_coarse]
            )
            scores = scores.reshape(len(batch), -1)
            top_k = np.argpartition(
                -scores, min(n_probes, scores.shape[1]) - 1, axis=1
            )[:, :n_probes]
            cell_ids.append(
                top_coarse[rows, top_k // len(self.fine)] * len(self.fine)
                + top_k % len(self.fine)
            )
        return np.sort(np.concatenate(cell_ids), axis=1)

"""Group unit vectors into cliques of near duplicates, avoiding pairwise comparisons within large clusters.

Angles satisfy the triangle inequality, so two vectors within half the threshold angle of the same centre are within
the threshold of each other. Such a ball is called a *core*, and a member's degree within it follows from its size.
"""

from typing import NamedTuple

import numpy as np

from fleetframe.llm.vector_cells import deduplicate_vectors

NO_CORE = -1

_EPSILON = 1e-9
_BATCH_ROWS = 512


class Cores(NamedTuple):
    """Unit-length ``centres`` and the minimum cosine similarity to a centre required for membership."""

    centres: np.ndarray
    least_cosine: float

    @classmethod
    def around(cls, seeds: np.ndarray, sample: np.ndarray, threshold: float) -> "Cores":
        """Build one core per deduplicated seed, centred on the mean of the seed and its sampled near duplicates."""
        centres = deduplicate_vectors(seeds, threshold) if len(seeds) else seeds.copy()
        for centre in centres:
            centre += sample[sample @ centre >= threshold].sum(axis=0)
        return cls(
            centres / np.linalg.norm(centres, axis=1, keepdims=True),
            ((1 + threshold) / 2) ** 0.5 + _EPSILON,
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first core that contains each vector, or ``NO_CORE``."""
        if not len(self.centres):
            return np.full(len(vectors), NO_CORE)
        batches = np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)
        membership_masks = (
            batch @ self.centres.T >= self.least_cosine for batch in batches
        )
        return np.concatenate(
            [
                np.where(mask.any(axis=1), mask.argmax(axis=1), NO_CORE)
                for mask in membership_masks
            ]
        )

    def collapsed(self, vectors: np.ndarray) -> np.ndarray:
        """Return the vectors with each core's members replaced by its centre."""
        return np.vstack((vectors[self.of(vectors) == NO_CORE], self.centres))

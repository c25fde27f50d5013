"""p-stable LSH (Datar et al., 2004) with query-directed multi-probing (Lv et al., 2007).

Each hash function projects a vector onto a Gaussian direction and quantizes the result into slots.
A table's bucket is the combination of its functions' slots. A neighbour outside the query's bucket
most likely lies just across the slot boundaries closest to the query.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

SLOT_STEPS = np.array([0, -1, 1])
# Slot width as a multiple of the typical distance between neighbours.
SLOT_DISTANCES = 4.0
MIN_DISTANCE = 1e-3
MAX_HASH_FUNCTIONS = 24


@dataclass(frozen=True)
class StableHash:
    """LSH parameters indexed by table and function, and the number of buckets to probe per table.

    A bucket key is the dot product of its slots with random ``strides``, so the key of an adjacent
    bucket can be computed with a single addition.
    """

    directions: np.ndarray
    offsets: np.ndarray
    strides: np.ndarray
    n_probes: int = 1

    @classmethod
    def draw(
        cls, n_tables: int, n_functions: int, dimension: int, width: float = 1.0
    ) -> Self:
        rng = np.random.default_rng(n_functions)
        shape = (n_tables, n_functions)
        directions = rng.normal(size=(dimension, *shape)) / width
        return cls(directions, rng.random(shape), rng.integers(1 << 62, size=shape))

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys per vector and table: the exact bucket, then perturbations by cost.

        A perturbation's cost is the sum of squared distances to the boundaries it crosses, so the
        most likely buckets come first. Only the lowest-cost partial perturbations can lead to the
        lowest-cost complete ones, so candidates are pruned to ``n_probes`` at each step.
        """
        slots, fractions = np.divmod(
            np.tensordot(vectors, self.directions, 1) + self.offsets, 1
        )
        keys = (slots.astype(np.int64) * self.strides).sum(axis=2, keepdims=True)
        if self.n_probes == 1:
            return keys
        costs, shape = np.zeros(keys.shape), (*keys.shape[:2], -1)
        for fraction, strides in zip(np.moveaxis(fractions, 2, 0), self.strides.T):
            boundary_distances = np.stack(
                [np.zeros_like(fraction), fraction, 1 - fraction], axis=2
            )
            costs = (costs[:, :, None] + boundary_distances[..., None] ** 2).reshape(
                shape
            )
            keys = (
                keys[:, :, None] + np.outer(strides, SLOT_STEPS)[..., None]
            ).reshape(shape)
            top_indices = np.argsort(costs, kind="stable")[..., : self.n_probes]
            costs, keys = (
                np.take_along_axis(arr, top_indices, axis=2) for arr in (costs, keys)
            )
        return keys

    def without_probing(self) -> Self:
        return replace(self, n_probes=1)


def tune_hash(
    queries: np.ndarray,
    neighbours: np.ndarray,
    n_tables: int,
    max_probes: int,
    target_recall: float,
) -> StableHash:
    """Return the most selective hash, with the fewest probes, that reaches ``target_recall``.

    Recall is measured on the given query-neighbour pairs. Falls back to a single bucket for all
    vectors if there are no pairs or no hash reaches the target.
    """
    dimension = queries.shape[1]
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    distances = np.linalg.norm(queries - neighbours, axis=1)
    for n_functions in range(MAX_HASH_FUNCTIONS if len(queries) else 0, 0, -1):
        width = SLOT_DISTANCES * max(np.quantile(distances, 0.9), MIN_DISTANCE)
        hasher = StableHash.draw(n_tables, n_functions, dimension, width)
        probed_keys = replace(hasher, n_probes=max_probes).probes(unique_queries)[
            query_indices
        ]
        is_hit = (probed_keys == hasher.probes(neighbours)).any(axis=1)
        recall_curve = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
        if recall_curve[-1] >= target_recall:
            return replace(
                hasher, n_probes=int(np.searchsorted(recall_curve, target_recall)) + 1
            )
    return StableHash.draw(1, 0, dimension)

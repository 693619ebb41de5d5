"""Multi-probe locality-sensitive hashing (LSH) with 2-stable projections (Datar et al., 2004; Lv et al., 2007).

Each hash table quantizes several random Gaussian projections into equal-width slots; a point's bucket is its tuple
of slots. A near neighbor outside the query's bucket most likely lies just across the slot boundaries closest to the
query. Queries therefore also probe perturbed buckets, in ascending order of the sum of squared distances to the
crossed boundaries.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from emberline.llm import batches


def perturbation_sets(n_lines: int, n_sets: int) -> np.ndarray:
    """Return the most likely perturbation sets as 0/1 rows over a query's slot boundaries, ordered nearest first.

    Boundaries ``i`` and ``2 * n_lines - 1 - i`` are opposite sides of the same slot, so no set contains both.
    """
    n_boundaries = 2 * n_lines
    expected_costs = (np.arange(1, n_boundaries + 1) / (n_boundaries + 1)) ** 2
    selected, heap = [()], [(expected_costs[0], (0,))]
    while heap and len(selected) < n_sets:
        _, boundaries = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in boundaries for boundary in boundaries
        ):
            selected.append(boundaries)
        if boundaries[-1] + 1 < n_boundaries:
            for prefix in (boundaries[:-1], boundaries):
                successor = (*prefix, boundaries[-1] + 1)
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in boundaries for boundary in range(n_boundaries)]
            for boundaries in selected
        ],
        np.uint64,
    )


@dataclass(frozen=True)
class HashFamily:
    """Random projections for all hash tables.

    A bucket key is a random 64-bit linear combination of slot indices, so moving to an adjacent slot adds a fixed delta.
    """

    directions: np.ndarray
    shifts: np.ndarray
    steps: np.ndarray
    perturbations: np.ndarray
    n_probes: int
    width: float = 1.0

    @classmethod
    def draw(
        cls, dimensions: int, n_tables: int, n_lines: int, n_probes: int, seed: int
    ) -> "HashFamily":
        """Sample a hash family with ``n_lines`` projections per table and ``n_probes`` total probes per query."""
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_lines)
        steps = rng.integers(2**64, size=shape, dtype=np.uint64)
        # Generate twice the per-table probe budget as candidates; each query selects the best across all tables.
        perturbations = perturbation_sets(n_lines, -(-2 * n_probes // n_tables))
        shifts = rng.uniform(2**20, 2**21, shape)
        return cls(
            rng.normal(size=(dimensions, *shape)),
            shifts,
            steps,
            perturbations,
            n_probes,
        )

    def _cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's bucket key per table and its fractional offset within the slot of each projection."""
        slot_offsets, slots = np.modf(
            np.tensordot(points, self.directions, 1) / self.width + self.shifts
        )
        return (slots.astype(np.uint64) * self.steps).sum(axis=-1), slot_offsets

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket key of each point in each table."""
        return self._cells(points)[0]

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, most likely first."""
        keys, slot_offsets = self._cells(queries)
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=-1)
        boundary_order = distances.argsort(axis=-1)
        costs = (
            np.take_along_axis(distances, boundary_order, -1) ** 2
            @ self.perturbations.T
        )
        key_deltas = np.take_along_axis(
            np.concatenate([-self.steps, self.steps], axis=-1)[None], boundary_order, -1
        )
        candidate_keys = keys[..., None] + key_deltas @ self.perturbations.T
        top_indices = costs.reshape(len(queries), -1).argsort(axis=-1, kind="stable")[
            :, : self.n_probes
        ]
        return np.take_along_axis(
            candidate_keys.reshape(len(queries), -1), top_indices, -1
        )


class HashTables:
    """Index from bucket key to the rows of one shard, combined across all hash tables."""

    def __init__(self, keys: np.ndarray):
        self._n_rows, n_tables = keys.shape
        order = keys.ravel().argsort()
        self._keys = keys.ravel()[order]
        self._rows = order // n_tables

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any probed bucket. Buckets are never truncated."""
        probes = np.sort(probes)
        starts = self._keys.searchsorted(probes)
        mask = np.zeros(self._n_rows, bool)
        mask[
            self._rows[
                batches.concat_ranges(
                    starts, self._keys.searchsorted(probes, "right") - starts
                )
            ]
        ] = True
        return mask

"""Random projection forest for approximate maximum inner product search.

Vectors are augmented with one coordinate so that they all have the same norm (Bachrach et al., 2014), which
reduces the problem to nearest neighbour search. Nodes on the same level of a tree share a projection direction
and store only their own threshold (Hyvönen et al., 2016), so even a deep forest uses little memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import Self

import numpy as np

# Nodes with fewer sample rows than this fall back to the median of the whole sample.
_MIN_ROWS_FOR_MEDIAN = 16


@dataclass(frozen=True)
class RandomProjectionForest:
    # Indexed by (tree, level, coordinate).
    directions: np.ndarray
    # Indexed by (tree, node). The root is node 1, and the children of node n are 2n and 2n + 1.
    thresholds: np.ndarray
    # Maximum L2 norm of the indexed vectors.
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> Self:
        directions = _random_directions(
            trees * depth, sample.shape[1] + 1, seed
        ).reshape(trees, depth, -1)
        thresholds = np.zeros((trees, 1 << depth), np.float32)
        augmented = _lift_to_unit_sphere(sample, radius)
        for tree in range(trees):
            nodes = np.ones(len(sample), np.int64)
            for level, projections in enumerate(directions[tree] @ augmented.T):
                thresholds[tree, 1 << level : 2 << level] = np.median(projections)
                for node in np.flatnonzero(np.bincount(nodes) >= _MIN_ROWS_FOR_MEDIAN):
                    thresholds[tree, node] = np.median(projections[nodes == node])
                nodes = 2 * nodes + (projections > thresholds[tree, nodes])
        return cls(directions, thresholds, radius)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in every tree. Leaf IDs are unique across the forest."""
        num_trees, num_leaves = self.thresholds.shape
        augmented = _lift_to_unit_sphere(vectors, self.radius)
        nodes = np.ones((len(vectors), num_trees), np.int64)
        for directions in self.directions.swapaxes(0, 1):
            nodes = 2 * nodes + (
                augmented @ directions.T > self.thresholds[np.arange(num_trees), nodes]
            )
        return nodes + num_leaves * (np.arange(num_trees) - 1)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order.

        Unexplored branches from all trees share one priority queue, ordered by the sum of squared distances
        from the query to the splitting hyperplanes that separate it from the branch.
        """
        num_trees, num_leaves = self.thresholds.shape
        projections = (
            self.directions[..., :-1] @ (query / np.linalg.norm(query))
        ).tolist()
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            while node < num_leaves:
                margin = projections[tree][
                    node.bit_length() - 1
                ] - self.thresholds.item(tree, node)
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + num_leaves * (tree - 1)


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
    )


def _random_directions(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate random unit vectors, orthogonal within each block of up to `dimensions` vectors."""
    rng = np.random.default_rng(seed)
    block_size = min(count, dimensions)
    bases = [
        np.linalg.qr(rng.normal(size=(dimensions, block_size)))[0].T
        for _ in range(0, count, block_size)
    ]
    return np.concatenate(bases)[:count]

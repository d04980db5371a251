"""A forest of random-projection spill trees (Liu et al., 2004) over unit vectors.

Each node splits along a random direction derived from the seed, so tasks can find a vector's leaves
without a stored index. Vectors near a split boundary are assigned to both children.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist
from typing import Self

import numpy as np

# The spill margin, as a fraction of the distance between two vectors at the similarity threshold.
_SPILL_FACTOR = 0.3
_DIRECTIONS_PER_LEVEL = 64


@dataclass(frozen=True)
class ProjectionForest:
    """Spill trees of equal ``depth``; projections within ``margin`` of zero go to both children."""

    trees: int
    depth: int
    margin: float
    seed: int = 0

    @classmethod
    def sized(
        cls, num_vectors: int, threshold: float, leaf_size: int, miss_rate: float
    ) -> Self:
        """Create a forest with about ``leaf_size`` rows per leaf and enough trees for that depth.

        The probability that two vectors with cosine similarity ``threshold`` share no leaf is at
        most about ``miss_rate``, regardless of the other vectors. It is far lower for closer pairs.
        """
        normal = NormalDist()
        distance = math.sqrt(2 - 2 * threshold)
        margin = _SPILL_FACTOR * distance
        reduction_factor = 1 / normal.cdf(margin)
        depth = max(
            1, math.ceil(math.log(max(num_vectors, 1) / leaf_size, reduction_factor))
        )
        # A split separates a pair if their projections fall on opposite sides of the spill region.
        excess = (
            2
            * distance
            * (
                normal.pdf(2 * _SPILL_FACTOR)
                - 2 * _SPILL_FACTOR * normal.cdf(-2 * _SPILL_FACTOR)
            )
        )
        separation_prob = excess * normal.pdf(0) / math.sqrt((1 + threshold) / 2)
        num_trees = math.ceil(math.log(miss_rate, 1 - (1 - separation_prob) ** depth))
        return cls(num_trees, depth, margin)

    def place(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to leaves, returning the row index and leaf id of each assignment.

        A leaf id consists of the tree index followed by one bit per level.
        """
        assignments = []
        for tree in range(self.trees):
            rng = np.random.default_rng([self.seed, tree])
            rows = np.arange(len(unit_vectors))
            nodes = np.full(len(unit_vectors), tree)
            for _ in range(self.depth):
                directions = rng.standard_normal(
                    (_DIRECTIONS_PER_LEVEL, unit_vectors.shape[1])
                )
                projections = np.vecdot(
                    unit_vectors[rows], directions[nodes % _DIRECTIONS_PER_LEVEL]
                )
                left_mask = projections <= self.margin
                right_mask = projections > -self.margin
                rows = np.concatenate([rows[left_mask], rows[right_mask]])
                nodes = np.concatenate(
                    [2 * nodes[left_mask], 2 * nodes[right_mask] + 1]
                )
            assignments.append((rows, nodes))
        return tuple(map(np.concatenate, zip(*assignments)))

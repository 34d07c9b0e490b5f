"""A forest of random-projection trees over unit vectors (Dasgupta and Freund, 2008)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_REFINEMENT_ITERATIONS = 3
_SAMPLE_PER_NODE = 16


def _find_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a random unit direction, iteratively refined to better separate the two sides of its split."""
    direction = rng.standard_normal(points.shape[1])
    centred = points - points.mean(axis=0) if len(points) else points
    for _ in range(_REFINEMENT_ITERATIONS):
        refined = np.sign(centred @ direction) @ centred
        direction = refined if np.linalg.norm(refined) > 1e-9 else direction
    return direction / np.linalg.norm(direction)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of hyperplanes. Node 1 is the root, and node n has children 2n and 2n + 1.

    Each node in the upper levels has its own hyperplane. At levels too deep to fit from the sample, all
    nodes of a level share one random direction and split at the median of their deepest sampled ancestor.
    Trees can therefore be as deep as any table needs, while their size is bounded by the sample size.

    Leaf ids are unique across the forest.
    """

    normals: np.ndarray
    offsets: np.ndarray
    deep_normals: np.ndarray
    deep_offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
        """Fit a forest in which each hyperplane splits its node's sample points at the median."""
        rng = np.random.default_rng(seed)
        sampled_depth = min(
            depth, max(len(sample) // _SAMPLE_PER_NODE - 1, 0).bit_length()
        )
        width = 1 << sampled_depth
        deep_levels = depth - sampled_depth
        normals = np.zeros((trees, width, sample.shape[1]))
        offsets = np.zeros((trees, width))
        deep_normals = rng.standard_normal((trees, deep_levels, sample.shape[1]))
        deep_normals /= np.linalg.norm(deep_normals, axis=2, keepdims=True)
        deep_offsets = np.zeros((trees, width, deep_levels))
        for tree in range(trees):
            points_by_node = {1: sample}
            for node in range(1, width):
                points = points_by_node.pop(node)
                normals[tree, node] = _find_split_direction(points, rng)
                projections = points @ normals[tree, node]
                offsets[tree, node] = np.median(projections) if len(points) else 0
                is_above = projections > offsets[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[~is_above],
                    points[is_above],
                )
            for node, points in points_by_node.items():
                if deep_levels and len(points):
                    deep_offsets[tree, node - width] = np.median(
                        points @ deep_normals[tree].T, axis=0
                    )
        return cls(normals, offsets, deep_normals, deep_offsets)

    @property
    def trees(self) -> int:
        return len(self.normals)

    @cached_property
    def depth(self) -> int:
        return self._sampled_depth + self.deep_normals.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        nodes = np.ones((self.trees, len(vectors)), np.int64)
        for tree, current_nodes in enumerate(nodes):
            for level in range(self.depth):
                current_nodes += current_nodes + (
                    self._margins(vectors, tree, level, current_nodes) > 0
                )
        return nodes.T + ((np.arange(self.trees) - 1) << self.depth)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue across all trees.

        A branch's priority is the sum of the squared distances to the hyperplanes crossed to reach it.
        """
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, self.depth):
                margin = float(self._margins(query, tree, level, node))
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield ((tree - 1) << self.depth) + node

    @cached_property
    def _sampled_depth(self) -> int:
        return self.offsets.shape[1].bit_length() - 1

    def _margins(
        self, vectors: np.ndarray, tree: int, level: int, nodes: np.ndarray | int
    ) -> np.ndarray:
        """Return each vector's signed distance from its node's hyperplane."""
        if (deep_level := level - self._sampled_depth) < 0:
            return (
                np.vecdot(vectors, self.normals[tree, nodes])
                - self.offsets[tree, nodes]
            )
        ancestors = (nodes >> deep_level) - self.offsets.shape[1]
        return (
            np.vecdot(vectors, self.deep_normals[tree, deep_level])
            - self.deep_offsets[tree, ancestors, deep_level]
        )

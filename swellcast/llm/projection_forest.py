"""Random-projection forest for approximate nearest-neighbour search within one task."""

import heapq
import math

import numpy as np


class ProjectionForest:
    """An index of balanced random-projection trees.

    Each node projects its vectors onto the line through two random ones and splits at the median.
    Nodes use 1-based binary heap indexing, so the children of ``n`` are ``2n`` and ``2n + 1``.
    Splitting by rank bounds the leaf size even when there are duplicate vectors.
    """

    def __init__(
        self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> None:
        num_vectors, dimensions = vectors.shape
        depth = max(0, math.ceil(math.log2(num_vectors / leaf_size)))
        self._leaves = 1 << depth
        self._bounds = _even_split_offsets(num_vectors, self._leaves).tolist()
        self._normals = np.zeros((trees, self._leaves, dimensions))
        self._offsets = np.zeros((trees, self._leaves))
        rng = np.random.default_rng(seed)
        self._members = [self._grow(tree, vectors, depth, rng) for tree in range(trees)]

    def _grow(
        self, tree: int, vectors: np.ndarray, depth: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Build one tree's hyperplanes and return the vector indices, ordered by leaf."""
        indices = np.arange(len(vectors))
        for level in range(depth):
            bounds = _even_split_offsets(len(vectors), 1 << level)
            sizes = np.diff(bounds)
            first = rng.integers(0, sizes)
            second = (first + rng.integers(1, np.maximum(sizes, 2))) % sizes
            normals = (
                vectors[indices[bounds[:-1] + first]]
                - vectors[indices[bounds[:-1] + second]]
            )
            normals /= np.linalg.norm(normals, axis=1, keepdims=True).clip(
                np.finfo(float).tiny
            )
            node_ids = np.repeat(np.arange(1 << level), sizes)
            projections = np.einsum("ij,ij->i", vectors[indices], normals[node_ids])
            order = np.lexsort((projections, node_ids))
            indices = indices[order]
            projections = projections[order]
            midpoints = _even_split_offsets(len(vectors), 2 << level)[1::2]
            level_nodes = slice(1 << level, 2 << level)
            self._normals[tree, level_nodes] = normals
            self._offsets[tree, level_nodes] = (
                projections[midpoints - 1] + projections[midpoints]
            ) / 2
        return indices

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return the indices of at least ``min_candidates`` vectors, or all if there are fewer.

        Leaves are searched best-first, with one priority queue for the unvisited branches of all
        trees. A branch's cost is the sum of the squared distances from the query to the hyperplanes
        that separate it from that branch.
        """
        margins = (self._normals @ query - self._offsets).tolist()
        queue = [(0.0, 1, tree) for tree in range(len(self._members))]
        seen = np.zeros(len(self._members[0]), bool)
        remaining = min(min_candidates, len(seen))
        while remaining > 0:
            cost, node, tree = heapq.heappop(queue)
            while node < self._leaves:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, node ^ 1, tree))
            leaf = node - self._leaves
            indices = self._members[tree][self._bounds[leaf] : self._bounds[leaf + 1]]
            remaining -= len(indices) - np.count_nonzero(seen[indices])
            seen[indices] = True
        return np.flatnonzero(seen)


def _even_split_offsets(count: int, num_splits: int) -> np.ndarray:
    return np.arange(num_splits + 1) * count // num_splits

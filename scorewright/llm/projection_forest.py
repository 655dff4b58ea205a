"""A forest of random-projection trees over one shard of vectors (Dasgupta and Freund, 2008).

An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to
angular search (Bachrach et al., 2014). Each node splits its points at their median along the line
through two of them. The trees are therefore complete, and node n has children 2n and 2n + 1.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import islice

import numpy as np

from scorewright.llm import arrays

_CALIBRATION_NEIGHBOURS = 2000


@dataclass(frozen=True)
class Forest:
    """A random-projection forest over deduplicated vectors.

    The ids of ``points[i]`` are ``ids[id_bounds[i]:id_bounds[i + 1]]``.
    """

    points: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    leaf_budget: int

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        seed: int,
    ) -> Forest:
        """Build a forest over ``vectors``. Until it is calibrated, a search visits every leaf."""
        points, point_idx = np.unique(vectors, axis=0, return_inverse=True)
        point_idx, ids = np.unique(np.column_stack([point_idx, ids]), axis=0).T
        scaled = _scale_to_unit_ball(points)
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        unit_vectors = np.column_stack([scaled, extra_coord])
        depth = ((len(points) - 1) // leaf_size).bit_length()
        rng = np.random.default_rng(seed)
        trees = [_grow_tree(unit_vectors, depth, rng) for _ in range(num_trees)]
        normals, thresholds, leaves = map(np.stack, zip(*trees))
        id_bounds = arrays.offsets(np.bincount(point_idx))
        return cls(
            points, ids, id_bounds, normals, thresholds, leaves, num_trees << depth
        )

    def calibrated(self, count: int, recall: float, seed: int) -> Forest:
        """Return a copy whose leaf budget just reaches ``recall`` on the top ``count`` neighbours.

        Indexed points are sampled as queries until brute force has produced 2000 true neighbours.
        """
        count = min(count, len(self.points) - 1)
        leaves_needed = []
        query_indices = np.random.default_rng(seed).permutation(len(self.points))
        for query_idx in (
            query_indices[: -(-_CALIBRATION_NEIGHBOURS // count)] if count else []
        ):
            scores = self._coarse @ _normalize(self.points[query_idx])
            scores[query_idx] = -np.inf
            missing = np.zeros(len(scores), bool)
            missing[np.argpartition(-scores, count)[:count]] = True
            target_hits = len(leaves_needed) + count
            for num_visited, leaf in enumerate(
                self._leaves_by_promise(self.points[query_idx]), 1
            ):
                if len(hits := leaf[missing.take(leaf)]):
                    leaves_needed += [num_visited] * len(set(hits))
                    missing[hits] = False
                if len(leaves_needed) == target_hits:
                    break
        budget = np.quantile(leaves_needed or [1], recall, method="higher")
        return replace(self, leaf_budget=int(max(budget, len(self.leaves))))

    def search(self, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` ids and exact scores from the highest-priority leaves."""
        leaves = self._leaves_by_promise(query)
        seen = np.zeros(len(self.points), bool)
        seen[np.concatenate(list(islice(leaves, int(self.leaf_budget))))] = True
        while np.count_nonzero(seen) < min(count, len(seen)):
            seen[next(leaves)] = True
        return self.rerank(query, np.flatnonzero(seen), count)

    def rerank(
        self, query: np.ndarray, candidates: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` ids and scores among ``candidates``, breaking ties by lower id.

        A float32 pass first prunes points that miss the cutoff by more than its error bound.
        """
        if len(candidates) > count:
            approx_scores = self._coarse.take(candidates, axis=0) @ _normalize(query)
            error_bound = (len(query) + 2) * np.finfo(np.float32).eps
            candidates = candidates[
                approx_scores
                >= np.partition(approx_scores, -count)[-count] - 2 * error_bound
            ]
        # Unlike a matrix product, cumsum rounds a score the same way regardless of row position.
        scores = np.cumsum(self.points[candidates] * query, axis=1)[:, -1]
        id_starts = self.id_bounds[candidates]
        candidate_idx, id_offsets = arrays.expand_counts(
            np.minimum(self.id_bounds[candidates + 1] - id_starts, count)
        )
        ids = self.ids[id_starts[candidate_idx] + id_offsets]
        scores = scores[candidate_idx]
        order = np.lexsort([ids, -scores])[:count]
        return ids[order], scores[order]

    def _leaves_by_promise(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaves in best-first order from a priority queue shared by all trees.

        A node's cost is the sum of the squared margins of the splits crossed to reach it.
        """
        unit_query = _normalize(query)
        first_leaf = self.leaves.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(self.leaves))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            normals = self.normals[tree]
            while node < first_leaf:
                margin = float(normals[node].dot(unit_query)) - self.thresholds.item(
                    tree, node
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield self.leaves[tree, node - first_leaf]

    @cached_property
    def _coarse(self) -> np.ndarray:
        return _scale_to_unit_ball(self.points)

    def to_bytes(self) -> bytes:
        """Serialize the forest as a NumPy archive."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        """Deserialize a forest produced by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))


def _scale_to_unit_ball(points: np.ndarray) -> np.ndarray:
    """Return the points as float32, scaled uniformly so that the largest norm is 1."""
    scaled = points / np.abs(points).max()
    return (scaled / np.linalg.norm(scaled, axis=1).max()).astype(np.float32)


def _normalize(vector: np.ndarray) -> np.ndarray:
    return _scale_to_unit_ball(vector[None])[0]


def _grow_tree(unit_vectors: np.ndarray, depth: int, rng: np.random.Generator) -> tuple:
    """Build a tree level by level and return its normals, thresholds and leaves.

    Shorter leaves are padded by repeating their last point.
    """
    order = np.arange(len(unit_vectors), dtype=np.int32)
    normals = np.zeros((1 << depth, unit_vectors.shape[1]), np.float32)
    thresholds = np.zeros(1 << depth, np.float32)
    for level in range(depth):
        num_nodes = 1 << level
        child_bounds = (
            np.arange(2 * num_nodes + 1) * len(unit_vectors) // (2 * num_nodes)
        )
        starts = child_bounds[:-1:2]
        midpoints = child_bounds[1::2]
        sizes = np.diff(child_bounds[::2])
        pivot_a = rng.integers(sizes)
        pivot_b = (pivot_a + rng.integers(1, sizes)) % sizes
        directions = (
            unit_vectors[order[starts + pivot_a]]
            - unit_vectors[order[starts + pivot_b]]
        )
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), 1e-18
        )
        node_idx = np.repeat(np.arange(num_nodes), sizes)
        projections = np.einsum("ij,ij->i", unit_vectors[order], directions[node_idx])
        sort_idx = np.lexsort([projections, node_idx])
        order = order[sort_idx]
        projections = projections[sort_idx]
        normals[num_nodes : 2 * num_nodes] = directions
        thresholds[num_nodes : 2 * num_nodes] = (
            projections[midpoints - 1] + projections[midpoints]
        ) / 2
    bounds = np.arange((1 << depth) + 1) * len(unit_vectors) >> depth
    positions = np.minimum(
        bounds[:-1, None] + np.arange(np.diff(bounds).max()), bounds[1:, None] - 1
    )
    return normals[:, :-1], thresholds, order[positions]

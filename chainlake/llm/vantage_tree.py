"""Per-shard vantage-point tree (Yianilos, 1993) with batched maximum inner product search.

The inner product is not a metric, so the shard's vectors are scaled into the unit ball and lifted
onto the unit sphere in one extra dimension. There a larger inner product means a smaller Euclidean
distance (Bachrach et al., 2014) and the triangle inequality applies.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Floating-point tolerances: absolute for distances, relative to the maximum possible for scores.
_DISTANCE_TOLERANCE = 1e-6
_SCORE_TOLERANCE = 1e-12

_SENTINEL_ID = np.iinfo(np.int64).max


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.linalg.norm(vectors, axis=1).max()
    extra_coordinate = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    return np.column_stack((scaled, extra_coordinate))


def _cosine_to_chord_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def _rank_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. The input must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


@dataclass(frozen=True)
class VantageTree:
    """An array-backed complete binary tree: node 1 is the root, and n has children 2n and 2n + 1.

    ``vantages`` holds the row index of each internal node's vantage point. ``shells`` holds the
    minimum and maximum distance of each node's vectors from its parent's vantage point. Leaves are
    the slices of ``order`` between ``cuts``. ``copy_ranks`` counts each vector's duplicates with
    smaller ids.
    """

    ids: np.ndarray
    vectors: np.ndarray
    copy_ranks: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray
    order: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree by splitting each node at the median distance from an outlying vector.

        The input must be sorted by ascending id.
        """
        points = _lift_to_unit_sphere(vectors)
        num_leaves = 2 ** max(0, math.ceil(math.log2(len(ids) / max(2, leaf_size))))
        vantages = np.zeros(num_leaves, np.int64)
        shells = np.zeros((2 * num_leaves, 2))
        rows_by_node = {1: np.arange(len(ids))}
        for node in range(1, num_leaves):
            rows = rows_by_node.pop(node)
            node_points = points[rows]
            vantages[node] = rows[np.argmin(node_points @ node_points.mean(axis=0))]
            distances = _cosine_to_chord_distance(node_points @ points[vantages[node]])
            halves = np.array_split(np.argsort(distances, kind="stable"), 2)
            for child, half in enumerate(halves, 2 * node):
                rows_by_node[child], shells[child] = (
                    rows[half],
                    distances[half[[0, -1]]],
                )
        _, duplicate_groups = np.unique(vectors, axis=0, return_inverse=True)
        group_order = np.argsort(duplicate_groups, kind="stable")
        copy_ranks = np.empty(len(ids), np.int64)
        copy_ranks[group_order] = _rank_within_group(duplicate_groups[group_order])
        order = np.concatenate(list(rows_by_node.values()))
        leaf_offsets = np.cumsum([0, *map(len, rows_by_node.values())])
        return cls(ids, vectors, copy_ranks, vantages, shells, order, leaf_offsets)

    def to_bytes(self) -> bytes:
        """Serialize the tree to ``.npz`` format, downcasting vectors to float32 if lossless."""
        arrays = {name: getattr(self, name) for name in self.__dataclass_fields__}
        with np.errstate(over="ignore"):
            float32_vectors = self.vectors.astype(np.float32)
        if np.array_equal(float32_vectors, self.vectors):
            arrays["vectors"] = float32_vectors
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> VantageTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(vectors=arrays.pop("vectors").astype(np.float64), **arrays)

    @cached_property
    def radius(self) -> float:
        """The maximum L2 norm of the vectors."""
        return np.linalg.norm(self.vectors, axis=1).max()


class TreeSearch:
    """Top-``k`` search of one tree for a batch of queries.

    Each query first scans the leaf it falls into, which gives an initial k-th best score. It then
    prunes every subtree that, by the triangle inequality, cannot improve on that by a factor of
    ``relaxation`` in either distance or inner product. Distance alone is not enough: if one vector
    has a very large norm, all others are about equidistant from any query.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self._tree = tree
        self._query_ids = ids
        self._queries = queries
        self._k, self._relaxation = k, relaxation
        self._largest = np.linalg.norm(queries, axis=1) * tree.radius
        self._home = np.zeros(len(ids), np.int64)
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), _SENTINEL_ID)
        self.comparisons = 0
        self._descend(1, np.arange(len(ids)))
        self._explore(1, np.arange(len(ids)))

    def _distances(self, node: int, query_rows: np.ndarray) -> np.ndarray:
        vantage_point = self._tree.vectors[self._tree.vantages[node]]
        return _cosine_to_chord_distance(
            self._queries[query_rows] @ vantage_point / self._largest[query_rows]
        )

    def _descend(self, node: int, query_rows: np.ndarray) -> None:
        if node >= len(self._tree.vantages):
            self._home[query_rows] = node
            self._read_leaf(node, query_rows)
        elif len(query_rows):
            is_inside = (
                self._distances(node, query_rows) <= self._tree.shells[2 * node, 1]
            )
            self._descend(2 * node, query_rows[is_inside])
            self._descend(2 * node + 1, query_rows[~is_inside])

    def _explore(self, node: int, query_rows: np.ndarray) -> None:
        if node >= len(self._tree.vantages):
            self._read_leaf(node, query_rows[self._home[query_rows] != node])
        elif len(query_rows):
            distances = self._distances(node, query_rows)
            for child in (2 * node, 2 * node + 1):
                min_distance, max_distance = self._tree.shells[child]
                lower_bound = (
                    np.maximum(min_distance - distances, distances - max_distance)
                    - _DISTANCE_TOLERANCE
                )
                self._explore(child, query_rows[lower_bound <= self._reach(query_rows)])

    def _reach(self, query_rows: np.ndarray) -> np.ndarray:
        kth_cosine = self.scores[query_rows, -1] / self._largest[query_rows]
        factor = self._relaxation
        return np.maximum(
            _cosine_to_chord_distance(kth_cosine) / factor,
            _cosine_to_chord_distance(
                np.maximum(kth_cosine * factor, kth_cosine / factor)
            ),
        )

    def _read_leaf(self, node: int, query_rows: np.ndarray) -> None:
        """Scan a leaf, selecting candidates with a matrix product. Its rounding depends on a
        vector's position, so candidates are rescored individually to make duplicates tie exactly.
        """
        tree, k = self._tree, self._k
        leaf = node - len(tree.vantages)
        rows = tree.order[tree.cuts[leaf] : tree.cuts[leaf + 1]]
        # Ties go to the smaller id, so a vector with over k earlier duplicates is never returned.
        rows = rows[tree.copy_ranks[rows] <= k]
        approx_scores = self._queries[query_rows] @ tree.vectors[rows].T
        self.comparisons += approx_scores.size
        threshold = self.scores[query_rows, -1]
        if len(rows) > k and np.isinf(threshold).any():
            threshold = np.maximum(
                threshold, np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
            )
        query_indices, candidate_indices = np.nonzero(
            approx_scores
            >= (threshold - _SCORE_TOLERANCE * self._largest[query_rows])[:, None]
        )
        query_indices = query_rows[query_indices]
        candidate_indices = rows[candidate_indices]
        is_not_self = self._query_ids[query_indices] != tree.ids[candidate_indices]
        query_indices = query_indices[is_not_self]
        candidate_indices = candidate_indices[is_not_self]
        scores = (self._queries[query_indices] * tree.vectors[candidate_indices]).sum(
            axis=1
        )
        self._keep_best(query_indices, tree.ids[candidate_indices], scores)

    def _keep_best(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected_rows = np.unique(query_rows)
        query_rows = np.concatenate((np.repeat(affected_rows, self._k), query_rows))
        ids = np.concatenate((self.ids[affected_rows].ravel(), ids))
        scores = np.concatenate((self.scores[affected_rows].ravel(), scores))
        order = np.lexsort((ids, -scores, query_rows))
        top_k = order[_rank_within_group(query_rows[order]) < self._k].reshape(
            -1, self._k
        )
        self.ids[affected_rows], self.scores[affected_rows] = ids[top_k], scores[top_k]

"""Cover trees over blocks of integer vectors, and dual-tree maximum inner product search.

For nodes with centres q and r and covering radii a and b, the score of any pair of their points is at most
``q.r + |q| b + |r| a + a b`` (Curtin and Ram, 2014). A node pair is pruned if this upper bound is below
the lowest k-th best score among the queries in the query node.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

NO_SCORE = -(2**63)
_RADIUS_SHRINK_FACTOR = 1.3
_MAX_CHILDREN = 16
_POINTS_PER_BATCH = 2048
# Relative margin added to upper bounds so that they stay valid despite floating-point rounding.
TOLERANCE = 1e-9


def farthest_first_traversal(
    points: np.ndarray, max_centres: int, shrink_factor: float
) -> tuple[list[int], np.ndarray]:
    """Select centres greedily from point 0; return their indices and each point's nearest-centre label.

    Centres are added until the covering radius has shrunk by ``shrink_factor`` or ``max_centres`` is
    reached. They form an epsilon-net: centres are farther apart than any point is from its centre.
    """
    shifted = points - points[0]
    sq_norms = np.einsum("ij,ij->i", shifted, shifted)
    centres = [0]
    labels = np.zeros(len(points), np.int64)
    min_sq_dists = sq_norms.copy()
    while (
        len(centres) < max_centres
        and min_sq_dists.max() > sq_norms.max() / shrink_factor**2
    ):
        centre = int(min_sq_dists.argmax())
        sq_dists = np.maximum(
            sq_norms + sq_norms[centre] - 2 * shifted @ shifted[centre], 0
        )
        sq_dists[centre] = 0
        labels[sq_dists < min_sq_dists] = len(centres)
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        centres.append(centre)
    return centres, labels


@dataclass
class CoverTree:
    """Array-backed cover tree, rooted at node 0.

    Node n covers ``points[start[n]:stop[n]]``, all within ``radius[n]`` of the first point, its centre.
    Its children are nodes ``child[n]`` to ``child[n + 1] - 1``; the first child shares its centre.
    For a query tree, ``floors`` holds a known lower bound on each query's k-th best score.
    ``rows`` holds each point's index in the input.
    """

    rows: np.ndarray
    ids: np.ndarray
    points: np.ndarray
    floors: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    child: np.ndarray

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        points: np.ndarray,
        floors: np.ndarray,
        leaf_size: int = 64,
    ) -> CoverTree:
        order = np.arange(len(ids))
        float_points = points.astype(float)
        nodes = [(0, len(ids))]
        radii = []
        child_offsets = [1]
        for start, stop in nodes:
            node_points = float_points[order[start:stop]]
            radii.append(np.linalg.norm(node_points - node_points[0], axis=1).max())
            if stop - start > leaf_size:
                centres, labels = farthest_first_traversal(
                    node_points, _MAX_CHILDREN, _RADIUS_SHRINK_FACTOR
                )
                if len(centres) == 1:
                    # All points are identical, so split them into leaf-sized chunks.
                    labels = np.arange(stop - start) // leaf_size
                is_centre = np.isin(np.arange(stop - start), centres)
                order[start:stop] = order[start:stop][np.lexsort((~is_centre, labels))]
                stops = start + np.cumsum(np.bincount(labels))
                nodes += zip([start, *stops[:-1]], stops)
            child_offsets.append(len(nodes))
        compact_dtype = np.min_scalar_type(
            min(-int(points.max()) - 1, int(points.min()), -1)
        )
        starts, stops = np.array(nodes).T
        point_arrays = (
            order,
            ids[order],
            points[order].astype(compact_dtype),
            floors[order],
        )
        return cls(
            *point_arrays, starts, stops, np.array(radii), np.array(child_offsets)
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(serialized)))


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return np.repeat(stops - np.cumsum(stops - starts), stops - starts) + np.arange(
        (stops - starts).sum()
    )


class DualTreeSearch:
    """Find each query's top ``k`` data points that score at least its floor, excluding its own id.

    ``scores`` and ``ids`` have one row per query, ordered by descending score and then ascending id.
    Short results are padded with ``NO_SCORE``. ``scored`` counts the point pairs scored after pruning.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries = queries
        self._data = data
        self._k = k
        self.scored = 0
        self._query_points = queries.points.astype(float)
        self._data_points = data.points.astype(float)
        self._query_norms = np.linalg.norm(self._query_points, axis=1)
        self._data_norms = np.linalg.norm(self._data_points, axis=1)
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            node, candidates = stack.pop()
            children = range(queries.child[node], queries.child[node + 1])
            candidates, bounds = self._descend(
                node, candidates, queries.radius[node] if children else -1.0
            )
            if not children:
                self._scan(node, candidates, bounds)
            elif len(candidates):
                stack += [(child, candidates) for child in children]

    def _worst_kth(self, node: int) -> float:
        rows = slice(self._queries.start[node], self._queries.stop[node])
        threshold = np.maximum(self.scores[rows, -1], self._queries.floors[rows]).min()
        return -np.inf if threshold <= NO_SCORE + 1 else float(threshold)

    def _descend(
        self, node: int, candidates: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune the candidate data nodes for a query node, expanding those wider than ``radius``."""
        data = self._data
        centre = self._queries.start[node]
        threshold = self._worst_kth(node)
        query_norm = self._query_norms[centre]
        while True:
            data_norms = self._data_norms[data.start[candidates]]
            norm_bounds = (
                (query_norm + self._queries.radius[node])
                * (data_norms + data.radius[candidates])
                * (1 + TOLERANCE)
            )
            bounds = (
                self._data_points[data.start[candidates]] @ self._query_points[centre]
                + norm_bounds
                - query_norm * data_norms
            )
            candidates = candidates[bounds >= threshold]
            bounds = bounds[bounds >= threshold]
            expand_mask = (data.radius[candidates] > radius) & (
                data.child[candidates] < data.child[candidates + 1]
            )
            if not expand_mask.any():
                return candidates, bounds
            candidates = np.append(
                candidates[~expand_mask],
                _concat_ranges(
                    data.child[candidates[expand_mask]],
                    data.child[candidates[expand_mask] + 1],
                ),
            )

    def _scan(self, node: int, leaves: np.ndarray, bounds: np.ndarray) -> None:
        """Score a query leaf against data leaves, highest upper bound first, pruning between batches."""
        rows = slice(self._queries.start[node], self._queries.stop[node])
        order = np.argsort(-bounds)
        starts = self._data.start[leaves[order]]
        stops = self._data.stop[leaves[order]]
        point_indices = _concat_ranges(starts, stops)
        bounds = np.repeat(bounds[order], stops - starts)
        offset, batch_size = 0, _POINTS_PER_BATCH // 16
        while len(
            batch := point_indices[offset : offset + batch_size][
                bounds[offset : offset + batch_size] >= self._worst_kth(node)
            ]
        ):
            self._merge(rows, batch[np.argsort(self._data.ids[batch])])
            offset = offset + batch_size
            batch_size = min(4 * batch_size, _POINTS_PER_BATCH)

    def _products(self, rows: slice, point_indices: np.ndarray) -> np.ndarray:
        if (
            self._query_norms[rows].max() * self._data_norms[point_indices].max()
            < 2**52
        ):
            return (
                self._query_points[rows] @ self._data_points[point_indices].T
            ).astype(np.int64)
        exact_products = (
            self._queries.points[rows].astype(object)
            @ self._data.points[point_indices].astype(object).T
        )
        return np.clip(exact_products, NO_SCORE + 1, 2**63 - 1).astype(np.int64)

    def _merge(self, rows: slice, point_indices: np.ndarray) -> None:
        """Merge data points, which must be sorted by id, into the top-k results of the query ``rows``."""
        products = self._products(rows, point_indices)
        ids = self._data.ids[point_indices]
        self.scored += products.size
        products[self._queries.ids[rows, None] == ids] = NO_SCORE
        row_indices = np.arange(len(products))
        scores = [self.scores[rows]]
        candidate_ids = [self.ids[rows]]
        for _ in range(min(self._k, len(ids))):
            best_indices = products.argmax(axis=1)
            best_scores = products[row_indices, best_indices]
            scores.append(
                np.where(
                    best_scores >= self._queries.floors[rows], best_scores, NO_SCORE
                )
            )
            candidate_ids.append(ids[best_indices])
            products[row_indices, best_indices] = NO_SCORE
        scores = np.column_stack(scores)
        candidate_ids = np.column_stack(candidate_ids)
        top_k = np.lexsort((candidate_ids, ~scores))[:, : self._k]
        self.scores[rows], self.ids[rows] = (
            scores[row_indices[:, None], top_k],
            candidate_ids[row_indices[:, None], top_k],
        )

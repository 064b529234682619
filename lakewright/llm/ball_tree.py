"""Exact maximum inner product search in one shard, by branch and bound on a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from lakewright.llm.arrays import lengths_to_offsets

LOWEST_SCORE, _HIGHEST = -(2**63), 2**63 - 1
# Relative tolerance used to widen bounds; it is far larger than any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTreeNode:
    """A node holding matrix rows that lie within ``radius`` of ``centre``. Non-leaf nodes have two children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[BallTreeNode, ...]

    @classmethod
    def around(
        cls, vectors: np.ndarray, rows: np.ndarray, leaf_size: int
    ) -> BallTreeNode:
        """Build a subtree by recursively splitting rows in half along the axis between two distant points."""
        points = vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        points -= centre
        squared_distances = np.einsum("ij,ij->i", points, points)
        children = ()
        if len(rows) > leaf_size:
            pivot_a = points[squared_distances.argmax()]
            pivot_b = points[(squared_distances - 2 * (points @ pivot_a)).argmax()]
            sorted_rows = rows[np.argsort(points @ (pivot_a - pivot_b), kind="stable")]
            children = tuple(
                cls.around(vectors, child_rows, leaf_size)
                for child_rows in np.array_split(sorted_rows, 2)
            )
        return cls(rows, centre, float(np.sqrt(squared_distances.max())), children)

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return, for each query, an upper bound on the score of any vector in this node."""
        padded_radius = self.radius + _ROUNDING_TOLERANCE * (
            self.radius + np.linalg.norm(self.centre)
        )
        return np.maximum(queries @ self.centre + norms * padded_radius, LOWEST_SCORE)


class TopKMatches:
    """The running top ``k`` matches per query, ordered by descending score, then ascending id.

    A query's slots start as placeholders set to its threshold: a match found elsewhere that candidates must tie or beat.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.found = np.zeros(self.scores.shape, bool)

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        """Merge ``allowed`` scores into the top k. Rows are ascending ``query_indices`` and columns are ``ids``."""
        kth_scores = self.scores[query_indices, -1:]
        kth_ids = self.ids[query_indices, -1:]
        rows, columns = np.nonzero(
            allowed
            & ((scores > kth_scores) | (scores == kth_scores) & (ids <= kth_ids))
        )
        changed, new_counts = np.unique(query_indices[rows], return_counts=True)
        k = self.scores.shape[1]
        all_queries = np.concatenate([np.repeat(changed, k), query_indices[rows]])
        all_scores = np.concatenate(
            [self.scores[changed].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[changed].ravel(), ids[columns]])
        found = np.concatenate([self.found[changed].ravel(), np.ones(len(rows), bool)])
        top_k = np.lexsort((~found, all_ids, ~all_scores, all_queries))[
            lengths_to_offsets(new_counts + k)[:-1, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed], self.found[changed] = (
            all_scores[top_k],
            all_ids[top_k],
            found[top_k],
        )


def search(
    vectors: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray | None,
    top_k: TopKMatches,
    leaf_size: int,
) -> int:
    """Update ``top_k`` from the integer ``vectors``, excluding self-matches. Return the number of scores computed.

    All queries traverse the tree together, visiting the node with the highest mean upper bound first. A node is
    pruned for any query whose current kth score exceeds its bound.
    """
    points = queries.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)
    root = BallTreeNode.around(vectors, np.argsort(ids), leaf_size)
    fits_float64 = norms.max() * (np.linalg.norm(root.centre) + root.radius) < 2**52
    heap, tie_breaker, score_count = [], count(), 0

    def enqueue(node: BallTreeNode, active: np.ndarray) -> None:
        bounds = node.upper_bounds(points[active], norms[active])
        heapq.heappush(heap, (-bounds.mean(), next(tie_breaker), node, active, bounds))

    enqueue(root, np.arange(len(queries)))
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= top_k.scores[active, -1]]
        if not len(active):
            continue
        for child in node.halves:
            enqueue(child, active)
        if not node.halves:
            leaf_vectors = vectors[node.rows]
            leaf_ids = ids[node.rows]
            if fits_float64:
                scores = points[active] @ leaf_vectors.T.astype(np.float64)
            else:
                scores = (
                    queries[active].astype(object) @ leaf_vectors.T.astype(object)
                ).clip(LOWEST_SCORE, _HIGHEST)
            allowed = (
                np.True_ if query_ids is None else query_ids[active, None] != leaf_ids
            )
            top_k.offer(active, scores.astype(np.int64), leaf_ids, allowed)
            score_count += scores.size
    return score_count

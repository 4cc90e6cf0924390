"""Task-local exact maximum inner product search between two blocks of integer vectors, each indexed by a cover tree.

The bound on node pairs follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from typing import NamedTuple

import numpy as np

_RADIUS_SHRINK_FACTOR = 1.3
_MIN_BRANCH_SIZE = 48
_MAX_SMALL_CHILDREN = 12
_MAX_LEAF_SIZE = 1024
_TRIAL_CENTRES = 64
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)
NO_LOWER_BOUND = _INT64_INFO.min


class Node(NamedTuple):
    """A cover tree node. The rows indexed by ``members`` lie within ``radius`` of ``centre``. Leaves have no children."""

    centre: np.ndarray
    centre_norm: float
    radius: float
    members: np.ndarray
    children: list["Node"]


def build_tree(points: np.ndarray, indices: np.ndarray) -> Node:
    """Build a cover tree over the rows of ``points`` selected by ``indices``, centred on the first of them.

    Children cover their parent at a smaller radius, and their centres lie further apart than that radius. When a
    node splits into many small children, they are merged into leaves centred on their own means, so that each leaf
    can be scored with a single matrix product.
    """
    node = _make_leaf_node(points, indices, points[indices[0]])
    if len(indices) <= _MIN_BRANCH_SIZE:
        return node
    labels = (
        _greedy_cover(
            points[indices] - node.centre, node.radius / _RADIUS_SHRINK_FACTOR
        )
        if node.radius
        else np.arange(len(indices))
    )
    sizes = np.bincount(labels)
    is_branch = sizes >= (
        _MIN_BRANCH_SIZE if np.count_nonzero(sizes) > _MAX_SMALL_CHILDREN else 1
    )
    children = [
        build_tree(points, indices[labels == label])
        for label in np.flatnonzero(is_branch)
    ]
    label_order = labels.argsort(kind="stable")
    pooled = label_order[~is_branch[labels[label_order]]]
    for start in range(0, len(pooled), _MAX_LEAF_SIZE):
        leaf_indices = indices[pooled[start : start + _MAX_LEAF_SIZE]]
        children.append(
            _make_leaf_node(points, leaf_indices, points[leaf_indices].mean(axis=0))
        )
    return node._replace(children=children)


def ball_upper_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the inner product of each query with any vector in each ball."""
    padded_radii = radii + _ROUNDING_TOLERANCE * (
        np.linalg.norm(centres, axis=1) + radii
    )
    return queries @ centres.T + np.outer(np.linalg.norm(queries, axis=1), padded_radii)


def to_pruning_thresholds(scores: np.ndarray) -> np.ndarray:
    """Convert scores to pruning thresholds. The int64 minimum also represents any lower score, so it prunes nothing."""
    return np.where(scores == NO_LOWER_BOUND, -np.inf, scores)


class DualTreeSearch:
    """Find the top ``k`` candidates for each query, breaking ties by smaller id and excluding the query's own id.

    ``lower_bounds`` are scores that the queries have already reached ``k`` times elsewhere. Lower scores are pruned.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        lower_bounds: np.ndarray | int = NO_LOWER_BOUND,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._floors = np.broadcast_to(lower_bounds, len(queries))
        self.is_found = np.zeros((len(queries), k), bool)
        self.best_ids = np.zeros((len(queries), k), np.int64)
        self.best_scores = np.full((len(queries), k), NO_LOWER_BOUND)
        self.n_scored = 0
        # A query's norm does not affect its ranking, so queries are normalised and clustered by direction only.
        self._lengths = np.maximum(np.linalg.norm(queries.astype(float), axis=1), 1)
        blocks = queries / self._lengths[:, None], vectors.astype(float)
        self._visit(*(build_tree(block, np.arange(len(block))) for block in blocks))

    def _kth_scores(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.best_scores[rows, -1], self._floors[rows])

    def _visit(self, query_node: Node, ref_node: Node) -> None:
        worst_kth_score = (
            to_pruning_thresholds(self._kth_scores(query_node.members))
            / self._lengths[query_node.members]
        ).min()
        if _score_upper_bound(query_node, ref_node) < worst_kth_score:
            return
        if not query_node.children:
            self._visit_singly(query_node.members, ref_node)
        # Queries are normalised, so the query radius loosens the bound in proportion to the reference vectors' norm.
        elif ref_node.children and ref_node.radius >= query_node.radius * (
            ref_node.centre_norm + ref_node.radius
        ):
            for child in sorted(
                ref_node.children,
                key=lambda child: -_score_upper_bound(query_node, child),
            ):
                self._visit(query_node, child)
        else:
            for child in query_node.children:
                self._visit(child, ref_node)

    def _visit_singly(self, rows: np.ndarray, ref_node: Node) -> None:
        """Traverse ``ref_node`` at the last level of the query tree, treating each of ``rows`` as a node of radius 0.

        Each query visits its most promising child first, which raises its k-th score before the others are checked.
        """
        nodes = ref_node.children or [ref_node]
        queries = self._queries[rows].astype(float)
        centres = np.stack([node.centre for node in nodes])
        bounds = ball_upper_bounds(
            queries, centres, np.array([node.radius for node in nodes])
        )
        is_best_node = (queries @ centres.T).argmax(axis=1)[:, None] == np.arange(
            len(nodes)
        )
        visit = self._visit_singly if ref_node.children else self._score_leaf
        for pass_mask in (is_best_node, ~is_best_node):
            for node_idx in np.argsort(-bounds.max(axis=0)):
                should_visit = pass_mask[:, node_idx] & (
                    bounds[:, node_idx] >= to_pruning_thresholds(self._kth_scores(rows))
                )
                if should_visit.any():
                    visit(rows[should_visit], nodes[node_idx])

    def _score_leaf(self, rows: np.ndarray, ref_node: Node) -> None:
        ids, k = self._ids[ref_node.members], self._k
        max_magnitude = (ref_node.centre_norm + ref_node.radius) * self._lengths[
            rows
        ].max()
        scores = _inner_products(
            self._queries[rows], self._vectors[ref_node.members], max_magnitude
        )
        self.n_scored += scores.size
        thresholds = self._kth_scores(rows)
        if len(ids) > k and not self.is_found[rows, -1].all():
            thresholds = np.maximum(
                thresholds, np.partition(scores, -k - 1, axis=1)[:, -k - 1]
            )
        row_idx, col_idx = np.nonzero(
            (scores >= thresholds[:, None]) & (self._query_ids[rows, None] != ids)
        )

        prev_row_idx, prev_ranks = np.nonzero(self.is_found[rows])
        query_rows = rows[np.append(prev_row_idx, row_idx)]
        candidate_ids = np.append(
            self.best_ids[rows[prev_row_idx], prev_ranks], ids[col_idx]
        )
        candidate_scores = np.append(
            self.best_scores[rows[prev_row_idx], prev_ranks], scores[row_idx, col_idx]
        )
        order = np.lexsort((candidate_ids, ~candidate_scores, query_rows))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        top_k = order[ranks < k]
        slots = query_rows[top_k], ranks[ranks < k]
        self.is_found[slots] = True
        self.best_ids[slots], self.best_scores[slots] = (
            candidate_ids[top_k],
            candidate_scores[top_k],
        )


def _make_leaf_node(
    points: np.ndarray, indices: np.ndarray, centre: np.ndarray
) -> Node:
    radius = np.linalg.norm(points[indices] - centre, axis=1).max()
    return Node(centre, float(np.linalg.norm(centre)), float(radius), indices, [])


def _greedy_cover(offsets: np.ndarray, radius: float) -> np.ndarray:
    """Assign each row to the first centre within ``radius``. A row that no earlier centre covers becomes a centre."""
    labels = np.empty(len(offsets), int)
    remaining = np.arange(len(offsets))
    squared_norms = (offsets**2).sum(axis=1)
    while len(remaining):
        candidates = remaining[:_TRIAL_CENTRES]
        is_near = (
            squared_norms[candidates, None]
            + squared_norms[remaining]
            - 2 * offsets[candidates] @ offsets[remaining].T
            <= radius**2
        )
        is_unassigned = np.ones(len(remaining), bool)
        for i, centre in enumerate(candidates):
            if is_unassigned[i]:
                labels[remaining[is_near[i] & is_unassigned]] = centre
                is_unassigned &= ~is_near[i]
        remaining = remaining[is_unassigned]
    return labels


def _max_norm_product(query_node: Node, ref_node: Node) -> float:
    return (query_node.centre_norm + query_node.radius) * (
        ref_node.centre_norm + ref_node.radius
    )


def _score_upper_bound(query_node: Node, ref_node: Node) -> float:
    """Return an upper bound on the inner product of any query in ``query_node`` with any vector in ``ref_node``."""
    slack = (
        query_node.radius * ref_node.centre_norm
        + ref_node.radius * query_node.centre_norm
        + query_node.radius * ref_node.radius
    )
    return (
        query_node.centre @ ref_node.centre
        + slack
        + _ROUNDING_TOLERANCE * _max_norm_product(query_node, ref_node)
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_magnitude: float
) -> np.ndarray:
    if max_magnitude < 2**52:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )

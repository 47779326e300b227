"""Cover trees over one block of integer vectors, and dual-tree maximum inner product search.

The node-pair bound follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

import io
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import zstandard

from rinkline.llm.batches import lengths_to_offsets, chunk_ranges

# Ratio between the covering radii of consecutive levels.
BASE = 1.3
LEAF_SIZE = 48
POINTS_PER_STEP = 1024
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
# Bounds are computed in floating point and widened by this relative tolerance so rounding never prunes a true result.
TOLERANCE = 1e-9


def build_epsilon_net(
    points: np.ndarray, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Return covering centres more than `radius` apart, starting at point 0, and each point's nearest centre."""
    centres = [0]
    nearest = np.zeros(len(points), int)
    distances = _distances(points, points[0])
    while (
        len(centres) < max_centres
        and distances[farthest := int(distances.argmax())] > radius
    ):
        new_distances = _distances(points, points[farthest])
        nearest[new_distances < distances] = len(centres)
        distances = np.minimum(distances, new_distances)
        centres.append(farthest)
    return centres, nearest


def inner_product_upper_bound(product, norm, radius, other_norm, other_radius):
    """Bound the inner product between two balls, given that of their centres. Accepts arrays or Spark columns."""
    return (
        product
        + (norm + radius) * (other_norm + other_radius) * (1 + TOLERANCE)
        - norm * other_norm
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer vectors, clipped to the int64 range."""
    rows = left.astype(float)
    columns = right.astype(float).T
    if np.abs(rows).max() * np.abs(columns).max() * len(columns) < 2.0**53:
        return (rows @ columns).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(LOWEST, HIGHEST)
        .astype(np.int64)
    )


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree. Each node owns a contiguous range of points, centre first. Node 0 is the root.

    A node's radius covers all its points. Its children are centred more than `radius / BASE` apart and cover it with
    that smaller radius; the first child shares its centre. `ranges` and `children` hold (start, end) offsets per node.
    """

    ids: np.ndarray
    points: np.ndarray
    ranges: np.ndarray
    children: np.ndarray
    radii: np.ndarray

    @classmethod
    def over(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        """Build the tree breadth-first, rooted at the point nearest to the mean."""
        coords = points.astype(float)
        order = np.lexsort((ids, _distances(coords, coords.mean(axis=0))))
        ranges, children, radii = [(0, len(ids))], [], []
        for start, end in ranges:
            node_points = coords[order[start:end]]
            first_child = len(ranges)
            radii.append(_distances(node_points, node_points[0]).max())
            if end - start > LEAF_SIZE and radii[-1] > 0:
                centres, nearest = build_epsilon_net(
                    node_points, radii[-1] / BASE, end - start
                )
                is_centre = np.isin(np.arange(end - start), centres)
                order[start:end] = order[start:end][np.lexsort((~is_centre, nearest))]
                offsets = start + lengths_to_offsets(np.bincount(nearest))
                ranges += zip(offsets[:-1], offsets[1:], strict=True)
            children.append((first_child, len(ranges)))
        return cls(
            ids[order],
            points[order],
            np.array(ranges),
            np.array(children),
            np.array(radii),
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> "CoverTree":
        """Deserialise a tree produced by `to_bytes`."""
        return cls(**np.load(io.BytesIO(zstandard.decompress(payload))))

    def to_bytes(self) -> bytes:
        """Serialise and compress the tree for storage in a binary column."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return zstandard.compress(buffer.getvalue(), 1)

    def centres(self) -> np.ndarray:
        """Return the centre of every node."""
        return self.points[self.ranges[:, 0]].astype(float)


class DualTreeSearch:
    """Finds the top `k` points in `data_trees` by inner product for each query, excluding the query's own id.

    `floors` are known lower bounds on each query's kth best score; lower-scoring points are never returned.
    `scored` counts the point pairs that were not pruned.
    """

    def __init__(
        self,
        queries: CoverTree,
        data_trees: Iterable[CoverTree],
        k: int,
        floors: np.ndarray | None = None,
    ) -> None:
        self.queries = queries
        self.query_centres = queries.centres()
        self.k = k
        # Running top-k scores per query, with the lowest in column 0.
        self.best = np.full(
            (len(queries.ids), k), LOWEST if floors is None else floors[:, None]
        )
        self.hits = [np.zeros((3, 0), np.int64)]
        self.scored = 0
        for data_tree in data_trees:
            self._descend(data_tree)

    def floors(self) -> np.ndarray:
        """Return each query's kth best score, in query tree order."""
        return self.best[:, 0]

    def worst(self, query_node: int) -> float:
        """Return the pruning threshold of a query node: the lowest kth best score among its queries."""
        min_score = self.best[slice(*self.queries.ranges[query_node]), 0].min()
        return -np.inf if min_score == LOWEST else float(min_score)

    def results(self) -> np.ndarray:
        """Return the top-k hits as three rows: query ids, data ids and scores. Ties go to the smaller id."""
        hits = np.hstack(self.hits)
        hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        return hits[
            :, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < self.k
        ]

    def _descend(self, data_tree: CoverTree) -> None:
        """Search one data tree, pruning with the scores found in earlier trees."""
        self.data, self.data_centres = data_tree, data_tree.centres()
        self.data_norms = np.linalg.norm(self.data_centres, axis=1)
        stack = [(0, np.array([0]))]
        while stack:
            stack += self._visit(*stack.pop())
        self.hits = [self.results()]

    def _visit(
        self, query_node: int, nodes: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Prune and expand data nodes down to the query node's radius. Return the work items for its children."""
        children = range(*self.queries.children[query_node])
        while True:
            nodes = nodes[self._bounds(query_node, nodes) >= self.worst(query_node)]
            start, end = self.data.children[nodes].T
            to_expand = (start < end) & (
                self.data.radii[nodes]
                > (self.queries.radii[query_node] if children else 0)
            )
            if not to_expand.any():
                break
            nodes = np.concatenate(
                [
                    nodes[~to_expand],
                    _expand_ranges(self.data.children[nodes[to_expand]]),
                ]
            )
        if not children:
            self._search_leaves(query_node, nodes)
        return [(child, nodes) for child in children if len(nodes)]

    def _bounds(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        centre = self.query_centres[query_node]
        radius = self.queries.radii[query_node]
        products = self.data_centres[nodes] @ centre
        return inner_product_upper_bound(
            products,
            np.linalg.norm(centre),
            radius,
            self.data_norms[nodes],
            self.data.radii[nodes],
        )

    def _search_leaves(self, query_node: int, leaves: np.ndarray) -> None:
        """Score leaves in descending order of upper bound, since early results may prune the remaining leaves."""
        bounds = self._bounds(query_node, leaves)
        order = np.argsort(-bounds)
        ranges = self.data.ranges[leaves[order]]
        bounds = bounds[order]
        for start, end in chunk_ranges(ranges[:, 1] - ranges[:, 0], POINTS_PER_STEP):
            candidate_ranges = ranges[start:end][
                bounds[start:end] >= self.worst(query_node)
            ]
            if not len(candidate_ranges):
                return
            self._score(
                slice(*self.queries.ranges[query_node]),
                _expand_ranges(candidate_ranges),
            )

    def _score(self, query_rows: slice, data_rows: np.ndarray) -> None:
        data_rows = data_rows[np.argsort(self.data.ids[data_rows])]
        query_ids = self.queries.ids[query_rows]
        data_ids = self.data.ids[data_rows]
        not_self = query_ids[:, None] != data_ids
        scores = np.where(
            not_self,
            inner_products(
                self.queries.points[query_rows], self.data.points[data_rows]
            ),
            LOWEST,
        )
        self.best[query_rows] = np.partition(
            np.hstack([self.best[query_rows], scores]), -self.k, axis=1
        )[:, -self.k :]
        kth_scores = self.best[query_rows, :1]
        is_tied = not_self & (scores == kth_scores)
        query_idx, data_idx = np.nonzero(
            (scores > kth_scores) | (is_tied & (is_tied.cumsum(axis=1) <= self.k))
        )
        self.hits.append(
            np.stack(
                [query_ids[query_idx], data_ids[data_idx], scores[query_idx, data_idx]]
            )
        )
        self.scored += scores.size


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    diffs = points - centre
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _expand_ranges(ranges: np.ndarray) -> np.ndarray:
    """Expand [start, end) ranges into a flat array of indices."""
    lengths = ranges[:, 1] - ranges[:, 0]
    return np.repeat(
        ranges[:, 0] - lengths_to_offsets(lengths)[:-1], lengths
    ) + np.arange(lengths.sum())

"""An R-tree over integer vectors for maximum inner product search within score windows.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997). Each dimension of a bounding
box contributes an interval to a query's inner product, and their sum bounds every score in the box. Queries traverse
the tree best-first as one batch, and each query prunes the nodes that cannot improve its results.
Box overlap grows with dimensionality, so in high dimensions most leaves are scored. The result is always exact.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Vectors with a squared norm below this have scores that fit in a long, with headroom.
SCORE_LIMIT = 2**62
NO_MATCH = -1

_FLOAT64_EXACT_LIMIT = 2**52


class Matches(NamedTuple):
    """Matched `points` and their `scores`, indexed by query, window and rank. `points` is padded with NO_MATCH."""

    points: np.ndarray
    scores: np.ndarray
    n_scored: int


class _TreeLevel(NamedTuple):
    """The bounding box and entries of each node in a level. Entries are child nodes, or points at the leaf level."""

    low: np.ndarray
    high: np.ndarray
    entries: list[np.ndarray]


def _split_into_tiles(
    centres: np.ndarray, indices: np.ndarray, axes: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Sort along the first axis, split into slabs and recurse, giving each axis about the same number of splits."""
    n_pages = -(-len(indices) // capacity)
    if n_pages == 1:
        yield np.sort(indices)
        return
    slab_size = capacity * -(-n_pages // math.ceil(n_pages ** (1 / len(axes))))
    indices = indices[np.argsort(centres[indices, axes[0]], kind="stable")]
    for start in range(0, len(indices), slab_size):
        yield from _split_into_tiles(
            centres, indices[start : start + slab_size], axes[1:], capacity
        )


def _pack_level(low: np.ndarray, high: np.ndarray, capacity: int) -> _TreeLevel:
    centres = low + high
    entries = list(
        _split_into_tiles(
            centres,
            np.arange(len(centres)),
            np.argsort(-centres.var(axis=0), kind="stable"),
            capacity,
        )
    )
    corners = (
        [reducer(bounds[tile], axis=0) for tile in entries]
        for reducer, bounds in ((np.min, low), (np.max, high))
    )
    return _TreeLevel(*map(np.array, corners), entries)


class RTree:
    """A static R-tree. Requires at least one point and one dimension. Score ties go to the lower point index."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128, fan_out: int = 16):
        self._points = points
        self._doubles = points.astype(np.float64)
        self._longest = np.linalg.norm(self._doubles, axis=1).max()
        self._levels = [_pack_level(self._doubles, self._doubles, leaf_size)]
        while len(self._levels) < 2 or len(self._levels[-1].entries) > 1:
            self._levels.append(
                _pack_level(self._levels[-1].low, self._levels[-1].high, fan_out)
            )

    def search(
        self,
        queries: np.ndarray,
        windows: np.ndarray,
        k: int,
        tags: np.ndarray,
        excluded_tags: np.ndarray,
    ) -> Matches:
        """Return each query's top `k` points in each of its `windows`, which are pairs of inclusive score bounds.

        A query skips points whose value in `tags` equals the query's value in `excluded_tags`.
        """
        float_queries = queries.astype(np.float64)
        shape = (*windows.shape[:2], k)
        points = np.full(shape, NO_MATCH)
        scores = np.full(shape, -SCORE_LIMIT)
        n_scored = 0
        is_float_exact = (
            np.linalg.norm(float_queries, axis=1).max(initial=0) * self._longest
            < _FLOAT64_EXACT_LIMIT
        )
        operands = (
            (float_queries, self._doubles)
            if is_float_exact
            else (queries, self._points)
        )
        unbounded = np.full(len(queries), np.inf)
        queue = [
            (
                0.0,
                len(self._levels) - 1,
                0,
                np.arange(len(queries)),
                -unbounded,
                unbounded,
            )
        ]
        while queue:
            _, level, node, active_queries, lower, upper = heapq.heappop(queue)
            # Visit nodes that only tie with the kth score too, since they may hold a point with a lower index.
            floor = np.maximum(
                windows[active_queries, :, 0], scores[active_queries, :, -1]
            )
            ceiling = windows[active_queries, :, 1]
            can_improve = (
                (upper[:, None] >= floor)
                & (lower[:, None] <= ceiling)
                & (floor <= ceiling)
            ).any(axis=1)
            active_queries = active_queries[can_improve]
            entries = self._levels[level].entries[node]
            if len(active_queries) and level:
                for child, lower, upper in zip(
                    entries,
                    *self._intervals(float_queries[active_queries], level - 1, entries)
                ):
                    heapq.heappush(
                        queue,
                        (-upper.max(), level - 1, child, active_queries, lower, upper),
                    )
            elif len(active_queries):
                leaf_scores = (
                    operands[0][active_queries] @ operands[1][entries].T
                ).astype(np.int64)
                leaf_scores[excluded_tags[active_queries, None] == tags[entries]] = (
                    -SCORE_LIMIT - 1
                )
                in_range = (leaf_scores[:, None] >= floor[can_improve, :, None]) & (
                    leaf_scores[:, None] <= ceiling[can_improve, :, None]
                )
                row, window = np.nonzero(in_range.any(axis=2))
                candidate_scores = np.where(
                    in_range[row, window], leaf_scores[row], -SCORE_LIMIT - 1
                )
                slots = (active_queries[row], window)
                points[slots], scores[slots] = _merge_top_k(
                    points[slots], scores[slots], entries, candidate_scores
                )
                n_scored += leaf_scores.size
        return Matches(points, scores, n_scored)

    def _intervals(
        self, queries: np.ndarray, level: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds per node and query, widened to cover floating-point error."""
        low = self._levels[level].low[nodes]
        high = self._levels[level].high[nodes]
        centre = (low + high) / 2 @ queries.T
        radius = ((high - low) / 2 + 1e-9 * np.maximum(high, -low)) @ np.abs(queries).T
        return centre - radius, centre + radius


def _merge_top_k(
    points: np.ndarray,
    scores: np.ndarray,
    entries: np.ndarray,
    candidate_scores: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge each row's current top k with a leaf's `candidate_scores`. `entries` must be in ascending order."""
    k, rows = points.shape[1], np.arange(len(points))
    for _ in range(k):
        best = candidate_scores.argmax(axis=1)
        points = np.column_stack([points, entries[best]])
        scores = np.column_stack([scores, candidate_scores[rows, best]])
        candidate_scores[rows, best] = -SCORE_LIMIT - 1
    order = np.lexsort((points, -scores))[:, :k]
    return np.take_along_axis(points, order, 1), np.take_along_axis(scores, order, 1)

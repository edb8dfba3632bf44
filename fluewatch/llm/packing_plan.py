"""Plan which pieces share a sequence, using a histogram of their lengths.

Implements non-negative least-squares histogram packing from Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Its cost depends on the window size, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """`n_pieces` equal-length pieces starting at `first_rank`, assigned to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(histogram: np.ndarray, depth: int, bins: int) -> list[PlacementRun]:
    """Return placement runs covering every piece. `histogram[n]` counts pieces of n tokens, up to the window size.

    Lengths are rounded up into `bins` sizes. Each strategy (a combination of at most `depth` sizes that
    fills the window) gets a repeat count, chosen so that the totals best approximate the histogram. The
    counts are rounded, and the remaining pieces are packed with best-fit decreasing.
    """
    window = len(histogram) - 1
    bin_width = -(-window // bins)
    capacity = window // bin_width
    counts = np.bincount(-(-np.arange(window + 1) // bin_width), histogram)[
        : capacity + 1
    ]
    strategies = np.array(
        [
            strategy + (0,) * (depth - len(strategy))
            for strategy in iter_packing_strategies(capacity, depth, capacity)
        ]
    )
    repeat_counts = np.rint(solve_repeat_counts(strategies, counts)).astype(np.int64)
    allocator = _SequenceAllocator(histogram)
    for index in np.flatnonzero(repeat_counts):
        slots = [
            range(size * bin_width, (size - 1) * bin_width, -1)
            for size in strategies[index].tolist()
            if size
        ]
        allocator.repeat(slots, int(repeat_counts[index]))
    for length in range(window, 0, -1):
        allocator.fit_best(length)
    return allocator.runs


def iter_packing_strategies(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield the non-increasing integer partitions of `total` with at most `depth` parts, none above `max_size`."""
    if total == 0:
        yield ()
    for first in (
        range(min(total, max_size), (total - 1) // depth, -1) if total and depth else ()
    ):
        yield from (
            (first, *rest)
            for rest in iter_packing_strategies(total - first, depth - 1, first)
        )


def solve_repeat_counts(strategies: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a non-negative repeat count per strategy, minimizing the squared error against `counts`, in tokens.

    Uses the Lawson-Hanson active set method. It selects at most one strategy per size, so rounding
    has little effect on the solution. Size 0 pads shorter strategies and has zero weight.
    """
    weights = np.arange(len(counts), dtype=float)
    target = weights * counts
    active = np.empty(0, int)
    coeffs = np.empty(0)
    columns = np.empty((len(counts), 0))
    norms = np.sqrt((weights[strategies] ** 2).sum(axis=1))
    for _ in range(10 * len(counts)):
        gains = (weights * (target - columns @ coeffs))[strategies].sum(axis=1) / norms
        gains[active] = 0
        best = gains.argmax()
        if gains[best] <= 1e-9 * target.max():
            break
        active = np.append(active, best)
        coeffs = np.append(coeffs, 0.0)
        columns = np.column_stack(
            [columns, weights * np.bincount(strategies[best], minlength=len(counts))]
        )
        while (
            (unconstrained := np.linalg.solve(columns.T @ columns, columns.T @ target))
            < 0
        ).any():
            # Step towards the unconstrained solution until a coefficient reaches zero, then drop that strategy.
            step_sizes = np.divide(
                coeffs,
                coeffs - unconstrained,
                out=np.ones(len(unconstrained)),
                where=unconstrained < 0,
            )
            keep_mask = np.arange(len(unconstrained)) != step_sizes.argmin()
            coeffs = np.maximum(coeffs + step_sizes.min() * (unconstrained - coeffs), 0)
            active = active[keep_mask]
            coeffs = coeffs[keep_mask]
            columns = columns[:, keep_mask]
        coeffs = unconstrained
    repeat_counts = np.zeros(len(strategies))
    repeat_counts[active] = coeffs
    return repeat_counts


class _SequenceAllocator:
    """Assign pieces to groups of sequences with the same layout, tracked as (free tokens, first sequence id, count)."""

    def __init__(self, histogram: np.ndarray):
        self.window, self.runs = len(histogram) - 1, []
        self._counts = histogram.tolist()
        self._left = histogram.tolist()
        self._groups: list[tuple[int, int, int]] = []
        self._n_sequences = 0

    def repeat(self, slots: list[range], n_repeats: int) -> None:
        """Allocate up to `n_repeats` sequences, filling each slot with the longest remaining piece in its range."""
        while n_repeats:
            length_counts = Counter()
            for lengths in slots:
                length = next(
                    (
                        length
                        for length in lengths
                        if self._left[length] > length_counts[length]
                    ),
                    None,
                )
                if length is None:
                    return
                length_counts[length] += 1
            n = min(
                n_repeats,
                *(
                    self._left[length] // per_sequence
                    for length, per_sequence in length_counts.items()
                ),
            )
            free_tokens = self.window
            first_sequence = self._open(n)
            for length, per_sequence in length_counts.items():
                free_tokens = self._place(
                    length, per_sequence, free_tokens, first_sequence, n
                )
            insort(self._groups, (free_tokens, first_sequence, n))
            n_repeats -= n

    def fit_best(self, length: int) -> None:
        """Assign the remaining pieces of `length` to the fullest sequences with room, allocating new ones as needed."""
        while remaining := self._left[length]:
            index = bisect_left(self._groups, (length,))
            free_tokens, first_sequence, available = (
                self._groups.pop(index)
                if index < len(self._groups)
                else (self.window, None, remaining)
            )
            per_sequence = min(free_tokens // length, remaining)
            n = min(available, remaining // per_sequence)
            if first_sequence is None:
                first_sequence = self._open(n)
            elif n < available:
                insort(self._groups, (free_tokens, first_sequence + n, available - n))
            insort(
                self._groups,
                (
                    self._place(length, per_sequence, free_tokens, first_sequence, n),
                    first_sequence,
                    n,
                ),
            )

    def _open(self, n: int) -> int:
        self._n_sequences += n
        return self._n_sequences - n

    def _place(
        self,
        length: int,
        per_sequence: int,
        free_tokens: int,
        first_sequence: int,
        n: int,
    ) -> int:
        first_rank = self._counts[length] - self._left[length]
        self.runs.append(
            PlacementRun(
                length,
                first_rank,
                n * per_sequence,
                first_sequence,
                per_sequence,
                self.window - free_tokens,
            )
        )
        self._left[length] -= n * per_sequence
        return free_tokens - per_sequence * length

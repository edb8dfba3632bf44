"""A frequent-pattern tree (FP-tree; Han, Pei and Yin, 2000) stored in flat arrays.

Rows of ordered items are inserted from the root, so rows with a common prefix share nodes. Summing over
all item pairs within each row then requires visiting each (node, ancestor) pair only once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ROOT = -1


class PatternTree(NamedTuple):
    """Parallel arrays of each node's item, parent and weight (the total multiplicity of rows passing through it)."""

    items: np.ndarray
    parents: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_rows(
        cls, items: np.ndarray, offsets: np.ndarray, multiplicities: np.ndarray
    ) -> "PatternTree":
        """Build the tree level by level from the rows concatenated in `items`. Item values must be below 2**31."""
        levels = [(np.zeros(0, np.int64),) * 3]
        n_nodes = 0
        positions, ends, parents = (
            offsets[:-1],
            offsets[1:],
            np.full(len(multiplicities), _ROOT),
        )
        while (has_next := positions < ends).any():
            positions, ends, parents, multiplicities = (
                array[has_next] for array in (positions, ends, parents, multiplicities)
            )
            edges, edge_indices = np.unique(
                parents << 32 | items[positions], return_inverse=True
            )
            weights = np.zeros(len(edges), np.int64)
            np.add.at(weights, edge_indices, multiplicities)
            levels.append((edges & 0xFFFFFFFF, edges >> 32, weights))
            positions, parents, n_nodes = (
                positions + 1,
                n_nodes + edge_indices,
                n_nodes + len(edges),
            )
        return cls(*map(np.concatenate, zip(*levels)))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (ancestor items, node items, weights) for all ancestor-node pairs, one batch per distance."""
        nodes = np.arange(len(self.items))
        ancestors = self.parents
        while (has_ancestor := ancestors != _ROOT).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield self.items[ancestors], self.items[nodes], self.weights[nodes]
            ancestors = self.parents[ancestors]

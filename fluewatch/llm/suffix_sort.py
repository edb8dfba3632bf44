"""Deep-shallow sorting of one bucket of suffixes.

From Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004).
Multikey quicksort orders the suffixes up to a shallow depth. Remaining ties share a long prefix and
are sorted with a blind trie, which skips the prefix by inspecting only the bytes where suffixes diverge.
"""

from collections.abc import Sequence
from typing import NamedTuple

_KEY_BYTES = 32


def deep_shallow_sort(suffixes: Sequence[bytes], shallow_depth: int) -> list[int]:
    """Return the indices that sort the suffixes in lexicographic order."""
    order = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            order += indices
        elif depth >= shallow_depth:
            order += _blind_trie_sort(suffixes, indices)
        else:
            step = min(_KEY_BYTES, shallow_depth - depth)
            keys = [suffixes[index][depth : depth + step] for index in indices]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(indices, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += [(greater, depth), (equal, depth + step), (less, depth)]
    return order


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


class _Fork(NamedTuple):
    """An internal trie node. Branches are keyed by the byte at `depth`, or by empty bytes if the suffix ends there."""

    depth: int
    branches: dict[bytes, "_Fork | list[int]"]


def _blind_trie_sort(suffixes: Sequence[bytes], indices: list[int]) -> list[int]:
    """Sort suffix indices with a blind trie.

    Each leaf lists the indices of equal suffixes. An insertion compares the new suffix with only one other.
    """
    root = {b"": [indices[0]]}
    for index in indices[1:]:
        suffix, node = suffixes[index], root[b""]
        while isinstance(node, _Fork):
            node = node.branches.get(suffix[node.depth : node.depth + 1]) or next(
                iter(node.branches.values())
            )
        nearest = suffixes[node[0]]
        if suffix == nearest:
            node.append(index)
            continue
        depth, branches, key = common_prefix_length(suffix, nearest), root, b""
        while isinstance(node := branches[key], _Fork) and node.depth < depth:
            branches, key = node.branches, suffix[node.depth : node.depth + 1]
        if not (isinstance(node, _Fork) and node.depth == depth):
            node = branches[key] = _Fork(depth, {nearest[depth : depth + 1]: node})
        node.branches[suffix[depth : depth + 1]] = [index]
    order, stack = [], [root[b""]]
    while stack:
        if isinstance(node := stack.pop(), _Fork):
            stack += [node.branches[key] for key in sorted(node.branches, reverse=True)]
        else:
            order += node
    return order

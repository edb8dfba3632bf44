"""Prediction by partial matching (PPM) with a static model (Cleary and Witten, 1984; Moffat, 1990).

A byte is coded in the longest context in which it has been seen. Each longer context costs an escape,
whose count is the number of distinct bytes seen in that context (method C). Bytes that a longer context
would have predicted are excluded from shorter ones, and the order -1 fallback is uniform over the
remaining bytes. The probabilities of all 256 bytes therefore sum to one, and the code lengths are exact.

An n-gram is a byte together with its context, encoded as one big-endian integer.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from fluewatch.llm.batches import find_run_starts

MAX_ORDER = 6
_STRIDE = 1 << 21


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def iter_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start position, n-grams) for each chunk of `data`, with one n-gram per byte.

    Each text is left-padded with 0xFF, which never occurs in UTF-8.
    """
    for start in range(0, len(data), _STRIDE):
        overlap = min(start, order)
        chunk = data[start - overlap : start + _STRIDE]
        padded = np.concatenate([np.zeros(7 - overlap, np.uint8), chunk])
        ngrams = np.ndarray(len(chunk) - overlap, ">i8", padded, strides=(1,)).astype(
            np.int64
        )
        for prefix_length in range(1, order + 1):
            positions = offsets[:-1] + prefix_length - 1 - start
            ngrams[
                positions[(positions >= 0) & (positions < len(ngrams))]
            ] |= ~_low_bytes_mask(prefix_length)
        yield start, ngrams & _low_bytes_mask(order + 1)


class _ContextLevel(NamedTuple):
    """Sorted contexts and n-grams for one context length. `shadow` is the count a context excludes from its parent."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    shadow: np.ndarray


def _lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(sorted_keys.searchsorted(keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys


class ContextTree:
    """PPM model for one language, with one level per context length from 0 to `order` bytes.

    A context's parent is the same context without its oldest byte.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            level_ngrams, inverse = np.unique(
                ngrams & _low_bytes_mask(depth + 1), return_inverse=True
            )
            level_counts, context_starts = np.bincount(
                inverse, counts
            ), find_run_starts(level_ngrams >> 8)
            parent_counts = np.zeros(len(level_ngrams))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    parent.grams.searchsorted(level_ngrams & _low_bytes_mask(depth))
                ]
            totals, excluded_counts = (
                np.add.reduceat(values, context_starts)
                for values in (level_counts, parent_counts)
            )
            n_symbols = np.diff(context_starts, append=len(level_ngrams))
            self._levels.append(
                _ContextLevel(
                    level_ngrams,
                    level_counts,
                    level_ngrams[context_starts] >> 8,
                    totals,
                    n_symbols,
                    excluded_counts,
                )
            )

    def frozen(self) -> list[np.ndarray]:
        return [array for level in self._levels for array in level]

    @classmethod
    def thawed(cls, arrays: Iterator[np.ndarray], order: int) -> "ContextTree":
        """Deserialize the next tree from an iterator over `frozen` arrays, without copying them."""
        tree = cls.__new__(cls)
        tree._levels = [
            _ContextLevel(*islice(arrays, len(_ContextLevel._fields)))
            for _ in range(order + 1)
        ]
        return tree

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits, excluded_counts, n_excluded_symbols = np.zeros((3, len(ngrams)))
        is_pending = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            active = np.flatnonzero(is_pending)
            context_indices, context_found = _lookup_sorted(
                level.contexts, ngrams[active] >> 8 & _low_bytes_mask(depth)
            )
            active = active[context_found]
            context_indices = context_indices[context_found]
            ngram_indices, ngram_found = _lookup_sorted(
                level.grams, ngrams[active] & _low_bytes_mask(depth + 1)
            )
            # If all of a context's bytes are excluded, the escape has probability 1 and costs zero bits.
            escape_counts = np.maximum(
                level.kinds[context_indices] - n_excluded_symbols[active], 1
            )
            total = (
                level.totals[context_indices] - excluded_counts[active] + escape_counts
            )
            bits[active] -= np.log2(
                np.where(ngram_found, level.counts[ngram_indices], escape_counts)
                / total
            )
            is_pending[active], excluded_counts[active], n_excluded_symbols[active] = (
                ~ngram_found,
                level.shadow[context_indices],
                level.kinds[context_indices],
            )
        bits[is_pending] += np.log2(256 - n_excluded_symbols[is_pending])
        return bits

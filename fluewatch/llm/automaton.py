"""An Aho-Corasick (1975) automaton over word IDs, stored in flat arrays at 16 bytes per state.

States are numbered in breadth-first order, and each state's entry in `edges` packs its parent state and incoming
word ID. The array is therefore sorted, and the goto function is a binary search. No state is deeper than the longest
pattern, so a text can be split into lanes and scanned in parallel, with a warm-up of that length for each lane.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# ID for a word that appears in no pattern. It resets the automaton to the root state.
UNKNOWN_WORD = -1
NO_PATTERN = -1

_ROOT = 0
_LANE_WARMUP_MULTIPLE = 12


class Automaton(NamedTuple):
    """Each state's edge, failure link and longest match, and each pattern's length and longest proper suffix pattern."""

    edges: np.ndarray
    failures: np.ndarray
    longest: np.ndarray
    lengths: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of_patterns(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Return an automaton for the given slices of `words`, and each slice's pattern ID. Duplicates share an ID."""
        edges = np.empty(lengths.sum() + 1, np.int64)
        states = np.full(len(starts), _ROOT)
        levels = [slice(0, 1)]
        edges[_ROOT] = -1
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            level, inverse = np.unique(
                states[active] << 32 | words[starts[active] + depth],
                return_inverse=True,
            )
            levels.append(slice(levels[-1].stop, levels[-1].stop + len(level)))
            edges[levels[-1]], states[active] = (
                level,
                levels[-1].stop - len(level) + inverse,
            )
        end_states, first_idx, pattern_ids = np.unique(
            states, return_index=True, return_inverse=True
        )
        failures = np.zeros(levels[-1].stop, np.int32)
        longest = np.full(levels[-1].stop, NO_PATTERN, np.int32)
        longest[end_states] = np.arange(len(end_states))
        automaton = cls(
            edges[: levels[-1].stop],
            failures,
            longest,
            lengths[first_idx],
            np.empty(len(end_states), np.int32),
        )
        for level in levels[2:]:
            failures[level] = automaton._step(
                failures[edges[level] >> 32], edges[level] & 0xFFFFFFFF
            )
            longest[level] = np.where(
                longest[level] == NO_PATTERN, longest[failures[level]], longest[level]
            )
        automaton.suffixes[:] = longest[failures[end_states]]
        return automaton, pattern_ids

    def scan(self, words: np.ndarray) -> np.ndarray:
        """Return the ID of the longest pattern ending at each word, or NO_PATTERN."""
        n_warmup = int(self.lengths.max(initial=1))
        n_steps = _LANE_WARMUP_MULTIPLE * n_warmup
        n_lanes = len(words) // n_steps + 1
        padded = np.full(n_warmup + n_lanes * n_steps, UNKNOWN_WORD)
        states = np.full(n_lanes, _ROOT)
        padded[n_warmup : n_warmup + len(words)], state_history = words, []
        for step in range(n_warmup + n_steps):
            state_history.append(
                states := self._step(states, padded[step::n_steps][:n_lanes])
            )
        return self.longest[
            np.column_stack(state_history[n_warmup:]).ravel()[: len(words)]
        ]

    def with_suffixes(
        self, pattern_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (input indices, pattern IDs) for the given patterns, then for all patterns that are their suffixes."""
        indices = np.arange(len(pattern_ids))
        yield indices, pattern_ids
        while (has_suffix := self.suffixes[pattern_ids] != NO_PATTERN).any():
            indices = indices[has_suffix]
            pattern_ids = self.suffixes[pattern_ids[has_suffix]]
            yield indices, pattern_ids

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        next_states = np.full(len(words), _ROOT)
        pending = np.flatnonzero(words != UNKNOWN_WORD)
        states = states[pending].astype(np.int64)
        while len(pending):
            # Sort the search keys to improve the memory locality of the binary searches.
            order = np.argsort(edges := states << 32 | words[pending])
            pending = pending[order]
            states = states[order]
            edges = edges[order]
            edge_idx = np.minimum(self.edges.searchsorted(edges), len(self.edges) - 1)
            has_edge = self.edges[edge_idx] == edges
            next_states[pending[has_edge]], needs_fallback = edge_idx[
                has_edge
            ], ~has_edge & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]].astype(np.int64)
        return next_states

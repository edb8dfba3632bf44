"""Tests that packing preserves every token ID, never exceeds the window and keeps padding low."""

from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluewatch.llm.packing import build_sequences, split_documents, place_pieces
from fluewatch.llm.packing_plan import (
    iter_packing_strategies,
    plan_packing,
    solve_repeat_counts,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents

property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 60]), min_size=1, max_size=24
).map(lambda counts: np.array([0, *counts]))


def assert_contiguous(placements, window: int) -> None:
    """Assert that pieces are contiguous and fit the window, and that sequence IDs are consecutive from 0.

    `placements` holds (sequence_id, offset, length) tuples.
    """
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id]) and offset + length <= window
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))


def test_packing_strategies_cover_all_combinations_up_to_max_depth():
    candidates = (
        strategy
        for depth in (1, 2, 3)
        for strategy in combinations_with_replacement(range(12, 0, -1), depth)
    )
    assert sorted(iter_packing_strategies(12, 3, 12)) == sorted(
        strategy for strategy in candidates if sum(strategy) == 12
    )


@property_test_settings
@given(histograms)
def test_repeat_counts_satisfy_nnls_optimality_conditions(counts):
    size = len(counts) - 1
    strategies = np.array(
        [
            strategy + (0,) * (3 - len(strategy))
            for strategy in iter_packing_strategies(size, 3, size)
        ]
    )
    matrix = np.array(
        [
            np.bincount(strategy, minlength=size + 1) * np.arange(size + 1)
            for strategy in strategies
        ]
    ).T
    repeats = solve_repeat_counts(strategies, counts)
    gradient = matrix.T @ (counts * np.arange(size + 1) - matrix @ repeats)
    assert (
        (repeats >= 0).all()
        and (gradient < 1e-3).all()
        and np.allclose(gradient[repeats > 0], 0, atol=1e-3)
    )


@property_test_settings
@given(histograms, st.integers(1, 4), st.integers(1, 30))
def test_plan_places_every_piece_exactly_once(histogram, depth, bins):
    ranks, placements = [], []
    for run in plan_packing(histogram, depth, bins):
        for piece_index in range(run.n_pieces):
            sequence, slot = divmod(piece_index, run.per_sequence)
            ranks.append((run.length, run.first_rank + piece_index))
            placements.append(
                (
                    run.first_sequence + sequence,
                    run.first_offset + slot * run.length,
                    run.length,
                )
            )
    assert sorted(ranks) == [
        (length, rank)
        for length, count in enumerate(histogram)
        for rank in range(count)
    ]
    assert_contiguous(placements, len(histogram) - 1)


def count_sequences(runs) -> int:
    return max(run.first_sequence + run.n_pieces // run.per_sequence for run in runs)


def test_least_squares_finds_perfect_packing_missed_by_greedy():
    histogram = np.bincount([4, 3, 3], minlength=11) * 600
    assert count_sequences(plan_packing(histogram, depth=3, bins=10)) == 600
    assert count_sequences(plan_packing(histogram, depth=1, bins=10)) == 700


def brute_force_min_sequences(
    lengths: tuple[int, ...], window: int, capacities: tuple[int, ...] = ()
) -> int:
    """Return the minimum sequence count by trying each piece in every open sequence and in a new one.

    `capacities` holds the remaining capacity of each open sequence.
    """
    if not lengths:
        return len(capacities)
    next_states = {
        (*capacities[:i], capacity - lengths[0], *capacities[i + 1 :])
        for i, capacity in enumerate((*capacities, window))
    }
    feasible_states = {tuple(sorted(state)) for state in next_states if min(state) >= 0}
    return min(
        brute_force_min_sequences(lengths[1:], window, state)
        for state in feasible_states
    )


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    cases = [
        tuple(np.random.default_rng(seed).integers(1, 11, 8).tolist())
        for seed in range(200)
    ]
    plans = (
        plan_packing(np.bincount(lengths, minlength=13), depth=3, bins=12)
        for lengths in cases
    )
    excess = Counter(
        count_sequences(plan) - brute_force_min_sequences(lengths, 12)
        for plan, lengths in zip(plans, cases)
    )
    assert excess.keys() <= {0, 1} and excess[0] >= 190


def test_plan_for_billions_of_pieces_stays_small_with_low_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1.0, 200_000).astype(int) % 2048 + 1
    )
    histogram = np.bincount(lengths, minlength=2049) * 100_003
    runs = plan_packing(histogram, depth=3, bins=256)
    assert len(runs) < 30_000 and sum(run.n_pieces for run in runs) == histogram.sum()
    assert histogram @ np.arange(2049) > 0.995 * 2048 * count_sequences(runs)


def test_sequences_preserve_all_token_ids_of_edge_case_rows(
    odd_docs, vocabulary, plain_ids
):
    pieces_df = split_documents(odd_docs, vocabulary, window=96).selectExpr(
        "*", "'mine' AS rank", "'mine' AS lane"
    )
    placed = place_pieces(pieces_df, window=96)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in build_sequences(placed, 96).collect()
    }
    placed, ids_by_doc = sorted(
        placed.collect(), key=lambda piece: piece.start
    ), defaultdict(list)
    for piece in placed:
        ids = ids_by_doc[piece.doc_key, piece.doc_id, piece.doc_tokens]
        assert (piece.start, piece.rank, piece.lane) == (len(ids), "mine", "mine")
        ids += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    expected = Counter(
        (doc_id, len(plain_ids(text)) + 1, *plain_ids(text), 1)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((*document[1:], *ids) for document, ids in ids_by_doc.items())
        == expected
    )
    assert_contiguous(
        [(piece.sequence_id, piece.offset, piece.length) for piece in placed], 96
    )


def test_full_window_pieces_are_not_shuffled(spark, vocabulary, rows_moved):
    pieces_df = split_documents(documents(spark, [(1, " a" * 16_000)]), vocabulary, 16)
    with rows_moved() as metrics:
        assert len(build_sequences(place_pieces(pieces_df, 16), 16).collect()) == 1001
    assert metrics["shuffled"] < 50


def test_sequences_are_padded_unless_length_is_power_of_two(spark, vocabulary):
    docs_df = documents(spark, [(1, " a" * 7), (2, " a" * 10)])
    sequences_df = build_sequences(
        place_pieces(split_documents(docs_df, vocabulary, 16), 16), 16, pad_id=9
    )
    actual = {
        row.n_tokens: np.frombuffer(row.ids, "<u4").tolist()
        for row in sequences_df.collect()
    }
    assert actual == {8: [257] * 7 + [1], 11: [257] * 10 + [1] + [9] * 5}


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        place_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_key long, start long, length long"),
            window=8,
        )

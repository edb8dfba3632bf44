"""Test R-tree search and hard negative mining against brute-force pairwise scoring. All vectors are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fluewatch.llm import negatives
from fluewatch.llm.negatives import SearchGridConfig, mine_hard_negatives
from fluewatch.llm.rtree import NO_MATCH, RTree
from tests.llm.corpora import EMBEDDING_SCHEMA, collect_multiset
from tests.support import LARGE_DATA_CONF


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 120),
    st.integers(1, 5),
    st.sampled_from([0, 2**29]),
    st.integers(1, 4),
    st.integers(0, 99),
)
def test_rtree_search_matches_brute_force(n_points, n_dims, offset, k, seed):
    rng = np.random.default_rng(seed)
    points, queries = (rng.integers(-3, 4, (n, n_dims)) + offset for n in (n_points, 6))
    tags = rng.integers(0, 3, n_points)
    excluded_tags = rng.integers(0, 3, 6)
    scores = queries @ points.T
    windows = np.array([rng.choice(query_scores, (3, 2)) for query_scores in scores])
    result = RTree(points, leaf_size=4, fan_out=3).search(
        queries, windows, k, tags, excluded_tags
    )
    for query, window in np.ndindex(6, 3):
        low, high = windows[query, window]
        candidates = [
            n
            for n in range(n_points)
            if low <= scores[query, n] <= high and tags[n] != excluded_tags[query]
        ]
        expected = sorted(candidates, key=lambda n: -scores[query, n])[:k]
        assert result.points[query, window].tolist() == expected + [NO_MATCH] * (
            k - len(expected)
        )
        assert (
            result.scores[query, window, : len(expected)].tolist()
            == scores[query, expected].tolist()
        )


@pytest.mark.parametrize("window", [(-(10**9), 10**9), (0, 1000), (10**8, 10**9)])
def test_prunes_nodes_outside_score_window_or_below_kth_score(window):
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    tags = np.zeros(20_000)
    result = RTree(points, leaf_size=16).search(
        np.array([[30, 40]]), np.array([[window]]), 3, tags, np.ones(1)
    )
    assert result.n_scored < len(points) / 10


def brute_force_negatives(rows, is_anchor) -> Counter:
    def is_valid(vec_id, vector, label) -> bool:
        return None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 2**22 for x in vector
        )

    quantized_rows = [
        (row[0], [math.floor(256 * x) for x in row[1]], row[2])
        for row in rows
        if is_valid(*row)
    ]
    expected = Counter()
    for i, (anchor_id, anchor, anchor_label) in enumerate(quantized_rows):
        candidates = (
            quantized_rows[:i] + quantized_rows[i + 1 :] if is_anchor(anchor_id) else []
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, v)), vec_id, label)
            for vec_id, v, label in candidates
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, label in ranked if label == anchor_label
        ][:5]:
            all_negatives = [
                (vec_id, -score)
                for score, vec_id, label in ranked
                if label != anchor_label
            ]
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in all_negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (negative_id, negative_score) in enumerate(hard_negatives[:3], 1):
                expected[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                ] += 1
    return expected


@pytest.mark.parametrize(
    "grid, options",
    [
        (SearchGridConfig(), {}),
        (SearchGridConfig(shard_rows=25, block_anchors=12), LARGE_DATA_CONF),
        (SearchGridConfig(components=64), {}),
    ],
)
def test_triplets_match_brute_force_with_ties_duplicates_and_edge_cases(
    spark, configure, grid, options
):
    configure(options)
    choice = random.Random(0).choice
    rows = [
        (n, [choice(range(-9, 10)) / 512 for _ in range(3)], choice([0, 0, 0, 1, 2]))
        for n in range(-20, 130)
    ]
    rows += [(n, [1 / 64] * 3, n % 2) for n in range(130, 180)] + rows[20:24]
    rows += [
        (200 + n, [1.0, edge_value, 1.0], 1)
        for n, edge_value in enumerate([None, math.nan, math.inf, 3e38, 2.0**21])
    ]
    rows += [
        (210, None, 0),
        (215, [1.0], None),
        (None, [1.0], 0),
        (220, [], 0),
        (225, [0.5], 1),
        (230, [1.0] * 4, 9),
    ]
    conflicting_columns = (
        f"1 AS {name}"
        for name in ("key", "vector", "score", "rank", "is_anchor", "`odd.name`")
    )
    embeddings = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    actual = collect_multiset(
        mine_hard_negatives(embeddings, F.col("vec_id") % 5 == 0, grid=grid), "*"
    )
    assert (
        actual == brute_force_negatives(rows, lambda vec_id: vec_id % 5 == 0)
        and len(actual) > 300
    )


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 100, 2: -100, 10: 49, 11: 50, 12: 95, 13: 96, 14: -60}
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], vec_id // 10) for vec_id, score in scores.items()),
    ]
    result = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), F.col("vec_id") == 0
    )
    assert sorted(collect_multiset(result, "*")) == [
        (0, 1, 1, 12, 100, 95),
        (0, 1, 2, 11, 100, 50),
    ]


@pytest.mark.parametrize(
    "width, expected", [(0, (160, 4)), (64, (160, 4)), (4096, (10_240, 256))]
)
def test_higher_dimensional_vectors_use_more_shards_and_blocks(spark, width, expected):
    partition_counts = SearchGridConfig().cuts(
        F.lit(10 * 2**20), F.lit(2**18), F.lit(width), n_tasks=8
    )
    assert tuple(spark.range(1).select(*partition_counts).first()) == expected


def test_search_results_are_independent_of_anchor_batch_size(monkeypatch):
    vectors = np.random.default_rng(0).integers(-5, 6, (200, 3)).tolist()
    windows = [[-100, 100, 0, i][: 2 + 2 * (i % 2)] for i in range(10)] + [None] * 190
    ids = {"key": range(200), "vec_id": range(200)}
    cell_table = pa.table(
        {**ids, "tag": [0, 1] * 100, "vector": vectors, "windows": windows}
    )
    single_batch_result = negatives._search_cell(cell_table, 3)
    monkeypatch.setattr(negatives, "_ANCHORS_PER_SEARCH", 3)
    assert (
        negatives._search_cell(cell_table, 3) == single_batch_result
        and len(single_batch_result) == 3 * 15
    )

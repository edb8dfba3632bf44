"""Test the prefix-filtered similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluewatch.llm import jaccard, packets
from fluewatch.llm.jaccard import (
    group_near_duplicates,
    overlap_upper_bound,
    find_similar_pairs,
)
from fluewatch.llm.shingles import hash_shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_input,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import LARGE_DATA_CONF

property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def build_shingles(text, size=5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    )


def links(rows, threshold_pct=80, shingle_size=5):
    shingle_sets = [build_shingles(text, shingle_size) for _, text in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            yield i, j, len(a & b) / len(a | b)


def groups(rows, threshold_pct=80, shingle_size=5) -> Counter:
    labels = list(range(len(rows)))
    for i, j, _ in links(rows, threshold_pct, shingle_size):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return Counter(
        (
            doc_id,
            len(build_shingles(text, shingle_size)),
            min(ids_by_label[label], default=None),
            labels.count(label),
        )
        for (doc_id, text), label in zip(rows, labels)
    )


def collect_components(result) -> Counter:
    return collect_multiset(
        result, "doc_id", "n_shingles", "component_id", "component_size"
    )


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Repeatedly copy, edit, truncate and splice texts so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_text(100 * seed + n, 70) for n in range(6)]
    while len(texts) < 150:
        text, other = rng.choices(texts, k=2)
        variants = [
            text,
            apply_random_edits(text, rng.randrange(40), rng.randint(1, 2)),
            text[:-50],
            f"{other[:60]} {text}",
        ]
        texts.append(rng.choice(variants))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@property_test_settings
@given(
    st.lists(st.none() | st.text("aAbÉé \n\v\xa0\x1c", max_size=25), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, shingle_size):
    hashes, sizes = hash_shingle_sets(
        pa.array(["before", *texts], pa.string())[1:], shingle_size
    )
    actual = [set(doc_hashes) for doc_hashes in np.split(hashes, np.cumsum(sizes))[:-1]]
    expected = [build_shingles(text, shingle_size) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@property_test_settings
@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)))
def test_suffix_filter_upper_bound_converges_to_exact_overlap(left, right):
    arrays = np.array(sorted(left)), np.array(sorted(right))
    assert (
        min(len(left), len(right))
        >= overlap_upper_bound(*arrays)
        >= overlap_upper_bound(*arrays, depth=6)
        == len(left & right)
    )


@pytest.mark.parametrize("seed, percent, size", [(1, 80, 5), (2, 65, 3)])
def test_components_match_brute_force(spark, configure, seed, percent, size):
    if seed == 2:
        configure(LARGE_DATA_CONF)
        configure(
            {
                "spark.fluewatch.rowsPerTask": "400",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "99",
            }
        )
    rows = generate_near_duplicate_corpus(seed)
    result = group_near_duplicates(documents(spark, rows), percent / 100, size)
    assert collect_components(result) == groups(rows, percent, size)


@pytest.mark.parametrize("in_hops", [False, True])
def test_equivalence_class_pairs_match_brute_force(
    spark, configure, monkeypatch, in_hops
):
    if in_hops:
        monkeypatch.setattr(packets, "_MOST_PACKETS", 4)
    configure({"spark.fluewatch.rowsPerTask": "200"})
    rows = generate_near_duplicate_corpus(3)
    class_by_shingles = {
        build_shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    class_ids = [class_by_shingles[build_shingles(text)] for _, text in rows]
    result = find_similar_pairs(documents(spark, rows))
    expected = {
        (*sorted((class_ids[i], class_ids[j])), similarity)
        for i, j, similarity in links(rows)
        if similarity < 1
    }
    assert collect_multiset(
        result.pairs, "left_class", "right_class", "similarity"
    ) == Counter(expected)
    assert collect_multiset(result.members, "doc_id", "class_id") == Counter(
        (row[0], class_id) for row, class_id in zip(rows, class_ids)
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_prefix(n_shingles, seed):
        return " ".join(generate_text(seed, 200).split()[: n_shingles + 4])

    rows = [
        (1, make_prefix(100, 1)),
        (2, make_prefix(80, 1)),
        (3, make_prefix(64, 1)),
        (4, make_prefix(100, 2)),
        (5, make_prefix(79, 2)),
    ]
    result = group_near_duplicates(documents(spark, rows))
    assert sorted(collect_multiset(result, "doc_id", "component_id")) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
    ]


def test_groups_edge_case_rows_with_one_representative_per_component(odd_docs):
    result = group_near_duplicates(odd_docs)
    assert collect_components(result) == groups(EDGE_CASE_ROWS)
    assert_preserves_input(result, odd_docs)
    assert collect_multiset(
        result.filter("not is_representative"), "doc_id"
    ) == Counter([(5,), (6,), (None,)])


def test_verification_count_is_linear_for_large_near_duplicate_group(
    spark, monkeypatch
):
    checked_pairs = []
    original_verified = jaccard._PrefixFilterJoin.verified

    def verified_spy(join, candidates):
        checked_pairs.extend(candidates.collect())
        return original_verified(join, candidates)

    monkeypatch.setattr(jaccard._PrefixFilterJoin, "verified", verified_spy)
    rows = [
        (n, apply_random_edits(generate_text(0, 300), n, 1 + n % 3))
        for n in range(1500)
    ]
    assert collect_multiset(
        group_near_duplicates(documents(spark, rows)), "component_id"
    ) == {(0,): 1500}
    assert len(set(checked_pairs)) == len(checked_pairs) < 5 * 1500

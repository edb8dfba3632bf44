"""Tests for sparse suffix array deduplication against a brute-force sliding-window count."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluewatch.llm.repeats import remove_repeated_substrings
from fluewatch.llm.suffix_sort import deep_shallow_sort
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_input,
    collect_multiset,
    documents,
    generate_text,
)


def brute_force_removals(rows, size: int) -> Counter:
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        content[i : i + size]
        for content in contents
        for i in range(len(content) - size + 1)
    )
    expected = Counter()
    for (doc_id, _), content in zip(rows, contents):
        mask = bytearray(len(content))
        for i in range(len(content) - size + 1):
            if window_counts[content[i : i + size]] > 1:
                mask[i : i + size] = b"\1" * size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, mask) if not is_removed
        )
        expected[
            doc_id,
            len(content),
            sum(mask),
            tuple(run.span() for run in re.finditer(b"\1+", mask)),
            kept_bytes,
        ] += 1
    return expected


def collect_removals(result_df) -> Counter:
    return collect_multiset(
        result_df, "doc_id", "n_bytes", "n_removed", "spans", "kept_bytes"
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("a\0b", max_size=8).map(str.encode), max_size=25),
    st.sampled_from([0, 1, 3, 40]),
)
def test_deep_shallow_order_is_lexicographic(suffixes, shallow_depth):
    order = deep_shallow_sort(suffixes, shallow_depth)
    assert sorted(order) == list(range(len(suffixes))) and [
        suffixes[index] for index in order
    ] == sorted(suffixes)


@pytest.mark.parametrize(
    "size, core, bucket", [(16, 3, 20_000), (14, 2, 3), (60, 8, 20_000)]
)
def test_removes_exactly_the_repeated_windows(spark, size, core, bucket):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(60)]
    for _ in range(25):
        first, second = rng.choices(texts, k=2)
        texts.append(first[rng.randrange(90) :] + "é" + second[: rng.randrange(90)])
    rows = list(enumerate([*texts, "c" * size, "d" * (size + 1), "xyz" * 70]))
    assert collect_removals(
        remove_repeated_substrings(documents(spark, rows), size, core, bucket)
    ) == brute_force_removals(rows, size)


def test_min_length_is_inclusive_and_matches_stop_at_document_boundaries(spark):
    at_min = generate_text(1, 200)[:400]
    below_min = generate_text(2, 200)[:399]
    split_text = generate_text(3, 200)[:600]
    texts = [
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    result_df = remove_repeated_substrings(
        documents(spark, enumerate(texts)).coalesce(1)
    )
    assert sorted(collect_multiset(result_df, "doc_id", "kept_text")) == list(
        enumerate(["<>", "[]", *texts[2:]])
    )


def test_detects_common_passage_in_skewed_bucket(spark):
    passage = generate_text(0, 200)
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {passage[: 380 + n]} {generate_text(-n - 999, 60)}",
        )
        for n in range(1, 80)
    ]
    assert collect_removals(
        remove_repeated_substrings(documents(spark, rows), bucket_suffixes=30)
    ) == brute_force_removals(rows, 400)


def test_partial_utf8_character_is_kept_in_bytes_but_dropped_from_text(spark):
    passage = generate_text(1, 100)
    result_df = remove_repeated_substrings(
        documents(spark, [(1, f"a{passage}é!"), (2, f"b{passage}è?")])
    )
    assert sorted(collect_multiset(result_df, "kept_bytes", "kept_text")) == [
        (b"a\xa9!", "a!"),
        (b"b\xa8?", "b?"),
    ]


def test_handles_edge_case_rows(odd_docs):
    result_df = remove_repeated_substrings(odd_docs)
    assert collect_removals(result_df) == brute_force_removals(EDGE_CASE_ROWS, 400)
    assert_preserves_input(result_df, odd_docs)
    assert sorted(
        collect_multiset(result_df.filter("doc_id in (1, 2)"), "doc_id", "kept_text")
    ) == [(1, None), (2, "")]


@pytest.mark.parametrize("bucket", [20_000, 4])
def test_measures_second_repeat_length_with_same_suffix_array(spark, bucket):
    rng = random.Random(bucket)
    phrases = ["".join(rng.choices("abc", k=rng.randrange(5, 50))) for _ in range(12)]
    rows = [(n, "".join(rng.choices(phrases, k=rng.randrange(6)))) for n in range(80)]
    # Long enough that its blocks are split across two chunks within a task.
    rows.append((80, "".join(rng.choices("defghijk", k=300_000))))
    result_df = remove_repeated_substrings(
        documents(spark, rows), 45, 12, bucket, measured_bytes=20
    )
    assert collect_removals(result_df) == brute_force_removals(rows, 45)
    assert collect_multiset(result_df, "doc_id", "n_repeated") == Counter(
        (row[0], row[2]) for row in brute_force_removals(rows, 20)
    )

"""Test automaton-based contamination detection against brute-force n-gram matching."""

import random
import re
from collections import Counter

import pytest

from fluewatch.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_input,
    collect_multiset,
    documents,
    generate_text,
)


def tokenize_words(text) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, ngram_size: int) -> Counter:
    expected = Counter()
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for item_id, item_words in (
            (item_id, tokenize_words(item))
            for item_id, item in items
            if tokenize_words(item)
        ):
            n = min(ngram_size, len(item_words))
            ngrams = {
                tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
            }
            for start in (
                i for i in range(len(words)) if tuple(words[i : i + n]) in ngrams
            ):
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            bool(hit_positions),
            tuple(sorted(map(str, matched_ids - {None}))),
        ] += 1
    return expected


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def findings(result) -> Counter:
    return collect_multiset(
        result, "doc_id", "n_words", "n_hit", "contaminated", "item_ids"
    )


@pytest.mark.parametrize("size", [1, 4, 6])
def test_finds_overlapping_ngrams_from_all_items(spark, size):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "ab", "É", "é", "7"]) + rng.choice(" -_\n")
            for _ in range(n_words)
        )

    rows = [(n, random_text(n)) for n in range(80)]
    items = [(n, random_text(rng.randint(3, 9))) for n in range(25)]
    result = find_contamination(documents(spark, rows), benchmark(spark, items), size)
    assert findings(result) == brute_force_contamination(rows, items, size)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    # Synthetic benchmark item.
    items = spark.createDataFrame(
        [("q1", "Who wrote it?", "Zoë did")], ["item_id", "question", "answer"]
    )
    text = "😀 É: WHO -- wrote\nit!! Nobody wrote it, but Zoë  did. Zoë didn't."
    result = find_contamination(
        documents(spark, [(1, text)]), items, text_columns=["question", "answer"]
    ).first()
    assert [text[span.start : span.stop] for span in result.spans] == [
        "WHO -- wrote\nit",
        "Zoë  did",
    ]
    assert (result.n_hit, result.item_ids) == (5, ["q1"])


@pytest.mark.parametrize("has_items", [True, False])
def test_handles_edge_case_rows_and_benchmark_items(spark, odd_docs, has_items):
    nine_words, ten_words = (
        " ".join(generate_text(1, 150).split()[start : start + n])
        for start, n in ((20, 9), (60, 10))
    )
    items = [
        (1, None),
        (2, "?!"),
        (3, f"x {nine_words} x"),
        (10, f"x {ten_words} x"),
        (10, "WORD"),
    ]
    items += [(9, ten_words), (9, ten_words), (None, "again")]
    result = find_contamination(odd_docs, benchmark(spark, items * has_items))
    assert findings(result) == brute_force_contamination(
        EDGE_CASE_ROWS, items * has_items, 10
    )
    assert_preserves_input(result, odd_docs)


def test_large_benchmark_needs_one_scan_and_no_document_shuffle(
    spark, rows_moved, tmp_path
):
    rows = [(n, generate_text(n, 40)) for n in range(1000)]
    items = [(n, generate_text(n, 20)) for n in range(4)]
    unmatched_items = [
        (n, generate_text(n, 30_000, "xo zu qi wy")) for n in range(10, 20)
    ]
    documents(spark, rows).write.parquet(path := str(tmp_path / "documents"))
    with rows_moved() as metrics:
        actual = findings(
            find_contamination(
                spark.read.parquet(path), benchmark(spark, items + unmatched_items)
            )
        )
    assert actual == brute_force_contamination(rows, items, 10)
    assert (metrics["read"], metrics["written"]) == (len(rows), 0) and metrics[
        "shuffled"
    ] < 50

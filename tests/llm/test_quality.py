"""Tests for quality signals against a pure-Python reference, and for the label model against known accuracies."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from fluewatch.llm.label_model import LabelModel
from fluewatch.llm.quality import BASE_SIGNALS, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_input,
    collect_multiset,
    documents,
    generate_text,
)


def compute_reference_signals(text) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 20 or 100 * n_repeat_words > 30 * len(words)


def test_signals_match_reference_for_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "a ",
        "a\n",
        "b ",
        "a\r\n",
        "#<é\t",
        "\n",
        "😀\v",
        "|\xa0\f",
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n % 120))) for n in range(100, 400)
    ]
    docs_df = documents(spark, rows, clashing=True)
    result_df = apply_quality_rules(docs_df)
    expected = Counter(
        (doc_id, *compute_reference_signals(text)) for doc_id, text in rows
    )
    assert (
        collect_multiset(result_df, "doc_id", *BASE_SIGNALS, "base_failed") == expected
    )
    assert result_df.filter(
        "base_failed and kept or not quality between 0 and 1"
    ).isEmpty()
    assert_preserves_input(result_df, docs_df)


def test_base_filter_threshold_boundaries(spark):
    def generate_text_with_repeat(n_words):
        return f"{generate_text(1, 15)} {generate_text(2, n_words - 30)} {generate_text(1, 15)}"

    rows = [
        (1, generate_text(0, 19)),
        (2, generate_text(0, 20)),
        (3, generate_text_with_repeat(100)),
        (4, generate_text_with_repeat(99)),
    ]
    actual = sorted(
        collect_multiset(
            apply_quality_rules(documents(spark, rows)),
            "doc_id",
            "n_repeat_words",
            "base_failed",
        )
    )
    assert actual == [(1, 0, True), (2, 0, False), (3, 30, False), (4, 30, True)]


def test_label_model_recovers_accuracies_without_labels():
    accuracies = (0.95, 0.85, 0.7, 0.55)
    coverage = 0.6
    positive_prior = 0.75

    def joint_probability(votes, label):
        likelihoods = (
            coverage * (a if v == label else 1 - a) if v else 1 - coverage
            for v, a in zip(votes, accuracies)
        )
        return math.prod(likelihoods) * (
            positive_prior if label == 1 else 1 - positive_prior
        )

    patterns = product((-1, 0, 1), repeat=4)
    counts = {
        votes: round(1e7 * (joint_probability(votes, 1) + joint_probability(votes, -1)))
        for votes in patterns
    }
    model = LabelModel.from_counts(counts, 4)
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (positive_prior, *accuracies), abs=0.005
    )


def test_keeps_prose_with_one_negative_vote_and_rejects_junk(spark):
    good_texts = [generate_text(n, 25 + n) for n in range(60)] + [
        generate_text(70, 200) + "\nNext" * 4
    ]
    # Synthetic low-quality documents.
    junk_texts = [
        generate_text(71, 90).replace(" ", "### "),
        generate_text(72, 90).upper().replace(" ", "!! "),
    ]
    junk_texts.append(" | ".join(map(str, range(90))))
    rows_by_text = {
        row.text: row
        for row in apply_quality_rules(
            documents(spark, enumerate(good_texts + junk_texts))
        ).collect()
    }
    assert [rows_by_text[text].kept for text in good_texts + junk_texts] == [
        True
    ] * len(good_texts) + [False] * len(junk_texts)
    assert -1 in rows_by_text[good_texts[-1]].votes and not any(
        rows_by_text[text].base_failed for text in junk_texts
    )

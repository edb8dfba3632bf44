"""Test the pattern tree against row-by-row pair counts, and the source audit against a sum over all terms."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluewatch.llm import divergence
from fluewatch.llm.batches import lengths_to_offsets
from fluewatch.llm.divergence import audit_sources
from fluewatch.llm.pattern_tree import PatternTree
from tests.llm.corpora import collect_multiset
from tests.support import LARGE_DATA_CONF


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 5)).map(sorted), st.integers(1, 2**40)),
        max_size=12,
    )
)
def test_pattern_tree_has_one_node_per_prefix_and_counts_all_pairs(rows):
    items = np.array([item for row, _ in rows for item in row], np.int64)
    multiplicities = np.array([n for _, n in rows], np.int64)
    tree = PatternTree.of_rows(
        items, lengths_to_offsets([len(row) for row, _ in rows]), multiplicities
    )
    actual, expected = Counter(), Counter()
    for left, right, weight in (pair for pairs in tree.pairs() for pair in zip(*pairs)):
        actual[left, right] += weight
    for row, n in rows:
        expected.update(dict.fromkeys(combinations(row, 2), n))
    assert actual == expected
    assert len(tree.items) == len(
        {tuple(row[: n + 1]) for row, _ in rows for n in range(len(row))}
    )


def brute_force_divergence(docs, min_documents: int, top_terms: int) -> Counter:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    expected = Counter()
    for lang, source, text in (
        (value or "" for value in row)
        for row in docs["lang", "source", "text"].collect()
    ):
        terms = [
            term.decode()
            for term in re.findall(
                rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower()
            )
        ]
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def smoothed_probs(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        baseline, source_probs = smoothed_probs(
            sum(sources.values(), Counter()), vocab
        ), {s: smoothed_probs(counts, vocab) for s, counts in sources.items()}
        for source, p in source_probs.items():
            pairs = {
                other: sum(term_divergence(p[t], q[t]) for t in vocab)
                for other, q in source_probs.items()
                if other != source
            }
            terms = {
                t: term_divergence(p[t], baseline[t])
                for t in vocab
                if sources[source][t] and p[t] > baseline[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                for rank, item in enumerate(
                    sorted(scores, key=lambda item: (-scores[item], item))[:limit], 1
                ):
                    expected[lang, source, part, item, scores[item], rank] += 1
    return expected


@pytest.mark.parametrize(
    "options", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_audit_matches_brute_force(spark, configure, options):
    configure(options)
    rng = random.Random(0)
    terms = [*"abcdefgh", "Ab", "É", "é", "😀", "～", "a7b", "it's"]
    sources = ["web", "web", "wiki", "", None, "😀", "～"]
    texts = (
        " ".join(rng.choices(terms, range(len(terms), 0, -1), k=rng.randrange(5)))
        for _ in range(150)
    )
    rows = [
        (rng.choice(["en", "en", "de", None]), rng.choice(sources), text)
        for text in texts
    ]
    rows += [
        ("en", "silent", None),
        ("en", "twin", "12 3"),
        ("fr", "web", "un"),
        ("fr", "wiki", "deux"),
    ]
    docs = spark.createDataFrame(
        rows + [("es", "alone", "uno dos")] * 3,
        "lang string, source string, text string",
    )
    assert collect_multiset(
        audit_sources(docs, min_documents=3, top_terms=4), "*"
    ) == brute_force_divergence(docs, 3, 4)


def test_handles_edge_case_rows(odd_docs):
    assert collect_multiset(
        audit_sources(odd_docs, min_documents=2), "*"
    ) == brute_force_divergence(odd_docs, 2, 10)


def test_smoothed_probability_is_exact_for_very_large_counts(spark):
    counts = spark.sql(
        "SELECT 999999999999998 AS n, 2999999999999981 AS total, 10L AS n_terms"
    )
    assert (
        counts.select(divergence._smoothed_probability("n", "total")).first()[0]
        == 1 + 10**24 // 3_000_000_000_000_001
    )

"""Test PPM code lengths against a reference implementation, and language identification on synthetic languages."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluewatch.llm import ppm
from fluewatch.llm.batches import flatten_text_bytes
from fluewatch.llm.language import (
    LanguageModels,
    identify_languages,
    train_language_models,
)
from tests.llm.corpora import (
    assert_preserves_input,
    collect_multiset,
    documents,
    generate_text,
)

SYLLABLES = {
    "north": "ka lo mi ren tu",
    "south": "ção é ba qui zo",
    "east": "日 本 語 の に",
}


def compute_reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(sample: str):
        data = b"\xff" * order + sample.encode()
        return (
            ([data[i - n : i] for n in range(order, -1, -1)], data[i])
            for i in range(order, len(data))
        )

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        position for sample in training_texts for position in iter_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for context in contexts:
            if candidates := {
                symbol: n
                for symbol, n in context_counts[context].items()
                if symbol not in excluded
            }:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
                if byte in candidates:
                    break
                excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_context_tree(training_texts: list[str], order: int) -> ppm.ContextTree:
    ngrams = np.concatenate(
        [
            ngrams
            for _, ngrams in ppm.iter_ngrams(
                *flatten_text_bytes(pa.array(training_texts)), order
            )
        ]
    )
    return ppm.ContextTree(*np.unique(ngrams, return_counts=True), order)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("abé ", min_size=1, max_size=30), min_size=1, max_size=4),
    st.lists(st.text("abcé \0", max_size=20), max_size=4),
    st.integers(0, ppm.MAX_ORDER),
)
def test_code_lengths_match_reference_across_chunk_boundaries(
    training_texts, texts, order
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ppm, "_STRIDE", 11)
        actual = LanguageModels(
            order, {"only": build_context_tree(training_texts, order)}
        ).code_lengths(pa.array(texts, pa.string()))
    assert actual[:, 0].tolist() == pytest.approx(
        [compute_reference_bits(training_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"the", b" ka", b"zzz", b"zka"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(
        -build_context_tree([generate_text(0, 500)], 3).code_lengths(ngrams)
    ).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(seed, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return spark.createDataFrame(
        [*rows, (None, "text"), ("none", None), ("empty", "")],
        "lang string, text string",
    )


def test_identifies_language_of_unseen_texts(spark, labelled):
    models = train_language_models(labelled)
    assert list(models.languages) == sorted(SYLLABLES)
    rows = [
        (lang, generate_text(seed, 6, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(50, 60)
    ]
    rows.append(
        (
            "south",
            generate_text(1, 500, SYLLABLES["north"])
            + generate_text(1, 5000, SYLLABLES["south"]),
        )
    )
    result = identify_languages(
        spark.createDataFrame(rows, "truth string, text string"), models
    )
    assert result.filter("lang_pred = truth and score > 0.9").count() == len(rows)


def test_trained_models_match_reference_using_all_ngram_counts(spark, labelled):
    training_texts = {
        lang: [generate_text(seed, 80, syllables) for seed in range(5)]
        for lang, syllables in SYLLABLES.items()
    }
    models = train_language_models(labelled)
    texts = [
        "the",
        "Zq\0 é😀",
        *(generate_text(70, 60, syllables) for syllables in SYLLABLES.values()),
    ]
    actual = identify_languages(documents(spark, enumerate(texts)), models).collect()
    assert sorted(row.text for row in actual) == sorted(texts)
    for row in actual:
        bits = {
            lang: compute_reference_bits(samples, row.text, 3)
            for lang, samples in sorted(training_texts.items())
        }
        assert row.code_bits == pytest.approx(
            min(bits.values())
        ) and row.lang_pred == min(bits, key=bits.get)
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.code_bits - lang_bits) for lang_bits in bits.values())
        )


def test_large_models_need_one_scan_and_do_not_materialize_text(spark, rows_moved):
    # Two synthetic languages with no redundancy: lowercase and uppercase hex digests.
    text_expr = (
        "if(id % 2 = 0, sha2(string(id), 512), upper(sha2(string(id), 512))) AS text"
    )
    digests = spark.range(19_000).selectExpr(
        "if(id % 2 = 0, 'lower', 'upper') AS lang", text_expr
    )
    models = train_language_models(digests, order=5)
    assert (
        sum(len(tree._levels[-1].grams) for tree in models.opened().trees.values())
        > 2_000_000
    )
    with rows_moved() as metrics:
        actual = collect_multiset(
            identify_languages(
                spark.range(-100, 0).selectExpr("id % 2 = 0 AS is_even", text_expr),
                models,
            ),
            "*",
        )
    assert {(row[0], row[2]) for row in actual} == {(True, "lower"), (False, "upper")}
    assert +metrics == {"read": 100}


def test_handles_edge_case_rows_and_ties(spark, odd_docs):
    identical_samples = spark.createDataFrame(
        [("b", "same text"), ("a", "same text")], "lang string, text string"
    )
    result = identify_languages(odd_docs, train_language_models(identical_samples))
    assert collect_multiset(result, "lang_pred", "score") == {
        ("und", 0.0): 4,
        ("a", 0.5): 11,
    }
    assert_preserves_input(result, odd_docs)


def test_language_is_undetermined_without_letters_or_models(spark, labelled, no_docs):
    for text, training_df in (("12 € 😀 …", labelled), ("words", no_docs)):
        result = identify_languages(
            documents(spark, [(1, text)]), train_language_models(training_df)
        )
        assert collect_multiset(result, "lang_pred", "score", "code_bits") == {
            ("und", 0.0, None): 1
        }

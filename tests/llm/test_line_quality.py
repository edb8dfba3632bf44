"""Test the CRF against a brute-force sum over all label sequences, and the line classifier on synthetic texts."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluewatch.llm import line_quality, queries
from fluewatch.llm.batches import lengths_to_offsets
from fluewatch.llm.crf import LinearChainCRF, fit_chains
from fluewatch.llm.line_features import BIN_THRESHOLDS, extract_line_features
from fluewatch.llm.line_quality import (
    load_line_model,
    save_line_model,
    score_quality,
    train_line_model,
)
from fluewatch.sources.files import HadoopDirectory
from tests.llm.corpora import (
    assert_preserves_input,
    collect_multiset,
    documents,
    generate_text,
)

property_test_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
LABEL_SCHEMA = "doc_id long, quality int"


@property_test_settings
@given(st.lists(st.integers(1, 7), min_size=1, max_size=4), st.integers(0, 99))
def test_forward_backward_matches_brute_force(lengths, seed):
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(lengths)
    model = LinearChainCRF(rng.normal(0, 2, 6), rng.normal(0, 2, (2, 2)))
    features = rng.integers(0, 6, (offsets[-1], 2))
    marginals = []
    transitions = np.zeros((2, 2))
    log_partition = 0
    for start, stop in pairwise(offsets):
        label_seqs = np.array(list(product((0, 1), repeat=stop - start)))
        label_pairs = label_seqs[:, :-1], label_seqs[:, 1:]
        potentials = np.exp(
            label_seqs @ model.weights[features[start:stop]].sum(1)
            + model.transitions[label_pairs].sum(1)
        )
        marginals += list(potentials @ label_seqs / potentials.sum())
        np.add.at(transitions, label_pairs, (potentials / potentials.sum())[:, None])
        log_partition += np.log(potentials.sum())
    for actual, expected in zip(
        model.infer(features, offsets), (marginals, transitions, log_partition)
    ):
        assert np.allclose(actual, expected)


def test_fitted_crf_infers_uninformative_positions_from_neighbours():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(0, 2, 300), 10)
    features = np.where(rng.random(len(labels)) < 0.5, labels, 2)[:, None]
    model = fit_chains(features, labels, np.arange(0, len(labels) + 1, 30), n_weights=3)
    marginals = model.infer(
        np.array([[1], [2], [1], [0], [2], [0]]), np.array([0, 3, 6])
    ).marginals
    assert marginals[1] > 0.95 and marginals[4] < 0.05


@property_test_settings
@given(
    st.lists(st.none() | st.text("ab A.é#\n\r", max_size=30), min_size=1, max_size=5)
)
def test_line_features_are_independent_of_other_texts_in_batch(texts):
    batched = extract_line_features(pa.array(texts, pa.string()))
    per_text = [extract_line_features(pa.array([t or ""])) for t in texts]
    assert batched.lengths.tolist() == [
        len(line) for text in texts for line in (text or "").split("\n")
    ]
    assert np.array_equal(
        batched.levels, np.vstack([features.levels for features in per_text])
    )


def good(seed: int, n_lines: int = 4) -> str:
    return "\n".join(generate_text(100 * seed + n, 36) for n in range(n_lines))


def junk(seed: int, n_lines: int = 4) -> str:
    return good(seed, n_lines).replace(" ", ["$$$ ", " | "][seed % 3 == 0])


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(
        spark,
        [(n, (junk, good)[n % 2](n)) for n in range(60)]
        + [(1, good(1)), (None, ""), (60, None)],
    )
    edge_case_labels = [(None, 0), (2, 1), (3, None), (5, 7), (60, 0), (999, 0)]
    return docs, spark.createDataFrame(
        [(n, n % 2) for n in range(60)] + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_line_model(*labelled)


def test_detects_low_quality_lines_and_weights_score_by_line_length(spark, model):
    texts = [
        good(70),
        junk(71),
        f"{good(72, 5)}\n{junk(73, 2)}\n{good(74, 3)}",
        f"{good(75, 1)}\n{junk(76, 3)}",
    ]
    actual = score_quality(documents(spark, enumerate(texts)), model).collect()
    assert ["".join(str(round(p)) for p in row.line_scores) for row in actual] == [
        "1111",
        "0000",
        "1111100111",
        "1000",
    ]
    assert [row.predicted for row in actual] == [1, 0, 1, 0]
    for row in actual:
        lengths = list(map(len, row.text.split("\n")))
        assert row.score == pytest.approx(
            np.average(row.line_scores, weights=lengths), abs=1e-6
        )


def test_handles_edge_case_rows_long_documents_and_empty_input(
    spark, model, odd_docs, no_docs
):
    result = score_quality(odd_docs, model)
    assert_preserves_input(result, odd_docs)
    assert result.filter("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert collect_multiset(
        result.filter("coalesce(text, '') = ''"), "score", "predicted"
    ) == {(0.0, 0): 3}
    (long_doc,) = score_quality(
        documents(spark, [(1, "ka$$$ lo$$$\n" * 200_000)]), model
    ).collect()
    assert (
        len(long_doc.line_scores) == 200_001 and np.isfinite(long_doc.line_scores).all()
    )
    assert score_quality(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "bounds, most_lines", [({"max_documents": 5}, 20), ({"max_lines": 10}, 10)]
)
def test_training_sample_respects_size_limits(
    labelled, monkeypatch, bounds, most_lines
):
    monkeypatch.setattr(line_quality, "fit_chains", lambda features, *_: len(features))
    assert most_lines / 2 < train_line_model(*labelled, **bounds) <= most_lines


def test_model_trained_without_labels_predicts_equal_probabilities(spark, labelled):
    untrained_model = train_line_model(
        labelled[0], spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_multiset(
        score_quality(documents(spark, [(1, junk(1))]), untrained_model),
        "score",
        "predicted",
    ) == {(0.5, 1): 1}


def test_saved_model_reproduces_scores_on_unlabelled_corpus(spark, labelled, tmp_path):
    docs, labels = labelled
    for df, name in (
        (docs, "first/documents"),
        (labels, "first/labels"),
        (docs, "second/documents"),
    ):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    first, second = (
        collect_multiset(
            queries.document_scores(
                spark, f"{tmp_path}/{corpus}", model_dir=f"{tmp_path}/model"
            ),
            "*",
        )
        for corpus in ("first", "second")
    )
    assert first == second and {predicted for *_, predicted in first} == {0, 1}


def test_saved_model_rejects_overwrite_and_mismatched_feature_bins(
    spark, model, tmp_path, monkeypatch
):
    save_line_model(model, model_dir := HadoopDirectory(spark, str(tmp_path)))
    with pytest.raises(FileExistsError):
        save_line_model(model, model_dir)
    monkeypatch.setitem(BIN_THRESHOLDS, "characters", (0, 10))
    with pytest.raises(ValueError, match="other measures"):
        load_line_model(model_dir)

"""Line-level quality classifier that scores a document by its proportion of good text.

A conditional random field (`crf`) labels each line good or bad from its own and its neighbours' `line_features`.
It is trained on labelled documents, whose lines inherit the document label. Training documents are concatenated in
pairs so that the CRF also sees good-to-bad transitions and can locate the bad spans in a mixed document.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
    flatten_text_bytes,
)
from fluewatch.llm.crf import LinearChainCRF, fit_chains
from fluewatch.llm.line_features import (
    N_FEATURES,
    N_METRICS,
    BIN_THRESHOLDS,
    extract_line_features,
    build_context_features,
)
from fluewatch.llm.rows import wrap_rows, opened
from fluewatch.llm.scratch import Scratch
from fluewatch.llm.shipping import ship_code
from fluewatch.sources.files import HadoopDirectory

_SCORE_FIELDS = {"score": "double", "line_scores": "array<float>"}
_MODEL_FILE = "line_model.json"


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 200_000,
) -> LinearChainCRF:
    """Fit the CRF on a sample of the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Whole documents are sampled by ID hash, up to `max_documents` documents and `max_lines` lines, and only their
    features are collected to the driver. Unmatched labels, other quality values and null IDs are ignored.
    An ID with conflicting labels is treated as bad. With no labels, every line gets a probability of 0.5.
    """
    ship_code(docs.sparkSession)

    @F.arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        chunks = (
            extract_line_features(texts[chunk_slice])
            for chunk_slice in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [
                to_binary_array(chunk.levels.ravel(), chunk.offsets * N_METRICS)
                for chunk in chunks
            ]
        )

    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(valid_labels.orderBy("draw").limit(max_documents)), "doc_id"
    )
    with Scratch(docs.sparkSession) as scratch:
        features_df = sampled_docs.select(
            "draw", "quality", encode_features("text").alias("levels")
        )
        # Deduplicate rows with the same ID so that the sample stays within its size limit.
        features_df = scratch.store(
            features_df.groupBy("draw", "quality").agg(F.min("levels").alias("levels"))
        )
        remaining_bytes, skipped_hashes = max_lines * N_METRICS, []
        for id_hash, size in sorted(
            features_df.select("draw", F.length("levels")).collect()
        ):
            if size > remaining_bytes:
                skipped_hashes.append(id_hash)
            else:
                remaining_bytes -= size
        sample = (
            features_df.filter(~F.col("draw").isin(skipped_hashes))
            .toArrow()
            .sort_by("draw")
        )
    bins, offsets = flatten_text_bytes(sample["levels"].combine_chunks())
    offsets = offsets // N_METRICS
    chain_offsets = np.union1d(offsets[::2], offsets[-1:])
    line_labels = np.repeat(sample["quality"], np.diff(offsets))
    features = build_context_features(bins.reshape(-1, N_METRICS), chain_offsets)
    return fit_chains(features, line_labels.astype(np.int64), chain_offsets, N_FEATURES)


def save_line_model(model: LinearChainCRF, directory: HadoopDirectory) -> None:
    """Save the model with the bin thresholds it was trained on. Never overwrites an existing model."""
    payload = {
        "measures": BIN_THRESHOLDS,
        "weights": model.weights.tolist(),
        "transitions": model.transitions.tolist(),
    }
    directory.create_text(_MODEL_FILE, json.dumps(payload))


def load_line_model(directory: HadoopDirectory) -> LinearChainCRF | None:
    """The model saved in the folder, bit for bit, or None. One that was fitted on other measures is refused."""
    if not directory.exists(_MODEL_FILE):
        return None
    payload = json.loads(directory.read_text(_MODEL_FILE))
    if json.dumps(payload["measures"]) != json.dumps(BIN_THRESHOLDS):
        raise ValueError(
            f"the model in {directory.path} was fitted on other measures of lines; train a new one"
        )
    return LinearChainCRF(
        np.array(payload["weights"]), np.array(payload["transitions"])
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add `line_scores`, each line's probability of being good, and `score`, their length-weighted mean.

    Also adds `predicted`, which is 1 when `score` >= 0.5. Scores depend only on the text, so identical texts score
    the same. A text that is null, empty or contains only line feeds scores 0.
    """
    ship_code(docs.sparkSession)

    @F.arrow_udf(", ".join(map(" ".join, _SCORE_FIELDS.items())))
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_texts(texts[chunk_slice], model)
                for chunk_slice in iter_chunk_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so that a downstream filter does not make Spark evaluate it twice.
    df = wrap_rows(docs).select(
        "row", predict_quality.asNondeterministic()("row.text").alias("judgement")
    )
    df = df.select("row", "judgement.*").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
    return opened(df, "score", "predicted", "line_scores")


def _score_texts(texts: pa.Array, model: LinearChainCRF) -> pa.StructArray:
    lines = extract_line_features(texts)
    p_good = model.infer(
        build_context_features(lines.levels, lines.offsets), lines.offsets
    ).marginals
    lengths = np.diff(lengths_to_offsets(lines.lengths)[lines.offsets])
    scores = np.minimum(
        np.add.reduceat(p_good * lines.lengths, lines.offsets[:-1])
        / np.maximum(lengths, 1),
        1,
    )
    line_scores = pa.ListArray.from_arrays(
        lines.offsets.astype(np.int32), p_good.astype(np.float32)
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores), line_scores], list(_SCORE_FIELDS)
    )

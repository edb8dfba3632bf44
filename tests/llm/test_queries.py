"""Tests for the query entry points and the corpus pipeline on sample and empty tables."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fluewatch.cli import discover_queries
from fluewatch.llm import queries, statements
from fluewatch.llm.packing import unpack_sequences
from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_quality import compute_reference_signals
from tests.llm.test_repeats import brute_force_removals


@pytest.fixture(scope="module")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    )


def write_tables(spark, data_dir, docs_df, benchmark_items=()) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        list(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([], EMBEDDING_SCHEMA).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), documents(spark, []))


def crc32(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "query", [*discover_queries(queries).values(), corpus_pipeline.run]
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.page_archives, statements.PAGE_ARCHIVES_SQL),
        (queries.hard_negatives, statements.HARD_NEGATIVES_SQL),
        (queries.source_divergence, statements.SOURCE_DIVERGENCE_SQL),
    ],
    ids=["groups", "overlap", "archives", "negatives", "divergence"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns and collect_multiset(
            result_df, "*"
        ) == Counter(expected.fetchall())


def test_token_shards_list_documents_at_cumulative_offsets(
    spark, sample_dir, sample_texts, plain_ids
):
    encoded = [[*plain_ids(text), 0] for _, text in sample_texts]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), crc32(ids))
        for row, start, ids in zip(sample_texts, starts, encoded)
    ]
    assert collect_multiset(queries.token_shards(spark, sample_dir), "*") == Counter(
        expected
    )


def test_token_totals_query_is_idempotent(
    spark, sample_dir, sample_texts, plain_ids, tmp_path
):
    expected = len(sample_texts), sum(len(plain_ids(text)) for _, text in sample_texts)
    for _ in range(2):
        totals_df = queries.token_totals(spark, sample_dir, str(tmp_path))
        assert (
            tuple(totals_df.agg(F.sum("n_docs"), F.sum("n_tokens")).first()) == expected
        )


def test_packed_pieces_cover_all_documents_with_low_padding(
    spark, sample_dir, sample_texts, plain_ids
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    encoded = {doc_id: [*plain_ids(text), 1] for doc_id, text in sample_texts}
    assert all(
        crc32(encoded[piece.doc_id][piece.start :][: piece.length]) == piece.ids_crc32
        for piece in pieces
    )
    capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert (
        sum(piece.length for piece in pieces)
        == sum(map(len, encoded.values()))
        > 0.99 * capacity
    )


def test_packed_piece_checksums_are_computed_from_padded_sequences(
    spark, plain_ids, tmp_path, monkeypatch
):
    original_place_pieces = queries.place_pieces
    text = generate_text(1, 30)

    def place_and_drop_first_id(pieces_df):
        # Inject a fault that must show up in the checksum.
        return original_place_pieces(pieces_df).withColumn(
            "ids", F.expr("substring(ids, 5)")
        )

    monkeypatch.setattr(queries, "place_pieces", place_and_drop_first_id)
    pieces_df = queries.packed_pieces(
        spark, write_tables(spark, tmp_path, documents(spark, [(1, text)]))
    )
    assert collect_multiset(pieces_df, "ids_crc32") == {
        (crc32([*plain_ids(text)[1:], 1, 0]),): 1
    }


def test_repeated_passages_match_brute_force(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    texts = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_removals(texts, 400)
    ]
    result_df = queries.repeated_passages(spark, str(data_dir))
    assert collect_multiset(result_df.drop("n_repeated"), "*") == Counter(expected)
    assert collect_multiset(result_df, "doc_id", "n_repeated") == Counter(
        (row[0], row[2]) for row in brute_force_removals(texts, 256)
    )


def test_quality_predictions_agree_with_unseen_labels(spark, sample_dir, sample_texts):
    result_df = queries.document_quality(spark, sample_dir).drop("quality")
    assert collect_multiset(result_df.drop("kept"), "*") == Counter(
        (doc_id, *compute_reference_signals(text)) for doc_id, text in sample_texts
    )
    labelled_df = result_df.filter("not base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.1


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir).join(
        queries.read_documents(spark, sample_dir), "doc_id"
    )
    predictions = result_df.select("doc_id", "held_out", "lang", "lang_pred").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions if row.held_out])
        > 0.95
    )


def test_held_out_language_labels_do_not_leak_into_training(spark, tmp_path):
    docs_df = documents(spark, [(n, generate_text(n, 20)) for n in range(30)])
    docs_df = docs_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 5 = 0, 'secret', 'open')")
    )
    result_df = queries.document_languages(
        spark, write_tables(spark, tmp_path, docs_df)
    )
    assert set(collect_multiset(result_df, "held_out", "lang_pred")) == {
        (True, "open"),
        (False, "open"),
    }


def test_held_out_quality_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    result_df = queries.document_scores(spark, sample_dir)
    predictions = result_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in predictions
                    if row.held_out and row.quality == quality
                ]
            )
            > 0.9
        )
    flipped_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    )
    flipped_df.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_documents(spark, sample_dir).repartition(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_multiset(
        queries.document_scores(spark, str(tmp_path)), "*"
    ) == collect_multiset(result_df, "*")


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, plain_ids
):
    passage = generate_text(90, 80)
    benchmark_text = generate_text(91, 30)
    clean_texts = {n: generate_text(n, 200) for n in range(10)}
    dirty_texts = {
        20: generate_text(20, 200).replace(" ", "$$$ "),
        21: clean_texts[1],
        22: apply_random_edits(clean_texts[2], 0, 1),
        23: f"{generate_text(23, 200)}({passage})",
        24: f"[{passage}]{generate_text(24, 200)}",
        25: f"{generate_text(25, 200)} {benchmark_text.upper()}",
    }
    data_dir = write_tables(
        spark,
        tmp_path,
        documents(spark, (clean_texts | dirty_texts).items()),
        [(1, benchmark_text)],
    )
    expected_texts = clean_texts | {
        23: f"{generate_text(23, 200)}()",
        24: f"[]{generate_text(24, 200)}",
    }
    expected = Counter(
        (doc_id, crc32([*plain_ids(text), 1]))
        for doc_id, text in expected_texts.items()
    )
    assert (
        collect_multiset(
            unpack_sequences(corpus_pipeline.run(spark, data_dir)),
            "doc_id",
            F.crc32("ids"),
        )
        == expected
    )


def test_removes_repeated_51_word_passage_and_drops_documents_left_too_short(spark):
    passage = " ".join(f"w{n:03d}" + "x" * (n % 2) for n in range(51))
    rows = [
        (1, f"{generate_text(1, 20)}({passage})"),
        (2, f"[{passage}]{generate_text(2, 19)}"),
        (3, generate_text(3, 5)),
    ]
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), "unused"
    )
    assert sorted(collect_multiset(result_df, "doc_id", "text")) == [
        (1, f"{generate_text(1, 20)}()"),
        rows[2],
    ]


@pytest.mark.parametrize("number, n_rows", [(0, 6), (1, 12), (2, 9), (3, 15)])
def test_cleaning_stage_handles_edge_case_rows(
    spark, odd_docs, no_docs, empty_dir, number, n_rows
):
    result_df = corpus_pipeline.STAGES[number][1](spark, odd_docs, empty_dir)
    assert result_df.dtypes == no_docs.dtypes and len(result_df.collect()) == n_rows


def test_packing_stage_handles_edge_case_rows(spark, odd_docs, empty_dir):
    assert unpack_sequences(corpus_pipeline.pack(spark, odd_docs, empty_dir)).filter(
        "start = 0"
    ).count() == len(EDGE_CASE_ROWS)


def test_single_large_file_is_repartitioned_without_losing_rows(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    docs_df = queries.read_documents(spark, data_dir)
    assert docs_df.select(F.spark_partition_id()).distinct().count() > 1
    assert collect_multiset(docs_df, "doc_id") == collect_multiset(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )

"""Query entry points. Each applies one operator to a full table in a directory of `<name>.parquet` tables.

Queries that write files accept an `output_dir`, which defaults to a new directory under the session's
`spark.checkpoint.dir`. If `tokenizer_file` is omitted, the default from `Vocabulary.load` is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluewatch.llm.decontamination import find_contamination
from fluewatch.llm.divergence import audit_sources
from fluewatch.llm.jaccard import group_near_duplicates
from fluewatch.llm.language import identify_languages, train_language_models
from fluewatch.llm.licenses import scan_licenses
from fluewatch.llm.line_quality import (
    load_line_model,
    save_line_model,
    score_quality,
    train_line_model,
)
from fluewatch.llm.negatives import mine_hard_negatives
from fluewatch.llm.packing import (
    build_sequences,
    split_documents,
    unpack_sequences,
    place_pieces,
)
from fluewatch.llm.quality import BASE_SIGNALS, apply_quality_rules
from fluewatch.llm.repeats import PASSAGE_BYTES, remove_repeated_substrings
from fluewatch.llm.scratch import stored
from fluewatch.llm.token_ledger import TokenLedger
from fluewatch.llm.token_shards import read_token_shards, write_token_shards
from fluewatch.llm.tokenizer import Vocabulary
from fluewatch.llm.warc_reader import read_archives
from fluewatch.llm.warc_writer import extract_archived_pages, write_archives
from fluewatch.plans.lineage import new_scratch_dir
from fluewatch.sources.files import HadoopDirectory

_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_SMALL_SPLIT_MB = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table.

    Text processing is expensive, so a table too small to give every core an input split is repartitioned.
    """
    docs = read_table(spark, folder, "documents")
    cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= cores:
        return docs
    size_mb = HadoopDirectory(spark, folder).size("documents.parquet") >> 20
    return (
        docs.repartition(min(cores, size_mb))
        if 1 < size_mb < _SMALL_SPLIT_MB * cores
        else docs
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the matching sentences and rules as evidence."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the tokenized corpus to seekable shards, then read them back and return one row per document."""
    shard_dir = output_dir or new_scratch_dir(spark, "tokens")
    write_token_shards(
        _read_texts(spark, data_dir), shard_dir, Vocabulary.load(spark, tokenizer_file)
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Incrementally update and return the stored token totals by source, language and tokenizer.

    Only documents that are new or changed since the last run with the same `output_dir` are tokenized.
    """
    ledger = TokenLedger(
        spark,
        output_dir or new_scratch_dir(spark, "ledger"),
        Vocabulary.load(spark, tokenizer_file),
    )
    ledger.apply_snapshot(ledger.last_batch + 1, read_documents(spark, data_dir))
    return ledger.totals()


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Group exact and near-duplicate documents by the Jaccard similarity of their word shingles."""
    return group_near_duplicates(_read_texts(spark, data_dir), threshold, words).drop(
        "text"
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """For each document, count the words that overlap benchmark passages and the benchmark items matched."""
    contamination = find_contamination(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window_words,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(
    spark: SparkSession, data_dir: str, min_quality: float = 0.5
) -> DataFrame:
    """Return each document's base signals, its probability of being good prose, and whether it passes the filter."""
    scored_docs = apply_quality_rules(
        _read_texts(spark, data_dir), min_quality=min_quality, carry=["doc_id"]
    )
    return scored_docs.select("doc_id", *BASE_SIGNALS, "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Identify each document's language using models trained on four fifths of the documents.

    The remaining fifth is marked `held_out` for measuring accuracy. Documents with a null id are in neither split.
    """
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = train_language_models(docs.filter(~held_out), order)
    texts = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    return identify_languages(texts, models).drop("text")


def page_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return one row per page."""
    archive_dir = output_dir or new_scratch_dir(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"),
        archive_dir,
    )
    return extract_archived_pages(read_archives(spark, archive_dir)).drop("url", "html")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as padded 2048-token training sequences, then read them back and return one row per piece."""
    pieces = split_documents(
        _read_texts(spark, data_dir), Vocabulary.load(spark, tokenizer_file)
    )
    sequences = stored(build_sequences(place_pieces(pieces)), output_dir)
    return (
        unpack_sequences(sequences)
        .withColumn("ids_crc32", F.crc32("ids"))
        .select(*_PIECE_COLUMNS)
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Report how much of each document is duplicated elsewhere in the corpus, with a hash of the remaining text.

    `n_repeated` counts the bytes in repeats of at least 256 bytes (about 50 words), the pipeline's removal threshold.
    """
    return remove_repeated_substrings(
        _read_texts(spark, data_dir), min_bytes, measured_bytes=PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_repeated",
    )


def document_scores(
    spark: SparkSession,
    data_dir: str,
    max_documents: int = 5_000,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each document's quality with a line-level model trained on the labels of two thirds of the documents.

    The remaining third is marked `held_out` for measuring accuracy. Documents with a null id are in neither split.
    The first run with a `model_dir` saves the model there. Later runs load it and do not need labels.
    """
    docs = _read_texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = load_line_model(HadoopDirectory(spark, model_dir)) if model_dir else None
    if model is None:
        model = train_line_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out), max_documents
        )
        if model_dir:
            save_line_model(model, HadoopDirectory(spark, model_dir))
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return score_quality(docs, model).select(
        "doc_id", is_held_out, "score", "predicted"
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine contrastive training triplets: each anchor's nearest same-label positives and nearby hard negatives."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % anchor_every == 0
    )


def source_divergence(
    spark: SparkSession, data_dir: str, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Return pairwise vocabulary divergence between sources within each language, and their overrepresented terms."""
    return audit_sources(read_documents(spark, data_dir), min_documents, top_terms)

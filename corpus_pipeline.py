"""Five-stage pipeline from raw documents to packed training sequences, built on `fluewatch.llm`.

Each stage takes (spark, docs, sf_dir). All but the last return exactly the columns of `documents`.
Nulls in doc_id, lang, source and n_chars pass through, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluewatch.llm.decontamination import find_contamination
from fluewatch.llm.jaccard import group_near_duplicates
from fluewatch.llm.packing import build_sequences, split_documents, place_pieces
from fluewatch.llm.quality import apply_quality_rules
from fluewatch.llm.queries import read_documents, read_table
from fluewatch.llm.repeats import PASSAGE_BYTES, remove_repeated_substrings
from fluewatch.llm.scratch import run_materialized_steps
from fluewatch.llm.tokenizer import Vocabulary

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_WORDS = 20


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the combined quality rules. Null and empty texts are dropped."""
    return (
        apply_quality_rules(docs, carry=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest doc_id in each near-duplicate group. Texts without words are never grouped."""
    return (
        group_near_duplicates(docs)
        .filter("is_representative")
        .select(*DOCUMENT_COLUMNS)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 256 bytes (about 50 words), dropping documents trimmed to under 20 words.

    n_chars is recomputed for trimmed documents. All others, including null and empty ones, are unchanged.
    """
    is_trimmed = F.col("n_removed") > 0
    is_long_enough = F.col("kept_text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    deduplicated = remove_repeated_substrings(docs, PASSAGE_BYTES).filter(
        ~is_trimmed | is_long_enough
    )
    n_chars = F.when(is_trimmed, F.length("kept_text")).otherwise(F.col("n_chars"))
    return deduplicated.withColumns(
        {"text": F.col("kept_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    flagged = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into padded training sequences of 2048 token IDs, with the doc_ids and offsets of their chunks.

    Every row is packed; a null or empty text contributes only the end-of-text token.
    """
    return build_sequences(place_pieces(split_documents(docs, Vocabulary.load(spark))))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each intermediate result is materialized as Parquet and deleted once the next stage has finished.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_materialized_steps(read_documents(spark, sf_dir), steps)

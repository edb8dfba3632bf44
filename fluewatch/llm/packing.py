"""Pack documents into training sequences for a fixed context window, with little padding.

`split_documents` splits documents into pieces, `place_pieces` assigns them to sequences, and `build_sequences`
assembles the training rows. Only the histogram of piece lengths is collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.llm.batches import to_binary_array, concat_ranges, iter_text_chunks
from fluewatch.llm.packing_plan import PlacementRun, plan_packing
from fluewatch.llm.rows import wrap_rows, wrap_rows_with_key, opened
from fluewatch.llm.scratch import Scratch, stored
from fluewatch.llm.tokenizer import Vocabulary
from fluewatch.plans.joins import lookup_join

CONTEXT_LENGTH = 2048
_PIECE_SCHEMA = (
    "doc_id long, doc_key long, start long, length long, doc_tokens long, ids binary"
)


def split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = CONTEXT_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into full windows plus a remainder.

    Returns doc_id, start, length, doc_tokens and ids (binary, little-endian uint32). `doc_key`
    distinguishes rows with a null or duplicate doc_id. Documents shorter than the window are not
    split, and null or empty text yields only `end_id`.
    """
    texts = wrap_rows_with_key(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long"), "key", "text"
    )
    return texts.mapInArrow(
        partial(
            _tokenize_and_split, vocabulary=vocabulary, window=window, end_id=end_id
        ),
        _PIECE_SCHEMA,
    )


def place_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, depth: int = 3, bins: int = 256
) -> DataFrame:
    """Assign each piece a sequence_id and an offset within that sequence. Both start at 0 and leave no gaps.

    Requires doc_key, start and a length from 1 to `window`; other columns pass through. `depth` and
    `bins` are passed to `plan_packing`. Pieces of equal length are interchangeable, and their assignment
    is deterministic for a given input partitioning. Full-window pieces are never shuffled.
    """
    spark = pieces.sparkSession
    sorted_pieces = wrap_rows(
        pieces.sortWithinPartitions("length", "doc_key", "start"), "length"
    )
    with Scratch(spark) as scratch:
        indexed = sorted_pieces.withColumns(
            {"lane": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
        indexed, histogram = scratch.store(indexed), np.zeros(window + 1, np.int64)
        partition_stats = indexed.groupBy("length", "lane").agg(
            F.count("*").alias("n"), F.min("serial").alias("first")
        )
        n_preceding = F.sum("n").over(
            Window.partitionBy("length").orderBy("lane")
        ) - F.col("n")
        partition_stats = scratch.store(
            partition_stats.select(
                "length", "lane", "n", (n_preceding - F.col("first")).alias("shift")
            )
        )
        length_or_zero = F.when(
            F.col("length").between(1, window), F.col("length")
        ).otherwise(0)
        for length, count in partition_stats.groupBy(length_or_zero).sum("n").collect():
            histogram[length] = count
        if histogram[0]:
            raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
        # The plan has only a few runs per length, so its size is bounded by the window size.
        plan = np.array(plan_packing(histogram, depth, bins), np.int64).reshape(
            -1, len(PlacementRun._fields)
        )
        runs = spark.createDataFrame(pa.table(dict(zip(PlacementRun._fields, plan.T))))
        # Join full windows separately: their lookup has one row per partition, not one per partition and length.
        full_pieces, partial_pieces = (
            lookup_join(
                indexed.filter(predicate),
                partition_stats.filter(predicate).drop("n"),
                ["length", "lane"],
            )
            for predicate in (F.col("length") == window, F.col("length") < window)
        )
        placed = full_pieces.union(partial_pieces).join(F.broadcast(runs), "length")
        placed = placed.withColumn("number", F.expr("serial + shift - first_rank"))
        placement_columns = {
            "sequence_id": F.expr("first_sequence + number div per_sequence"),
            "offset": F.expr("first_offset + number % per_sequence * length"),
        }
        return stored(
            opened(
                placed.filter("number >= 0 AND number < n_pieces").withColumns(
                    placement_columns
                ),
                *placement_columns,
            )
        )


def build_sequences(
    placed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with n_tokens, ids, and its pieces' doc_ids, offsets, starts and doc_tokens.

    The offsets are for building attention masks. Token ids are padded to `window` unless n_tokens is a power of two.
    Only pieces shorter than the window are shuffled.
    """
    piece = F.struct("offset", "doc_id", "start", "doc_tokens", "ids")
    is_full_window = F.col("length") == window
    grouped_pieces = placed.filter(~is_full_window).groupBy("sequence_id")
    sequences = grouped_pieces.agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    sequences = sequences.union(
        placed.filter(is_full_window).select("sequence_id", F.array(piece), "length")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_size = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *(
            F.col(f"pieces.{name}").alias(f"{name}s")
            for name in ("doc_id", "offset", "start")
        ),
        "pieces.doc_tokens",
        F.rpad(
            ids, (4 * padded_size).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode the output of `build_sequences` back into one row per piece, dropping the padding."""
    pieces = sequences.select("*", F.posexplode("offsets").alias("place", "offset"))
    return pieces.withColumn(
        "length", F.expr("coalesce(get(offsets, place + 1), n_tokens) - offset")
    ).selectExpr(
        "doc_ids[place] AS doc_id",
        "starts[place] AS start",
        "length",
        "doc_tokens[place] AS doc_tokens",
        "sequence_id",
        "offset",
        "substring(ids, int(4 * offset + 1), int(4 * length)) AS ids",
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, window: int, end_id: int
) -> Iterator:
    for batch in iter_text_chunks(batches):
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        n_pieces = -(-doc_lengths // window)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = window * concat_ranges(np.zeros_like(doc_lengths), n_pieces)
        bounds = np.append(offsets[doc_indices] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_key": batch["key"].take(doc_indices),
                "start": starts,
                "length": np.diff(bounds),
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(ids.astype("<u4", copy=False), bounds),
            }
        )

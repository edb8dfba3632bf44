"""Tests for batched shingle counting: token ordering and the shuffle cost of a very common shingle."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa

from fluewatch.llm import shingles
from fluewatch.llm.packets import PacketPartitioner
from fluewatch.llm.scratch import Scratch
from fluewatch.llm.shipping import ship_code
from tests.llm.test_packets import unpack_by_bucket


def test_tokens_are_sorted_by_ascending_frequency_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    ship_code(spark)
    # Synthetic texts: each has one unique word, plus a shared word for each of these values that divides its key.
    divisors = (1, 2, 4, 16, 32)
    rows = [
        (key, " ".join([f"own{key}", *(f"w{n}" for n in divisors if key % n == 0)]))
        for key in range(-32, 32)
    ]
    texts_df = spark.createDataFrame(
        [*rows, (100, None), (101, "all alone")], "key long, text string"
    ).repartition(3)
    with Scratch(spark) as scratch:
        sizes, shingle_sets = (
            df.collect()
            for df in shingles.build_ordered_shingle_sets(
                texts_df, 1, Fraction(1, 2), scratch
            )
        )
    assert dict(sizes) == {key: len(text.split()) for key, text in rows} | {
        100: 0,
        101: 2,
    }
    frequency = Counter(token for row in shingle_sets for token in row.tokens)
    actual = {
        row.key: [frequency[token] for token in row.tokens] for row in shingle_sets
    }
    assert actual == {
        key: [64 // n for n in reversed(divisors) if key % n == 0] for key, _ in rows
    }


def test_shingle_in_every_document_shuffles_one_row_per_batch():
    text = "all rights reserved by nobody"
    partitioner = PacketPartitioner(16, shingles._shingle_partition_hash)
    batches = [
        pa.record_batch({"key": keys, "text": [text] * 100})
        for keys in np.split(np.arange(40_000), 400)
    ]
    buckets = unpack_by_bucket(
        list(shingles._emit_shingle_packets(iter(batches), 5, partitioner))
    ).values()
    (common_hash,), _ = shingles.hash_shingle_sets(pa.array([text]), 5)
    assert sum(
        np.count_nonzero(hashes == common_hash) for hashes, _, _ in buckets
    ) == len(batches)
    bucket_sizes = [rows.shape[1] for rows in buckets]
    assert len(bucket_sizes) == 16 and max(bucket_sizes) < 2 * np.mean(bucket_sizes)

"""Represent documents as sets of word shingles, ordered by ascending document frequency.

Texts are hashed once, in chunks. Each chunk sends its distinct shingles to their buckets along with its local
document counts. A bucket sums those counts and returns a token for the shingle to each chunk.
This avoids skew: a bucket gets one row per chunk even for a hot shingle, and documents stay as evenly spread as the input.
A shingle found in only one document cannot match anything. It sorts first, is assigned no token, and is
represented only by its absence from the document's tokens.

Rows are shuffled in compressed `packets` as `values`, `portions` (chunk IDs) and `notes` (bit-packed kind, slot and count):

    kind       value                slot                                              count
    SHINGLE    hash, then token     document slot, or shingle index if repeated       documents containing it
    HOLDER     document slot        index of a repeated shingle in that document      0
    DOCUMENT   key                  position in the chunk                             shingles in the document
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fluewatch.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_text_chunks,
)
from fluewatch.llm.packets import PACKET_SCHEMA, PacketPartitioner, unpack_packets
from fluewatch.llm.scratch import Scratch
from fluewatch.plans.joins import ROWS_PER_TASK_SETTING, get_size_limit

_SHINGLE, _HOLDER, _DOCUMENT = range(3)

# Estimate for sizing buckets. A word and its space take at least two bytes, so buckets are at most 3x the target size.
_BYTES_PER_WORD = 6

# A token stores a unique shingle ID in this many low bits, and the shingle's frequency class in the high bits.
_NUMBER_BITS = 55
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_SET_SCHEMA = "key long, size long, tokens array<long>, digest binary"


def build_ordered_shingle_sets(
    texts: DataFrame, words: int, threshold: Fraction, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Given (key, text) rows, return each text's (key, size) and the sets with enough shared shingles to reach `threshold`.

    Each set has a key, a size, its shared shingles as ascending `tokens`, and a `digest` if all its shingles are shared.
    """
    n_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    n_buckets = max(
        -(-n_words // get_size_limit(texts, ROWS_PER_TASK_SETTING)),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    shingle_partitioner = PacketPartitioner(n_buckets, _shingle_partition_hash)
    chunk_partitioner = PacketPartitioner(n_buckets, _chunk_partition_hash)

    def assign_tokens(packets: pa.Table) -> pa.Table:
        return pa.table(
            chunk_partitioner.packed(*_assign_shared_tokens(packets, n_buckets))
        )

    def assemble_sets(packets: pa.Table) -> pa.Table:
        return _assemble_shingle_sets(packets, threshold)

    # Sort so that a retried task produces the same chunks regardless of input row order.
    shingle_packets = texts.sortWithinPartitions("key").mapInArrow(
        partial(_emit_shingle_packets, words=words, route=shingle_partitioner),
        PACKET_SCHEMA,
    )
    token_packets = shingle_partitioner.delivered(shingle_packets).applyInArrow(
        assign_tokens, PACKET_SCHEMA
    )
    sets = scratch.store(
        chunk_partitioner.delivered(token_packets).applyInArrow(
            assemble_sets, _SHINGLE_SET_SCHEMA
        )
    )
    return sets.select("key", "size"), sets.filter(F.col("tokens").isNotNull())


def hash_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the count per text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    is_word = pc.greater(pc.binary_length(split.flatten()), 0)
    encoded = (
        split.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    )
    n_words = np.bincount(
        split.value_parent_indices().filter(is_word).to_numpy(), minlength=len(texts)
    )
    # Zero-pad after each text, which completes the single shingle of a text shorter than `words`.
    starts = lengths_to_offsets(n_words + words)
    padded_hashes = np.zeros(starts[-1] + words, np.uint64)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    padded_hashes[concat_ranges(starts[:-1], n_words)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(words):
        hashes = _mix_hash(hashes ^ padded_hashes[shift : shift + len(hashes)])
    n_shingles = np.maximum(n_words - words + 1, n_words > 0)
    hashes = hashes[concat_ranges(starts[:-1], n_shingles)].view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return hashes[is_first_occurrence[:-1]], np.diff(
        lengths_to_offsets(is_first_occurrence)[offsets]
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values.view(np.uint64) * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def _pack_metadata(
    kind: int, slots: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    return slots.astype(np.int64) << 32 | kind << 30 | counts


def _unpack_kinds(notes: np.ndarray) -> np.ndarray:
    return notes >> 30 & 3


def _counts(notes: np.ndarray) -> np.ndarray:
    return notes & (1 << 30) - 1


def _chunk_partition_hash(
    values: np.ndarray, portions: np.ndarray, notes: np.ndarray
) -> np.ndarray:
    return _mix_hash(_mix_hash(portions))


def _shingle_partition_hash(
    values: np.ndarray, portions: np.ndarray, notes: np.ndarray
) -> np.ndarray:
    hashes = values.astype(np.uint64)
    is_passthrough = _unpack_kinds(notes) != _SHINGLE
    hashes[is_passthrough] = _chunk_partition_hash(
        values[is_passthrough], portions[is_passthrough], notes[is_passthrough]
    )
    return hashes


def _emit_shingle_packets(
    batches: Iterator[pa.RecordBatch], words: int, route: PacketPartitioner
) -> Iterator[pa.RecordBatch]:
    """Yield the packed rows for each chunk, using its first key as the chunk ID."""
    for batch in iter_text_chunks(batches):
        (shingles, sizes), keys = (
            hash_shingle_sets(batch["text"], words),
            batch["key"].to_numpy(),
        )
        distinct, counts = np.unique(shingles, return_counts=True)
        repeated = distinct[counts > 1]
        counts = counts[counts > 1]
        repeated_indices = pc.fill_null(
            pc.index_in(pa.array(shingles), pa.array(repeated)), -1
        ).to_numpy()
        doc_slots = np.repeat(np.arange(len(keys)), sizes)
        is_singleton = repeated_indices < 0
        parts = [
            (
                shingles[is_singleton],
                _pack_metadata(_SHINGLE, doc_slots[is_singleton], 1),
            ),
            (repeated, _pack_metadata(_SHINGLE, np.arange(len(repeated)), counts)),
            (
                doc_slots[~is_singleton],
                _pack_metadata(_HOLDER, repeated_indices[~is_singleton], 0),
            ),
            (keys, _pack_metadata(_DOCUMENT, np.arange(len(keys)), sizes)),
        ]
        values, notes = map(np.concatenate, zip(*parts))
        yield route.packed(values, np.broadcast_to(keys[0], len(values)), notes)


def _assign_shared_tokens(packets: pa.Table, n_buckets: int) -> tuple[np.ndarray, ...]:
    """Replace a bucket's shared shingles with tokens and drop the shingles found in only one document."""
    values, chunk_ids, notes = unpack_packets(packets)
    shingle_rows = np.flatnonzero(_unpack_kinds(notes) == _SHINGLE)
    inverse = np.unique(values[shingle_rows], return_inverse=True)[1]
    doc_frequency = np.bincount(inverse, _counts(notes[shingle_rows]))
    shingle_ids = (
        np.arange(len(doc_frequency)) * n_buckets + packets["bucket"][0].as_py()
    )
    values[shingle_rows] = (
        (4 * np.log2(doc_frequency)).astype(np.int64) << _NUMBER_BITS | shingle_ids
    )[inverse]
    output_rows = np.delete(
        np.arange(len(values)), shingle_rows[doc_frequency[inverse] == 1]
    )
    return values[output_rows], chunk_ids[output_rows], notes[output_rows]


def _assemble_shingle_sets(packets: pa.Table, threshold: Fraction) -> pa.Table:
    values, chunk_ids, notes = unpack_packets(packets)
    order = np.argsort(chunk_ids, kind="stable")
    rows_by_chunk = np.split(order, find_run_starts(chunk_ids[order]))[1:]
    return pa.concat_tables(
        _build_chunk_sets(values[rows], notes[rows], threshold)
        for rows in rows_by_chunk
    )


def _build_chunk_sets(
    values: np.ndarray, notes: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Build the shingle set of each document in a chunk. `tokens` is null if too few are shared to reach `threshold`."""
    kinds = _unpack_kinds(notes)
    slots = notes >> 32
    counts = _counts(notes)

    def argsort_by_slot(mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(mask)[np.argsort(slots[mask])]

    doc_rows = argsort_by_slot(kinds == _DOCUMENT)
    repeated_rows = argsort_by_slot((kinds == _SHINGLE) & (counts > 1))
    is_singleton = (kinds == _SHINGLE) & (counts == 1)
    is_holder = kinds == _HOLDER
    doc_slots = np.concatenate([slots[is_singleton], values[is_holder]])
    tokens = np.concatenate(
        [values[is_singleton], values[repeated_rows[slots[is_holder]]]]
    )[np.argsort(doc_slots)]
    sizes = counts[doc_rows]
    n_shared = np.bincount(doc_slots, minlength=len(doc_rows))
    can_match = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    offsets = lengths_to_offsets(n_shared)
    sets = [None] * len(sizes)
    digests = [None] * len(sizes)
    for slot in np.flatnonzero(can_match).tolist():
        sets[slot] = np.sort(tokens[offsets[slot] : offsets[slot + 1]])
        if n_shared[slot] == sizes[slot]:
            digests[slot] = xxh3_128_digest(sets[slot])
    return pa.table(
        {
            "key": values[doc_rows],
            "size": sizes,
            "tokens": pa.array(sets, pa.list_(pa.int64())),
            "digest": pa.array(digests, pa.binary()),
        }
    )

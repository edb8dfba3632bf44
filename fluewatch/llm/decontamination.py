"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

Documents and benchmark items are tokenized into words, with A-Z lowercased. A word is a run of ASCII letters, digits
and non-ASCII characters, and words are compared by their 64-bit hashes. The automaton contains every
benchmark n-gram, so each text is scanned once regardless of the benchmark size.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from fluewatch.llm.automaton import NO_PATTERN, UNKNOWN_WORD, Automaton
from fluewatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    flatten_text_bytes,
)
from fluewatch.llm.rows import wrap_rows, opened
from fluewatch.llm.shared_arrays import SharedArrays
from fluewatch.llm.shipping import ship_code
from fluewatch.llm.words import TokenizedWords, build_translation_table, split_words

_WORD_BYTES = build_translation_table(rb"[0-9A-Za-z\x80-\xff]")
_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "n_words", "start", "stop")}
)
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


class _PatternLookup(NamedTuple):
    """Lookup tables for the automaton's IDs: sorted word hashes, each pattern's benchmark items, and item ID strings."""

    word_hashes: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    id_bytes: np.ndarray
    id_offsets: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Annotate each document with the spans that match `window_words` consecutive words of a benchmark item.

    `text_columns` names the benchmark's text columns, such as question and answer. A shorter benchmark text is a
    single window, and one with no words matches nothing. Rows with the same item_id form one item; a null item_id
    still produces matches but is omitted from item_ids. A null document is treated as empty.

    Adds n_words, n_hit (number of matched words), contaminated, item_ids (sorted strings) and spans: the
    maximal runs of matched words, with `start` and `stop` as code point offsets into the original text.

    The automaton is about 25 times the size of the benchmark text. It is built once, in the calling process, and
    the Python workers on each executor share one memory-mapped copy.
    """
    ship_code(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*text_columns)).alias("text")
    )
    automaton, lookup = _compile_automaton(
        items.where(F.col("text") != "").distinct().toArrow(), window_words
    )
    shared_arrays = SharedArrays.of(docs.sparkSession, [*automaton, *lookup])
    n_automaton_arrays = len(automaton)

    @F.arrow_udf(from_arrow_type(_CONTAMINATION_TYPE))
    def scan_for_benchmark(texts: pa.Array) -> pa.Array:
        arrays = shared_arrays.opened()
        scan_args = Automaton(*arrays[:n_automaton_arrays]), _PatternLookup(
            *arrays[n_automaton_arrays:]
        )
        return pa.concat_arrays(
            [
                _scan_texts(texts[chunk], *scan_args)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    rows = wrap_rows(docs).withColumn(
        "findings", scan_for_benchmark.asNondeterministic()("row.text")
    )
    n_hit = F.aggregate("spans.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x)
    rows = rows.select("row", "findings.*").withColumns(
        {"n_hit": n_hit, "contaminated": F.size("spans") > 0}
    )
    return opened(rows, "n_words", "n_hit", "contaminated", "item_ids", "spans")


def _hash_words(words: TokenizedWords) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)), np.uint64
    )


def _compile_automaton(
    items: pa.Table, window_words: int
) -> tuple[Automaton, _PatternLookup]:
    words = split_words(
        *flatten_text_bytes(items["text"].combine_chunks()), _WORD_BYTES
    )
    word_hashes, word_ids = np.unique(_hash_words(words), return_inverse=True)
    n_words = np.diff(words.offsets)
    n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    lengths = np.repeat(np.minimum(n_words, window_words), n_windows)
    automaton, pattern_ids = Automaton.of_patterns(
        word_ids[words.codes], starts, lengths
    )
    item_ids = items["item_id"].drop_null().unique().sort()
    item_idx = np.repeat(
        pc.fill_null(pc.index_in(items["item_id"], item_ids), -1).to_numpy(), n_windows
    )
    return automaton, _PatternLookup(
        word_hashes,
        *_group_distinct_members(pattern_ids, item_idx, len(automaton.lengths)),
        *flatten_text_bytes(item_ids),
    )


def _group_distinct_members(
    group_ids: np.ndarray, members: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's sorted, deduplicated members as (offsets, members). Negative members are ignored."""
    pairs = np.unique((group_ids.astype(np.int64) << 32 | members)[members >= 0])
    return lengths_to_offsets(
        np.bincount(pairs >> 32, minlength=n_groups)
    ), pairs.astype(np.int32)


def _scan_texts(
    texts: pa.Array, automaton: Automaton, lookup: _PatternLookup
) -> pa.StructArray:
    data, offsets = flatten_text_bytes(texts)
    words = split_words(data, offsets, _WORD_BYTES)
    word_ids = lookup.word_hashes.searchsorted(hashes := _hash_words(words))
    word_ids[word_ids == lookup.word_hashes.searchsorted(hashes, "right")] = (
        UNKNOWN_WORD
    )
    # Insert an UNKNOWN_WORD separator after each text so that matches cannot cross text boundaries.
    text_idx = words.owners()
    stream = np.full(len(words.codes) + len(texts), UNKNOWN_WORD)
    stream[positions := np.arange(len(text_idx)) + text_idx] = word_ids[words.codes]
    pattern_ids = automaton.scan(stream)[positions]
    ends = np.flatnonzero(pattern_ids != NO_PATTERN)
    item_ids = _collect_item_ids(
        text_idx[ends], pattern_ids[ends], len(texts), automaton, lookup
    )
    spans = _merge_match_spans(
        data,
        offsets,
        words,
        ends + 1 - automaton.lengths[pattern_ids[ends]],
        ends,
        text_idx[ends],
    )
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.offsets)), item_ids, spans],
        fields=list(_CONTAMINATION_TYPE),
    )


def _collect_item_ids(
    text_idx: np.ndarray,
    pattern_ids: np.ndarray,
    n_texts: int,
    automaton: Automaton,
    lookup: _PatternLookup,
) -> pa.Array:
    match_idx, pattern_ids = map(
        np.concatenate, zip(*automaton.with_suffixes(pattern_ids))
    )
    offsets, pattern_ids = _group_distinct_members(
        text_idx[match_idx], pattern_ids, n_texts
    )
    starts = lookup.item_offsets[pattern_ids]
    n_items = lookup.item_offsets[pattern_ids + 1] - lookup.item_offsets[pattern_ids]
    text_idx = np.repeat(np.repeat(np.arange(n_texts), np.diff(offsets)), n_items)
    offsets, item_idx = _group_distinct_members(
        text_idx, lookup.items[concat_ranges(starts, n_items)], n_texts
    )
    item_ids = to_binary_array(lookup.id_bytes, lookup.id_offsets).view(pa.string())
    return pa.ListArray.from_arrays(offsets.astype(np.int32), item_ids.take(item_idx))


def _merge_match_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    words: TokenizedWords,
    first_idx: np.ndarray,
    last_idx: np.ndarray,
    text_idx: np.ndarray,
) -> pa.Array:
    """Merge each text's overlapping or adjacent matches, given as inclusive word ranges sorted by `last_idx`."""
    first_idx, is_boundary = np.minimum.accumulate(first_idx[::-1])[::-1], np.ones(
        len(first_idx) + 1, bool
    )
    is_boundary[1:-1] = (first_idx[1:] > last_idx[:-1] + 1) | (
        text_idx[1:] != text_idx[:-1]
    )
    first_idx, last_idx, text_idx = (
        first_idx[is_boundary[:-1]],
        last_idx[is_boundary[1:]],
        text_idx[is_boundary[1:]],
    )
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_idx: np.ndarray) -> np.ndarray:
        return (
            byte_idx
            - offsets[text_idx]
            - (
                continuation_idx.searchsorted(byte_idx)
                - continuation_idx.searchsorted(offsets[text_idx])
            )
        )

    stops = (
        words.starts[last_idx]
        + pc.binary_length(words.distinct).to_numpy()[words.codes[last_idx]]
    )
    fields = (
        first_idx - words.offsets[text_idx],
        last_idx - first_idx + 1,
        *map(to_code_point_offsets, (words.starts[first_idx], stops)),
    )
    spans = pa.StructArray.from_arrays(
        list(map(pa.array, fields)), fields=list(_SPAN_TYPE)
    )
    return pa.ListArray.from_arrays(
        text_idx.searchsorted(np.arange(len(offsets))).astype(np.int32), spans
    )

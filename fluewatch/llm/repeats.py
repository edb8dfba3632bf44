"""Exact substring deduplication using a distributed sparse suffix array.

1. Split texts into blocks, each around one anchored suffix (see `anchors`). A block with a unique core
   cannot contain a repeat, so it is filtered out without shuffling any text.
2. Deduplicate and count identical blocks, so even a passage found in a third of all documents is cheap.
3. Bucket the suffixes by core and deep-shallow sort each bucket (see `suffix_sort`). Their common
   prefixes, extended to the left, are the repeats.
4. Search oversized buckets recursively as separate corpora, using longer cores to split them.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from fluewatch.llm.anchors import BLOCK_SCHEMA, blocks_of
from fluewatch.llm.batches import rows_to_batches, batches_to_rows
from fluewatch.llm.rows import wrap_rows_with_key, opened, prefilter_by_key_bitmap
from fluewatch.llm.scratch import Scratch
from fluewatch.llm.shipping import ship_code
from fluewatch.llm.suffix_sort import common_prefix_length, deep_shallow_sort
from fluewatch.plans.joins import broadcast_if_small, salted_join

# Shorter than fifty words of typical prose, but longer than common stock phrases.
PASSAGE_BYTES = 256

_SHALLOW_BYTES = 64
# Buckets with at most this many suffixes are not worth splitting.
_SMALL_BUCKET_SIZE = 256
# `size` is the largest window length at which the bytes from `low` to `high` are known to repeat.
_COVERAGE_SCHEMA = pa.schema(
    {"digest": pa.binary(), "size": pa.int64(), "low": pa.int64(), "high": pa.int64()}
)
_REMAINDER_TYPE = pa.struct({"bytes": pa.binary(), "text": pa.string()})


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    core_bytes: int = 64,
    bucket_suffixes: int = 20_000,
    measured_bytes: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document and those in duplicate rows. Matches
    never span documents, so null, empty or shorter texts are unchanged. `core_bytes` and `bucket_suffixes` affect
    only performance. Blocks are compared by their 128-bit hashes.

    Adds n_bytes, n_removed, spans (the maximal removed ranges, as byte offsets `start` and `stop`), kept_bytes
    and kept_text. kept_text drops partial characters left at span boundaries, and is null for a null text.
    Also adds n_repeated: the bytes that a `measured_bytes` threshold would remove, counted from the same suffix array.
    """
    ship_code(docs.sparkSession)
    df = wrap_rows_with_key(docs, "doc_id", "text")
    measured_bytes = measured_bytes or min_bytes
    with Scratch(docs.sparkSession) as scratch:
        search = _RepeatSearch(
            scratch, sorted({min_bytes, measured_bytes}), bucket_suffixes
        )
        spans = search.merged_spans(
            df.select("key", F.col("text").cast("binary")), core_bytes
        )
        zero = F.lit(0).cast("long")
        n_repeated = F.aggregate(
            f"spans_{measured_bytes}",
            zero,
            lambda acc, span: acc + span["stop"] - span["start"],
        )
        spans = spans.select(
            "key",
            F.col(f"spans_{min_bytes}").alias("spans"),
            n_repeated.alias("n_repeated"),
        )
        spans = broadcast_if_small(scratch.store(spans))
    has_spans = F.array_size("spans") > 0
    remove_spans_udf = F.arrow_udf(
        _remove_spans, from_arrow_type(_REMAINDER_TYPE)
    ).asNondeterministic()
    df = df.drop("text").join(spans, "key", "left")
    content = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    kept_bytes = F.when(has_spans, F.col("remainder.bytes")).otherwise(content)
    output_columns = {
        "n_bytes": F.length(content).cast("long"),
        "n_removed": (F.length(content) - F.length(kept_bytes)).cast("long"),
        "spans": F.coalesce("spans", F.array()),
        "kept_bytes": kept_bytes,
        "kept_text": F.when(has_spans, F.col("remainder.text")).otherwise(
            F.col("row.text")
        ),
        "n_repeated": F.coalesce("n_repeated", zero),
    }
    df = df.withColumn(
        "remainder", remove_spans_udf(F.when(has_spans, content), "spans")
    )
    return opened(df.withColumns(output_columns), *output_columns)


@dataclass(frozen=True)
class _RepeatSearch:
    """Finds repeated windows for each length in `lengths`, which must be in ascending order."""

    scratch: Scratch
    lengths: Sequence[int]
    bucket_suffixes: int

    def merged_spans(self, texts: DataFrame, core_bytes: int) -> DataFrame:
        """Given (key, text) rows, return the key and a `spans_<length>` column of merged repeats per length."""
        slack = max(self.lengths[0] - core_bytes, 0)
        return self._spans_of(
            _extract_blocks(texts, self.lengths[0], self.lengths[-1], slack),
            texts,
            slack,
        )

    def _spans_of(self, blocks: DataFrame, texts: DataFrame, slack: int) -> DataFrame:
        """Find the repeated spans in `blocks`. `slack` is the window length minus the core length."""
        blocks = self.scratch.store(blocks)
        shared_cores = (
            blocks.groupBy("core")
            .agg(F.sum("copies").alias("n"))
            .where("n > 1")
            .select("core")
        )
        blocks = self.scratch.store(
            salted_join(blocks, shared_cores, ["core"], "left_semi")
        )
        representative = F.min(
            F.struct("key", "start", "length", "n_windows", "anchor")
        ).alias("example")
        contexts = blocks.groupBy("core", "digest").agg(
            F.sum("copies").alias("copies"), representative
        )
        contexts = self.scratch.store(
            contexts.select("core", "digest", "copies", "example.*")
        )
        buckets = (
            contexts.groupBy("core")
            .agg(F.count("*").alias("n_suffixes"))
            .where("n_suffixes > 1")
        )
        suffixes = self.scratch.store(
            _with_context_bytes(
                self.scratch.store(salted_join(contexts, buckets, ["core"])), texts
            )
        )

        avg_partition_size = suffixes.count() // int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        max_bucket_size = min(
            self.bucket_suffixes, max(avg_partition_size, _SMALL_BUCKET_SIZE)
        )
        # Once the core covers the whole window, two suffixes share a bucket only on a hash collision.
        fits_in_task = (F.col("n_suffixes") <= max_bucket_size) | F.lit(slack == 0)
        bucketed = (
            suffixes.where(fits_in_task)
            .select("core", "digest", "anchor", "n_windows", "text")
            .repartition("core")
        )
        search = partial(
            _search_buckets,
            lengths=self.lengths,
            shallow_depth=self.lengths[0] - slack + _SHALLOW_BYTES,
        )
        coverage = bucketed.sortWithinPartitions("core").mapInArrow(
            lambda batches: rows_to_batches(
                search(batches_to_rows(batches)), _COVERAGE_SCHEMA
            ),
            from_arrow_schema(_COVERAGE_SCHEMA),
        )
        coverage = coverage.union(
            contexts.where("copies > 1").select("digest", "length", F.lit(0), "length")
        )
        if (oversized := suffixes.where(~fits_in_task)).count():
            coverage = coverage.union(
                self._covered_by_longer_cores(oversized, slack // 16)
            )
        start = F.col("start") + F.col("low")
        stop = F.col("stop") - F.col("length") + F.col("high")
        spans = salted_join(blocks, coverage, ["digest"]).select(
            "key", "size", start.alias("start"), stop.alias("stop")
        )
        return _merge_spans_per_text(spans, self.lengths)

    def _covered_by_longer_cores(self, oversized: DataFrame, slack: int) -> DataFrame:
        """Search oversized buckets recursively, truncating and re-anchoring each context once per window length."""
        slack, n_lengths = slack * (slack >= 4), len(self.lengths)
        texts = [
            oversized.selectExpr(
                f"key * {n_lengths} + {index} AS key",
                f"substring(text, 1, n_windows + {size - 1}) AS text",
            )
            for index, size in enumerate(self.lengths)
        ]
        blocks = [
            _extract_blocks(df, size, size, slack)
            for df, size in zip(texts, self.lengths)
        ]
        context_spans = self._spans_of(
            reduce(DataFrame.union, blocks), reduce(DataFrame.union, texts), slack
        )
        unpivoted = F.stack(
            F.lit(n_lengths),
            *(arg for size in self.lengths for arg in (F.lit(size), f"spans_{size}")),
        )
        context_spans = context_spans.select(
            F.expr(f"key div {n_lengths}").alias("key"),
            unpivoted.alias("size", "spans"),
        )
        return context_spans.join(oversized, "key").select(
            "digest", "size", F.inline("spans")
        )


def _extract_blocks(
    texts: DataFrame, shortest: int, longest: int, slack: int
) -> DataFrame:
    return texts.mapInArrow(
        partial(
            blocks_of, shortest=shortest, longest=longest, core_bytes=shortest - slack
        ),
        BLOCK_SCHEMA,
    )


def _with_context_bytes(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each context's bytes from its representative text, reading each text once, and assign a unique key."""
    passthrough_columns = ["core", "digest", "anchor", "n_windows", "n_suffixes"]
    requests = contexts.groupBy("key").agg(
        F.collect_list(F.struct("start", "length", *passthrough_columns)).alias(
            "requests"
        )
    )

    def extract_contexts(text: Column) -> Column:
        def extract_context(request: Column) -> Column:
            context = text.substr((request["start"] + 1).cast("int"), request["length"])
            return F.struct(
                *(request[name].alias(name) for name in passthrough_columns),
                context.alias("text"),
            )

        return F.transform("requests", extract_context)

    candidate_texts = prefilter_by_key_bitmap(texts, contexts)
    # Bind the text to a lambda argument so it is copied out of its row once, not once per request.
    extracted = candidate_texts.join(requests, "key").select(
        F.inline(F.transform(F.array("text"), extract_contexts)[0])
    )
    return extracted.withColumn("key", F.monotonically_increasing_id())


def _search_buckets(
    suffixes: Iterator[tuple], lengths: Sequence[int], shallow_depth: int
) -> Iterator[tuple]:
    for _, bucket in groupby(suffixes, itemgetter(0)):
        _, digests, anchors, n_windows, contexts = zip(*bucket)
        reversed_prefixes = [
            context[:anchor][::-1] for context, anchor in zip(contexts, anchors)
        ]
        for size in lengths:
            # Truncate to the block's own windows so it cannot match its overlap with the next block of the same text.
            truncated_suffixes = [
                context[anchor : n + size - 1]
                for context, anchor, n in zip(contexts, anchors, n_windows)
            ]
            if not (
                extents := _compute_match_extents(
                    reversed_prefixes, truncated_suffixes, size, shallow_depth
                )
            ):
                break
            for index, (left, right) in extents.items():
                yield digests[index], size, anchors[index] - left, anchors[
                    index
                ] + right


def _compute_match_extents(
    reversed_prefixes: list[bytes],
    suffixes: list[bytes],
    min_bytes: int,
    shallow_depth: int,
) -> dict[int, tuple[int, int]]:
    """Return how far matches of at least `min_bytes` extend to the left and right of each anchor.

    Adjacent suffix array ranges are merged small-to-large, in descending order of longest common
    prefix (LCP). Each range stays sorted by the reversed text before its anchors, so finding a suffix's
    longest left match only requires comparing it with its two neighbours.
    """
    suffix_array = deep_shallow_sort(suffixes, shallow_depth)
    lcp = [
        common_prefix_length(suffixes[a], suffixes[b])
        for a, b in pairwise(suffix_array)
    ]
    members = {
        rank: [(reversed_prefixes[index], index)]
        for rank, index in enumerate(suffix_array)
    }
    other_end = list(range(len(suffix_array)))
    extents = {}
    for boundary in sorted(range(len(lcp)), key=lcp.__getitem__, reverse=True):
        first = other_end[boundary]
        last = other_end[boundary + 1]
        right = lcp[boundary]
        smaller, larger = sorted(
            (members.pop(first), members.pop(boundary + 1)), key=len
        )
        for prefix, index in smaller:
            position = bisect_left(larger, (prefix, index))
            for other_prefix, other_index in larger[
                max(position - 1, 0) : position + 1
            ]:
                if (
                    left := common_prefix_length(prefix, other_prefix)
                ) + right >= min_bytes:
                    for matched in (index, other_index):
                        extents[matched] = tuple(
                            map(max, extents.get(matched, (0, 0)), (left, right))
                        )
            larger.insert(position, (prefix, index))
        members[first], other_end[first], other_end[last] = larger, last, first
    return extents


def _merge_spans_per_text(spans: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Merge overlapping or adjacent spans: sort starts and stops, then split where a start exceeds the previous stop."""

    def collect_sorted(endpoint: str, size: int) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("size") >= size, F.col(endpoint)))
        ).alias(f"{endpoint}_{size}")

    def merge_intervals(starts_column: str, stops_column: str) -> Column:
        starts = F.filter(
            starts_column,
            lambda start, i: F.coalesce(
                start > F.get(stops_column, i - 1), F.lit(True)
            ),
        )
        stops = F.filter(
            stops_column,
            lambda stop, i: F.coalesce(F.get(starts_column, i + 1) > stop, F.lit(True)),
        )
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    endpoints = spans.groupBy("key").agg(
        *(
            collect_sorted(endpoint, size)
            for size in lengths
            for endpoint in ("start", "stop")
        )
    )
    return endpoints.select(
        "key",
        *(
            merge_intervals(f"start_{size}", f"stop_{size}").alias(f"spans_{size}")
            for size in lengths
        ),
    )


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_row_spans(content: bytes, row_spans: list[dict]) -> tuple[bytes, str]:
        offsets = [
            0,
            *(offset for span in row_spans for offset in span.values()),
            len(content),
        ]
        parts = [
            content[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
        ]
        return b"".join(parts), "".join(part.decode(errors="ignore") for part in parts)

    rows = zip(contents.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            remove_row_spans(content or b"", row_spans or [])
            for content, row_spans in rows
        ],
        _REMAINDER_TYPE,
    )

"""An exact Jaccard similarity self-join on word shingles, using prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With shingles sorted by ascending frequency, two similar sets must share a prefix token. Sets are joined on
those tokens, and candidates are pruned by the length, positional and suffix filters and verified once per pair.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size produces a
single shingle of all its words. A null text, or one with no words, has no shingles and matches nothing.
Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.llm.rows import wrap_rows_with_key, opened
from fluewatch.llm.scratch import Scratch, stored
from fluewatch.llm.shingles import build_ordered_shingle_sets
from fluewatch.llm.shipping import ship_code
from fluewatch.plans.components import connected_components
from fluewatch.plans.joins import (
    ROWS_PER_TASK_SETTING,
    broadcast_if_small,
    lookup_join,
    salted_join,
    get_size_limit,
)

_SUFFIX_DEPTH = 2

# Leader rounds stop once at most this many pairs per posting remain, or this many rounds fail to halve the pair count.
_PAIRS_PER_POSTING, _FRUITLESS_TRIES = 4, 2


class SimilarityJoinResult(NamedTuple):
    """`members` maps each doc_id to its class_id; `pairs` has left_class, right_class and their similarity."""

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, words: int = 5
) -> SimilarityJoinResult:
    """Find all pairs of distinct shingle sets whose Jaccard similarity is at least `threshold`.

    Documents with identical sets form an equivalence class, identified by its minimum doc_id, or by a row number if
    any IDs are null or duplicated. n near-duplicates produce O(n^2) pairs; `group_near_duplicates` avoids that cost.
    """
    rows = wrap_rows_with_key(docs, "doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        prefix_join = _PrefixFilterJoin(rows, threshold, words, scratch)
        postings = prefix_join.postings.withColumn("group", F.col("key"))
        matches = prefix_join.verified(
            prefix_join.all_pairs(postings, _find_cross_group_tokens(postings))
        )
        pairs = stored(
            matches.withColumnsRenamed({"low": "left_class", "high": "right_class"})
        )
        members = rows.join(prefix_join.copies, F.col("key") == F.col("node"), "left")
        return SimilarityJoinResult(
            stored(
                members.select("doc_id", F.coalesce("parent", "key").alias("class_id"))
            ),
            pairs,
        )


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Cluster documents into connected components, with an edge wherever Jaccard similarity is at least `threshold`.

    Adds n_shingles, component_id (the component's minimum doc_id; null if it has none), component_size, and
    is_representative, which is true for exactly one row per component: the one with the minimum doc_id.

    The result is exact, but pairs already known to be connected are never generated. The sets for each prefix token
    are first compared with a single leader, which connects a large cluster of near-duplicates in linear time.
    """
    rows = wrap_rows_with_key(docs, "doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        prefix_join = _PrefixFilterJoin(rows, threshold, words, scratch)
        members = _with_component_id(
            rows.select("key", "doc_id").join(prefix_join.sizes, "key"),
            prefix_join.components(),
        )
        members = scratch.store(members)
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))
        group_stats = members.groupBy("group").agg(
            representative["doc_id"].alias("first_id"),
            representative["key"].alias("first_key"),
            F.count("*").alias("n_members"),
        )
        output_columns = {
            "n_shingles": F.col("size"),
            "component_id": F.coalesce("first_id", "doc_id"),
            "component_size": F.coalesce("n_members", F.lit(1)),
            "is_representative": F.coalesce("first_key", "key") == F.col("key"),
        }
        members = lookup_join(
            members, group_stats.filter("n_members > 1"), ["group"], "left"
        )
        members = broadcast_if_small(
            members.withColumns(output_columns).select("key", *output_columns)
        )
    return opened(rows.select("row", "key").join(members, "key"), *output_columns)


class _PrefixFilterJoin:
    """Intermediate tables for one join. Identical sets are deduplicated; `copies` maps duplicates to their representative."""

    def __init__(self, rows: DataFrame, threshold: float, words: int, scratch: Scratch):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        ship_code(rows.sparkSession)
        self.scratch = scratch
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.sizes, self.sets = build_ordered_shingle_sets(
            rows.select("key", "text"), words, self.threshold, scratch
        )
        digests = self.sets.filter(F.col("digest").isNotNull()).select(
            "digest", F.col("key").alias("node")
        )
        representatives = digests.groupBy("digest").agg(F.min("node").alias("parent"))
        self.copies = scratch.store(
            lookup_join(digests, representatives, ["digest"])
            .filter("node > parent")
            .drop("digest")
        )
        n_shared, t = F.size("tokens"), self.threshold
        min_overlap = F.expr(
            f"(size * {t.numerator} + {t.denominator - 1}) div {t.denominator}"
        )
        prefix = F.slice("tokens", 1, (n_shared - min_overlap + 1).cast("int"))
        prefixes = self.sets.select(
            "key", "size", n_shared.alias("n_shared"), prefix.alias("prefix")
        )
        prefixes = prefixes.join(
            self.copies, F.col("key") == F.col("node"), "left_anti"
        )
        postings = prefixes.select(
            "key", "size", "n_shared", F.posexplode("prefix").alias("position", "token")
        )
        # The `rest` column counts the tokens remaining in the set, including this one.
        n_remaining = (F.col("n_shared") - F.col("position")).cast("long")
        self.postings = scratch.store(
            postings.select("token", "key", "size", n_remaining.alias("rest"))
        )

    def components(self) -> DataFrame:
        """Return (node, parent) rows mapping each key to the minimum key in its component, omitting self-mappings."""
        components = self.copies
        postings = self.postings.withColumn("group", F.col("key"))
        seen_pairs = self.copies.select(
            F.col("parent").alias("low"), F.col("node").alias("high")
        ).limit(0)
        pair_budget = _PAIRS_PER_POSTING * self.postings.count()
        pair_counts = []
        while True:
            token_stats = self.scratch.store(_find_cross_group_tokens(postings))
            pair_counts.append(token_stats.agg(F.sum("n_pairs")).first()[0])
            if not pair_counts[-1]:
                return components
            n_stalled_rounds = sum(
                2 * after > before for before, after in pairwise(pair_counts)
            )
            is_final_round = len(pair_counts) > 1 and (
                pair_counts[-1] <= pair_budget or n_stalled_rounds == _FRUITLESS_TRIES
            )
            if is_final_round:
                candidates = self.all_pairs(postings, token_stats)
            else:
                postings = self._followers(postings, token_stats)
                candidates = self._filtered(postings)
            candidates = self.scratch.store(
                candidates.join(seen_pairs, ["low", "high"], "left_anti")
            )
            edges = self.verified(candidates).select(
                F.col("high").alias("node"), F.col("low").alias("parent")
            )
            edges = self.scratch.store(edges)
            if edges.count():
                components = connected_components(components.union(edges))
            if is_final_round:
                return components
            postings = self.scratch.store(
                _with_component_id(postings.drop("other", "group"), components)
            )
            seen_pairs = seen_pairs.union(candidates)

    def _followers(self, postings: DataFrame, token_stats: DataFrame) -> DataFrame:
        """Pair each posting with its token's leader as `other`. The leader's own posting is then redundant and is dropped."""
        joined = salted_join(
            postings,
            token_stats.select("token", F.col("leader").alias("other")),
            ["token"],
        )
        return self.scratch.store(joined.filter(F.col("key") != F.col("other.key")))

    def all_pairs(self, postings: DataFrame, token_stats: DataFrame) -> DataFrame:
        """Generate all cross-group candidates in tiles of bounded size. A token's largest group is never self-joined."""
        n_tiles = F.ceil(
            F.col("n_pairs") / get_size_limit(postings, ROWS_PER_TASK_SETTING)
        ).alias("n_tiles")
        postings = salted_join(
            postings, token_stats.select("token", "largest", n_tiles), ["token"]
        )
        postings = self.scratch.store(postings)
        salted = postings.withColumn(
            "tile", F.pmod(F.xxhash64("key"), F.col("n_tiles"))
        )
        replicated = postings.filter(F.col("group") != F.col("largest")).select(
            "token",
            _other_set_struct(),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tiles") - 1)).alias(
                "tile"
            ),
        )
        is_canonical_order = (F.col("group") == F.col("largest")) | (
            F.col("group") < F.col("other.group")
        )
        return self._filtered(
            salted.join(replicated.hint("merge"), ["token", "tile"]).filter(
                is_canonical_order
            )
        )

    def _filtered(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that pass the length filter and, at their first common token, the positional filter."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        sizes = F.col("size"), F.col("other.size")
        length_filter = denominator * F.least(*sizes) >= numerator * F.greatest(*sizes)
        positional_filter = (numerator + denominator) * F.least(
            "rest", "other.rest"
        ) >= numerator * (sizes[0] + sizes[1])
        candidates = posting_pairs.filter(
            (F.col("group") != F.col("other.group")) & length_filter & positional_filter
        )
        keys = "key", "other.key"
        return candidates.select(
            F.least(*keys).alias("low"), F.greatest(*keys).alias("high")
        ).distinct()

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate (low, high) pairs that meet the threshold, with their Jaccard similarity."""
        pairs, t = candidates, self.threshold
        for side in ("low", "high"):
            sets = self.sets.select("key", "size", "tokens").toDF(
                side, f"{side}_size", f"{side}_tokens"
            )
            pairs = salted_join(pairs, sets, [side], history=candidates)
        divisor = t.numerator + t.denominator
        size_sum = F.col("low_size") + F.col("high_size")
        min_overlap = F.expr(
            f"((low_size + high_size) * {t.numerator} + {divisor - 1}) div {divisor}"
        )
        overlap = F.arrow_udf(_compute_overlaps, "long").asNondeterministic()(
            "low_tokens", "high_tokens", min_overlap
        )
        matches = pairs.withColumn("overlap", overlap).filter(
            F.col("overlap") >= min_overlap
        )
        return matches.select(
            "low",
            "high",
            (F.col("overlap") / (size_sum - F.col("overlap"))).alias("similarity"),
        )


def _other_set_struct() -> Column:
    return F.struct("key", "size", "rest", "group").alias("other")


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, F.col("key") == F.col("node"), "left")
    return joined.select(*df.columns, F.coalesce("parent", "key").alias("group"))


def _find_cross_group_tokens(postings: DataFrame) -> DataFrame:
    """Return tokens shared by multiple groups, with their largest group, an upper bound on cross-group pairs, and a leader.

    The leader is the set with the smallest fraction of rarer tokens, which among near-duplicates is closest to the original.
    """
    centrality = F.struct(
        (F.col("rest") / F.col("size")).alias("share"), _other_set_struct()
    )
    group_stats = postings.groupBy("token", "group").agg(
        F.count("*").alias("n"), F.max(centrality).alias("best")
    )
    n_pairs = F.sum("n").cast("double") * (F.sum("n") - F.max("n"))
    largest_group = F.max(F.struct("n", "group"))["group"]
    token_stats = group_stats.groupBy("token").agg(
        n_pairs.alias("n_pairs"),
        largest_group.alias("largest"),
        F.max("best")["other"].alias("leader"),
    )
    return token_stats.filter("n_pairs > 0")


def overlap_upper_bound(
    left: np.ndarray, right: np.ndarray, depth: int = _SUFFIX_DEPTH
) -> int:
    """Compute the suffix filter bound: recursively split both sets at the median of `left` and sum the smaller part sizes."""
    if not depth or not len(left) or not len(right):
        return min(len(left), len(right))
    mid = len(left) // 2
    split_idx = int(right.searchsorted(left[mid]))
    is_shared = int(split_idx < len(right) and right[split_idx] == left[mid])
    head_bound = overlap_upper_bound(left[:mid], right[:split_idx], depth - 1)
    return (
        head_bound
        + is_shared
        + overlap_upper_bound(
            left[mid + 1 :], right[split_idx + is_shared :], depth - 1
        )
    )


def _compute_overlaps(lefts: pa.Array, rights: pa.Array, needed: pa.Array) -> pa.Array:
    """Return each pair's intersection size, or null if the suffix filter shows it is below `needed`."""

    def compute_overlap(
        left: np.ndarray, right: np.ndarray, min_overlap: int
    ) -> int | None:
        if overlap_upper_bound(left, right) < min_overlap:
            return None
        return np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )

    pairs = zip(lefts, rights, needed.to_pylist())
    return pa.array(
        [
            compute_overlap(a.values.to_numpy(), b.values.to_numpy(), min_overlap)
            for a, b, min_overlap in pairs
        ],
        pa.int64(),
    )

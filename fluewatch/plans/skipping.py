"""Pushdown predicates for Parquet data skipping over non-contiguous ranges of a sorted column."""

from collections.abc import Iterable, Sequence
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Key = TypeVar("Key", str, bytes)

# Up to EXACT_TERMS ranges get one term each. More would leave little to skip, so they share at most SHARED_TERMS terms.
EXACT_TERMS, SHARED_TERMS = 128, 16


def build_search_tree_predicate(
    key: Column, terms: Sequence[tuple[Key, Column]]
) -> Column:
    """Build the OR of sorted (lower bound, condition) terms, each matching only keys in [its bound, the next bound).

    The terms form a binary search tree, so a row or a page's min/max statistics need only a few comparisons.
    """
    if len(terms) < 2:
        return terms[0][1] if terms else F.lit(False)
    mid = len(terms) // 2
    pivot = F.lit(terms[mid][0])
    return ((key < pivot) & build_search_tree_predicate(key, terms[:mid])) | (
        (key >= pivot) & build_search_tree_predicate(key, terms[mid:])
    )


def coalesce_ranges(ranges: Iterable[tuple[Key, Key]]) -> list[tuple[Key, Key]]:
    """Merge inclusive ranges into sorted, disjoint ones. If too many remain, also merge neighbours across gaps."""
    merged: list[tuple[Key, Key]] = []
    for lower, upper in sorted(bounds for bounds in ranges if bounds[0] <= bounds[1]):
        if merged and lower <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], upper)
        else:
            merged.append((lower, upper))
    ranges_per_term = (
        1 if len(merged) <= EXACT_TERMS else -(-len(merged) // SHARED_TERMS)
    )
    chunks = (
        merged[start : start + ranges_per_term]
        for start in range(0, len(merged), ranges_per_term)
    )
    return [(chunk[0][0], chunk[-1][1]) for chunk in chunks]


def build_range_predicate(key: Column, ranges: Iterable[tuple[Key, Key]]) -> Column:
    """Build a predicate matching every key in `ranges`, with false positives where `coalesce_ranges` merges across gaps."""
    return build_search_tree_predicate(
        key,
        [
            (lower, key.between(F.lit(lower), F.lit(upper)))
            for lower, upper in coalesce_ranges(ranges)
        ],
    )

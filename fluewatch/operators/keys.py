"""Parse and filter an export whose row keys may use different time suffix formats.

Keys have no delimiter, so the end of the id is ambiguous: `S1` plus 13 digits can also be read as `S1170` plus
10 digits. Each candidate parse is called a split, and the catalog determines which split has a known sensor id.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions import row_keys
from fluewatch.functions.clock import timestamp_literal
from fluewatch.functions.labels import first_matching_label
from fluewatch.functions.row_keys import TimeSuffix
from fluewatch.plans.joins import lookup_join
from fluewatch.plans.skipping import build_range_predicate


def filter_cells(
    raw_cells: DataFrame,
    suffixes: Sequence[TimeSuffix],
    signals: Sequence[str] | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
) -> DataFrame:
    """Filter to rows whose key can be split into one of `signals` and a timestamp in [`start`, `stop`).

    Passing None disables that filter. Sensor ids are pushed down as key ranges, so the scan skips most of a
    sorted export. These ranges can also include keys with longer ids, which the exact predicate then removes.
    """
    if signals is None and start is None and stop is None:
        return raw_cells
    key = F.col("row_key")

    def matches_filters(suffix: TimeSuffix) -> Column:
        predicate = row_keys.is_valid_row_key(key, suffix)
        timestamp = row_keys.key_time(key, suffix)
        if signals is not None:
            predicate &= row_keys.key_signal(key, suffix).isin(list(signals))
        if start is not None:
            predicate &= timestamp >= timestamp_literal(start)
        return (
            predicate
            if stop is None
            else predicate & (timestamp < timestamp_literal(stop))
        )

    if signals is not None:
        ranges = (
            suffix.key_range(signal, start, stop)
            for signal in signals
            for suffix in suffixes
        )
        raw_cells = raw_cells.filter(build_range_predicate(key, ranges))
    return raw_cells.filter(reduce(or_, map(matches_filters, suffixes)))


def resolve_keys(
    raw_cells: DataFrame, signals: DataFrame, suffixes: Sequence[TimeSuffix]
) -> DataFrame:
    """Add `status`, and populate `signal_no`, `ts` and `val` when exactly one split matches a sensor (status ok).

    The other statuses are bad_key (no valid split), unknown_signal (no match in `signals`) and ambiguous (multiple
    matches). All candidate ids are prefixes of the longest one, `_head`, so the lookup runs per `_head`, not per row.
    """
    if not (suffixes := sorted(set(suffixes))):
        raise ValueError("a key needs a time suffix")
    key = F.col("row_key")
    match_mask = F.col("_known")
    prefix = F.when(
        row_keys.is_valid_row_key(key, suffixes[0]),
        row_keys.key_signal(key, suffixes[0]),
    )
    df = raw_cells.select("row_key", "cells", prefix.alias("_head"))
    df = lookup_join(
        df,
        _build_split_bitmasks(df.select("_head"), signals, suffixes),
        ["_head"],
        "left",
    )
    errors = {
        "bad_key": F.col("_head").isNull(),
        "unknown_signal": match_mask.isNull(),
        "ambiguous": F.bit_count(match_mask) > 1,
    }

    def extract_key_part(extractor: Callable[[Column, TimeSuffix], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(match_mask == 1 << index, extractor(key, suffix))
                for index, suffix in enumerate(suffixes)
            )
        )

    return df.select(
        "row_key",
        "cells",
        extract_key_part(row_keys.key_signal).alias("signal_no"),
        extract_key_part(row_keys.key_time).alias("ts"),
        F.when(
            F.bit_count(match_mask) == 1,
            row_keys.try_decode_utf8(row_keys.get_value_cell()),
        ).alias("val"),
        first_matching_label(errors, otherwise="ok").alias("status"),
    )


def _build_split_bitmasks(
    prefixes: DataFrame, signals: DataFrame, suffixes: Sequence[TimeSuffix]
) -> DataFrame:
    """Build a bitmask per key prefix of the suffixes that yield a known sensor id. Unmatched prefixes are omitted."""
    prefix = F.col("_head")

    def strip_trailing_digits(n_digits: int) -> Column:
        return F.when(
            prefix.rlike(rf"(?s).[0-9]{{{n_digits}}}\z"),
            F.left(prefix, F.length(prefix) - n_digits),
        )

    candidate_ids = F.array(
        *(
            strip_trailing_digits(suffix.time_digits - suffixes[0].time_digits)
            for suffix in suffixes
        )
    )
    splits = (
        prefixes.dropna()
        .distinct()
        .select(prefix, F.posexplode(candidate_ids).alias("number", "signal_no"))
    )
    matched_splits = splits.join(
        signals.select("signal_no").distinct(), "signal_no", "left_semi"
    )
    return matched_splits.groupBy(prefix).agg(
        F.bit_or(F.expr("shiftleft(1L, number)")).alias("_known")
    )

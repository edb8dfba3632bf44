"""Per-sensor hourly summaries of raw readings. Both the rollup and the archive can serve as totals for reports.

Each summary stores its partial aggregates in `parts`, one per UTC arrival date. When more readings are found
for a date, that date's partials are replaced, so no reading is lost or double-counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import DEFAULT_CLOCK, utc_date, utc_hour
from fluewatch.operators.hourly import (
    filter_reportable_readings,
    merged_total_aggs,
    value_total_aggs,
)
from fluewatch.operators.readings import add_parsed_value
from fluewatch.plans.joins import broadcast_if_small

ROLLUP_KEY = ("signal_no", "hour_start")
ARCHIVE_KEY = (*ROLLUP_KEY, "last_second")


def arrival_day() -> Column:
    return utc_date("stored_at").cast("string").alias("arrival_day")


def compute_rollup_partials(readings: DataFrame) -> DataFrame:
    """Compute totals and min/max values per sensor, hour and arrival day."""
    min_max_aggs = F.min("value").alias("min_value"), F.max("value").alias("max_value")
    return (
        filter_reportable_readings(readings)
        .groupBy(*ROLLUP_KEY, arrival_day())
        .agg(*value_total_aggs(), *min_max_aggs)
    )


def build_rollup(partials: DataFrame) -> DataFrame:
    min_max_aggs = F.min("min_value").alias("min_value"), F.max("max_value").alias(
        "max_value"
    )
    return _aggregate_partials(
        partials,
        ROLLUP_KEY,
        *min_max_aggs,
        F.max("arrival_day").cast("date").alias("last_batch")
    )


def upsert_rollup_day(existing: DataFrame, partials: DataFrame, day: str) -> DataFrame:
    """Upsert `partials` into the `existing` summaries, replacing any previous partials for that arrival day.

    Only keys that may occur on both sides are re-aggregated: for hours within `day`, those already stored, and
    for other hours, those with late or early arrivals on `day`. All other rows skip the aggregation shuffle.
    """
    key = list(ROLLUP_KEY)
    is_target_day = utc_date("hour_start").cast("string") == day
    is_affected = is_target_day | F.array_contains("parts.arrival_day", day)
    affected_keys = (
        existing.filter(is_affected)
        .select(*key)
        .union(partials.filter(~is_target_day).select(*key))
    )
    affected_keys = broadcast_if_small(affected_keys.distinct())
    affected_partials = (
        explode_partials(existing, key, [day])
        .unionByName(partials)
        .join(affected_keys, key, "left_semi")
    )
    inserts = _wrap_single_partials(
        partials.join(affected_keys, key, "left_anti"), key
    ).withColumn("last_batch", F.col("arrival_day").cast("date"))
    return (
        existing.join(affected_keys, key, "left_anti")
        .unionByName(inserts.drop("arrival_day"))
        .unionByName(build_rollup(affected_partials))
    )


def compute_archive_partials(readings: DataFrame) -> DataFrame:
    """Compute totals and the first and last valid reading per sensor, hour and arrival day.

    The last second of each hour is aggregated separately, so reports can be rebuilt with or without it.
    """

    def top_valid_reading(rank: Column) -> Column:
        return F.max(
            F.when(
                F.col("value").isNotNull(),
                F.struct(rank.alias("rank"), "stored_at", "value"),
            )
        )

    keyed = add_parsed_value(readings).withColumns(
        {"hour_start": utc_hour("ts"), "last_second": ~DEFAULT_CLOCK.counts("ts")}
    )
    first_last_aggs = top_valid_reading(-F.unix_micros("ts")).alias(
        "earliest"
    ), top_valid_reading(F.unix_micros("ts")).alias("latest")
    return keyed.groupBy(*ARCHIVE_KEY, arrival_day()).agg(
        *value_total_aggs(), *first_last_aggs
    )


def build_archive(partials: DataFrame) -> DataFrame:
    first_last_aggs = F.max("earliest")["value"].alias("first_value"), F.max("latest")[
        "value"
    ].alias("last_value")
    return _aggregate_partials(partials, ARCHIVE_KEY, *first_last_aggs)


def merge_archive_partials(existing: DataFrame, partials: DataFrame) -> DataFrame:
    """Merge the output of `compute_archive_partials` into the `existing` summaries.

    Only keys that may have multiple partials are re-aggregated: those in hours already archived, and those with
    readings that arrived on a different day. All other rows skip the aggregation shuffle.
    """
    key = list(ARCHIVE_KEY)
    is_same_day = utc_date("hour_start").cast("string").eqNullSafe(F.col("arrival_day"))
    # Small enough to broadcast: one row per calendar hour.
    overlapping = partials.join(
        F.broadcast(existing.select("hour_start").distinct()), "hour_start", "left_semi"
    )
    affected_keys = broadcast_if_small(
        overlapping.select(*key)
        .union(partials.filter(~is_same_day).select(*key))
        .distinct()
    )
    affected_partials = (
        explode_partials(existing, key)
        .unionByName(partials)
        .join(affected_keys, key, "left_semi")
    )
    first_last_columns = {
        "first_value": F.col("earliest.value"),
        "last_value": F.col("latest.value"),
    }
    inserts = (
        _wrap_single_partials(partials.join(affected_keys, key, "left_anti"), key)
        .withColumns(first_last_columns)
        .select(*existing.columns)
    )
    return (
        existing.join(affected_keys, key, "left_anti")
        .unionByName(inserts)
        .unionByName(build_archive(affected_partials))
    )


def explode_partials(
    summaries: DataFrame, key: Sequence[str], exclude_days: Sequence[str] = ()
) -> DataFrame:
    return summaries.select(*key, F.inline("parts")).filter(
        ~F.col("arrival_day").isin(*exclude_days)
    )


def _wrap_single_partials(partials: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a single-element `parts` array to each row. Assumes there is only one partial per key."""
    return partials.withColumn("parts", F.array(F.struct(*partials.drop(*key).columns)))


def _aggregate_partials(
    partials: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    partial_struct = F.struct(*partials.drop(*key).columns)
    return partials.groupBy(*key).agg(
        *merged_total_aggs(), *extra_aggs, F.collect_list(partial_struct).alias("parts")
    )

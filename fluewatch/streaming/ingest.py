"""Streaming ingestion of the readings feed into a validated, deduplicated table."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import SECONDS_PER_MINUTE, period_index
from fluewatch.jobs.readings import REJECTED_READINGS
from fluewatch.operators.readings import filter_invalid_readings, filter_valid_readings
from fluewatch.plans.joins import lookup_join
from fluewatch.plans.lineage import cached
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, partition_by_day
from fluewatch.streaming.feed import ReadingsFeed

# `minute` is the minute index of `ts`. It has file statistics regardless of the session's timestamp encoding.
CLEAN_READINGS = Table(
    "clean_readings",
    "signal_no string, ts timestamp, value decimal(24,6), first_stored_at timestamp, minute bigint",
    partition_by_day("ts"),
    sorted_by=("minute",),
)
_MAX_RANGES = 64


def ingest_feed(feed: ReadingsFeed, store: TableStore) -> None:
    """Deduplicate and append valid readings, and route invalid ones to the rejected readings table.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Instead,
    each batch is anti-joined against the target table, restricted to the batch's sensors and minutes.
    A single shuffle both colocates duplicates within the batch and range-partitions the output files by minute.
    """
    dedup_keys = ["signal_no", "minute", "ts", "value"]

    def ingest_batch(readings: DataFrame, progress: Mapping[str, int]) -> None:
        with cached(readings):
            valid = filter_valid_readings(readings).withColumn(
                "minute", period_index("ts", SECONDS_PER_MINUTE)
            )
            incoming = valid.select(*dedup_keys, "stored_at")
            if store.partitions(CLEAN_READINGS):
                existing = store.read_overlap(CLEAN_READINGS, valid).filter(
                    _build_time_range_filter(valid)
                )
                existing = lookup_join(
                    existing,
                    valid.select(*dedup_keys[:2]).distinct(),
                    dedup_keys[:2],
                    "left_semi",
                )
                incoming = incoming.join(existing, dedup_keys, "left_anti")
            else:
                store.rest_on(CLEAN_READINGS)
            repartitioned = incoming.repartitionByRange(
                "minute", "signal_no", "ts", "value"
            )
            row_number = F.row_number().over(
                Window.partitionBy(*dedup_keys).orderBy(F.asc_nulls_last("stored_at"))
            )
            deduped = repartitioned.withColumns(
                {"copy": row_number, "first_stored_at": F.col("stored_at")}
            ).filter("copy = 1")
            rejected_write = REJECTED_READINGS.append(filter_invalid_readings(readings))
            store.commit(
                CLEAN_READINGS.append(deduped).in_place(),
                rejected_write,
                progress=progress,
            )

    feed.apply_batches(feed.readings(), store, ingest_batch)


def _build_time_range_filter(readings: DataFrame) -> Column:
    """Build a data-skipping predicate covering the readings' minutes with a few ranges, split at the largest gaps."""
    minutes = sorted(
        minute for (minute,) in readings.select("minute").distinct().collect()
    )
    gap_indices = sorted(
        range(1, len(minutes)), key=lambda i: minutes[i - 1] - minutes[i]
    )
    bounds = (
        [0, *sorted(gap_indices[: _MAX_RANGES - 1]), len(minutes)] if minutes else []
    )
    ranges = (
        F.col("minute").between(minutes[start], minutes[stop - 1])
        for start, stop in zip(bounds, bounds[1:])
    )
    return reduce(or_, ranges, F.lit(False))

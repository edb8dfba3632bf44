"""Incremental loading of the feed into a stored copy.

The feed is append-only, so a job records how many rows it has loaded for each UTC arrival date. A date whose
row count has increased by the next run is reloaded in full. Dates no longer in the feed are left unchanged.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from fluewatch.functions.clock import in_time_range
from fluewatch.operators.rollups import arrival_day
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import NULL_PARTITION, Table


@dataclass(frozen=True)
class IncrementalLoad:
    """A load plan: the `rows` to write, `dates` to overwrite, reloaded arrival days and `progress` to commit."""

    rows: DataFrame
    dates: list[str]
    retaken: list[str]
    progress: Mapping[str, Mapping[str, int]]


def find_days_with_new_rows(
    readings: DataFrame, loaded_counts: Mapping[str, int]
) -> dict[str, int]:
    """Return the current row count of each arrival day that has more rows than were loaded. Scans one column."""
    counts = readings.groupBy(arrival_day()).count().collect()
    return {
        day: count for day, count in sorted(counts) if count > loaded_counts.get(day, 0)
    }


def filter_by_arrival_days(readings: DataFrame, days: list[str]) -> DataFrame:
    """Filter readings to the given arrival days. The enclosing time range is pushed down to the scan."""
    first, last = (
        datetime.fromisoformat(day).replace(tzinfo=timezone.utc)
        for day in (min(days), max(days))
    )
    return readings.filter(
        in_time_range("stored_at", first, last + timedelta(days=1))
        & arrival_day().isin(days)
    )


def plan_incremental_load(
    store: TableStore, table: Table, readings: DataFrame, progress_key: str
) -> IncrementalLoad | None:
    """Plan the next load into `table`, or return None if it is up to date. `progress_key` tracks loaded row counts."""
    loaded_counts = store.progress.get(progress_key, {})
    if not (new_counts := find_days_with_new_rows(readings, loaded_counts)):
        return None
    rows = filter_by_arrival_days(readings, list(new_counts))
    dates = []
    reloaded_days = [day for day in new_counts if day in loaded_counts]
    if reloaded_days:
        dates = [
            *table.partitions_of(filter_by_arrival_days(readings, reloaded_days)),
            NULL_PARTITION,
        ]
        rows = (
            store.read(table, dates)
            .filter(~arrival_day().isin(reloaded_days))
            .select(*rows.columns)
            .union(rows)
        )
    return IncrementalLoad(
        rows, dates, reloaded_days, {progress_key: loaded_counts | new_counts}
    )

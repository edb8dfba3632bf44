"""Stored totals and progress metadata used to correct published hours without their source readings."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import ReportClock, timestamp_literal
from fluewatch.operators.corrections import (
    is_timely,
    totals_by_arrival,
    unpublished_parts,
)
from fluewatch.plans.lineage import cached, checkpoint
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, Write, partition_by_hour

TOTALS_FIELDS = "signal_no string, hour_start timestamp, n_rows bigint, n_valid bigint, value_sum decimal(38,6)"

PUBLISHED_TOTALS = Table(
    "published_totals",
    f"{TOTALS_FIELDS}, closed_at timestamp, is_exported boolean",
    partition_by_hour(),
)
LATE_TOTALS = Table(
    "late_totals", f"{TOTALS_FIELDS}, arrived timestamp", partition_by_hour()
)

ALL_HOURS = range(-(2**60), 2**60)
_CLOSED, _PICKED = "closed_hours", "picked_hours"


class PublishPlan(NamedTuple):
    """The `totals` to build reports from, plus the writes and progress to commit with those reports."""

    totals: DataFrame
    writes: list[Write]
    progress: dict[str, Any]


def closed_hours(store: TableStore) -> range | None:
    """Return the start epoch range of the hours closed by a stream, or None if no stream publishes to this store."""
    bounds = store.progress.get(_CLOSED)
    return bounds and range(bounds["start"], bounds["stop"])


def build_closed_range_progress(start: int, stop: int) -> dict[str, Any]:
    return {_CLOSED: {"start": start, "stop": stop}}


def picked_hours(store: TableStore) -> set[int] | None:
    """Return the start epochs of hours published individually with their totals, or None if no such job has run."""
    return set(store.progress[_PICKED]) if _PICKED in store.progress else None


def build_selected_hours_progress(
    store: TableStore, hours: Iterable[int]
) -> dict[str, Any]:
    return {_PICKED: sorted({*store.progress.get(_PICKED, []), *hours})}


def get_hours_with_totals(store: TableStore) -> set[int]:
    return {
        int(hour)
        for table in (PUBLISHED_TOTALS, LATE_TOTALS)
        for hour in store.partitions(table)
    }


def build_on_time_totals_write(
    totals: DataFrame, hours: Iterable[int | str] = ()
) -> Write:
    """Build the totals write for hours published from feed rows that arrived by their `closed_at`."""
    return PUBLISHED_TOTALS.replace(
        totals.withColumn("is_exported", F.lit(False)), hours
    )


@contextmanager
def feed_account(
    store: TableStore, readings: DataFrame, hours: list[int], clock: ReportClock
) -> Iterator[PublishPlan]:
    """Yield a plan for publishing `hours` from the feed's `readings`, scanned once for the whole `with` block.

    For hours closed by a stream, the published totals are preserved and additional feed rows are totaled separately.
    The stream logs those readings as late, and they must not be double-counted when that log is applied.
    """
    closed_range = closed_hours(store)
    stream_totals = None
    if closed_range is not None:
        stream_totals = store.read(
            PUBLISHED_TOTALS, [hour for hour in hours if hour in closed_range]
        ).filter("NOT is_exported")
    with cached(totals_by_arrival(readings, clock, stream_totals)) as partials:
        on_time, late = partials.filter(is_timely()), partials.filter(~is_timely())
        if closed_range is not None:
            is_closed = F.unix_seconds("hour_start").between(
                closed_range.start, closed_range.stop - 1
            )
            on_time = on_time.filter(~is_closed).unionByName(
                stream_totals, allowMissingColumns=True
            )
            late = unpublished_parts(
                partials.filter(is_closed | ~is_timely()), stream_totals
            )
        yield PublishPlan(
            partials,
            [
                build_on_time_totals_write(on_time, hours),
                LATE_TOTALS.replace(late, hours),
            ],
            {},
        )


def build_clear_totals_writes(
    store: TableStore, hours: Iterable[int | str]
) -> list[Write]:
    """Build writes that clear stale totals for hours being republished from different readings."""
    stale_hours = get_hours_with_totals(store).intersection(map(int, hours))
    return [
        table.replace(store.read(table, []), stale_hours)
        for table in (PUBLISHED_TOTALS, LATE_TOTALS)
        if stale_hours
    ]


def plan_export_publish(
    store: TableStore, totals: DataFrame, hours: list[int], exported_at: datetime | None
) -> PublishPlan:
    """Plan publishing `hours` from the `totals` of an export containing everything stored before `exported_at`.

    Exported readings have no arrival time, so without `exported_at` they cannot be distinguished from late readings
    and the hours cannot be corrected. With it, corrections that arrived after the export are preserved on a rerun.
    """
    if exported_at is None:
        return PublishPlan(totals, build_clear_totals_writes(store, hours), {})
    totals = checkpoint(totals)
    late_totals = store.read(LATE_TOTALS, hours).filter(
        F.col("arrived") >= timestamp_literal(exported_at)
    )
    export_totals = totals.withColumns(
        {"closed_at": timestamp_literal(exported_at), "is_exported": F.lit(True)}
    )
    writes = [
        PUBLISHED_TOTALS.replace(export_totals, hours),
        LATE_TOTALS.replace(late_totals, hours),
    ]
    return PublishPlan(
        totals.unionByName(late_totals.drop("arrived")),
        writes,
        build_selected_hours_progress(store, hours),
    )

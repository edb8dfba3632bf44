"""Scheduled publishing of hourly reports, so that they appear on time even when the feed is idle.

The stream only buffers totals. After each poll of the clock it ingests all available files, and then
every due hour is published from the readings stored before the tick at which it became due.
"""

import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    DEFAULT_CLOCK,
    SECONDS_PER_HOUR,
    ReportClock,
    epoch_seconds,
    from_epoch,
    add_seconds,
)
from fluewatch.jobs.reports import (
    REPORT_TABLES,
    build_clock_setting,
    publish_reports,
    read_reports,
)
from fluewatch.jobs.totals import (
    TOTALS_FIELDS,
    closed_hours,
    build_closed_range_progress,
    build_on_time_totals_write,
)
from fluewatch.operators.corrections import SENSOR_HOUR
from fluewatch.operators.hourly import (
    filter_reportable_readings,
    merged_total_aggs,
    value_total_aggs,
)
from fluewatch.operators.messages import UNPAGINATED_FORMAT, MessageFormat
from fluewatch.operators.reports import build_all_reports
from fluewatch.plans.lineage import cached
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table
from fluewatch.streaming.arrivals import build_missed_readings_write
from fluewatch.streaming.feed import ReadingsFeed
from fluewatch.streaming.reports import REPORTS_JOB

# One row per calendar hour, so it is always small enough to broadcast.
PUBLISHED_HOURS = Table(
    "published_hours", "hour_start timestamp, published_at timestamp"
)
# `overdue_at` is the arrival time of readings past their hour's deadline; whether they count depends on the tick.
UNPUBLISHED_TOTALS = Table(
    "unpublished_totals", f"{TOTALS_FIELDS}, overdue_at timestamp"
)

# Each item holds the ticks that have elapsed as of one poll of the clock. Fetching the next item may block.
Ticks = Iterable[Sequence[datetime]]


def wall_clock(every_seconds: int | None = None) -> Iterator[list[datetime]]:
    """Yield one tick immediately and, if `every_seconds` is set, another after each sleep of that length."""
    yield [datetime.now(timezone.utc)]
    while every_seconds:
        time.sleep(every_seconds)
        yield [datetime.now(timezone.utc)]


def build_ticks_from_runs(
    runs: DataFrame, clock: ReportClock = DEFAULT_CLOCK, grace_seconds: int = 0
) -> Ticks:
    """Convert scheduler runs to one batch of elapsed ticks, keeping only the first run at which each hour is due."""
    due_until = clock.hour_start(add_seconds("fired_at", -grace_seconds))
    first_runs = (
        runs.dropna(subset="fired_at")
        .groupBy(due_until)
        .agg(F.min("fired_at").alias("tick"))
    )
    return [
        [
            tick.astimezone(timezone.utc)
            for tick in first_runs.select("tick").toArrow()["tick"].to_pylist()
        ]
    ]


def publish_on_schedule(
    feed: ReadingsFeed,
    store: TableStore,
    ticks: Ticks,
    clock: ReportClock = DEFAULT_CLOCK,
    grace_seconds: int = 0,
    messages: MessageFormat = UNPAGINATED_FORMAT,
) -> None:
    """Publish each hour once, on the first tick at or after its end plus the grace period.

    Publishing starts with the hour before that of the first tick. Replaying processed ticks after a restart is a no-op.
    """
    feed = replace(feed, every_seconds=None)
    for elapsed_ticks in map(sorted, filter(None, ticks)):
        store.refresh()
        if not store.has(PUBLISHED_HOURS):
            _initialize_store(
                store, epoch_seconds(clock.hour_before(elapsed_ticks[0])), clock
            )
        feed.apply_batches(
            feed.readings(),
            store,
            lambda *batch_args: _buffer_batch(store, *batch_args, clock, grace_seconds),
        )
        due_hours, stop = _get_due_hours(
            closed_hours(store).stop, elapsed_ticks, clock, grace_seconds
        )
        if due_hours:
            _publish(feed, store, due_hours, stop, clock, messages)


def read_reports_with_publish_time(store: TableStore) -> DataFrame:
    """Read the reports published on a schedule, with `published_at`. An hour with no rows gets one `empty` placeholder."""
    hours = store.read(PUBLISHED_HOURS)
    reports = read_reports(store)
    has_rows = F.unix_seconds("hour_start").isin(
        list(map(int, store.partitions(REPORT_TABLES["factory"])))
    )
    published = reports.join(F.broadcast(hours), "hour_start").select(
        *reports.columns, "published_at"
    )
    return published.unionByName(
        hours.filter(~has_rows).withColumn("report", F.lit("empty")),
        allowMissingColumns=True,
    )


def _initialize_store(store: TableStore, first_hour: int, clock: ReportClock) -> None:
    if closed_hours(store) is not None:
        raise ValueError(
            f"the hours in {store.root} are closed by the arrival of readings"
        )
    empty_write = PUBLISHED_HOURS.append(store.read(PUBLISHED_HOURS))
    store.commit(
        empty_write,
        progress=build_closed_range_progress(first_hour, first_hour),
        settings=build_clock_setting(clock),
    )


def _buffer_batch(
    store: TableStore,
    readings: DataFrame,
    progress: Mapping[str, int],
    clock: ReportClock,
    grace_seconds: int,
) -> None:
    """Buffer a batch's totals for unpublished hours. Readings a published hour should have included are logged as missed."""
    reportable = filter_reportable_readings(readings, clock).join(
        F.broadcast(store.read(PUBLISHED_HOURS)), "hour_start", "left"
    )
    is_open = F.unix_seconds("hour_start") >= closed_hours(store).stop
    is_missed = F.col("stored_at") < F.col("published_at")
    overdue_at = F.when(
        F.col("stored_at") >= clock.deadline("ts", grace_seconds), F.col("stored_at")
    ).alias("overdue_at")
    missed = F.when(is_missed, F.struct("ts", "val", "stored_at")).alias("missed")
    grouped = reportable.filter(is_open | is_missed).groupBy(
        *SENSOR_HOUR, overdue_at, missed
    )
    with cached(grouped.agg(*value_total_aggs())) as totals:
        writes = [UNPUBLISHED_TOTALS.append(totals.filter("missed IS NULL")).in_place()]
        if not totals.dropna(subset="missed").isEmpty():
            writes.append(
                build_missed_readings_write(
                    REPORTS_JOB, totals.withColumnRenamed("hour_start", "period_start")
                )
            )
        store.commit(*writes, progress=progress)


def _get_due_hours(
    hour: int, ticks: Sequence[datetime], clock: ReportClock, grace_seconds: int
) -> tuple[dict[int, datetime], int]:
    """Return the due hours from `hour` onward, each mapped to its tick, and the first hour that is not yet due."""
    due_hours = {}
    for tick in ticks:
        while epoch_seconds(tick) >= hour + SECONDS_PER_HOUR + grace_seconds:
            due_hours[hour] = tick
            hour = epoch_seconds(
                clock.hour_holding(from_epoch(hour) + timedelta(hours=1))
            )
    return due_hours, hour


def _publish(
    feed: ReadingsFeed,
    store: TableStore,
    due_hours: Mapping[int, datetime],
    stop: int,
    clock: ReportClock,
    messages: MessageFormat,
) -> None:
    columns = (
        pa.array(times, pa.timestamp("us", "UTC"))
        for times in (map(from_epoch, due_hours), due_hours.values())
    )
    hours = store.spark.createDataFrame(
        pa.table(list(columns), PUBLISHED_HOURS.columns)
    )
    buffered = store.read(UNPUBLISHED_TOTALS)
    due_totals = buffered.join(
        F.broadcast(hours.withColumnRenamed("published_at", "closed_at")), "hour_start"
    )
    on_time = due_totals.filter(
        F.col("overdue_at").isNull() | (F.col("overdue_at") < F.col("closed_at"))
    )
    remaining = buffered.filter(F.unix_seconds("hour_start") >= stop).groupBy(
        *SENSOR_HOUR, "overdue_at"
    )
    # A single shuffle serves both the aggregation and the output layout (one range of hours per file).
    repartitioned = on_time.repartitionByRange("hour_start", "signal_no")
    with cached(
        repartitioned.groupBy(*SENSOR_HOUR, "closed_at").agg(*merged_total_aggs())
    ) as totals:
        publish_reports(
            store,
            build_all_reports(totals, feed.inputs.catalog()),
            due_hours,
            build_on_time_totals_write(totals, due_hours).in_place(),
            PUBLISHED_HOURS.append(hours),
            UNPUBLISHED_TOTALS.overwrite(remaining.agg(*merged_total_aggs())),
            clock=clock,
            messages=messages,
            progress=build_closed_range_progress(closed_hours(store).start, stop),
        )
    store.merge_appends()
    store.discard_own_superseded(UNPUBLISHED_TOTALS)

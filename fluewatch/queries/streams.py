"""Streaming jobs. Each processes the files of the readings table and returns its stored output.

A job processes the available files and stops, or keeps polling for new ones if `every_seconds` is set. Later
runs resume from `progress_dir`, which defaults to a subdirectory of `output_dir`. `end_feed` marks the end
of the input and permanently closes all open hours; so does a one-off run without an `output_dir`, since it
cannot be resumed. The catalog is reloaded for every micro-batch.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fluewatch.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE
from fluewatch.jobs.reports import (
    REPORT_TABLES,
    NO_CLOCK_OVERRIDES,
    ClockOverrides,
    read_reports,
)
from fluewatch.operators.compliance import build_alerts_from_events
from fluewatch.operators.messages import UNPAGINATED_FORMAT, MessageFormat
from fluewatch.queries.views import FILE_CATALOG_SOURCE, CatalogSource, open_store
from fluewatch.sources.store import TableStore
from fluewatch.streaming import ingest, monitoring, presence, reports, timer
from fluewatch.streaming.feed import ReadingsFeed


@dataclass(frozen=True)
class StreamOptions:
    """Output, checkpoint and trigger options for a streaming job. `feed_dir` overrides the readings location."""

    output_dir: str | None = None
    progress_dir: str | None = None
    files_per_batch: int | None = None
    every_seconds: int | None = None
    end_feed: bool = False
    feed_dir: str | None = None

    def open(
        self,
        spark: SparkSession,
        data_dir: str,
        job: str,
        catalog: CatalogSource = FILE_CATALOG_SOURCE,
    ) -> tuple[ReadingsFeed, TableStore]:
        if self.progress_dir and not self.output_dir:
            raise ValueError(
                "saved progress is only of use together with the output_dir it belongs to"
            )
        store = open_store(spark, self.output_dir)
        progress_dir = self.progress_dir or f"{store.root}/_progress/{job}"
        is_final = self.end_feed or (
            self.output_dir is None and self.every_seconds is None
        )
        inputs = catalog.inputs(spark, data_dir, readings=self.feed_dir)
        return (
            ReadingsFeed(
                inputs, progress_dir, self.files_per_batch, self.every_seconds, is_final
            ),
            store,
        )


_DEFAULT_STREAM_OPTIONS = StreamOptions()
_INDIA_CLOCK = ClockOverrides("Asia/Kolkata")


def stream_hourly_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_seconds: int = 0,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Publish all three reports and their messages once per hourly window, when the window closes."""
    feed, store = options.open(spark, data_dir, "hourly_reports", catalog)
    reports.publish_closed_hours(
        feed, store, clock.for_store(store), grace_seconds, messages
    )
    return read_reports(store)


def stream_reports_by_clock(
    spark: SparkSession,
    data_dir: str,
    *,
    ticks: timer.Ticks | None = None,
    grace_seconds: int = 0,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Publish each hour's reports and messages on a wall-clock schedule, even when the feed is idle.

    Publishing starts from the latest completed hour at the job's first run. `ticks` overrides the wall clock.
    Each row includes its hour's `published_at`, and an hour with no readings produces a single `empty` row.
    """
    feed, store = options.open(spark, data_dir, "reports_by_clock", catalog)
    ticks = timer.wall_clock(options.every_seconds) if ticks is None else ticks
    timer.publish_on_schedule(
        feed, store, ticks, clock.for_store(store), grace_seconds, messages
    )
    return timer.read_reports_with_publish_time(store)


def stream_scheduled_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_seconds: int = 0,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Publish each hour at the first scheduled run logged after the hour ends, so no hour is skipped."""
    feed, store = options.open(spark, data_dir, "reports_by_clock", catalog)
    report_clock = clock.for_store(store)
    poll_ticks = timer.wall_clock(options.every_seconds)
    ticks = (
        tick
        for _ in poll_ticks
        for tick in timer.build_ticks_from_runs(
            feed.inputs.job_runs(), report_clock, grace_seconds
        )
    )
    timer.publish_on_schedule(feed, store, ticks, report_clock, grace_seconds, messages)
    return timer.read_reports_with_publish_time(store)


def stream_live_catalog_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_seconds: int = 0,
    clock: ClockOverrides = _INDIA_CLOCK,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Publish hourly reports in the plant's local time zone, using the device registry as of each hour's end."""
    feed, store = options.open(spark, data_dir, "hourly_reports", catalog)
    reports.publish_closed_hours(
        feed, store, clock.for_store(store), grace_seconds, messages, apply_edits=True
    )
    return read_reports(store)


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_seconds: int = 0,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Route readings that arrive after their hour was published to a log, so the hour can be restated.

    The log uses a separate store inside `output_dir`, so this can run concurrently with the job publishing there.
    """
    feed, store = options.open(spark, data_dir, "late_readings", catalog)
    late_store = reports.open_late_readings_store(spark, store.root)
    reports.route_late_readings(feed, late_store, clock.for_store(store), grace_seconds)
    return late_store.read(reports.LATE_READINGS)


def stream_revised_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a live factory report that includes open hours immediately and is updated with late readings."""
    feed, store = options.open(spark, data_dir, "revised_reports", catalog)
    reports.revise_factory_report(feed, store, clock.for_store(store))
    return store.read(REPORT_TABLES["factory"])


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest the feed into a clean table, deduplicating resent readings and quarantining invalid rows."""
    feed, store = options.open(spark, data_dir, "ingest_feed")
    ingest.ingest_feed(feed, store)
    return store.read(ingest.CLEAN_READINGS).drop("minute")


def stream_signal_status(
    spark: SparkSession,
    data_dir: str,
    *,
    quiet_seconds: int = 2 * SECONDS_PER_HOUR,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track each sensor's latest value and flag inactive sensors."""
    feed, store = options.open(spark, data_dir, "signal_status")
    presence.track_signal_status(feed, store, quiet_seconds)
    return store.read(presence.SIGNAL_STATUS)


def stream_device_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = 90 * SECONDS_PER_MINUTE,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track the sessions during which each device's sensors were online."""
    feed, store = options.open(spark, data_dir, "device_sessions")
    presence.track_device_sessions(feed, store, gap_seconds)
    return store.read(presence.DEVICE_SESSIONS)


def stream_sliding_means(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_seconds: int = 10 * SECONDS_PER_MINUTE,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Compute each device's one-hour sliding mean concentration every 15 minutes, for early warning between reports."""
    feed, store = options.open(spark, data_dir, "sliding_means")
    monitoring.track_sliding_means(feed, store, grace_seconds=grace_seconds)
    return store.read(monitoring.SLIDING_MEANS)


def stream_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_seconds: int = 0,
    hours_to_raise: int = 3,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Raise an alert when a device stays above its limit for `hours_to_raise` hours, and clear it on recovery."""
    feed, store = options.open(spark, data_dir, "limit_alerts")
    monitoring.raise_limit_alerts(feed, store, grace_seconds, hours_to_raise)
    return build_alerts_from_events(store.read(monitoring.ALERT_LOG))


def stream_inlet_outlet_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = 5 * SECONDS_PER_MINUTE,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Join inlet readings to subsequent outlet readings to monitor gas cleaning in real time."""
    feed, store = options.open(spark, data_dir, "inlet_outlet_pairs")
    monitoring.pair_inlets_with_outlets(feed, store, within_seconds)
    return store.read(monitoring.INLET_OUTLET_PAIRS)

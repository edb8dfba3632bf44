"""Hourly emission reports and the jobs that store and publish them.

Jobs that store reports take a `clock` and a `catalog` source. An output directory's clock and message format are
fixed by its first reports and first messages. Later jobs inherit both, and fail if given conflicting settings.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluewatch.functions.clock import ReportClock, in_time_range
from fluewatch.functions.row_keys import SECONDS_SUFFIX, TimeSuffix
from fluewatch.jobs import corrections, delivery, restatement, retention
from fluewatch.jobs import reports as jobs
from fluewatch.jobs.readings import stored_readings
from fluewatch.jobs.reports import NO_CLOCK_OVERRIDES, ClockOverrides
from fluewatch.jobs.totals import build_clear_totals_writes
from fluewatch.operators import devices, migration, reports, schedule
from fluewatch.operators.corrections import report_versions
from fluewatch.operators.hourly import compute_signal_totals
from fluewatch.operators.messages import UNPAGINATED_FORMAT, MessageFormat
from fluewatch.operators.readings import filter_cells_by_time, decode_exported_readings
from fluewatch.plans.lineage import cached, checkpoint, written
from fluewatch.queries import streams
from fluewatch.queries.views import (
    FILE_CATALOG_SOURCE,
    CatalogSource,
    Views,
    open_store,
)
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table
from fluewatch.streaming.arrivals import missed_table
from fluewatch.streaming.reports import (
    LATE_READINGS,
    REPORTS_JOB,
    open_late_readings_store,
)
from fluewatch.streaming.timer import wall_clock


def _open_views_and_store(
    spark: SparkSession,
    data_dir: str,
    clock: ClockOverrides,
    catalog: CatalogSource,
    output_dir: str | None,
) -> tuple[Views, TableStore]:
    store = open_store(spark, output_dir)
    return Views(spark, data_dir, catalog, clock.for_store(store)), store


def _overwrite_hours_and_read(
    df: DataFrame, table: Table, views: Views, store: TableStore, **settings: object
) -> DataFrame:
    """Overwrite the hourly partitions of `table` covered by the feed and return the full table."""
    hours = jobs.get_hours_to_overwrite(store, views.readings, views.clock)
    store.commit(
        table.replace(df, hours),
        settings=jobs.build_clock_setting(views.clock) | settings,
    )
    return store.read(table)


def _load_readings(
    inputs: InputTables,
    ingested_dir: str | None,
    start: datetime | None,
    stop: datetime | None,
    suffix: TimeSuffix,
) -> DataFrame:
    if ingested_dir is None:
        return decode_exported_readings(
            filter_cells_by_time(inputs.raw_cells(), start, stop, suffix), suffix
        )
    return stored_readings(TableStore(inputs.spark, ingested_dir), start, stop)


def _apply_logs(
    store: TableStore,
    inputs: InputTables,
    late_dir: str,
    every_seconds: int | None = None,
) -> None:
    late_log = corrections.Log(
        open_late_readings_store(store.spark, late_dir), LATE_READINGS
    )
    missed_log = corrections.Log(store, missed_table(REPORTS_JOB))
    if every_seconds is None:
        corrections.apply_logs(
            store, late_log, missed_log, corrections.reporter(store, inputs)
        )
    else:
        corrections.follow_logs(
            store, late_log, missed_log, inputs, wall_clock(every_seconds)
        )


def emissions_by_device(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and store hourly SO2, NOx and dust emissions per device, partitioned by hour."""
    views, store = _open_views_and_store(spark, data_dir, clock, catalog, output_dir)
    report = reports.build_device_report(views.emissions, views.devices)
    return _overwrite_hours_and_read(report, jobs.REPORT_TABLES["device"], views, store)


def emissions_by_branch(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and store hourly emissions per customer and branch factory, partitioned by hour."""
    views, store = _open_views_and_store(spark, data_dir, clock, catalog, output_dir)
    report = reports.build_branch_report(
        reports.join_branches(views.emissions, views.devices)
    )
    return _overwrite_hours_and_read(report, jobs.REPORT_TABLES["branch"], views, store)


def emissions_by_factory(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and store hourly factory-wide emissions per customer, partitioned by hour."""
    views, store = _open_views_and_store(spark, data_dir, clock, catalog, output_dir)
    report = reports.build_factory_report(views.emissions)
    return _overwrite_hours_and_read(
        report, jobs.REPORT_TABLES["factory"], views, store
    )


def device_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's hourly mean concentrations and flow, with the count of valid readings."""
    return Views(spark, data_dir).means.drop("value_sum")


def device_emission_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concentration and flow used to compute each hourly emission, per device and pollutant."""
    views = Views(spark, data_dir)
    return reports.build_emission_detail(views.emissions, views.devices)


def emission_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly emissions at device, branch and factory level in long format, for drill-down."""
    views = Views(spark, data_dir)
    return reports.emission_hierarchy(views.emissions, views.devices)


def write_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    output_dir: str | None = None,
) -> DataFrame:
    """Store and publish all three reports for every hour of the feed, in one pass and one commit."""
    views, store = _open_views_and_store(spark, data_dir, clock, catalog, output_dir)
    jobs.publish_feed(store, views.readings, views.catalog, views.clock, messages)
    return jobs.read_reports(store)


def hourly_emission_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = datetime(2024, 2, 26, 11, 0, 7, tzinfo=timezone.utc),
    exported_at: datetime | None = None,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    suffix: TimeSuffix = SECONDS_SUFFIX,
    ingested_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the hourly job: store all three reports and their messages from the previous hour's raw cells.

    Raw cells are keyed by sensor, so selecting one hour requires a full scan. With `ingested_dir` (the output of
    `ingest_raw_cells`), only that hour's date partition is read. Setting `exported_at`, the export timestamp
    of the cells, lets `apply_late_log` later add readings stored at or after that time.
    """
    inputs = catalog.inputs(spark, data_dir)
    store = open_store(spark, output_dir)
    report_clock = clock.for_store(store)
    readings = _load_readings(
        inputs,
        ingested_dir,
        report_clock.hour_before(as_of),
        report_clock.hour_holding(as_of),
        suffix,
    )
    hour = jobs.run_hour(
        store, readings, inputs.catalog(), as_of, report_clock, messages, exported_at
    )
    return jobs.read_reports(store, [hour])


def backfill_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    stop: datetime | None = None,
    recompute: bool = False,
    exported_at: datetime | None = None,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    suffix: TimeSuffix = SECONDS_SUFFIX,
    ingested_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill all three reports from raw cells for a range of hours, resuming if previously interrupted.

    Setting `exported_at`, the export timestamp of the cells, lets `apply_late_log` correct those hours.
    """
    inputs = catalog.inputs(spark, data_dir)
    store = open_store(spark, output_dir)
    readings = _load_readings(inputs, ingested_dir, start, stop, suffix)
    report_clock = clock.for_store(store)
    options = {"clock": report_clock, "messages": messages, "exported_at": exported_at}
    jobs.backfill(store, readings, inputs.catalog(), start, stop, recompute, **options)
    return jobs.read_reports(store)


def migration_differences(
    spark: SparkSession, data_dir: str, *, catalog: CatalogSource = FILE_CATALOG_SOURCE
) -> DataFrame:
    """Return the factory values that differ under the legacy rules, where duplicate catalog rows cause fan-out."""
    inputs = catalog.inputs(spark, data_dir)
    totals = written(
        compute_signal_totals(decode_exported_readings(inputs.raw_cells()))
    )
    return migration.migration_differences(totals, inputs.catalog())


def reports_from_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    arrived_before: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build all three reports with the current catalog from the stored per-sensor rollup instead of raw readings.

    Use this to recompute history after a catalog correction. Readings missing from the rollup in `output_dir`
    are merged into it first, as in `refresh_signal_rollup`.
    """
    inputs = InputTables(spark, data_dir)
    store = open_store(spark, output_dir)
    retention.refresh_rollup(store, inputs.readings(), arrived_before)
    return reports.build_all_reports(retention.read_rollup(store), inputs.catalog())


def reports_from_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
    load_feed: bool = True,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild and store all three reports from archived aggregates and retained raw readings.

    With `load_feed`, readings that arrived before `cutoff` are loaded first, followed by the rest. Old readings
    are downsampled after each load, as in `downsample_old_readings`. Without `load_feed`, the feed is not read.
    """
    inputs = catalog.inputs(spark, data_dir)
    store = open_store(spark, output_dir)
    clock = ClockOverrides("UTC").for_store(store)
    for arrived_before in (cutoff, None) if load_feed else ():
        retention.sync_raw_readings(
            store,
            inputs.readings().filter(in_time_range("stored_at", None, arrived_before)),
            cutoff,
        )
        retention.downsample(store, cutoff)
    with cached(
        retention.read_retained_totals(store, clock.include_last_second)
    ) as totals:
        all_reports = reports.build_all_reports(totals, inputs.catalog())
        hours = jobs.OUTBOX.partitions_of(totals)
        outbox_format = messages if store.has(jobs.OUTBOX) else None
        jobs.publish_reports(
            store,
            all_reports,
            hours,
            *build_clear_totals_writes(store, hours),
            clock=clock,
            messages=outbox_format,
        )
    is_archived = in_time_range(
        "hour_start", None, retention.retired_before(store) or cutoff
    )
    return jobs.read_reports(store, hours).withColumn(
        "source", F.when(is_archived, "archive").otherwise("raw")
    )


def catch_up_missed_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill reports for the hours that scheduled runs skipped."""
    inputs = catalog.inputs(spark, data_dir)
    store = open_store(spark, output_dir)
    report_clock = clock.for_store(store)
    missed_hours = jobs.backfill_skipped_hours(
        store,
        inputs.readings(),
        inputs.catalog(),
        inputs.job_runs(),
        report_clock,
        messages,
    )
    return jobs.read_reports(store, missed_hours)


def restate_late_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Restate the published device report with late readings and return every changed value.

    The other two reports and the messages are not updated; use `restate_all_reports` to keep them consistent.
    """
    inputs = catalog.inputs(spark, data_dir)
    store = open_store(spark, output_dir)
    report_args = inputs.readings(), inputs.catalog(), clock.for_store(store)
    restatement.store_timely_device_report(store, *report_args)
    restatement.restate_devices(store, *report_args)
    return store.read(restatement.RESTATEMENTS)


def restate_all_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    trust_feed: bool = False,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    output_dir: str | None = None,
) -> DataFrame:
    """Restate all three published reports and their messages together after late readings and device registry changes.

    Returns every row with its changes since first publication. An empty store is first initialized with the
    reports as of the end of each hour. Hours still open in a streaming job are skipped. Hours published
    from a source other than the feed are restated only if `trust_feed` is set.
    """
    inputs = catalog.inputs(spark, data_dir)
    store = open_store(spark, output_dir)
    restatement.publish_timely_reports(
        store, inputs, clock.for_store(store), jobs.message_format(store, messages)
    )
    restatement.restate_all(store, inputs, trust_feed)
    return restatement.changes_since_publication(store)


def apply_late_log(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    late_dir: str | None = None,
    every_seconds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the late-readings log to the published reports and messages, and return every version of each row.

    The log combines the output of `stream_late_readings` in `late_dir` (default: `output_dir`) with the readings
    that reached the publishing stream too late. The feed is read only to initialize an empty store with that log
    and the reports as of the end of each hour. With `every_seconds`, the job polls the log continuously.
    """
    inputs = catalog.inputs(spark, data_dir)
    store = open_store(spark, output_dir)
    late_dir = late_dir or store.root
    report_clock = clock.for_store(store)
    messages = jobs.message_format(store, messages)
    if not jobs.is_report_store(store):
        options = streams.StreamOptions(late_dir)
        streams.stream_late_readings(
            spark, data_dir, clock=clock, catalog=catalog, options=options
        )
        restatement.publish_timely_reports(store, inputs, report_clock, messages)
    _apply_logs(store, inputs, late_dir, every_seconds)
    return report_versions(jobs.read_reports(store), store.read(corrections.CHANGE_LOG))


def correct_exported_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    exported_at: datetime = datetime(2024, 2, 27, 4, tzinfo=timezone.utc),
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    suffix: TimeSuffix = SECONDS_SUFFIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish reports for the hours in an export, then correct them with late readings stored after the export.

    This handles the cutover from the key-value store to the feed. Readings stored before `exported_at` come only
    from the export, which prevents double counting. Hours missing from the export stay unpublished. Reruns
    process only newly arrived readings. Returns every row with its changes since first publication.
    """
    inputs = catalog.inputs(spark, data_dir)
    store = open_store(spark, output_dir)
    readings = decode_exported_readings(inputs.raw_cells(), suffix)
    report_clock = clock.for_store(store)
    jobs.backfill(
        store,
        readings,
        inputs.catalog(),
        clock=report_clock,
        messages=messages,
        exported_at=exported_at,
    )
    if jobs.is_report_store(store):
        options = streams.StreamOptions(store.root)
        overrides = ClockOverrides(
            report_clock.time_zone, report_clock.include_last_second
        )
        streams.stream_late_readings(
            spark, data_dir, clock=overrides, catalog=catalog, options=options
        )
        _apply_logs(store, inputs, store.root)
    return restatement.changes_since_publication(store)


def scheduled_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the reports each scheduled run published from the readings available at its trigger time."""
    inputs = InputTables(spark, data_dir)
    return schedule.build_run_reports(
        inputs.readings(), inputs.job_runs(), inputs.catalog()
    )


def local_full_hour_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    time_zone: str = "Asia/Kolkata",
    include_last_second: bool = True,
) -> DataFrame:
    """Build all three reports in the plant's local time zone, including each hour's last second by default."""
    inputs = InputTables(spark, data_dir)
    totals = compute_signal_totals(
        inputs.readings(), ReportClock(time_zone, include_last_second)
    )
    return reports.build_all_reports(totals, inputs.catalog())


def branch_emissions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the branch report using the device registry as of the end of each hour."""
    views = Views(spark, data_dir)
    history = devices.device_history(views.devices, views.inputs.device_changes())
    emissions = devices.emissions_as_of(views.totals, views.catalog, history)
    return reports.build_branch_report(emissions.dropna(subset="branch_factory"))


def report_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    topic_prefix: str = "",
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each hour's reports to the outbox as JSON messages, one per report and customer."""
    views, store = _open_views_and_store(spark, data_dir, clock, catalog, output_dir)
    message_format = jobs.message_format(store, MessageFormat(topic_prefix))
    rendered_messages = message_format.render(
        reports.build_all_reports(views.totals, views.catalog)
    )
    return _overwrite_hours_and_read(
        rendered_messages,
        jobs.OUTBOX,
        views,
        store,
        **jobs.build_message_setting(message_format),
    )


def paged_report_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    records_per_page: int = 50,
    topic_prefix: str = "",
) -> DataFrame:
    """Return paginated report messages, for brokers with a message size limit."""
    views = Views(spark, data_dir)
    all_reports = checkpoint(reports.build_all_reports(views.totals, views.catalog))
    return MessageFormat(topic_prefix, records_per_page).render(all_reports)


def deliver_report_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    publish: bool = True,
    records_per_page: int = 2,
    output_dir: str | None = None,
    sink_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Deliver new, updated and retracted outbox messages to a file sink and return the sink's log.

    The outbox in `output_dir` is read-only, unless the directory is empty and `publish` is set: then both steps of
    `restate_all_reports` run there once, each followed by a delivery. `sink_dir` and `progress_dir` default to
    subdirectories of `output_dir`.
    """
    inputs = InputTables(spark, data_dir)
    store = open_store(spark, output_dir)
    sink = TableStore(spark, sink_dir or f"{store.root}/sink")
    progress_store = TableStore(
        spark, progress_dir or f"{store.root}/_progress/delivery"
    )
    if publish and not store.version:
        paginated_format = MessageFormat(records_per_page=records_per_page)
        restatement.publish_timely_reports(
            store,
            inputs,
            ReportClock(),
            paginated_format,
            progress={"begun_by": "delivery"},
        )
    delivery.deliver_outbox(store, progress_store, delivery.file_sink(sink))
    if publish and store.version == 1 and store.progress.get("begun_by") == "delivery":
        restatement.restate_all(store, inputs)
        delivery.deliver_outbox(store, progress_store, delivery.file_sink(sink))
    return sink.read(delivery.SINK_LOG)

"""Streaming hourly reports, either published once when an hour closes or updated as readings arrive."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluewatch.functions.clock import DEFAULT_CLOCK, SECONDS_PER_HOUR, ReportClock
from fluewatch.jobs.corrections import WITH_EDITS
from fluewatch.jobs.reports import REPORT_TABLES, build_clock_setting, publish_reports
from fluewatch.jobs.totals import (
    ALL_HOURS,
    TOTALS_FIELDS,
    closed_hours,
    build_closed_range_progress,
    build_on_time_totals_write,
)
from fluewatch.operators.catalog import get_reportable_sensors, is_flow, is_pollutant
from fluewatch.operators.devices import reports_as_of
from fluewatch.operators.hourly import (
    compute_device_emissions,
    compute_device_means,
    compute_signal_totals,
)
from fluewatch.operators.messages import UNPAGINATED_FORMAT, MessageFormat
from fluewatch.operators.readings import has_key, is_late, is_valid
from fluewatch.operators.reports import build_all_reports, build_factory_report
from fluewatch.plans.joins import lookup_join
from fluewatch.plans.lineage import cached, checkpoint
from fluewatch.sources.schemas import INPUT_SCHEMAS
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, partition_by_day, partition_by_hour
from fluewatch.streaming.arrivals import BatchProgress, finalize_periods
from fluewatch.streaming.feed import ReadingsFeed

REPORTS_JOB = "hourly_reports"

RECEIVED_TOTALS = Table("received_totals", TOTALS_FIELDS, partition_by_hour())
LATE_READINGS = Table(
    "late_readings",
    f"{INPUT_SCHEMAS['readings']}, hour_start timestamp, late_seconds bigint, would_count boolean",
    partition_by_day("stored_at"),
)


def finalize_hours(
    feed: ReadingsFeed,
    store: TableStore,
    job_name: str,
    clock: ReportClock,
    grace_seconds: int,
    on_close: Callable[[DataFrame, BatchProgress], None],
    build_progress: Callable[[int], Mapping[str, Any]] | None = None,
) -> None:
    """Pass each hour's complete per-sensor totals to `on_close` exactly once, when the hour closes.

    Lateness depends only on the reading itself, so results are independent of batch boundaries.
    """
    deadline = F.when(
        has_key() & clock.counts("ts"), clock.deadline("ts", grace_seconds)
    )
    finalize_periods(
        feed,
        store,
        job_name,
        lambda readings: readings.withColumns(
            {"period_start": clock.hour_start("ts"), "deadline": deadline}
        ),
        lambda totals, progress: on_close(
            totals.withColumnRenamed("period_start", "hour_start"), progress
        ),
        build_progress,
    )


def publish_closed_hours(
    feed: ReadingsFeed,
    store: TableStore,
    clock: ReportClock = DEFAULT_CLOCK,
    grace_seconds: int = 0,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    apply_edits: bool = False,
) -> None:
    """Publish each hour's reports and messages when it closes, using the catalog at that time.

    With `apply_edits`, the device change log is applied as of the end of each hour.
    """

    def publish_batch(closed_totals: DataFrame, progress: BatchProgress) -> None:
        totals = closed_totals.withColumnRenamed("deadline", "closed_at")
        if apply_edits:
            reports = reports_as_of(
                totals, feed.inputs.catalog(), feed.inputs.device_changes(), clock
            )
        else:
            reports = build_all_reports(totals, feed.inputs.catalog())
        writes = build_on_time_totals_write(totals), *progress.writes
        commit_metadata = {
            "progress": progress.notes,
            "settings": WITH_EDITS if apply_edits else {},
        }
        publish_reports(
            store,
            reports,
            (),
            *writes,
            clock=clock,
            messages=messages,
            **commit_metadata,
        )

    def build_progress(watermark_seconds: int) -> Mapping[str, Any]:
        return build_closed_range_progress(
            ALL_HOURS.start, watermark_seconds - grace_seconds - SECONDS_PER_HOUR + 1
        )

    if closed_hours(store) is None:
        # Commit up front so that other jobs see the store's report clock and do not write to its open hours.
        store.commit(
            progress=build_progress(ALL_HOURS.start),
            settings=build_clock_setting(clock),
        )
    if closed_hours(store).start != ALL_HOURS.start:
        raise ValueError(f"the hours in {store.root} are closed by a clock")
    finalize_hours(
        feed, store, REPORTS_JOB, clock, grace_seconds, publish_batch, build_progress
    )


def open_late_readings_store(spark: SparkSession, output_dir: str) -> TableStore:
    """Open the late readings store under `output_dir`."""
    return TableStore(spark, f"{str(output_dir).rstrip('/')}/late")


def route_late_readings(
    feed: ReadingsFeed,
    store: TableStore,
    clock: ReportClock = DEFAULT_CLOCK,
    grace_seconds: int = 0,
) -> None:
    """Append late readings, recording how late each was and whether it would have counted toward the reports."""

    def append_late_readings(
        late_readings: DataFrame, progress: Mapping[str, int]
    ) -> None:
        reportable = (
            get_reportable_sensors(feed.inputs.catalog())
            .select("signal_no", F.lit(True).alias("is_counted"))
            .distinct()
        )
        enriched = lookup_join(
            late_readings, reportable, ["signal_no"], "left"
        ).withColumns(
            {
                "hour_start": clock.hour_start("ts"),
                "late_seconds": F.unix_seconds("stored_at")
                - F.unix_seconds(clock.deadline("ts", grace_seconds)),
                "would_count": F.col("is_counted").isNotNull()
                & clock.counts("ts")
                & is_valid(),
            }
        )
        store.commit(LATE_READINGS.append(enriched), progress=progress)

    feed.apply_batches(
        feed.readings().filter(has_key() & is_late(grace_seconds, clock)),
        store,
        append_late_readings,
    )


def _get_contributing_sensors(sensors: DataFrame) -> DataFrame:
    """Return each customer's pollutant sensors, plus all flow sensors on the same devices regardless of owner."""
    pollutants = sensors.filter(is_pollutant())
    devices = pollutants.select("customer_id", "device_no").distinct()
    flows = (
        sensors.filter(is_flow())
        .select("signal_no", "device_no")
        .join(devices, "device_no")
    )
    return (
        pollutants.unionByName(flows, allowMissingColumns=True)
        .select("customer_id", "signal_no")
        .distinct()
    )


def revise_factory_report(
    feed: ReadingsFeed, store: TableStore, clock: ReportClock = DEFAULT_CLOCK
) -> None:
    """Incrementally update the factory report to reflect all readings received, however late they arrive.

    Hours never close, so each batch appends its totals to `RECEIVED_TOTALS`. Only the (hour, customer) keys
    affected by the batch's sensors are recomputed.
    """
    table = REPORT_TABLES["factory"]
    upsert_keys = ["hour_start", "customer_id"]

    def upsert_report(readings: DataFrame, progress: Mapping[str, int]) -> None:
        with cached(compute_signal_totals(readings, clock)) as batch_totals:
            hours = table.partitions_of(batch_totals)
            sensors = checkpoint(get_reportable_sensors(feed.inputs.catalog()))
            contributing_sensors = _get_contributing_sensors(sensors)
            affected = checkpoint(
                lookup_join(batch_totals, contributing_sensors, ["signal_no"])
                .select(*upsert_keys)
                .distinct()
            )
            required_keys = lookup_join(
                contributing_sensors, affected, ["customer_id"]
            ).select("signal_no", "hour_start")
            prior_totals = store.read(RECEIVED_TOTALS, hours).join(
                required_keys, required_keys.columns, "left_semi"
            )
            emissions = compute_device_emissions(
                compute_device_means(prior_totals.unionByName(batch_totals), sensors)
            )
            revised = build_factory_report(emissions).join(
                affected, upsert_keys, "left_semi"
            )
            report = (
                store.read(table, hours)
                .join(affected, upsert_keys, "left_anti")
                .unionByName(revised)
            )
            writes = RECEIVED_TOTALS.append(batch_totals), table.replace(report)
            store.commit(
                *writes, progress=progress, settings=build_clock_setting(clock)
            )

    feed.apply_batches(feed.readings(), store, upsert_report)

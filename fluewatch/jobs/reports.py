"""Store and publish the device, branch and factory reports for hourly runs, backfills and skipped hours."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    DEFAULT_CLOCK,
    SECONDS_PER_HOUR,
    ReportClock,
    epoch_seconds,
    from_epoch,
    in_time_range,
)
from fluewatch.jobs.catalog import REJECTED_DEVICES
from fluewatch.jobs.totals import (
    plan_export_publish,
    feed_account,
    build_selected_hours_progress,
)
from fluewatch.operators.catalog import Catalog, rejected_devices
from fluewatch.operators.hourly import compute_signal_totals
from fluewatch.operators.messages import UNPAGINATED_FORMAT, MessageFormat
from fluewatch.operators.reports import (
    COMBINED_REPORT_COLUMNS,
    build_all_reports,
    select_report,
)
from fluewatch.operators.schedule import irregular_hours
from fluewatch.plans.lineage import cached
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, Write, partition_by_hour

EMISSION_FIELDS = "so2_emission double, nox_emission double, tdc_emission double"
# Each hour's files are clustered by customer range, so a lookup reads only about one page more than it returns.
REPORT_TABLES = {
    report: Table(
        f"{report}_report",
        f"hour_start timestamp, {columns}",
        partition_by_hour(),
        sort_keys,
        clustered=True,
    )
    for report, columns, sort_keys in [
        (
            "device",
            f"device_no string, {EMISSION_FIELDS}, customer_id bigint",
            ("customer_id", "device_no"),
        ),
        (
            "branch",
            f"branch_factory string, {EMISSION_FIELDS}, customer_id bigint",
            ("customer_id", "branch_factory"),
        ),
        ("factory", f"customer_id bigint, {EMISSION_FIELDS}", ("customer_id",)),
    ]
}
OUTBOX = Table(
    "outbox",
    "topic string, hour_start timestamp, customer_id bigint, key string, n_records bigint, value string",
    partition_by_hour(),
)
IRREGULAR_HOURS = Table(
    "irregular_hours", "hour_start timestamp, n_runs bigint, fault string"
)

_BACKFILLED_HOURS_KEY = "backfilled_hours"
_CLOCK = "report_clock"
_MESSAGES = "message_format"


@dataclass(frozen=True)
class ClockOverrides:
    """Clock settings requested by a job. Unset fields fall back to the store's settings, then to the defaults."""

    time_zone: str | None = None
    include_last_second: bool | None = None

    def for_store(self, store: TableStore) -> ReportClock:
        """Resolve the store's clock. Conflicting overrides are rejected because report hours could overlap."""
        stored = store.settings.get(_CLOCK, {})
        overrides = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        if stored and stored | overrides != stored:
            raise ValueError(
                f"the reports in {store.root} follow another clock: {stored}"
            )
        return ReportClock(**stored | overrides)


NO_CLOCK_OVERRIDES = ClockOverrides()


def build_clock_setting(clock: ReportClock) -> dict[str, Any]:
    """Build the clock setting committed with every report write."""
    return {_CLOCK: asdict(clock)}


def message_format(
    store: TableStore, requested: MessageFormat = UNPAGINATED_FORMAT
) -> MessageFormat:
    """Resolve the store's message format. The first write fixes topics and keys so new messages replace old ones.

    Fields left at their defaults in `requested` use the stored values. Any other mismatch raises ValueError.
    """
    stored = store.settings.get(_MESSAGES, {})
    resolved = stored | {
        name: value
        for name, value in asdict(requested).items()
        if value != getattr(UNPAGINATED_FORMAT, name)
    }
    if stored and resolved != stored:
        raise ValueError(
            f"the messages in {store.root} follow another format: {stored}"
        )
    return MessageFormat(**resolved)


def build_message_setting(messages: MessageFormat) -> dict[str, Any]:
    return {_MESSAGES: asdict(messages)}


def is_report_store(store: TableStore) -> bool:
    """Return whether the store contains reports or has been initialized by a report job."""
    return _CLOCK in store.settings or any(map(store.has, REPORT_TABLES.values()))


def get_hours_to_overwrite(
    store: TableStore, readings: DataFrame, clock: ReportClock
) -> list[str]:
    """Return the hours covered by the readings. A rerun overwrites them all, even those that now produce no rows."""
    if not is_report_store(store):
        return []
    return OUTBOX.partitions_of(
        readings.filter(clock.counts("ts")).select(
            clock.hour_start("ts").alias("hour_start")
        )
    )


def in_hours(hours: Iterable[int | str], clock: ReportClock = DEFAULT_CLOCK) -> Column:
    """Build a predicate for `ts` in the hours starting at these epochs. The enclosing time range is pushed down."""
    starts = [int(hour) for hour in hours]
    if not starts:
        return F.lit(False)
    range_filter = in_time_range(
        "ts", from_epoch(min(starts)), from_epoch(max(starts) + SECONDS_PER_HOUR)
    )
    return range_filter & F.unix_seconds(clock.hour_start("ts")).isin(starts)


def read_reports(
    store: TableStore, hours: Iterable[int | str] | None = None
) -> DataFrame:
    """Read and union the stored reports, for all hours or only those starting at the given epochs."""
    hours = None if hours is None else list(hours)
    report_dfs = [
        store.read(table, hours).withColumn("report", F.lit(name))
        for name, table in REPORT_TABLES.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined.select("report", "hour_start", *COMBINED_REPORT_COLUMNS)


def publish_reports(
    store: TableStore,
    reports: DataFrame,
    hours: Iterable[int | str] = (),
    *extra_writes: Write,
    clock: ReportClock = DEFAULT_CLOCK,
    messages: MessageFormat | None = UNPAGINATED_FORMAT,
    progress: Mapping[str, Any] | None = None,
    settings: Mapping[str, Any] | None = None,
) -> None:
    """Commit the combined reports and their messages atomically, so readers never see a mix of old and new.

    Overwrites the hours present in `reports`, plus any in `hours` that no longer have rows. If `messages`
    is None, the outbox is not written.
    """
    hours, settings = list(hours), {**build_clock_setting(clock), **(settings or {})}
    messages = messages and message_format(store, messages)
    with cached(reports):
        writes = [
            table.replace(select_report(reports, name), hours)
            for name, table in REPORT_TABLES.items()
        ]
        if messages is not None:
            writes.append(OUTBOX.replace(messages.outbox(reports), hours).in_place())
            settings |= build_message_setting(messages)
        store.commit(*writes, *extra_writes, progress=progress, settings=settings)


def publish_feed(
    store: TableStore,
    readings: DataFrame,
    catalog: Catalog,
    clock: ReportClock = DEFAULT_CLOCK,
    messages: MessageFormat | None = UNPAGINATED_FORMAT,
    progress: Mapping[str, Any] | None = None,
) -> None:
    """Publish every hour covered by the feed rows and store the totals needed for later corrections."""
    hours = list(map(int, get_hours_to_overwrite(store, readings, clock)))
    with feed_account(store, readings, hours, clock) as plan:
        reports = build_all_reports(plan.totals, catalog)
        publish_reports(
            store,
            reports,
            hours,
            *plan.writes,
            clock=clock,
            messages=messages,
            progress=progress,
        )


def run_hour(
    store: TableStore,
    readings: DataFrame,
    catalog: Catalog,
    as_of: datetime,
    clock: ReportClock = DEFAULT_CLOCK,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    exported_at: datetime | None = None,
) -> int:
    """Publish reports for the clock hour before the one containing `as_of`, and return its start epoch.

    If `exported_at` is given, the hour's totals are stored for later corrections.
    """
    hour = epoch_seconds(clock.hour_before(as_of))
    export_totals = compute_signal_totals(
        readings.filter(in_hours([hour], clock)), clock
    )
    totals, writes, progress = plan_export_publish(
        store, export_totals, [hour], exported_at
    )
    reports = build_all_reports(totals, catalog)
    quarantine_write = REJECTED_DEVICES.overwrite(
        rejected_devices(catalog), last_wins=True
    )
    publish_reports(
        store,
        reports,
        [hour],
        quarantine_write,
        *writes,
        clock=clock,
        messages=messages,
        progress=progress,
    )
    return hour


def backfill(
    store: TableStore,
    readings: DataFrame,
    catalog: Catalog,
    start: datetime | None = None,
    stop: datetime | None = None,
    recompute: bool = False,
    hours_per_commit: int = 168,
    clock: ReportClock = DEFAULT_CLOCK,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    exported_at: datetime | None = None,
) -> list[int]:
    """Publish reports for the hours in [`start`, `stop`), and return the start epochs processed by this run.

    Each commit marks its hours as completed, so a restart processes only the rest. `recompute` first clears
    the progress for the range; omit it when resuming an interrupted run. The readings are scanned once.
    If `exported_at` is given, each hour's totals are stored for later corrections.
    """
    if any(
        bound is not None and clock.hour_holding(bound) != bound
        for bound in (start, stop)
    ):
        raise ValueError("a backfill starts and stops on full hours")

    def in_range(hour: int) -> bool:
        return (start is None or hour >= epoch_seconds(start)) and (
            stop is None or hour < epoch_seconds(stop)
        )

    completed_hours = set(store.progress.get(_BACKFILLED_HOURS_KEY, []))
    if recompute:
        completed_hours = {hour for hour in completed_hours if not in_range(hour)}
        store.commit(progress={_BACKFILLED_HOURS_KEY: sorted(completed_hours)})
    pending_readings = readings.filter(
        in_time_range("ts", start, stop)
        & ~in_hours(filter(in_range, completed_hours), clock)
    )
    table = REPORT_TABLES["factory"]
    with cached(compute_signal_totals(pending_readings, clock)) as totals:
        candidate_hours = {
            int(hour)
            for hour in (*table.partitions_of(totals), *store.partitions(table))
        }
        pending_hours = sorted(
            hour for hour in candidate_hours - completed_hours if in_range(hour)
        )
        for offset in range(0, len(pending_hours), hours_per_commit):
            hours = pending_hours[offset : offset + hours_per_commit]
            batch_totals = totals.filter(
                F.unix_seconds("hour_start").between(hours[0], hours[-1])
            )
            batch_totals, writes, progress = plan_export_publish(
                store, batch_totals, hours, exported_at
            )
            progress[_BACKFILLED_HOURS_KEY] = sorted(
                {*store.progress.get(_BACKFILLED_HOURS_KEY, []), *hours}
            )
            reports = build_all_reports(batch_totals, catalog)
            publish_reports(
                store,
                reports,
                hours,
                *writes,
                clock=clock,
                messages=messages,
                progress=progress,
            )
    return pending_hours


def backfill_skipped_hours(
    store: TableStore,
    readings: DataFrame,
    catalog: Catalog,
    runs: DataFrame,
    clock: ReportClock = DEFAULT_CLOCK,
    messages: MessageFormat = UNPAGINATED_FORMAT,
) -> list[int]:
    """Publish the hours the schedule skipped, record all irregular hours, and return the skipped start epochs."""
    with cached(irregular_hours(runs, clock)) as irregular:
        skipped_hours = [
            int(hour)
            for hour in REPORT_TABLES["factory"].partitions_of(
                irregular.filter("n_runs = 0")
            )
        ]
        with feed_account(
            store, readings.filter(in_hours(skipped_hours, clock)), skipped_hours, clock
        ) as plan:
            reports = build_all_reports(plan.totals, catalog)
            progress = build_selected_hours_progress(store, skipped_hours)
            extra_writes = (
                IRREGULAR_HOURS.overwrite(irregular, last_wins=True),
                *plan.writes,
            )
            publish_reports(
                store,
                reports,
                skipped_hours,
                *extra_writes,
                clock=clock,
                messages=messages,
                progress=progress,
            )
    return skipped_hours

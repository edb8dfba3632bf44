"""Maintain hourly aggregates so raw readings need not be rescanned or retained indefinitely."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    SECONDS_PER_HOUR,
    ReportClock,
    epoch_seconds,
    from_epoch,
    period_index,
    utc_date,
    in_time_range,
)
from fluewatch.jobs.loading import (
    filter_by_arrival_days,
    find_days_with_new_rows,
    plan_incremental_load,
)
from fluewatch.operators import rollups
from fluewatch.operators.hourly import compute_signal_totals
from fluewatch.operators.readings import has_key
from fluewatch.plans.lineage import COMPRESSION_OPTIONS, cached, checkpoint
from fluewatch.sources.schemas import INPUT_SCHEMAS
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import (
    Table,
    Write,
    partition_by_day,
    filter_day_partitions,
)

_TOTALS_FIELDS = "n_rows bigint, n_valid bigint, value_sum decimal(38,6)"
_MIN_MAX_FIELDS = "min_value decimal(24,6), max_value decimal(24,6)"
_RANKED_VALUE_TYPE = "struct<rank bigint, stored_at timestamp, value decimal(24,6)>"

SIGNAL_ROLLUP = Table(
    "signal_rollup",
    f"signal_no string, hour_start timestamp, {_TOTALS_FIELDS}, {_MIN_MAX_FIELDS}, last_batch date, "
    f"parts array<struct<arrival_day string, {_TOTALS_FIELDS}, {_MIN_MAX_FIELDS}>>",
    partition_by_day("hour_start"),
)
# Every feed row, unmodified. Each day is clustered by sensor for efficient fetches.
RAW_READINGS = Table(
    "raw_readings",
    INPUT_SCHEMAS["readings"],
    partition_by_day("ts"),
    sorted_by=("signal_no", "ts"),
    clustered=True,
    bloom_columns=("signal_no",),
)
ARCHIVE = Table(
    "reading_archive",
    f"signal_no string, hour_start timestamp, last_second boolean, {_TOTALS_FIELDS}, "
    "first_value decimal(24,6), last_value decimal(24,6), "
    f"parts array<struct<arrival_day string, {_TOTALS_FIELDS}, earliest {_RANKED_VALUE_TYPE}, latest {_RANKED_VALUE_TYPE}>>",
    partition_by_day("hour_start"),
)

_ROLLED_UP = "rolled_up_rows"
_ADOPTED = "adopted_rows"
_RETIRED_BEFORE = "retired_before"
_MIN_ROWS_PER_FILE = 20_000


def refresh_rollup(
    store: TableStore, readings: DataFrame, arrived_before: datetime | None = None
) -> list[str]:
    """Merge each arrival day with new rows into the rollup, one commit per day, and return those days."""
    readings = readings.filter(in_time_range("stored_at", None, arrived_before))
    loaded_counts = store.progress.get(_ROLLED_UP, {})
    new_counts = find_days_with_new_rows(readings, loaded_counts)
    if not new_counts:
        return []
    with cached(
        rollups.compute_rollup_partials(
            filter_by_arrival_days(readings, list(new_counts))
        )
    ) as partials:
        affected_dates = partials.select(
            "arrival_day", utc_date("hour_start").cast("string").alias("day")
        ).distinct()
        dates_by_arrival_day = dict(
            affected_dates.groupBy("arrival_day").agg(F.collect_list("day")).collect()
        )
        for day, count in new_counts.items():
            stored = store.read(SIGNAL_ROLLUP, dates_by_arrival_day.get(day, []))
            merged = rollups.upsert_rollup_day(
                stored, partials.filter(F.col("arrival_day") == day), day
            )
            loaded_counts = loaded_counts | {day: count}
            store.commit(
                SIGNAL_ROLLUP.replace(merged).in_place(),
                progress={_ROLLED_UP: loaded_counts},
            )
    return list(new_counts)


def read_rollup(store: TableStore) -> DataFrame:
    return store.read(SIGNAL_ROLLUP).drop("parts")


def sync_raw_readings(
    store: TableStore, readings: DataFrame, retention_cutoff: datetime | None = None
) -> None:
    """Incrementally load the feed into the raw readings table used by `downsample`.

    An arrival day with new rows is reloaded in full, replacing its previously loaded raw and archived data.
    Readings before `retention_cutoff` are about to expire, so they skip the shuffle that clusters rows by sensor.
    """
    if not (load := plan_incremental_load(store, RAW_READINGS, readings, _ADOPTED)):
        return
    if retention_cutoff is None:
        writes = [RAW_READINGS.substitute(load.rows, load.dates)]
    else:
        is_expiring = has_key() & in_time_range("ts", None, retention_cutoff)
        retained = load.rows.filter(~is_expiring)
        expiring = load.rows.filter(is_expiring)
        writes = [
            RAW_READINGS.substitute(retained, load.dates),
            RAW_READINGS.append(expiring).in_place(),
        ]
    if load.retaken:
        archived = rollups.explode_partials(
            store.read(ARCHIVE, load.dates), rollups.ARCHIVE_KEY, load.retaken
        )
        writes.append(ARCHIVE.replace(rollups.build_archive(archived), load.dates))
    store.commit(*writes, progress=load.progress)


def build_initial_load(readings: DataFrame) -> tuple[Write, dict]:
    """Return the full-load write for a new store and the progress from which `sync_raw_readings` resumes."""
    return RAW_READINGS.overwrite(readings), {
        _ADOPTED: find_days_with_new_rows(readings, {})
    }


def load_by_arrival_hour(store: TableStore, readings: DataFrame) -> None:
    """Run the initial load with separate files per arrival hour, matching the layout of hourly loads.

    An hour's rows are shuffled only if they are fragmented into small chunks across input partitions.
    """
    arrival_hour = period_index("stored_at", SECONDS_PER_HOUR).alias("load")
    rows = readings.select("*", RAW_READINGS.partitioning.column(), arrival_hour)
    partition_counts = (
        rows.select("load", F.spark_partition_id().alias("task"))
        .groupBy("load", "task")
        .count()
    )
    is_fragmented = (F.count("*") > 1) & (F.avg("count") < _MIN_ROWS_PER_FILE)
    # One row per calendar hour.
    hour_stats = checkpoint(
        partition_counts.groupBy(F.col("load").alias("hour")).agg(
            is_fragmented.alias("is_scattered")
        )
    )
    fragmented_hours = F.broadcast(hour_stats.filter("is_scattered"))
    join_condition = F.col("load").eqNullSafe(F.col("hour"))
    rebalanced = rows.join(fragmented_hours, join_condition, "left_semi").hint(
        "rebalance", "load"
    )
    rows = rebalanced.union(rows.join(fragmented_hours, join_condition, "left_anti"))
    write, progress = build_initial_load(readings)
    writer = rows.write.options(**COMPRESSION_OPTIONS).partitionBy(
        *RAW_READINGS.divided_by, "load"
    )
    store.commit(store.stage(write, writer), progress=progress)


def downsample(store: TableStore, cutoff: datetime) -> None:
    """Replace raw readings before `cutoff` (or a previous run's cutoff, if later) with hourly aggregates.

    Late readings are merged into already archived hours. Archiving and deletion are committed atomically,
    so an interrupted run can neither lose nor double-count a reading.
    """
    if epoch_seconds(cutoff) % SECONDS_PER_HOUR:
        raise ValueError(
            "the cutoff must be a full UTC hour, or that hour would be archived in two parts"
        )
    cutoff = max(cutoff, retired_before(store) or cutoff)
    is_expired = has_key() & in_time_range("ts", None, cutoff)
    candidates = store.read(
        RAW_READINGS,
        filter_day_partitions(store.partitions(RAW_READINGS), None, cutoff),
    )
    dates = RAW_READINGS.partitions_of(candidates.filter(is_expired))
    raw = store.read(RAW_READINGS, dates)
    with cached(rollups.compute_archive_partials(raw.filter(is_expired))) as partials:
        store.commit(
            ARCHIVE.replace(
                rollups.merge_archive_partials(store.read(ARCHIVE, dates), partials)
            ).in_place(),
            RAW_READINGS.replace(raw.filter(~is_expired), dates),
            progress={_RETIRED_BEFORE: epoch_seconds(cutoff)},
        )
    store.discard_own_superseded(RAW_READINGS)


def retired_before(store: TableStore) -> datetime | None:
    return (
        from_epoch(store.progress[_RETIRED_BEFORE])
        if _RETIRED_BEFORE in store.progress
        else None
    )


def read_archive(store: TableStore) -> DataFrame:
    return store.read(ARCHIVE).drop("parts")


def read_retained_totals(
    store: TableStore, include_last_second: bool = False
) -> DataFrame:
    """Return per-sensor report totals for the full history, combining the archive and the remaining raw readings."""
    archived = store.read(ARCHIVE).filter(
        ~F.col("last_second") | F.lit(include_last_second)
    )
    recent = compute_signal_totals(
        store.read(RAW_READINGS), ReportClock(include_last_second=include_last_second)
    )
    return recent.unionByName(archived.select(*recent.columns))

"""Presence tracking: each sensor's latest value and each device's online sessions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    from_epoch,
    micros_between,
    period_index,
    add_seconds,
)
from fluewatch.operators.catalog import get_reportable_sensors, filter_linked_sensors
from fluewatch.operators.readings import has_key, add_parsed_value
from fluewatch.plans.lineage import cached
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, partition_by_day, filter_day_partitions
from fluewatch.streaming.feed import ReadingsFeed

SIGNAL_STATUS = Table(
    "signal_status",
    "signal_no string, n_readings bigint, last_stored_at timestamp, last_ts timestamp, "
    "last_value decimal(24,6), is_quiet boolean",
)
DEVICE_SESSIONS = Table(
    "device_sessions",
    "device_no string, session_start timestamp, session_end timestamp, n_readings bigint",
    partition_by_day("session_end"),
)


def track_signal_status(
    feed: ReadingsFeed,
    store: TableStore,
    inactivity_seconds: int = 2 * SECONDS_PER_HOUR,
) -> None:
    """Track each sensor's latest valid reading and whether the sensor is inactive.

    Any new reading can advance the feed time and make other sensors inactive, so every batch overwrites
    the whole table (one row per sensor).
    """
    valid_reading = F.when(
        F.col("ts").isNotNull() & F.col("value").isNotNull(),
        F.struct("ts", "stored_at", "value"),
    )
    status = (
        add_parsed_value(feed.readings())
        .groupBy("signal_no")
        .agg(
            F.count("*").alias("n_readings"),
            F.max("stored_at").alias("last_stored_at"),
            F.max(valid_reading)["ts"].alias("last_ts"),
            F.max(valid_reading)["value"].alias("last_value"),
        )
    )

    def overwrite_status(batch_df: DataFrame, progress: Mapping[str, int]) -> None:
        # Spark 4.1 fails to read back a cached micro-batch that has a sort order; repartition to drop the ordering.
        with cached(batch_df.repartition("signal_no")) as signals:
            now = signals.agg(F.unix_micros(F.max("last_stored_at"))).first()[0]
            is_inactive = (
                F.lit(now) - F.unix_micros("last_stored_at")
                > inactivity_seconds * MICROS_PER_SECOND
            )
            # Rows with a null `signal_no` still advance `now`, but get no status row.
            non_null_signals = signals.filter(F.col("signal_no").isNotNull())
            store.commit(
                SIGNAL_STATUS.overwrite(
                    non_null_signals.withColumn("is_quiet", is_inactive)
                ),
                progress=progress,
            )

    feed.apply_batches(status, store, overwrite_status, output_mode="complete")


def _aggregate_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_readings").alias("n_readings"),
    )


def build_device_spans(
    readings: DataFrame, sensors: DataFrame, gap_seconds: int
) -> DataFrame:
    """Aggregate readings into one span per device and time bucket. A bucket is too short to contain a session gap."""
    point_spans = readings.filter(has_key()).withColumns(
        {
            "slice": period_index("ts", gap_seconds),
            "session_start": F.col("ts"),
            "session_end": F.col("ts"),
            "n_readings": F.lit(1),
        }
    )
    device_lookup = (
        filter_linked_sensors(sensors).select("signal_no", "device_no").distinct()
    )
    signal_spans = _aggregate_spans(point_spans, "signal_no", "slice")
    return _aggregate_spans(
        signal_spans.join(device_lookup, "signal_no"), "device_no", "slice"
    ).drop("slice")


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each device's spans into sessions where they overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy("device_no").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "follows_gap",
        micros_between(prev_max_end, "session_start") > gap_seconds * MICROS_PER_SECOND,
    )
    sessionized = flagged.withColumn("session", F.count_if("follows_gap").over(window))
    return _aggregate_spans(sessionized, "device_no", "session").drop("session")


def track_device_sessions(
    feed: ReadingsFeed, store: TableStore, gap_seconds: int = 90 * SECONDS_PER_MINUTE
) -> None:
    """Incrementally sessionize each device's readings. A late reading may merge two existing sessions.

    Spark's session windows would send all of a device's readings to one task; pre-aggregating into spans limits that skew.
    Each batch merges only the sessions within `gap_seconds` of its time range for the device, and rewrites only
    the day partitions in which those sessions end.
    """

    def upsert_sessions(readings: DataFrame, progress: Mapping[str, int]) -> None:
        with cached(
            build_device_spans(
                readings, get_reportable_sensors(feed.inputs.catalog()), gap_seconds
            )
        ) as spans:
            earliest = add_seconds(F.min("session_start"), -gap_seconds).alias(
                "earliest"
            )
            latest = add_seconds(F.max("session_end"), gap_seconds).alias("latest")
            since = spans.agg(F.unix_seconds(earliest)).first()[0]
            candidate_days = (
                []
                if since is None
                else filter_day_partitions(
                    store.partitions(DEVICE_SESSIONS), from_epoch(since), None
                )
            )
            device_bounds = spans.groupBy(F.col("device_no").alias("device")).agg(
                earliest, latest
            )
            overlaps_batch = F.expr(
                "device_no = device AND session_end >= earliest AND session_start <= latest"
            )
            affected = store.read(DEVICE_SESSIONS, candidate_days).join(
                device_bounds, overlaps_batch, "left_semi"
            )
            affected_days = DEVICE_SESSIONS.partitions_of(affected)
            unaffected = store.read(DEVICE_SESSIONS, affected_days).join(
                device_bounds, overlaps_batch, "left_anti"
            )
            sessions = unaffected.unionByName(
                merge_spans(affected.unionByName(spans), gap_seconds)
            )
            store.commit(
                DEVICE_SESSIONS.substitute(sessions, affected_days), progress=progress
            )

    feed.apply_batches(feed.readings(), store, upsert_sessions)

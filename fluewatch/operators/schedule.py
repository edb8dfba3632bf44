"""Analysis of scheduled hourly runs: scan ranges, point-in-time reports, late data and missed runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    DEFAULT_CLOCK,
    SECONDS_PER_HOUR,
    ReportClock,
    add_seconds,
)
from fluewatch.operators.catalog import Catalog
from fluewatch.operators.hourly import filter_reportable_readings, value_total_aggs
from fluewatch.operators.readings import is_late
from fluewatch.operators.reports import COMBINED_REPORT_COLUMNS, build_all_reports
from fluewatch.plans.joins import broadcast_if_small, lookup_join


def add_scan_range(runs: DataFrame, clock: ReportClock = DEFAULT_CLOCK) -> DataFrame:
    """Add each run's scan range, from `hour_start` (inclusive) to `scan_stop` (exclusive)."""
    with_hour = runs.withColumn("hour_start", clock.previous_hour("fired_at"))
    return with_hour.withColumn(
        "scan_stop", add_seconds("hour_start", clock.counted_seconds)
    )


def build_run_reports(
    readings: DataFrame,
    runs: DataFrame,
    catalog: Catalog,
    clock: ReportClock = DEFAULT_CLOCK,
) -> DataFrame:
    """Build each run's combined reports from the readings stored before it fired, using one scan for all runs."""
    run_hours = add_scan_range(runs, clock).select("run_id", "fired_at", "hour_start")
    reportable = filter_reportable_readings(readings, clock).select(
        "hour_start", "signal_no", "stored_at", "value"
    )
    visible_readings = lookup_join(reportable, run_hours, ["hour_start"]).filter(
        F.col("stored_at") < F.col("fired_at")
    )
    period_keys = ("run_id", "hour_start")
    totals = visible_readings.groupBy(*period_keys, "signal_no").agg(
        *value_total_aggs()
    )
    return build_all_reports(totals, catalog, period_keys).select(
        "run_id", "report", "hour_start", *COMBINED_REPORT_COLUMNS
    )


def count_readings_per_run(
    readings: DataFrame, runs: DataFrame, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each run with its scan range and `n_readings`, the feed's current reading count for that range."""
    hourly_counts = (
        filter_reportable_readings(readings, clock)
        .groupBy("hour_start")
        .agg(F.count("*").alias("n_readings"))
    )
    ranges = add_scan_range(runs, clock)
    return (
        ranges.join(hourly_counts, "hour_start", "left")
        .select(*ranges.columns, "n_readings")
        .fillna({"n_readings": 0})
    )


def grace_period_tradeoff(
    readings: DataFrame, sensors: DataFrame, grace_periods: Sequence[int]
) -> DataFrame:
    """Count the readings and device-hours that would still be late, per customer and grace period in seconds.

    A device-hour is late if any reading from its reportable sensors is late. Each reading is processed
    once, by counting how many grace periods it exceeds.
    """
    thresholds = sorted(set(grace_periods))
    n_exceeded = sum(
        (is_late(grace_seconds).cast("int") for grace_seconds in thresholds), F.lit(0)
    ).alias("outlasted")
    arrival_counts = (
        filter_reportable_readings(readings)
        .groupBy("signal_no", "hour_start", n_exceeded)
        .count()
    )
    late_counts = [
        F.sum(F.when(F.col("outlasted") > n, F.col("count")).otherwise(0))
        for n in range(len(thresholds))
    ]
    return (
        arrival_counts.join(
            broadcast_if_small(sensors.drop("metric").distinct()), "signal_no"
        )
        .groupBy("customer_id", "device_no", "hour_start")
        .agg(
            F.sum("count").alias("n_readings"),
            F.array(*late_counts).alias("late_counts"),
        )
        .select(
            "customer_id",
            "n_readings",
            F.posexplode("late_counts").alias("position", "n_late"),
        )
        .groupBy(
            "customer_id", F.get(F.lit(thresholds), "position").alias("grace_seconds")
        )
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_late").alias("n_late_readings"),
            F.count("*").alias("n_device_hours"),
            F.count_if(F.col("n_late") > 0).alias("n_late_device_hours"),
        )
    )


def irregular_hours(runs: DataFrame, clock: ReportClock = DEFAULT_CLOCK) -> DataFrame:
    """Find hours with missed or duplicate runs between the first and last reported hour."""
    reported = runs.select(
        F.unix_seconds(clock.previous_hour("fired_at")).alias("hour"), "run_id"
    )
    hour_range = reported.agg(
        F.sequence(
            F.min("hour"), F.max("hour"), F.lit(SECONDS_PER_HOUR).cast("long")
        ).alias("hours")
    )
    expected = hour_range.select(F.explode("hours").alias("hour"))
    return (
        reported.unionByName(expected, allowMissingColumns=True)
        .groupBy(F.timestamp_seconds("hour").alias("hour_start"))
        .agg(F.count("run_id").alias("n_runs"))
        .filter(F.col("n_runs") != 1)
        .withColumn(
            "fault", F.when(F.col("n_runs") == 0, "missed").otherwise("repeated")
        )
    )

"""Data quality queries for sensors and the readings feed."""

from pyspark.sql import DataFrame, SparkSession

from fluewatch.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    ReportClock,
)
from fluewatch.operators import quality, resampling, schedule, sketches
from fluewatch.operators.hourly import compute_signal_totals
from fluewatch.queries.views import Views, open_store
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.tables import Table

GRACE_PERIODS = (
    0,
    SECONDS_PER_MINUTE,
    5 * SECONDS_PER_MINUTE,
    15 * SECONDS_PER_MINUTE,
    SECONDS_PER_HOUR,
    6 * SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
)
ACTIVE_SIGNAL_SKETCHES = Table(
    "active_signal_sketches", "customer_id bigint, day date, sketch binary"
)


def data_capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours with valid data per day, device and metric, including days with no readings."""
    views = Views(spark, data_dir)
    return quality.data_capture_rate(views.means, views.sensors, views.readings)


def signal_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    longer_than_seconds: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps in each sensor's valid readings."""
    return quality.signal_gaps(
        InputTables(spark, data_dir).readings(), longer_than_seconds
    )


def stuck_signals(
    spark: SparkSession, data_dir: str, *, min_samples: int = 5, min_hours: int = 3
) -> DataFrame:
    """Find periods in which a sensor reported a constant value, a sign of failure or tampering."""
    return quality.stuck_signals(
        InputTables(spark, data_dir).readings(),
        min_samples,
        min_hours * SECONDS_PER_HOUR,
    )


def reading_spikes(
    spark: SparkSession, data_dir: str, *, min_readings: int = 12, deviations: int = 10
) -> DataFrame:
    """Detect individual readings far above their sensor's daily baseline. These outliers inflate hourly means."""
    return quality.detect_reading_spikes(
        InputTables(spark, data_dir).readings(), min_readings, deviations
    )


def parallel_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between sensors with the same device and metric, since reports pool their readings."""
    views = Views(spark, data_dir)
    full_hour_totals = compute_signal_totals(
        views.readings, ReportClock(include_last_second=True)
    )
    return quality.parallel_sensor_agreement(full_hour_totals, views.sensors)


def metric_correlation(
    spark: SparkSession, data_dir: str, *, min_hours: int = 24
) -> DataFrame:
    """Compute correlations among each device's pollutants and flow. An uncorrelated sensor may be faulty."""
    return quality.metric_correlation(Views(spark, data_dir).means, min_hours)


def time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's hourly mean, weighting values by duration to avoid bias from irregular sampling."""
    return resampling.time_weighted_mean(InputTables(spark, data_dir).readings())


def paired_sample_emissions(
    spark: SparkSession, data_dir: str, *, max_age_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute emissions from each sample and the flow as of its timestamp, to cross-check the product of hourly means."""
    views = Views(spark, data_dir)
    return resampling.paired_sample_emissions(
        views.readings, views.sensors, max_age_seconds
    )


def fill_missing_hours(
    spark: SparkSession, data_dir: str, *, max_hours: int = 6
) -> DataFrame:
    """Return hourly concentrations and flows with short gaps interpolated and flagged."""
    return resampling.fill_missing_hours(Views(spark, data_dir).means, max_hours)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delay of readings to help choose a grace period."""
    return sketches.compute_arrival_delays(InputTables(spark, data_dir).readings())


def grace_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late data each customer's hourly reports would miss with grace periods from 0 seconds to one day."""
    views = Views(spark, data_dir)
    return schedule.grace_period_tradeoff(views.readings, views.sensors, GRACE_PERIODS)


def approx_active_signals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active sensor counts per customer and day, with rollups, from stored sketches."""
    inputs = InputTables(spark, data_dir)
    store = open_store(spark, output_dir)
    daily_sketches = sketches.active_signal_sketches(
        inputs.readings(), inputs.table("t_signal")
    )
    store.commit(ACTIVE_SIGNAL_SKETCHES.overwrite(daily_sketches))
    return sketches.estimate_active_signal_counts(store.read(ACTIVE_SIGNAL_SKETCHES))


def approx_busiest_signals(
    spark: SparkSession, data_dir: str, *, min_percent: int = 2
) -> DataFrame:
    """Find each hour's heavy-hitter sensors by share of readings."""
    return sketches.find_heavy_hitter_signals(
        InputTables(spark, data_dir).readings(), min_percent
    )

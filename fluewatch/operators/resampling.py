"""Hourly resampling of irregular samples, used to cross-check and supplement the simple hourly mean."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    DEFAULT_CLOCK,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    seconds_between,
    utc_hour,
)
from fluewatch.functions.emission import EMISSION_DIVISOR
from fluewatch.functions.values import safe_mean
from fluewatch.operators.catalog import is_flow, is_pollutant, filter_linked_sensors
from fluewatch.operators.hourly import SERIES_KEY, filter_valid_means
from fluewatch.operators.readings import build_sliced_samples, tag_valid_readings
from fluewatch.plans.joins import broadcast_if_small
from fluewatch.plans.lineage import checkpoint
from fluewatch.plans.ordering import (
    as_of_join,
    count_by_key_and_hour,
    choose_slice_seconds,
)


def _weight_by_duration(value_column: str, micros_column: str) -> Column:
    """Multiply a value by a duration in microseconds (at most one hour) without losing precision."""
    return F.col(value_column) * F.col(micros_column).cast("decimal(10,0)")


def time_weighted_mean(readings: DataFrame) -> DataFrame:
    """Compute the mean per sensor and hour, weighting each value by its duration within that hour.

    A value is carried forward until the next sample, for at most an hour. Samples are sorted within time
    slices of an hour or less; only the last sample in each slice depends on a later slice.
    """
    slice_window = Window.partitionBy("signal_no", "slice").orderBy("ts")
    slices = (
        build_sliced_samples(readings)
        .withColumn(
            "micros",
            micros_between("ts", F.coalesce(F.lead("ts").over(slice_window), "ts")),
        )
        .groupBy("signal_no", "slice")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("value", "ts").alias("last_value"),
            F.sum(_weight_by_duration("value", "micros"))
            .cast("decimal(35,6)")
            .alias("inner_sum"),
        )
    )
    next_ts = F.lead("first_ts").over(Window.partitionBy("signal_no").orderBy("slice"))
    with_tail_durations = (
        slices.withColumn(
            "tail",
            F.least(
                micros_between("last_ts", next_ts),
                F.lit(SECONDS_PER_HOUR * MICROS_PER_SECOND),
            ),
        )
        .withColumn(
            "in_hour",
            F.least("tail", micros_between("last_ts", DEFAULT_CLOCK.deadline("slice"))),
        )
        .withColumn("carried", F.col("tail") - F.col("in_hour"))
    )
    current_hour = F.struct(
        utc_hour("slice").alias("hour_start"),
        (micros_between("first_ts", "last_ts") + F.col("in_hour")).alias("micros"),
        (F.col("inner_sum") + _weight_by_duration("last_value", "in_hour")).alias(
            "weighted_sum"
        ),
    )
    next_hour = F.struct(
        DEFAULT_CLOCK.deadline("slice").alias("hour_start"),
        F.col("carried").alias("micros"),
        _weight_by_duration("last_value", "carried").alias("weighted_sum"),
    )
    return (
        with_tail_durations.select(
            "signal_no", F.inline(F.array(current_hour, next_hour))
        )
        .filter(F.col("micros") > 0)
        .groupBy("signal_no", "hour_start")
        .agg(
            (F.sum("micros") / MICROS_PER_SECOND).alias("covered_seconds"),
            safe_mean(F.sum("weighted_sum"), F.sum("micros")).alias("weighted_mean"),
        )
    )


def paired_sample_emissions(
    readings: DataFrame, sensors: DataFrame, max_age_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the mean emission per hour and series, multiplying each sample by the flow as of its timestamp."""
    sensors = checkpoint(filter_linked_sensors(sensors))
    sensor_counts = count_by_key_and_hour(readings, "signal_no", "ts").join(
        broadcast_if_small(sensors), "signal_no"
    )
    slice_seconds = choose_slice_seconds(
        sensor_counts.groupBy("device_no", "hour").agg(F.sum("count").alias("count"))
    )
    tagged = tag_valid_readings(readings, sensors.filter(is_pollutant()))
    value = F.col("value").cast("double")
    if slice_seconds == SECONDS_PER_HOUR:
        concentrations = tagged.select(
            *SERIES_KEY, "ts", F.lit(1).alias("n_samples"), value.alias("value_sum")
        )
    else:
        # Pre-aggregate: a device's skew may come from duplicate timestamps, which time slicing cannot split.
        concentrations = tagged.groupBy(*SERIES_KEY, "ts").agg(
            F.count("*").alias("n_samples"), F.sum(value).alias("value_sum")
        )
    flow_sensors = sensors.filter(is_flow()).select("signal_no", "device_no").distinct()
    flows = tag_valid_readings(readings, flow_sensors).withColumn(
        "flow", F.col("value").cast("double")
    )
    paired = as_of_join(
        concentrations,
        flows,
        ["device_no"],
        "ts",
        "flow",
        max_age_seconds,
        slice_seconds,
    )
    n_paired = F.sum(F.when(F.col("flow").isNotNull(), F.col("n_samples")).otherwise(0))
    return paired.groupBy(utc_hour("ts").alias("hour_start"), *SERIES_KEY).agg(
        F.sum("n_samples").alias("n_samples"),
        n_paired.alias("n_paired"),
        safe_mean(
            F.sum(F.col("value_sum") * F.col("flow") / EMISSION_DIVISOR), n_paired
        ).alias("paired_emission"),
    )


def fill_missing_hours(means: DataFrame, max_hours: int = 6) -> DataFrame:
    """Linearly interpolate gaps of up to `max_hours` in the hourly means, flagging the new rows as `filled`."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour_start")
    hours_to_next = (
        seconds_between("hour_start", F.lead("hour_start").over(series_window))
        / SECONDS_PER_HOUR
    ).cast("long")
    n_steps = F.when(F.col("distance") <= max_hours + 1, F.col("distance")).otherwise(1)
    step = F.col("step")
    interpolated = F.col("mean_value") + (
        F.col("next_mean") - F.col("mean_value")
    ) * step / F.col("distance")
    return (
        filter_valid_means(means)
        .withColumns(
            {
                "distance": hours_to_next,
                "next_mean": F.lead("mean_value").over(series_window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), n_steps - 1)))
        .select(
            add_seconds("hour_start", step * SECONDS_PER_HOUR).alias("hour_start"),
            *SERIES_KEY,
            F.when(step == 0, F.col("mean_value"))
            .otherwise(interpolated)
            .alias("value"),
            (step > 0).alias("filled"),
        )
    )

"""Sensor data quality checks: gaps, stuck values, spikes, coverage and agreement."""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    seconds_between,
    utc_date,
)
from fluewatch.functions.values import is_valid_value, safe_mean
from fluewatch.operators.catalog import filter_linked_sensors
from fluewatch.operators.hourly import SERIES_KEY, filter_valid_means, pivot_metrics
from fluewatch.operators.readings import (
    has_key,
    build_sliced_samples,
    filter_valid_readings,
)
from fluewatch.plans.joins import ROWS_PER_TASK_SETTING, lookup_join, get_size_limit
from fluewatch.plans.lineage import checkpoint, written
from fluewatch.plans.medians import (
    with_median_of_large_groups,
    with_median_of_small_groups,
)
from fluewatch.settings import METRICS


def data_capture_rate(
    means: DataFrame, sensors: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count the hours with valid, only invalid and no readings for each series and day in the feed."""
    days = (
        readings.select(utc_date("ts").alias("day"))
        .distinct()
        .agg(F.collect_set("day"))
        .scalar()
    )
    series = filter_linked_sensors(sensors).select(*SERIES_KEY).distinct()
    expected = series.withColumn("days", days).select(
        F.explode("days").alias("day"), *SERIES_KEY
    )
    observed = means.groupBy(utc_date("hour_start").alias("day"), *SERIES_KEY).agg(
        F.count_if(F.col("n_valid") > 0).cast("int").alias("valid_hours"),
        F.count_if(F.col("n_valid") == 0).cast("int").alias("invalid_hours"),
    )
    return (
        expected.join(observed, ["day", *SERIES_KEY], "left")
        .fillna({"valid_hours": 0, "invalid_hours": 0})
        .withColumn("silent_hours", 24 - F.col("valid_hours") - F.col("invalid_hours"))
        .withColumn("capture_rate", F.col("valid_hours") / 24)
    )


def signal_gaps(
    readings: DataFrame, threshold_seconds: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find the gaps between each sensor's valid readings and count the invalid readings in each gap.

    Readings are bucketed into time slices of `threshold_seconds`. A gap exceeds that threshold and cannot fit
    in one slice, so only each slice's first and last valid timestamps matter and raw readings are never sorted.
    """
    has_valid_value = is_valid_value(F.col("val"))
    sliced = readings.filter(has_key()).withColumn(
        "slice", period_index("ts", threshold_seconds)
    )
    slice_bounds = (
        sliced.withColumn("valid_ts", F.when(has_valid_value, F.col("ts")))
        .groupBy("signal_no", "slice")
        .agg(F.min("valid_ts").alias("first"), F.max("valid_ts").alias("last"))
    )
    sensor_window = Window.partitionBy("signal_no")
    prev_valid_ts = F.max("last").over(
        sensor_window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    next_valid_ts = F.min("first").over(
        sensor_window.orderBy(F.desc("slice")).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    # Each slice has two candidate gaps: one before its first valid reading and one after its last.
    candidate_gaps = F.array(
        F.struct(
            F.col("before").alias("gap_start"),
            F.coalesce("first", "after").alias("gap_end"),
        ),
        F.struct(F.col("last").alias("gap_start"), F.col("after").alias("gap_end")),
    )
    gap_slices = checkpoint(
        slice_bounds.withColumns({"before": prev_valid_ts, "after": next_valid_ts})
        .select("signal_no", "slice", F.inline(candidate_gaps))
        .filter(
            micros_between("gap_start", "gap_end")
            > threshold_seconds * MICROS_PER_SECOND
        )
    )
    in_gap = (F.col("ts") > F.col("gap_start")) & (F.col("ts") < F.col("gap_end"))
    return (
        lookup_join(
            sliced.filter(~has_valid_value).select("signal_no", "slice", "ts"),
            gap_slices,
            ["signal_no", "slice"],
        )
        .filter(in_gap)
        .unionByName(gap_slices, allowMissingColumns=True)
        .groupBy("signal_no", "gap_start", "gap_end")
        .agg(
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            F.count("ts").alias("n_invalid"),
        )
    )


def stuck_signals(
    readings: DataFrame, min_samples: int = 5, min_seconds: int = 3 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find long runs in which a sensor repeats the same non-zero value.

    Runs are first detected within time slices. Only those that touch a slice boundary or already
    last `min_seconds` are kept and merged across slices.
    """
    meets_min_duration = (
        micros_between("run_start", "run_end") >= min_seconds * MICROS_PER_SECOND
    )
    slice_window = Window.partitionBy("signal_no", "slice").orderBy("ts")
    cumulative_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    differs_from_previous = ~F.col("value").eqNullSafe(
        F.lag("value").over(slice_window)
    )
    run_segments = (
        build_sliced_samples(readings)
        .withColumns(
            {
                "rank": F.row_number().over(slice_window),
                "starts_piece": differs_from_previous,
                "next_value": F.lead("value").over(slice_window),
            }
        )
        .withColumns(
            {
                "first_rank": F.max(F.when(F.col("starts_piece"), F.col("rank"))).over(
                    cumulative_window
                ),
                "run_start": F.max(F.when(F.col("starts_piece"), F.col("ts"))).over(
                    cumulative_window
                ),
                "run_end": F.col("ts"),
            }
        )
        .filter(~F.col("value").eqNullSafe(F.col("next_value")))
        .filter(
            (F.col("first_rank") == 1)
            | F.col("next_value").isNull()
            | meets_min_duration
        )
        .withColumn("n_samples", F.col("rank") - F.col("first_rank") + 1)
    )
    sensor_window = Window.partitionBy("signal_no").orderBy("run_start")
    return (
        run_segments.withColumn(
            "is_change",
            (F.col("first_rank") > 1)
            | (F.lag("value").over(sensor_window) != F.col("value")),
        )
        .withColumn(
            "run",
            F.count_if("is_change").over(
                sensor_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("signal_no", "run", "value")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_samples").alias("n_samples"),
        )
        .filter(
            (F.col("value") != 0)
            & (F.col("n_samples") >= min_samples)
            & meets_min_duration
        )
        .select("signal_no", "run_start", "run_end", "value", "n_samples")
    )


def detect_reading_spikes(
    readings: DataFrame, min_readings: int = 12, deviations: int = 10
) -> DataFrame:
    """Return the readings more than `deviations` median absolute deviations above their sensor's daily median.

    Rows are first counted per sensor and day. Groups that fit in one task are sorted there; larger
    groups use a distributed median search. Both methods are exact.
    """
    keys = ["signal_no", "day"]
    dated = readings.filter(has_key()).withColumn("day", utc_date("ts"))
    group_sizes = dated.groupBy(*keys).count()
    large_groups = checkpoint(
        group_sizes.filter(
            F.col("count") > get_size_limit(readings, ROWS_PER_TASK_SETTING)
        ).select(*keys)
    )
    values = filter_valid_readings(dated).select(*keys, "ts", "value")
    residual = F.col("value") - F.col("median_value")

    def find_spikes(df: DataFrame, with_median: Callable[..., DataFrame]) -> DataFrame:
        median_df = with_median(df, keys, F.col("value"), "median_value").filter(
            F.col("group_size") >= min_readings
        )
        mad_df = with_median(median_df, keys, F.abs(residual), "mad")
        spikes = mad_df.filter(
            (F.col("mad") > 0) & (residual > deviations * F.col("mad"))
        )
        return spikes.select("signal_no", "ts", "value", "median_value", "mad")

    if large_groups.isEmpty():
        return find_spikes(values, with_median_of_small_groups)
    small_group_rows = lookup_join(values, large_groups, keys, "left_anti")
    large_group_rows = written(lookup_join(values, large_groups, keys, "left_semi"))
    return find_spikes(small_group_rows, with_median_of_small_groups).unionByName(
        find_spikes(large_group_rows, with_median_of_large_groups)
    )


def parallel_sensor_agreement(totals: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compare the hourly means of each pair of sensors that measure the same metric on the same device.

    Unpaired sensors are filtered out and the rest are self-joined as hourly means, with the hour in
    the join key, so the cost is proportional to the comparisons reported.
    """
    group_keys = ["device_no", "metric"]
    linked_sensors = (
        filter_linked_sensors(sensors).select("signal_no", *group_keys).distinct()
    )
    multi_sensor_groups = (
        linked_sensors.groupBy(*group_keys).count().filter(F.col("count") > 1)
    )
    hourly = checkpoint(
        totals.filter(F.col("n_valid") > 0)
        .join(
            linked_sensors.join(multi_sensor_groups, group_keys, "left_semi"),
            "signal_no",
        )
        .select(
            *group_keys,
            "hour_start",
            "signal_no",
            safe_mean(F.col("value_sum"), F.col("n_valid")).alias("mean"),
        )
    )
    a, b = (
        hourly.withColumnsRenamed({"signal_no": f"signal_{side}", "mean": side})
        for side in "ab"
    )
    abs_diff = F.abs(F.col("a") - F.col("b"))
    return (
        a.join(b, [*group_keys, "hour_start"])
        .filter(F.col("signal_a") < F.col("signal_b"))
        .groupBy(*group_keys, "signal_a", "signal_b")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("a").alias("mean_a"),
            F.avg("b").alias("mean_b"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )


def metric_correlation(means: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the pairwise Pearson correlation of each device's four metrics over their common hours."""
    device_keys = ["customer_id", "device_no"]
    pairs = [
        F.struct(
            F.lit(a).alias("metric_a"),
            F.lit(b).alias("metric_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for a, b in combinations(sorted(METRICS), 2)
    ]
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    return (
        pivot_metrics(filter_valid_means(means), device_keys)
        .select(*device_keys, F.inline(F.array(*pairs)))
        .dropna(subset=["a", "b"])
        .groupBy(*device_keys, "metric_a", "metric_b")
        .agg(
            F.count("*").alias("n_hours"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )

"""Bounded-size summaries of arbitrarily large groups: quantiles, distinct counts, heavy hitters and samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    SECONDS_PER_HOUR,
    floor_time,
    seconds_between,
    utc_date,
    utc_hour,
)
from fluewatch.operators.catalog import filter_linked_sensors
from fluewatch.operators.readings import (
    is_late,
    is_valid,
    tag_valid_readings,
    add_parsed_value,
)
from fluewatch.plans.joins import bloom_prefilter, lookup_join
from fluewatch.plans.lineage import written
from fluewatch.plans.ordering import choose_slice_seconds

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# 2**14 registers give distinct counts a standard error of 0.8% in at most 16 kB.
_HLL_BITS = 14


def _quantiles(value: Column, accuracy: int) -> list[Column]:
    """Build approximate quantile aggregates with a relative rank error of at most 1 / `accuracy`."""
    percentiles = F.percentile_approx(value, list(QUANTILES.values()), accuracy)
    return [percentiles[index].alias(name) for index, name in enumerate(QUANTILES)]


def compute_concentration_quantiles(
    readings: DataFrame, sensors: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute the approximate median and upper percentiles of raw values per factory and metric."""
    tagged = tag_valid_readings(readings, sensors.drop("device_no"))
    values = tagged.select(
        "customer_id", "metric", F.col("value").cast("double").alias("value")
    )
    return values.groupBy("customer_id", "metric").agg(
        F.count("*").alias("n_readings"), *_quantiles(F.col("value"), accuracy)
    )


def compute_arrival_delays(readings: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Compute the number of late readings and arrival delay percentiles, in seconds, per UTC day."""
    delays = readings.filter(F.col("ts").isNotNull()).select(
        utc_date("ts").alias("day"),
        is_late().alias("is_late"),
        seconds_between("ts", "stored_at").alias("delay"),
    )
    return delays.groupBy("day").agg(
        F.count("*").alias("n_readings"),
        F.count_if("is_late").alias("n_late"),
        *_quantiles(F.col("delay"), accuracy),
    )


def active_signal_sketches(readings: DataFrame, signals: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the sensors with a valid reading, per customer and UTC day."""
    active_signals = (
        readings.filter(is_valid())
        .select("signal_no", utc_date("ts").alias("day"))
        .distinct()
    )
    signal_customers = (
        signals.filter(F.col("customer_id").isNotNull())
        .select("signal_no", "customer_id")
        .distinct()
    )
    # Hash the ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("signal_no"), _HLL_BITS)
    return (
        active_signals.join(signal_customers, "signal_no")
        .groupBy("customer_id", "day")
        .agg(sketch.alias("sketch"))
    )


def estimate_active_signal_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors per customer and day. Subtotal and grand total rows have null grouping columns."""
    return sketches.cube("customer_id", "day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_signals")
    )


def find_heavy_hitter_signals(readings: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find the sensors that account for at least `min_percent` percent of the rows that arrived in an hour.

    The counts are exact: partial aggregation per sensor and hour already happens before the shuffle,
    so a sketch would save little. At most N = 100 // `min_percent` sensors can reach the threshold, so
    each task keeps only its top N per hour before the join with the hourly totals.
    """
    counts = (
        readings.filter(F.col("signal_no").isNotNull() & F.col("stored_at").isNotNull())
        .groupBy(utc_hour("stored_at").alias("hour_start"), "signal_no")
        .agg(F.count("*").alias("n_estimate"))
    )
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.desc("n_estimate"), "signal_no")
    )
    top_signals = (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= 100 // min_percent)
        .drop("rank")
    )
    hourly_totals = counts.groupBy("hour_start").agg(
        F.sum("n_estimate").alias("n_hour")
    )
    return top_signals.join(hourly_totals, "hour_start").filter(
        100 * F.col("n_estimate") >= min_percent * F.col("n_hour")
    )


def audit_sample(
    readings: DataFrame, sensors: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample readings uniformly without replacement per device, metric and UTC day.

    The readings are first counted per sensor and time slice. Each draw is an index into its group, sorted
    by sensor, time and value, so every row, including duplicates, is equally likely and the result does not
    depend on input partitioning. Only the slices that may contain a sampled index are then shuffled and sorted.
    """
    group_keys = ["device_no", "metric", "day"]
    slice_keys = ["signal_no", "slice"]
    sensor_weights = (
        filter_linked_sensors(sensors)
        .groupBy("signal_no", "device_no", "metric")
        .agg(F.count("*").alias("weight"))
    )
    valid_readings = readings.filter(is_valid()).withColumn("slice", utc_hour("ts"))
    counts = written(valid_readings.groupBy(*slice_keys).count())
    if (slice_seconds := choose_slice_seconds(counts)) < SECONDS_PER_HOUR:
        valid_readings = valid_readings.withColumn(
            "slice", floor_time("ts", slice_seconds)
        )
        counts = valid_readings.groupBy(*slice_keys).count()

    # Readings from a sensor with several customers count once per customer.
    n_rows = F.col("count") * F.col("weight")
    group_window = Window.partitionBy(*group_keys)
    draws = F.posexplode(
        _sample_distinct_indices(
            F.xxhash64(F.lit(seed), *group_keys), F.col("n_population"), sample_size
        )
    )
    sampled_indices = written(
        counts.join(sensor_weights, "signal_no")
        .withColumn("day", utc_date("slice"))
        .withColumn("n_population", F.sum(n_rows).over(group_window))
        .withColumn(
            "before", F.sum(n_rows).over(group_window.orderBy(*slice_keys)) - n_rows
        )
        .select("*", draws.alias("draw", "place"))
        .filter(F.col("place").between(F.col("before"), F.col("before") + n_rows - 1))
        .selectExpr(
            *group_keys,
            *slice_keys,
            "draw + 1 AS draw",
            "n_population",
            "(place - before) div weight AS place",
        )
    )
    if slice_seconds == SECONDS_PER_HOUR:
        # Every slice fits in a task, including duplicates, so the aggregation, window and join can share one shuffle.
        # The join drops the Bloom filter's false positives.
        candidates = add_parsed_value(
            bloom_prefilter(valid_readings, sampled_indices, slice_keys).repartition(
                *slice_keys
            )
        )
    else:
        candidates = add_parsed_value(
            lookup_join(
                valid_readings,
                sampled_indices.select(*slice_keys).distinct(),
                slice_keys,
                "left_semi",
            )
        )
    return (
        candidates.groupBy(*slice_keys, "ts", "value")
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy(*slice_keys).orderBy("ts", "value")),
        )
        .join(sampled_indices, slice_keys)
        .filter("place < reached AND place >= reached - count")
        .select(
            "day",
            "device_no",
            "metric",
            "draw",
            "n_population",
            "signal_no",
            "ts",
            "value",
        )
    )


def _sample_distinct_indices(
    seed: Column, population_size: Column, sample_size: int
) -> Column:
    """Sample up to `sample_size` distinct indices below `population_size`. Each draw skips those already sampled."""

    def draw_index(sampled: Column, n_sampled: Column) -> Column:
        index_in_remaining = F.pmod(
            F.xxhash64(seed, n_sampled), population_size - n_sampled
        )
        index = F.aggregate(
            F.sort_array(sampled),
            index_in_remaining,
            lambda acc, x: acc + (acc >= x).cast("long"),
        )
        return F.array_append(sampled, index)

    return F.aggregate(
        F.sequence(F.lit(0), F.least(population_size, F.lit(sample_size)) - 1),
        F.array().cast("array<long>"),
        draw_index,
    )

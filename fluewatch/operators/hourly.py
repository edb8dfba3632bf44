"""Aggregate raw readings into hourly means and emissions per device.

Readings are pre-aggregated to a sum and two counts per sensor and hour before any join. Partial
aggregation runs map-side, so even a high-volume sensor adds only one row per task and hour to
the shuffle, and the catalog is never joined to raw readings.

`period` lists the columns that identify a reporting period: the hour and, for example, a run id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import DEFAULT_CLOCK, ReportClock
from fluewatch.functions.emission import emission_rate
from fluewatch.functions.values import SUM_TYPE, safe_mean
from fluewatch.operators.catalog import is_flow, is_pollutant
from fluewatch.operators.readings import has_key, add_parsed_value
from fluewatch.plans.joins import broadcast_if_small
from fluewatch.settings import METRICS

HOURLY_KEY = ("hour_start",)
# The columns that identify an hourly series. Its size is bounded by the time range, not the number of plants.
SERIES_KEY = ("customer_id", "device_no", "metric")


def filter_reportable_readings(
    readings: DataFrame, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Filter to readings that fall in a reporting hour, and add `hour_start` and `value`."""
    reportable = readings.filter(has_key() & clock.counts("ts"))
    return add_parsed_value(reportable).withColumn("hour_start", clock.hour_start("ts"))


def value_total_aggs() -> list[Column]:
    """Return count and sum aggregates. Invalid readings are counted too, since they still produce a report row."""
    return [
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_valid"),
        F.sum("value").cast(SUM_TYPE).alias("value_sum"),
    ]


def merged_total_aggs() -> list[Column]:
    """Return aggregates that merge the partial totals produced by `value_total_aggs`."""
    return [F.sum(name).alias(name) for name in ("n_rows", "n_valid", "value_sum")]


def compute_signal_totals(
    readings: DataFrame, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute `n_rows`, `n_valid` and the exact `value_sum` per sensor and hour."""
    return (
        filter_reportable_readings(readings, clock)
        .groupBy("signal_no", "hour_start")
        .agg(*value_total_aggs())
    )


def compute_device_means(
    totals: DataFrame, sensors: DataFrame, period: Sequence[str] = HOURLY_KEY
) -> DataFrame:
    """Merge sensor totals per period and series, and compute their `mean_value`."""
    return _merge_totals(
        totals.join(broadcast_if_small(sensors), "signal_no"), [*period, *SERIES_KEY]
    )


def _merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = totals.groupBy(*keys).agg(*merged_total_aggs())
    return merged.withColumn(
        "mean_value", safe_mean(F.col("value_sum"), F.col("n_valid"))
    )


def filter_valid_means(means: DataFrame) -> DataFrame:
    """Filter to hourly means with a non-null device and value."""
    return means.filter(
        F.col("device_no").isNotNull() & F.col("mean_value").isNotNull()
    )


def pivot_metrics(means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one row per hour and `keys`, with one column per metric holding its pooled mean."""

    def metric_mean(metric: str) -> Column:
        total, count = (
            F.sum(F.when(F.col("metric") == metric, F.col(name)))
            for name in ("value_sum", "n_valid")
        )
        return safe_mean(total, count).alias(metric)

    return means.groupBy("hour_start", *keys).agg(*map(metric_mean, METRICS))


def compute_device_flows(totals: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute each stack's hourly mean `flow`, pooled across sensors and customers. Null means are dropped."""
    return (
        totals.join(broadcast_if_small(sensors.filter(is_flow())), "signal_no")
        .groupBy("hour_start", "device_no")
        .agg(safe_mean(F.sum("value_sum"), F.sum("n_valid")).alias("flow"))
        .filter(F.col("flow").isNotNull())
    )


def add_device_flow(means: DataFrame, period: Sequence[str] = HOURLY_KEY) -> DataFrame:
    """Return the pollutant means with their device's mean `flow`, pooled across customers."""
    return _attach_flow_to_pollutants(_add_unlinked_customer_key(means), period)


def _add_unlinked_customer_key(df: DataFrame) -> DataFrame:
    """Add a key that partitions unlinked sensors by customer, avoiding skew on their shared null device."""
    return df.withColumn(
        "_unlinked_customer", F.when(F.col("device_no").isNull(), F.col("customer_id"))
    )


def _attach_flow_to_pollutants(means: DataFrame, period: Sequence[str]) -> DataFrame:
    window = Window.partitionBy("device_no", *period, "_unlinked_customer")
    total, count = (
        F.sum(F.when(is_flow(), F.col(name))).over(window)
        for name in ("value_sum", "n_valid")
    )
    return (
        means.withColumn("flow", safe_mean(total, count))
        .filter(is_pollutant())
        .drop("_unlinked_customer")
    )


def add_emission(means_with_flow: DataFrame) -> DataFrame:
    """Add `emission`, based on the product of hourly mean concentration and flow; null if either is missing."""
    return means_with_flow.withColumn(
        "emission", emission_rate(F.col("mean_value"), F.col("flow"))
    )


def fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.coalesce(name, F.lit(0.0)) for name in columns})


def compute_device_emissions(
    means: DataFrame, period: Sequence[str] = HOURLY_KEY
) -> DataFrame:
    """Compute emissions per period and pollutant series with readings. All reports aggregate these rows.

    `emission` is 0 when the mean or flow is missing; nulls in `mean_value` and `flow` are preserved.
    """
    return fill_nulls_with_zero(
        add_emission(add_device_flow(means, period)), "emission"
    )


def aggregate_totals_to_emissions(
    totals: DataFrame, sensors: DataFrame, period: Sequence[str] = HOURLY_KEY
) -> DataFrame:
    """Combine `compute_device_means` and `compute_device_emissions` using a single shuffle.

    Any extra columns in `sensors` must be device-level attributes, and are passed through.
    """
    partition_keys = ["device_no", *period, "_unlinked_customer"]
    partitioned = _add_unlinked_customer_key(
        totals.join(broadcast_if_small(sensors), "signal_no")
    ).repartition(*partition_keys)
    means = _merge_totals(
        partitioned,
        [
            *period,
            *SERIES_KEY,
            *sensors.drop("signal_no", *SERIES_KEY).columns,
            "_unlinked_customer",
        ],
    )
    return fill_nulls_with_zero(
        add_emission(_attach_flow_to_pollutants(means, period)), "emission"
    )

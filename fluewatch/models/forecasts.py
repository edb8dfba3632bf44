"""Feature engineering for two `regression` models: next-hour emission forecasting and missing flow imputation.

All windows are partitioned by device and hold one row per hour, so each needs a single shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import timestamp_literal, utc_hour_of_day
from fluewatch.functions.emission import to_emission_decimal
from fluewatch.functions.values import safe_mean
from fluewatch.operators.catalog import filter_linked_sensors
from fluewatch.operators.hourly import filter_valid_means, pivot_metrics
from fluewatch.operators.reports import sum_emissions
from fluewatch.settings import FLOW, POLLUTANTS, RUNNING_FLOW_THRESHOLD

NUM_EMISSION_FEATURES = 5
NUM_FLOW_FEATURES = 3

# A value is a spike if it exceeds this multiple of both the previous value and the series' 80th percentile.
_SPIKE_RATIO = 3
# A device is considered stopped while a concentration is below this fraction of its running level.
_STOPPED_FLOW_RATIO = 0.15


def _clip(value: Column, bound: float) -> Column:
    """Clip `value` to [-bound, bound], replacing null with 0."""
    return F.greatest(
        F.least(F.coalesce(value, F.lit(0.0)), F.lit(bound)), F.lit(-bound)
    )


def _build_calendar_columns(cutoff: datetime) -> dict[str, Column]:
    return {
        "is_training": F.col("hour_start") < timestamp_literal(cutoff),
        "hour_of_day": utc_hour_of_day("hour_start"),
    }


def build_emission_examples(
    emissions: DataFrame, cutoff: datetime, min_hours: int = 24
) -> DataFrame:
    """Build one example per hourly value for each device and pollutant with enough values before `cutoff`.

    The initial estimate (`guess`) is the previous value after spike removal. Features measure how it
    differs from earlier lags, the series median and the typical value for this hour of day. From
    `cutoff` onward, features use only earlier hours.
    """
    series_window = Window.partitionBy("device_no", "metric")
    lag_window = series_window.orderBy("hour_start")
    seasonal_window = (
        Window.partitionBy("device_no", "metric", "hour_of_day")
        .orderBy("hour_start")
        .rowsBetween(-7, -1)
    )
    actual, estimate = F.col("actual"), F.col("guess")
    train_value = F.when(F.col("is_training"), actual)
    previous = F.coalesce(F.lag(actual).over(lag_window), "median")
    is_spike = actual > _SPIKE_RATIO * F.greatest(
        previous, F.nullif("scale", F.lit(0.0)), F.lit(0.0)
    )
    differences = [
        F.lag("calm", 2).over(lag_window) - estimate,
        F.lag("calm", 3).over(lag_window) - estimate,
        F.col("median") - estimate,
        F.avg("calm").over(seasonal_window) - estimate,
        F.avg(F.col("calm") - estimate).over(seasonal_window),
    ]
    # A stopped device most likely stays stopped, regardless of its daily pattern.
    is_running = estimate > _STOPPED_FLOW_RATIO * F.col("median")
    features = [
        _clip(F.when(is_running, F.try_divide(difference, "scale")), 1.0)
        for difference in differences
    ]
    return (
        sum_emissions(filter_linked_sensors(emissions), ["device_no"])
        .withColumnRenamed("emission", "actual")
        .withColumns(_build_calendar_columns(cutoff))
        .withColumns(
            {
                "n_known": F.count(train_value).over(series_window),
                "baseline": safe_mean(
                    F.try_sum(to_emission_decimal(train_value)).over(series_window),
                    F.count(train_value).over(series_window),
                ),
                "median": F.percentile(train_value, 0.5).over(series_window),
                "scale": F.percentile(F.abs(train_value), 0.8).over(series_window),
            }
        )
        .filter(F.col("n_known") >= min_hours)
        .withColumn(
            "calm", F.when(is_spike & (F.col("scale") > 0), previous).otherwise(actual)
        )
        .withColumn("guess", F.coalesce(F.lag("calm").over(lag_window), "median"))
        .withColumn("features", F.array(*features))
        .select(
            "hour_start",
            "device_no",
            "metric",
            "actual",
            "baseline",
            "is_training",
            "guess",
            "scale",
            "features",
        )
    )


def build_flow_examples(
    means: DataFrame, cutoff: datetime, min_hours: int = 24
) -> DataFrame:
    """Build one example per hour with a pollutant mean, for each device with enough flow values before `cutoff`.

    The initial estimate (`guess`) is the device's typical flow for this hour of day, or zero if its
    concentrations indicate it is stopped. Concentrations rise with load, so their level is also a
    feature. Flow values from `cutoff` onward are used only for `actual`.
    """
    device_window = Window.partitionBy("device_no")
    hour_window = Window.partitionBy("device_no", "hour_of_day")
    train_flow = F.col("known")
    running_flow = F.col("running")
    scale = F.col("scale")
    # Leave-one-out mean: exclude the row's own flow, which would be unavailable when imputing it.
    typical_flow = F.try_divide(
        F.sum(running_flow).over(hour_window) - F.coalesce(running_flow, F.lit(0.0)),
        F.count(running_flow).over(hour_window) - running_flow.isNotNull().cast("int"),
    )
    relative_levels = [
        F.try_divide(
            name,
            F.percentile(
                F.when(running_flow.isNotNull() & (F.col(name) > 0), F.col(name)), 0.5
            ).over(device_window),
        )
        for name in POLLUTANTS
    ]
    is_running = F.coalesce(
        F.array_min("levels") > _STOPPED_FLOW_RATIO, F.lit(True)
    ).cast("double")
    median_level = F.get("levels", ((F.size("levels") - 1) / 2).cast("int"))
    features = [
        F.lit(1.0),
        _clip(F.try_divide("usual", scale) - 1, 1.0),
        _clip(median_level - 1, 0.5),
    ]
    return (
        pivot_metrics(filter_valid_means(means), ["device_no"])
        .withColumnRenamed(FLOW, "actual")
        .withColumns(_build_calendar_columns(cutoff))
        .withColumn("known", F.when(F.col("is_training"), F.col("actual")))
        .withColumn("running", F.when(train_flow > RUNNING_FLOW_THRESHOLD, train_flow))
        .withColumns(
            {
                "n_known": F.count(train_flow).over(device_window),
                "baseline": F.avg(train_flow).over(device_window),
                "scale": F.coalesce(
                    F.percentile(running_flow, 0.5).over(device_window), F.lit(0.0)
                ),
                "levels": F.sort_array(F.array_compact(F.array(*relative_levels))),
            }
        )
        .withColumn(
            "usual", F.coalesce(typical_flow, F.nullif(scale, F.lit(0.0)), "baseline")
        )
        .filter((F.col("n_known") >= min_hours) & F.coalesce(*POLLUTANTS).isNotNull())
        .withColumns(
            {
                "guess": is_running * F.col("usual"),
                "features": F.array(*(is_running * f for f in features)),
            }
        )
        .select(
            "hour_start",
            "device_no",
            "actual",
            "baseline",
            "is_training",
            "guess",
            "scale",
            "features",
        )
    )

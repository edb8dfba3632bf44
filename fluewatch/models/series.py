"""Models fitted independently to each hourly series: drift, regimes, load response and anomalies.

Spark aggregates the readings to hourly means and distributes the series across the cluster. A series has at
most one value per hour (under 9,000 a year) regardless of sampling rate, so many series fit in one task.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.models import kernels
from fluewatch.operators.hourly import SERIES_KEY, filter_valid_means, pivot_metrics
from fluewatch.settings import FLOW, METRICS, RUNNING_FLOW_THRESHOLD


def _collect_series_arrays(
    df: DataFrame, keys: tuple[str, ...], *columns: str
) -> DataFrame:
    """Return one row per key, with `hour_start` and each of `columns` collected into time-ordered arrays."""
    points = F.sort_array(F.collect_list(F.struct("hour_start", *columns)))
    series = df.groupBy(*keys).agg(points.alias("points"))
    return series.select(
        *keys, *(F.col("points")[name].alias(name) for name in ("hour_start", *columns))
    )


def detect_drift_alarms(
    means: DataFrame,
    baseline_hours: int = 24,
    slack: float = 0.5,
    threshold: float = 5.0,
) -> DataFrame:
    """Return the hours where CUSUM detects drift from the initial baseline, scored in cumulative standard deviations."""

    @F.pandas_udf("array<struct<position: int, is_up: boolean, score: double>>")
    def detect_alarms(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: kernels.detect_cusum_alarms(
                values, baseline_hours, slack, threshold
            )
        )

    alarms = _collect_series_arrays(
        filter_valid_means(means), SERIES_KEY, "mean_value"
    ).select("*", F.inline(detect_alarms("mean_value")))
    return alarms.select(
        *SERIES_KEY,
        F.get("hour_start", "position").alias("hour_start"),
        F.when(F.col("is_up"), "up").otherwise("down").alias("direction"),
        "score",
    )


def segment_regimes(means: DataFrame) -> DataFrame:
    """Split each series into segments of constant mean using change point detection."""

    @F.pandas_udf("array<struct<first: int, last: int, level: double>>")
    def find_segments(series: pd.Series) -> pd.Series:
        return series.map(kernels.steady_segments)

    segments = _collect_series_arrays(
        filter_valid_means(means), SERIES_KEY, "mean_value"
    ).select("*", F.inline(find_segments("mean_value")))
    return segments.select(
        *SERIES_KEY,
        F.get("hour_start", "first").alias("first_hour"),
        F.get("hour_start", "last").alias("last_hour"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("n_hours"),
        "level",
    )


def fit_load_response(emissions: DataFrame, min_hours: int = 24) -> DataFrame:
    """Fit an outlier-robust linear regression of concentration on flow over the running hours of each series."""

    @F.pandas_udf("intercept double, slope double, mean_abs_error double")
    def fit_line(flows: pd.Series, concentrations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [kernels.fit_lad_line(x, y) for x, y in zip(flows, concentrations)]
        )

    running_hours = emissions.where(
        (F.col("mean_value") > 0) & (F.col("flow") > RUNNING_FLOW_THRESHOLD)
    )
    return (
        _collect_series_arrays(running_hours, SERIES_KEY, "flow", "mean_value")
        .withColumn("n_hours", F.size("flow").cast("long"))
        .where(
            (F.col("n_hours") >= min_hours)
            & (F.array_min("flow") < F.array_max("flow"))
        )
        .withColumn("line", fit_line("flow", "mean_value"))
        .select(*SERIES_KEY, "n_hours", "line.*")
    )


def compute_anomaly_scores(means: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute a multivariate anomaly score across all metrics for each device and hour.

    A typical hour scores about 1. `main_metric` is the metric least consistent with the others, and `position`
    ranks the device's hours by descending score. Devices with fewer than `min_hours` running hours have no
    baseline and are excluded.
    """
    device_key = ("customer_id", "device_no")

    @F.pandas_udf("array<struct<anomaly_score: double, hour: int, blamed: int>>")
    def score_series(series: pd.DataFrame) -> pd.Series:
        def rank_hours(is_running, *metrics) -> list[dict]:
            scores, top_metrics = kernels.score_multivariate_outliers(
                pd.DataFrame(metrics).to_numpy(dtype=float).T, is_running
            )
            order = (-scores).argsort(kind="stable").tolist()
            return [
                {
                    "anomaly_score": scores[hour],
                    "hour": hour,
                    "blamed": top_metrics[hour],
                }
                for hour in order
            ]

        return pd.Series([rank_hours(*row) for row in series.itertuples(index=False)])

    pivoted = pivot_metrics(filter_valid_means(means), device_key)
    flagged = pivoted.withColumn(
        "running", F.coalesce(F.col(FLOW) > RUNNING_FLOW_THRESHOLD, F.lit(True))
    )
    return (
        _collect_series_arrays(flagged, device_key, "running", *METRICS)
        .where(F.size(F.array_remove("running", False)) >= min_hours)
        .select(
            *device_key,
            "hour_start",
            F.posexplode(score_series(F.struct("running", *METRICS))).alias(
                "rank", "scored"
            ),
        )
        .select(
            F.get("hour_start", "scored.hour").alias("hour_start"),
            *device_key,
            "scored.anomaly_score",
            F.get(F.lit(list(METRICS)), "scored.blamed").alias("main_metric"),
            (F.col("rank") + 1).alias("position"),
        )
    )

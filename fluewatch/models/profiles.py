"""Cluster stacks by their daily gas flow profile."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import utc_hour_of_day
from fluewatch.functions.values import safe_mean
from fluewatch.plans.concurrency import run_concurrently
from fluewatch.plans.lineage import checkpoint

_HOURS_OF_DAY = range(24)
_PROFILES_PER_TASK = 250_000
_MIN_TASKS = 4


def _total(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def build_daily_profiles(flows: DataFrame) -> DataFrame:
    """Build each stack's `profile`: its average flow per UTC hour of day, normalised to a mean of 1.

    Only stacks with flows for all 24 hours of the day and a positive mean are included.
    """
    average = safe_mean(F.sum(F.col("flow").cast("decimal(32,12)")), F.count("*"))
    averages_by_hour = F.sort_array(F.collect_list(F.struct("hour_of_day", "average")))[
        "average"
    ]
    return (
        flows.groupBy("device_no", utc_hour_of_day("hour_start").alias("hour_of_day"))
        .agg(average.alias("average"), F.count("*").alias("n_hours"))
        .groupBy("device_no")
        .agg(F.sum("n_hours").alias("n_hours"), averages_by_hour.alias("averages"))
        .withColumn("level", _total("averages") / len(_HOURS_OF_DAY))
        .filter((F.size("averages") == len(_HOURS_OF_DAY)) & (F.col("level") > 0))
        .select(
            "device_no",
            "n_hours",
            F.transform("averages", lambda value: value / F.col("level")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_starts: int = 3, seed: int = 0
) -> DataFrame:
    """Return each stack's k-means `cluster` and its Euclidean `distance` from the cluster centroid."""
    profiles = checkpoint(profiles)
    distinct_sample = sorted(
        profile
        for (profile,) in profiles.select("profile").distinct().take(n_clusters + 1)
    )
    if len(distinct_sample) <= n_clusters:
        position = F.array_position(
            F.lit(distinct_sample).cast("array<array<double>>"), F.col("profile")
        )
        assigned = profiles.withColumn("cluster", (position - 1).cast("int"))
    else:
        assigned = _run_kmeans(profiles, n_clusters, range(seed, seed + n_starts))
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS_OF_DAY))
    centroids = assigned.groupBy("cluster").agg(centroid.alias("centre"))
    distance = F.sqrt(
        _total(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)))
    )
    # Safe to broadcast: there are at most `n_clusters` centroids.
    with_centroids = assigned.join(F.broadcast(centroids), "cluster")
    return with_centroids.select(
        "device_no", "n_hours", "cluster", F.round(distance, 12).alias("distance")
    )


def _run_kmeans(profiles: DataFrame, n_clusters: int, seeds: range) -> DataFrame:
    """Fit one model per seed and apply the one with the most non-empty clusters, then the lowest training cost."""
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    n_partitions = max(_MIN_TASKS, math.ceil(profiles.count() / _PROFILES_PER_TASK))
    repartitioned = checkpoint(
        profiles.repartition(n_partitions, "device_no").sortWithinPartitions(
            "device_no"
        )
    )
    points = repartitioned.withColumn("features", array_to_vector(F.col("profile")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=500, tol=1e-5
        ).fit(points)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return -sum(size > 0 for size in model.summary.clusterSizes), float(
            f"{model.summary.trainingCost:.9g}"
        )

    best_model = min(
        run_concurrently(profiles.sparkSession, [partial(fit, seed) for seed in seeds]),
        key=selection_key,
    )
    return best_model.transform(points).withColumnRenamed("prediction", "cluster")

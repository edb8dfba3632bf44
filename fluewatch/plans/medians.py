"""Exact lower medians, using a window for small groups and approximate quantile bounds for large ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.plans.joins import lookup_join

_SKETCH_ACCURACY = 10_000


def with_median_of_small_groups(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add each group's lower median and `group_size`. Each group is sorted in one task, so check group sizes first."""
    rank_window = Window.partitionBy(*keys).orderBy("_value")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_value = F.when(
        F.col("_rank") == F.ceil(F.col("group_size") / 2), F.col("_value")
    )
    return (
        rows.withColumn("_value", value)
        .withColumns(
            {
                "_rank": F.row_number().over(rank_window),
                "group_size": F.count("*").over(group_window),
            }
        )
        .withColumn(name, F.max(median_value).over(group_window))
        .drop("_value", "_rank")
    )


def with_median_of_large_groups(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add each group's lower median and `group_size` without shuffling a whole group to one task.

    Scans `rows` three times. A quantile sketch gives bounds guaranteed to contain the median. Rows outside
    the bounds are only counted; the distinct values within them, a few in ten thousand, are then sorted.
    """
    approx_value = value.cast("double")
    margin = 2 / _SKETCH_ACCURACY
    bounds = F.percentile_approx(
        approx_value, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    group_bounds = rows.groupBy(*keys).agg(
        F.count("*").alias("group_size"),
        bounds[0].alias("_low"),
        bounds[1].alias("_high"),
    )
    rows = rows.drop("group_size")
    # Rows below the lower bound are grouped under a null value, which sorts first.
    value_counts = (
        lookup_join(rows, group_bounds, keys)
        .filter(approx_value <= F.col("_high"))
        .groupBy(
            *keys,
            "group_size",
            F.when(approx_value >= F.col("_low"), value).alias("_value"),
        )
        .count()
    )
    medians = (
        value_counts.withColumn(
            "_reached", F.sum("count").over(Window.partitionBy(*keys).orderBy("_value"))
        )
        .filter(2 * F.col("_reached") >= F.col("group_size"))
        .groupBy(*keys, "group_size")
        .agg(F.min("_value").alias(name))
    )
    return lookup_join(rows, medians, keys)

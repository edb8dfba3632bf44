"""Ordered window operations that avoid processing a key's entire time series in one task.

Each series is partitioned into time slices. A window runs within each slice, and one summary row per
slice carries a value across the slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, period_index
from fluewatch.plans.joins import ROWS_PER_TASK_SETTING, get_size_limit
from fluewatch.plans.lineage import checkpoint


def count_by_key_and_hour(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    return (
        df.dropna(subset=[key_col, time_col])
        .groupBy(key_col, period_index(time_col, SECONDS_PER_HOUR).alias("hour"))
        .count()
    )


def choose_slice_seconds(counts: DataFrame) -> int:
    """Choose a slice length in seconds, a divisor of an hour, at which the largest `count_by_key_and_hour` group fits a task."""
    max_count = counts.agg(F.max("count")).first()[0] or 1
    max_seconds = (
        SECONDS_PER_HOUR * get_size_limit(counts, ROWS_PER_TASK_SETTING) // max_count
    )
    return max(
        (
            seconds
            for seconds in range(1, min(max_seconds, SECONDS_PER_HOUR) + 1)
            if SECONDS_PER_HOUR % seconds == 0
        ),
        default=1,
    )


def add_preceding_value(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    time_micros: Column,
    slice_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add `output_col` with the last non-null `value` among the preceding rows, or null if there is none.

    Rows are partitioned by the non-null `keys` and ordered by `time_micros`, a time in microseconds that
    must be unique per key. Negate it to get the next value instead.
    """
    sliced = df.withColumn(
        "_slice", F.floor(time_micros / (slice_seconds * MICROS_PER_SECOND))
    )
    value_time = F.when(value.isNotNull(), time_micros)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    preceding_rows_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(time_micros)
        .rowsBetween(*preceding_frame)
    )
    carried_forward = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max_by(value, value_time).alias("_last"))
        .select(
            *keys,
            "_slice",
            F.last("_last", ignorenulls=True)
            .over(preceding_slices_window)
            .alias("_handed_on")
        )
    )
    return (
        sliced.withColumn(
            output_col, F.last(value, ignorenulls=True).over(preceding_rows_window)
        )
        .join(carried_forward, [*keys, "_slice"])
        .withColumn(output_col, F.coalesce(output_col, "_handed_on"))
        .drop("_slice", "_handed_on")
    )


def add_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add `output_col` with the cumulative sum of `amount` through the current row, partitioned by the non-null `keys`.

    The slices here come from range partitioning, so any `order` works as long as it has no ties.
    """
    sliced = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_offset = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("_total")
    slice_totals = sliced.groupBy(*keys, "_slice").agg(F.sum(amount).alias("_total"))
    slice_running_total = F.sum(amount).over(
        Window.partitionBy(*keys, "_slice").orderBy(*order)
    )
    joined = sliced.join(
        slice_totals.withColumn("_before", slice_offset), [*keys, "_slice"]
    )
    return joined.select(
        *df.columns, (F.col("_before") + slice_running_total).alias(output_col)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_age_seconds: int,
    slice_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add to each left row the `value_col` of the latest right row at or before its `time_col`.

    The value is null if the right row is more than `max_age_seconds` older. Timestamp ties on the right
    resolve to the maximum value. The age limit bounds the later slices in which a value can match, so each
    slice's last value is replicated into those and the left side is scanned only once.
    """
    time_slice = period_index(time_col, slice_seconds)
    deduped_right = (
        right.groupBy(*join_keys, time_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_slice", time_slice)
    )
    max_age_slices = max(-(-max_age_seconds // slice_seconds), 1)
    carried_forward = (
        deduped_right.groupBy(*join_keys, "_slice")
        .agg(
            F.max_by(value_col, time_col).alias(value_col),
            F.max(time_col).alias(time_col),
        )
        .withColumn(
            "_slice",
            F.explode(
                F.sequence(F.col("_slice") + 1, F.col("_slice") + max_age_slices)
            ),
        )
    )
    combined = left.withColumns(
        {"_slice": time_slice, "_is_left": F.lit(True)}
    ).unionByName(
        deduped_right.unionByName(carried_forward).withColumns(
            {"_offered_at": F.col(time_col), "_is_left": F.lit(False)}
        ),
        allowMissingColumns=True,
    )
    as_of_window = (
        Window.partitionBy(*join_keys, "_slice")
        .orderBy(time_col, "_is_left")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    age_micros = F.unix_micros(time_col) - F.unix_micros(
        F.max("_offered_at").over(as_of_window)
    )
    latest_value = F.when(
        age_micros <= max_age_seconds * MICROS_PER_SECOND,
        F.last(value_col, ignorenulls=True).over(as_of_window),
    )
    return (
        combined.withColumn(value_col, latest_value)
        .filter("_is_left")
        .select(*left.columns, value_col)
    )

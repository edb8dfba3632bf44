"""Range queries over readings, with separate time ranges for each sensor.

A request is a row of `signal_no`, `range_start` and `range_stop`. It matches the readings of exactly that
sensor in [range_start, range_stop). A request containing a null matches nothing.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fluewatch.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND, period_index
from fluewatch.plans.joins import lookup_join
from fluewatch.plans.skipping import (
    EXACT_TERMS,
    SHARED_TERMS,
    build_search_tree_predicate,
)

REQUEST_COLUMNS = ("signal_no", "range_start", "range_stop")


def clip_requests(requests: DataFrame, earliest: Column, latest: Column) -> DataFrame:
    """Keep the requests that overlap a table's time span, adding the overlap's inclusive bounds `first` and `last`."""
    last = F.timestamp_micros(F.unix_micros(F.least("range_stop", latest)) - 1)
    overlaps = requests.dropna().withColumns(
        {"first": F.greatest("range_start", earliest), "last": last}
    )
    return overlaps.filter(F.col("first") <= F.col("last"))


def _explode_periods(seconds: int) -> Column:
    return F.explode(
        F.sequence(period_index("first", seconds), period_index("last", seconds))
    )


def get_requested_dates(clipped_requests: DataFrame) -> list[str]:
    """Return the UTC dates that overlap any request from `clip_requests`."""
    days = clipped_requests.select(
        _explode_periods(SECONDS_PER_DAY).alias("day")
    ).distinct()
    return [
        day
        for (day,) in days.select(
            F.date_from_unix_date(F.col("day").cast("int")).cast("string")
        ).collect()
    ]


def join_readings_to_ranges(
    readings: DataFrame, clipped_requests: DataFrame
) -> DataFrame:
    """Range join readings to the output of `clip_requests`, returning one row per match, request columns first.

    The requests are pushed down to the scan as sensor and time range predicates to skip row groups and pages.
    The remaining rows are joined on sensor and time slice. A slice is as long as the mean request, so a request
    spans about two slices, and a high-volume sensor's readings are compared only with nearby requests.
    """
    boxes = _compute_bounding_boxes(clipped_requests)
    slice_seconds = (
        int(
            sum(box.seconds for box in boxes)
            / max(sum(box.n_requests for box in boxes), 1)
        )
        + 1
    )
    candidates = readings.filter(
        build_search_tree_predicate(
            F.col("signal_no"), [(box.lowest, _is_inside_box(box)) for box in boxes]
        )
    )
    slices = clipped_requests.select(
        *REQUEST_COLUMNS, _explode_periods(slice_seconds).alias("_slice")
    )
    joined = lookup_join(
        candidates.withColumn("_slice", period_index("ts", slice_seconds)),
        slices,
        ["signal_no", "_slice"],
    )
    in_range = (F.col("ts") >= F.col("range_start")) & (
        F.col("ts") < F.col("range_stop")
    )
    return joined.filter(in_range).select(
        *REQUEST_COLUMNS, *readings.drop("signal_no").columns
    )


def add_unmatched_requests(matches: DataFrame, requests: DataFrame) -> DataFrame:
    """Append a row with null reading columns for each request that matched no readings."""
    unmatched = requests.join(
        matches.select(*REQUEST_COLUMNS).distinct(), list(REQUEST_COLUMNS), "left_anti"
    )
    return matches.unionByName(unmatched, allowMissingColumns=True)


def _compute_bounding_boxes(clipped_requests: DataFrame) -> list[Row]:
    """Return bounding boxes in sensor order, merging adjacent sensors only if there are too many for a predicate each."""
    first = F.unix_micros("first")
    last = F.unix_micros("last")
    sensor_bounds = clipped_requests.groupBy("signal_no").agg(
        F.min(first).alias("first"),
        F.max(last).alias("last"),
        F.sum((last - first) / MICROS_PER_SECOND).alias("seconds"),
        F.count("*").alias("n_requests"),
    )
    boxes = sensor_bounds.selectExpr(
        "signal_no AS lowest", "signal_no AS highest", "*"
    ).take(EXACT_TERMS + 1)
    if len(boxes) > EXACT_TERMS:
        by_partition = sensor_bounds.repartitionByRange(
            SHARED_TERMS, "signal_no"
        ).groupBy(F.spark_partition_id())
        boxes = by_partition.agg(
            F.min("signal_no").alias("lowest"),
            F.max("signal_no").alias("highest"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in ("seconds", "n_requests")),
        ).collect()
    return sorted(boxes, key=lambda box: box.lowest)


def _is_inside_box(box: Row) -> Column:
    sensor = F.col("signal_no")
    # Bloom filters only apply to equality predicates.
    matches_sensor = (
        sensor == box.lowest
        if box.lowest == box.highest
        else sensor.between(box.lowest, box.highest)
    )
    return matches_sensor & F.col("ts").between(
        *(F.timestamp_micros(F.lit(bound)) for bound in (box.first, box.last))
    )

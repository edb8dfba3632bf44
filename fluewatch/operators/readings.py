"""Operations on individual readings: decoding, validation, filtering, tagging and deduplication."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions import row_keys
from fluewatch.functions.clock import (
    DEFAULT_CLOCK,
    SECONDS_PER_HOUR,
    ReportClock,
    floor_time,
    utc_hour,
    in_time_range,
)
from fluewatch.functions.labels import first_matching_label
from fluewatch.functions.row_keys import SECONDS_SUFFIX, TimeSuffix
from fluewatch.functions.values import is_valid_value, parse_reading_value
from fluewatch.plans.joins import lookup_join
from fluewatch.plans.ordering import count_by_key_and_hour, choose_slice_seconds


def has_key() -> Column:
    """Check whether a reading has both a sensor ID and a timestamp."""
    return F.col("signal_no").isNotNull() & F.col("ts").isNotNull()


def is_valid() -> Column:
    return has_key() & is_valid_value(F.col("val"))


def is_late(grace_seconds: int = 0, clock: ReportClock = DEFAULT_CLOCK) -> Column:
    """Check whether a reading arrived at or after the deadline for the hour in which it was measured."""
    return F.col("stored_at") >= clock.deadline("ts", grace_seconds)


def add_parsed_value(readings: DataFrame) -> DataFrame:
    return readings.withColumn("value", parse_reading_value(F.col("val")))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a sensor ID, a timestamp and a numeric `val`, parsed into `value`."""
    return add_parsed_value(readings.filter(is_valid()))


def add_validation_status(readings: DataFrame) -> DataFrame:
    """Add a `status` column holding "valid" or the first failed validation check."""
    error_conditions = {
        "no_signal": F.col("signal_no").isNull(),
        "no_time": F.col("ts").isNull(),
        "no_value": F.col("val").isNull(),
        "not_numeric": ~is_valid_value(F.col("val")),
    }
    return readings.withColumn(
        "status", first_matching_label(error_conditions, otherwise="valid")
    )


def filter_invalid_readings(readings: DataFrame) -> DataFrame:
    return add_validation_status(readings.filter(~is_valid()))


def _build_decoded_columns(suffix: TimeSuffix) -> dict[str, Column]:
    key = F.col("row_key")
    return {
        "signal_no": row_keys.key_signal(key, suffix),
        "ts": row_keys.key_time(key, suffix),
        "val": row_keys.try_decode_utf8(row_keys.get_value_cell()),
    }


def decode_cells(
    raw_cells: DataFrame, suffix: TimeSuffix = SECONDS_SUFFIX
) -> DataFrame:
    """Add `signal_no`, `ts`, `val` and `status` to every row of the key-value store's export."""
    is_valid_key = F.col("_good_key")
    error_conditions = {
        "bad_key": ~is_valid_key,
        "no_cell": row_keys.get_value_cell().isNull(),
        "bad_cell": F.col("val").isNull(),
    }
    return (
        raw_cells.withColumn(
            "_good_key",
            row_keys.is_valid_row_key(F.col("row_key"), suffix).eqNullSafe(True),
        )
        .withColumns(
            {
                name: F.when(is_valid_key, column)
                for name, column in _build_decoded_columns(suffix).items()
            }
        )
        .withColumn("status", first_matching_label(error_conditions, otherwise="ok"))
        .drop("_good_key")
    )


def decode_exported_readings(
    raw_cells: DataFrame, suffix: TimeSuffix = SECONDS_SUFFIX
) -> DataFrame:
    """Decode exported rows with a valid row key into (signal_no, ts, val). An invalid cell yields a null `val`."""
    valid_rows = raw_cells.filter(row_keys.is_valid_row_key(F.col("row_key"), suffix))
    return valid_rows.select(
        *(column.alias(name) for name, column in _build_decoded_columns(suffix).items())
    )


def filter_cells_by_time(
    raw_cells: DataFrame,
    start: datetime | None,
    stop: datetime | None,
    suffix: TimeSuffix = SECONDS_SUFFIX,
) -> DataFrame:
    """Keep exported rows whose row key's time suffix is in range. This is cheaper than validating the key."""
    timestamped = raw_cells.withColumn(
        "ts", row_keys.key_time(F.col("row_key"), suffix)
    )
    return timestamped.filter(in_time_range("ts", start, stop)).drop("ts")


def deduplicate_by_row_key(
    readings: DataFrame, suffix: TimeSuffix = SECONDS_SUFFIX
) -> DataFrame:
    """Deduplicate the feed to (row_key, val, n_versions), keeping the latest version as the key-value store would."""
    versions = build_row_key_versions(readings, suffix).groupBy("row_key")
    return versions.agg(
        F.max(F.struct("stored_at", "val"))["val"].alias("val"),
        F.count("*").alias("n_versions"),
    )


def build_row_key_versions(
    readings: DataFrame, suffix: TimeSuffix = SECONDS_SUFFIX
) -> DataFrame:
    """Return (row_key, stored_at, val) for each feed row that can be encoded for the key-value store."""
    encodable = readings.filter(
        has_key() & row_keys.is_encodable("ts", suffix) & F.col("val").isNotNull()
    )
    return encodable.select(
        row_keys.encode_key("signal_no", "ts", suffix).alias("row_key"),
        "stored_at",
        "val",
    )


def build_cell_map(val: Column) -> Column:
    return F.create_map(F.lit(row_keys.VALUE_CELL), val.cast("binary"))


def encode_cells(deduplicated: DataFrame) -> DataFrame:
    """Encode the output of `deduplicate_by_row_key` in the store's binary export format."""
    return deduplicated.select(
        F.col("row_key").cast("binary").alias("row_key"),
        build_cell_map(F.col("val")).alias("cells"),
    )


def union_sources(**sources: DataFrame) -> DataFrame:
    """Union all sources, labelling each row in a `source` column. Missing columns are filled with null."""
    labelled = [
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def range_scan(
    readings: DataFrame, signals: DataFrame, start: datetime, stop: datetime
) -> DataFrame:
    """Return the readings of the given signals in [start, stop), using a single scan."""
    in_range = readings.filter(in_time_range("ts", start, stop))
    return lookup_join(
        in_range, signals.select("signal_no").distinct(), ["signal_no"], "left_semi"
    )


def tag_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join readings, including those with invalid values, to every matching row in `sensors`."""
    return _join_sensor_tags(readings.filter(has_key()), sensors)


def tag_valid_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Like `tag_readings`, but keep only readings with a valid value."""
    return _join_sensor_tags(readings.filter(is_valid()), sensors)


def _join_sensor_tags(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    return select_tagged_columns(
        lookup_join(readings.select("signal_no", "ts", "val"), sensors, ["signal_no"]),
        sensors,
    )


def select_tagged_columns(joined: DataFrame, sensors: DataFrame) -> DataFrame:
    """Select the output columns of `tag_readings` from readings already joined to `sensors`."""
    return add_parsed_value(joined).select(
        "signal_no", "ts", "value", *sensors.drop("signal_no").columns
    )


def deduplicate_per_second(readings: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Keep the last reading to arrive for each sensor and whole second, breaking ties by the greatest `val` string.

    Rows with a null `stored_at`, such as those from the store's export, have the lowest priority. With `in_ranges`,
    the deduplication shuffle also range-partitions the output by hour, sensor and timestamp.
    """
    key = ["signal_no", "ts"]
    versions = readings.filter(has_key()).withColumn(
        "ts", F.timestamp_seconds(F.unix_seconds("ts"))
    )
    if in_ranges:
        key = ["hour_start", *key]
        versions = versions.withColumn("hour_start", utc_hour("ts")).repartitionByRange(
            *key
        )
    return (
        versions.groupBy(*key)
        .agg(
            F.max(F.struct("stored_at", "val")).alias("latest"),
            F.count("*").alias("n_versions"),
        )
        .select("signal_no", "ts", "latest.val", "latest.stored_at", "n_versions")
    )


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each reading in `after` with the `action` taken when feed rows were merged into the export.

    Only readings in hours covered by the export are shuffled for the join.
    """
    original = before.select("signal_no", "ts", F.struct("val").alias("original"))
    actions = {
        "kept": F.col("stored_at").isNull(),
        "inserted": F.col("original").isNull(),
        "unchanged": F.col("val").eqNullSafe(F.col("original.val")),
    }
    action = first_matching_label(actions, otherwise="updated").alias("action")
    # Small enough to broadcast: one row per calendar hour.
    hours = F.broadcast(before.select(utc_hour("ts").alias("exported_hour")).distinct())
    is_covered = utc_hour("ts") == F.col("exported_hour")
    joined = after.join(hours, is_covered, "left_semi").join(
        original, ["signal_no", "ts"], "left"
    )
    all_readings = joined.unionByName(
        after.join(hours, is_covered, "left_anti"), allowMissingColumns=True
    )
    return all_readings.select("signal_no", "ts", "val", action)


def build_sliced_samples(readings: DataFrame) -> DataFrame:
    """Keep the last valid `value` to arrive for each sensor and timestamp, breaking ties by the greatest value.

    `slice` is the start of a time bucket within the hour, short enough for one task to sort a sensor's samples.
    """
    slice_seconds = choose_slice_seconds(
        count_by_key_and_hour(readings, "signal_no", "ts")
    )
    values = filter_valid_readings(readings).withColumn(
        "slice", floor_time("ts", slice_seconds)
    )
    if slice_seconds == SECONDS_PER_HOUR:
        # No sensor is a hot key, even counting duplicates, so deduplication and the later sort can share one shuffle.
        values = values.repartition("signal_no", "slice")
    return values.groupBy("signal_no", "slice", "ts").agg(
        F.max(F.struct("stored_at", "value"))["value"].alias("value")
    )

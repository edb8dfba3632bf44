"""Streaming monitoring jobs: sliding means, limit alerts and gas cleaning inlet/outlet pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    SECONDS_PER_DAY,
    DEFAULT_CLOCK,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    period_index,
    add_seconds,
)
from fluewatch.functions.values import safe_mean
from fluewatch.operators.catalog import filter_linked_sensors, get_pollutant_sensors
from fluewatch.operators.compliance import (
    get_gas_cleaning_sensors,
    update_alert_states,
    compute_hourly_limits,
)
from fluewatch.operators.hourly import compute_device_means
from fluewatch.operators.readings import has_key
from fluewatch.plans.joins import ROWS_PER_TASK_SETTING, lookup_join, get_size_limit
from fluewatch.plans.lineage import cached
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, partition_by_day
from fluewatch.streaming.arrivals import (
    BatchProgress,
    finalize_overlapping_periods,
    process_batch_totals,
)
from fluewatch.streaming.feed import ReadingsFeed
from fluewatch.streaming.reports import finalize_hours

_SERIES_HOUR_FIELDS = (
    "customer_id bigint, device_no string, metric string, hour_start timestamp"
)
_DEVICE_METRIC_KEYS = ["device_no", "metric"]

ALERT_STATES = Table(
    "alert_states", f"{_SERIES_HOUR_FIELDS}, streak int, is_open boolean"
)
ALERT_LOG = Table(
    "alert_log",
    f"{_SERIES_HOUR_FIELDS}, event string, mean_value double",
    partition_by_day("hour_start"),
)
SLIDING_MEANS = Table(
    "sliding_means",
    "window_start timestamp, device_no string, metric string, n_readings bigint, mean_value double, max_value double",
    partition_by_day("window_start"),
)
INLET_OUTLET_PAIRS = Table(
    "inlet_outlet_pairs",
    "device_no string, metric string, inlet_signal string, inlet_ts timestamp, inlet_value decimal(24,6), "
    "outlet_signal string, outlet_ts timestamp, outlet_value decimal(24,6)",
    partition_by_day("inlet_ts"),
)
PAIRING_BUFFER = Table(
    "awaiting_partners",
    "device_no string, metric string, is_inlet boolean, signal_no string, ts timestamp, value decimal(24,6), "
    "n_rows bigint",
)


def _is_valid_reading() -> Column:
    return has_key() & F.col("value").isNotNull()


def track_sliding_means(
    feed: ReadingsFeed,
    store: TableStore,
    window_seconds: int = SECONDS_PER_HOUR,
    slide_seconds: int = 15 * SECONDS_PER_MINUTE,
    grace_seconds: int = 10 * SECONDS_PER_MINUTE,
) -> None:
    """Append each device's mean and peak concentration per sliding window, at the window's deadline.

    Readings are shuffled once, by series and day, before being exploded into their windows. If a series has
    too many rows for one task, the batch's windows are partially aggregated before the shuffle instead.
    """

    def assign_windows(readings: DataFrame) -> DataFrame:
        latest_start = floor_time("ts", slide_seconds)
        starts = F.array(
            *(
                add_seconds(latest_start, -offset)
                for offset in range(0, window_seconds, slide_seconds)
            )
        )
        end = add_seconds("period_start", window_seconds)
        windows = readings.withColumn(
            "period_start", F.explode_outer(F.when(_is_valid_reading(), starts))
        )
        return windows.withColumn(
            "deadline", F.when(F.col("ts") < end, add_seconds(end, grace_seconds))
        )

    def append_means(
        readings: DataFrame,
        is_closing: Column,
        prior_totals: DataFrame,
        progress: BatchProgress,
    ) -> None:
        sensors = (
            filter_linked_sensors(get_pollutant_sensors(feed.inputs.catalog()))
            .select("signal_no", *_DEVICE_METRIC_KEYS)
            .distinct()
        )
        valid = readings.filter(_is_valid_reading()).drop("val")
        buffered = prior_totals.select(
            "signal_no",
            F.struct("period_start", "n_valid", "value_sum", "max_value").alias("kept"),
        )
        enriched = lookup_join(
            valid.unionByName(buffered, allowMissingColumns=True),
            sensors,
            ["signal_no"],
        )
        bounds = (
            F.coalesce("kept.period_start", add_seconds("ts", -offset))
            for offset in (window_seconds, 0)
        )
        by_day = enriched.withColumn(
            "day",
            F.explode(
                F.sequence(*(period_index(bound, SECONDS_PER_DAY) for bound in bounds))
            ),
        )
        if not _has_skewed_day(valid, sensors):
            by_day = by_day.repartition("day", *_DEVICE_METRIC_KEYS)
        n_valid = F.sum(F.coalesce("kept.n_valid", F.lit(1)))
        means = (
            assign_windows(by_day)
            .withColumn(
                "window_start",
                F.coalesce(
                    "kept.period_start", F.when(is_closing, F.col("period_start"))
                ),
            )
            .filter(period_index("window_start", SECONDS_PER_DAY) == F.col("day"))
            .groupBy("day", *_DEVICE_METRIC_KEYS, "window_start")
            .agg(
                n_valid.alias("n_readings"),
                safe_mean(F.sum(F.coalesce("kept.value_sum", "value")), n_valid).alias(
                    "mean_value"
                ),
                F.max(F.coalesce("kept.max_value", "value"))
                .cast("double")
                .alias("max_value"),
            )
        )
        store.commit(
            SLIDING_MEANS.append(means).in_place(),
            *progress.writes,
            progress=progress.notes,
        )

    finalize_overlapping_periods(
        feed, store, "sliding_means", assign_windows, append_means
    )


def _has_skewed_day(readings: DataFrame, sensors: DataFrame) -> bool:
    by_sensor = readings.groupBy(
        "signal_no", period_index("ts", SECONDS_PER_DAY).alias("day")
    ).count()
    counts = (
        by_sensor.join(sensors, "signal_no")
        .groupBy("day", *_DEVICE_METRIC_KEYS)
        .agg(F.sum("count").alias("count"))
    )
    return not counts.filter(
        F.col("count") > get_size_limit(readings, ROWS_PER_TASK_SETTING)
    ).isEmpty()


def raise_limit_alerts(
    feed: ReadingsFeed,
    store: TableStore,
    grace_seconds: int = 0,
    hours_to_raise: int = 3,
) -> None:
    """Log an alert when a series stays above its limit for `hours_to_raise` hours, and clear it on recovery.

    The log and the state (one row per series) are committed atomically, so each event is written exactly once.
    """

    def update_alerts(totals: DataFrame, progress: BatchProgress) -> None:
        catalog = feed.inputs.catalog()
        means = compute_device_means(
            totals, filter_linked_sensors(get_pollutant_sensors(catalog))
        )
        limits = compute_hourly_limits(feed.inputs.emission_limits(), catalog.codes)
        with cached(
            update_alert_states(store.read(ALERT_STATES), means, limits, hours_to_raise)
        ) as timeline:
            events_write = ALERT_LOG.append(timeline.filter(F.col("event").isNotNull()))
            states_write = ALERT_STATES.overwrite(timeline.filter("is_last"))
            store.commit(
                events_write, states_write, *progress.writes, progress=progress.notes
            )

    finalize_hours(
        feed, store, "limit_alerts", DEFAULT_CLOCK, grace_seconds, update_alerts
    )


def pair_inlets_with_outlets(
    feed: ReadingsFeed,
    store: TableStore,
    within_seconds: int = 5 * SECONDS_PER_MINUTE,
    max_delay_seconds: int = SECONDS_PER_HOUR,
) -> None:
    """Append inlet/outlet pairs of the same device and metric where the outlet follows within `within_seconds`.

    A reading is buffered only while a match that is at most `max_delay_seconds` late can still arrive.
    """

    def enrich_readings(readings: DataFrame) -> DataFrame:
        sensors = (
            get_gas_cleaning_sensors(feed.inputs.catalog())
            .select("signal_no", *_DEVICE_METRIC_KEYS, "is_inlet")
            .distinct()
        )
        pairable_keys = (
            sensors.groupBy(*_DEVICE_METRIC_KEYS)
            .agg(F.count_distinct("is_inlet").alias("sides"))
            .filter("sides = 2")
        )
        enriched = lookup_join(
            readings,
            sensors.join(pairable_keys, _DEVICE_METRIC_KEYS, "left_semi"),
            ["signal_no"],
            "left",
        )
        late_cutoff = F.timestamp_micros(
            F.unix_micros("ts") + max_delay_seconds * MICROS_PER_SECOND + 1
        )
        deadline = F.when(
            F.col("is_inlet").isNotNull() & _is_valid_reading(), late_cutoff
        )
        return enriched.withColumns({"period_start": F.col("ts"), "deadline": deadline})

    def append_pairs(
        batch_totals: DataFrame, now: Column, progress: BatchProgress
    ) -> None:
        new_samples = batch_totals.withColumnRenamed("period_start", "ts").select(
            *PAIRING_BUFFER.columns, F.lit(True)
        )
        samples = (
            store.read(PAIRING_BUFFER)
            .withColumn("is_new", F.lit(False))
            .union(new_samples)
        )
        retention_seconds = (
            max_delay_seconds + F.col("is_inlet").cast("int") * within_seconds
        )
        buffer_write = PAIRING_BUFFER.overwrite(
            samples.filter(add_seconds("ts", retention_seconds) >= now)
        )
        pairs_write = INLET_OUTLET_PAIRS.append(
            _join_new_pairs(samples, within_seconds)
        )
        store.commit(
            pairs_write, buffer_write, *progress.writes, progress=progress.notes
        )
        store.discard_own_superseded(PAIRING_BUFFER)

    process_batch_totals(
        feed,
        store,
        "inlet_outlet_pairs",
        enrich_readings,
        append_pairs,
        detail=[*_DEVICE_METRIC_KEYS, "is_inlet", "value"],
    )


def _join_new_pairs(samples: DataFrame, within_seconds: int) -> DataFrame:
    """Range-join inlets to outlets, keeping the pairs in which at least one side is new.

    The join key includes a time bucket as wide as the match interval, to reduce skew from high-frequency sensors.
    """
    time_bucket = period_index("ts", within_seconds)

    def select_join_side(prefix: str, df: DataFrame, bucket: Column) -> DataFrame:
        suffixes = {
            "signal_no": "signal",
            "ts": "ts",
            "value": "value",
            "n_rows": "copies",
            "is_new": "is_new",
        }
        return df.select(
            *_DEVICE_METRIC_KEYS,
            bucket.alias("slice"),
            *(F.col(c).alias(f"{prefix}_{suffix}") for c, suffix in suffixes.items()),
        )

    inlets = select_join_side(
        "inlet",
        samples.filter("is_inlet"),
        F.explode(F.array(time_bucket, time_bucket + 1)),
    )
    return (
        inlets.join(
            select_join_side("outlet", samples.filter("NOT is_inlet"), time_bucket),
            [*_DEVICE_METRIC_KEYS, "slice"],
        )
        .filter("(inlet_is_new OR outlet_is_new) AND outlet_ts >= inlet_ts")
        .filter(F.col("outlet_ts") < add_seconds("inlet_ts", within_seconds))
        .withColumn(
            "copy",
            F.explode(
                F.sequence(F.lit(1), F.col("inlet_copies") * F.col("outlet_copies"))
            ),
        )
    )

"""Suggest a device for each unlinked sensor.

Plants name both sensors and devices after their production unit, and all sensors of a unit track
its load. A device is therefore a likely match if the names share a prefix (stem) and the readings correlate.

Every unlinked sensor is scored against every device that has a metric sensor of the same customer. Each customer's
sensors and devices are hash-partitioned into blocks, and each pair of blocks emits only the top two devices per
sensor. Task size is thus independent of customer size, and the full cross product is never stored or shuffled.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.values import safe_mean
from fluewatch.models import kernels
from fluewatch.operators.catalog import (
    Catalog,
    deduplicate_links,
    get_metric_signals,
    get_registered_devices,
)
from fluewatch.plans.joins import lookup_join
from fluewatch.plans.lineage import checkpoint, written

_SENSOR_KEY = ["signal_no", "customer_id", "metric"]
# Shorter common prefixes, such as a bare unit number, are uninformative.
_MIN_STEM_LENGTH = 3
_SENSORS_PER_BLOCK = 256


def suggest_links(
    totals: DataFrame,
    catalog: Catalog,
    min_hours: int = 12,
    devices_per_block: int = 256,
) -> DataFrame:
    """Return the most likely device for each unlinked metric sensor, or null if no device scores above 0.

    `score` gives equal weight to a shared `name_stem` and to the `correlation` over at least `min_hours`.
    `margin` is the score gap to the second-best device; a value near 0 means the match is ambiguous.
    `devices_per_block` is the approximate block size. It affects task memory but not the result.
    """
    links = deduplicate_links(catalog.links)
    signals = get_metric_signals(catalog.signals, catalog.codes).dropna(
        subset=["signal_no", "customer_id"]
    )
    signals = signals.select(*_SENSOR_KEY, "signal_name").distinct()
    unlinked = checkpoint(
        signals.join(links.select("signal_no").distinct(), "signal_no", "left_anti")
    )
    device_stems = checkpoint(
        _extract_device_stems(
            signals.join(links, "signal_no"), get_registered_devices(catalog)
        )
    )
    sensor_stems = _extract_sensor_stems(unlinked, device_stems)

    ranks = written(_rank_hourly_means(totals))
    sensor_series = ranks.join(unlinked, "signal_no", "left_semi")
    device_series = (
        ranks.join(links, "signal_no")
        .groupBy("device_no", "hour_start")
        .agg(F.avg("rank").cast("long").alias("rank"))
    )

    sensors = written(_attach_series(sensor_stems, sensor_series, "signal_no"))
    devices = written(_attach_series(device_stems, device_series, "device_no"))
    best_matches = _select_best_match_per_sensor(
        _select_top_matches_per_block(
            _replicate_into_blocks(sensors, devices, devices_per_block), min_hours
        )
    )
    return (
        unlinked.select(*_SENSOR_KEY).distinct().join(best_matches, _SENSOR_KEY, "left")
    )


def _extract_device_stems(linked_signals: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the common prefix of the device name and each sensor name, plus an empty stem, per customer and device."""
    char_matches = F.zip_with(
        F.split("signal_name", ""),
        F.split("device_name", ""),
        lambda a, b: a.eqNullSafe(b),
    )
    first_mismatch = F.array_position(F.array_append(char_matches, False), False)
    stem = F.left(F.col("signal_name"), (first_mismatch - 1).cast("int"))
    return (
        linked_signals.join(
            devices.select("device_no", "device_name"), "device_no", "left"
        )
        .select(
            "customer_id",
            "device_no",
            F.explode(F.array(stem, F.lit(""))).alias("stem"),
        )
        .where((F.col("stem") == "") | (F.length("stem") >= _MIN_STEM_LENGTH))
        .distinct()
    )


def _extract_sensor_stems(unlinked: DataFrame, device_stems: DataFrame) -> DataFrame:
    """Return the prefixes of each sensor's name at every distinct device stem length."""
    lengths = device_stems.agg(F.collect_set(F.length("stem"))).scalar()
    exploded = unlinked.withColumn("lengths", lengths).withColumn(
        "length", F.explode("lengths")
    )
    stem = F.left(F.coalesce("signal_name", F.lit("")), F.col("length"))
    return exploded.select(*_SENSOR_KEY, stem.alias("stem")).distinct()


def _rank_hourly_means(totals: DataFrame) -> DataFrame:
    """Rank each sensor's hourly means from -1000 to 1000 to make metrics comparable and limit the effect of spikes."""
    window = Window.partitionBy("signal_no").orderBy(
        safe_mean(F.col("value_sum"), F.col("n_valid"))
    )
    rank = 1000 * (F.percent_rank().over(window) + F.cume_dist().over(window) - 1)
    return totals.where(F.col("n_valid") > 0).select(
        "signal_no", "hour_start", rank.cast("long").alias("rank")
    )


def _attach_series(entity_stems: DataFrame, series: DataFrame, key: str) -> DataFrame:
    """Return one row per sensor or device with its `stems`, plus `hours` and `ranks` (null without readings)."""
    stems = F.collect_set(F.nullif("stem", F.lit(""))).alias("stems")
    points = F.collect_list(
        F.struct(F.unix_seconds("hour_start").alias("hour"), "rank")
    ).alias("points")
    arrays = (
        series.groupBy(key)
        .agg(points)
        .selectExpr(key, "points.hour AS hours", "points.rank AS ranks")
    )
    return (
        entity_stems.groupBy(*entity_stems.drop("stem").columns)
        .agg(stems)
        .join(arrays, key, "left")
    )


def _replicate_into_blocks(
    sensors: DataFrame, devices: DataFrame, devices_per_block: int
) -> DataFrame:
    """Replicate rows so each sensor-device pair of a customer shares exactly one (`sensor_block`, `device_block`)."""
    combined = sensors.unionByName(devices, allowMissingColumns=True)
    block_counts = combined.groupBy("customer_id").agg(
        F.ceil(F.count("signal_no") / _SENSORS_PER_BLOCK).alias("sensor_blocks"),
        F.ceil(F.count("device_no") / devices_per_block).alias("device_blocks"),
    )
    blocks = lookup_join(
        combined,
        block_counts.where("sensor_blocks > 0 AND device_blocks > 0"),
        ["customer_id"],
    )
    for block_col, key in (
        ("sensor_block", "signal_no"),
        ("device_block", "device_no"),
    ):
        n_blocks = F.col(f"{block_col}s")
        hashed_id = F.array(F.pmod(F.xxhash64(key), n_blocks))
        all_ids = F.sequence(F.lit(0).cast("long"), n_blocks - 1)
        blocks = blocks.withColumn(
            block_col,
            F.explode(F.when(F.col(key).isNull(), all_ids).otherwise(hashed_id)),
        )
    return blocks.drop("sensor_blocks", "device_blocks")


def _select_top_matches_per_block(blocks: DataFrame, min_hours: int) -> DataFrame:
    """Return each sensor's top two devices per block. These always include its global top two."""
    dtypes = {
        "signal_no": "string",
        "metric": "string",
        "device_no": "string",
        "name_stem": "string",
    }
    dtypes |= {"correlation": "double", "score": "double"}
    arrow_schema = pa.schema({"customer_id": "int64", **dtypes})

    def match_block(block: pa.Table) -> pa.Table:
        is_device = block["device_no"].is_valid().to_numpy()
        sensors = block.filter(~is_device)
        devices = block.filter(is_device).sort_by("device_no")
        stems = kernels.find_shared_stems(
            sensors["stems"].to_pylist(), devices["stems"].to_pylist()
        )
        series = (
            list(zip(side["hours"].to_numpy(), side["ranks"].to_numpy()))
            for side in (sensors, devices)
        )
        sensor_idx, device_idx, details = kernels.find_top_two_matches(
            stems, kernels.compute_cross_correlations(*series, min_hours)
        )
        matches = {name: sensors[name].take(sensor_idx) for name in _SENSOR_KEY}
        matches |= {
            name: pa.array(values, dtypes[name], from_pandas=True)
            for name, values in details.items()
        }
        return pa.table(
            {**matches, "device_no": devices["device_no"].take(device_idx)},
            arrow_schema,
        )

    ddl_schema = ", ".join(
        ["customer_id long", *(f"{name} {dtype}" for name, dtype in dtypes.items())]
    )
    return blocks.groupBy("customer_id", "sensor_block", "device_block").applyInArrow(
        match_block, ddl_schema
    )


def _select_best_match_per_sensor(candidates: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_SENSOR_KEY).orderBy(F.desc("score"), "device_no")
    return (
        candidates.withColumn("place", F.row_number().over(window))
        .where(F.col("place") <= 2)
        .withColumn(
            "margin", F.col("score") - F.lead("score", default=0.0).over(window)
        )
        .where(F.col("place") == 1)
        .select(
            *_SENSOR_KEY, "device_no", "name_stem", "correlation", "score", "margin"
        )
    )

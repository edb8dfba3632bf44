"""Bucketed storage that lets readings join a catalog of any size without being shuffled.

Readings are shuffled once, at load time, and bucketed by sensor and a salt column, `lane`. Most sensors only use
salt 0. Skewed sensors get several salt values, and joins replicate their catalog rows once per value.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.jobs.loading import plan_incremental_load
from fluewatch.plans.joins import broadcast_if_small
from fluewatch.plans.lineage import checkpoint
from fluewatch.sources.buckets import BucketedTable
from fluewatch.sources.schemas import INPUT_SCHEMAS
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, partition_by_day

# Keyed by sensor hash, which keeps rows fixed-width and also covers readings with a null ID.
SENSOR_SALT_COUNTS = Table("sensor_lanes", "sensor_hash bigint, n_lanes int")

_BUCKETS = "reading_buckets"
_LOADED = "bucketed_rows"
# Limit each salted key to 1/_SALTS_PER_BUCKET of an average bucket, so a few collisions do not skew a bucket.
_SALTS_PER_BUCKET = 8


def bucketed_readings(store: TableStore, n_buckets: int | None = None) -> BucketedTable:
    """Return this store's table definition. The first load fixes the bucket count, by default one per shuffle partition."""
    stored_n_buckets = store.settings.get(_BUCKETS)
    if stored_n_buckets and n_buckets not in (None, stored_n_buckets):
        raise ValueError(
            f"the readings in {store.root} lie in {stored_n_buckets} buckets"
        )
    return BucketedTable(
        "bucketed_readings",
        f"{INPUT_SCHEMAS['readings']}, lane int",
        partition_by_day("ts"),
        sorted_by=("signal_no", "ts"),
        clustered=True,
        bloom_columns=("signal_no",),
        bucket_columns=("signal_no", "lane"),
        n_buckets=stored_n_buckets
        or n_buckets
        or int(store.spark.conf.get("spark.sql.shuffle.partitions")),
    )


def load_buckets(
    store: TableStore, readings: DataFrame, n_buckets: int | None = None
) -> None:
    """Incrementally load `readings` into the bucketed table. Skewed sensors are detected separately for each load."""
    table = bucketed_readings(store, n_buckets)
    if not (load := plan_incremental_load(store, table, readings, _LOADED)):
        return
    skewed_sensors = _find_skewed_sensors(
        load.rows, _SALTS_PER_BUCKET * table.n_buckets
    )
    salt = F.pmod(
        F.hash(F.spark_partition_id(), "ts", "val", "stored_at"), _salt_count()
    )
    salt_counts = (
        store.read(SENSOR_SALT_COUNTS)
        .union(skewed_sensors)
        .groupBy("sensor_hash")
        .agg(F.max("n_lanes").alias("n_lanes"))
    )
    store.commit(
        table.substitute(
            _with_salt(load.rows, F.broadcast(skewed_sensors), salt), load.dates
        ),
        SENSOR_SALT_COUNTS.overwrite(salt_counts),
        progress=load.progress,
        settings={_BUCKETS: table.n_buckets},
    )


def join_bucketed_readings(
    store: TableStore,
    sensors: DataFrame,
    how: str = "inner",
    days: Iterable[str] | None = None,
) -> DataFrame:
    """Join the stored readings, optionally limited to `days`, to `sensors` on `signal_no` (inner, left, semi or anti).

    Only `sensors` is shuffled. Each task builds a hash table from one bucket of it and streams the readings without sorting.
    """
    exploded_salt = F.explode(F.sequence(F.lit(0), _salt_count() - 1))
    salted_sensors = _with_salt(
        sensors, broadcast_if_small(store.read(SENSOR_SALT_COUNTS)), exploded_salt
    )
    table = bucketed_readings(store)
    return (
        table.read(store, days)
        .join(salted_sensors.hint("shuffle_hash"), list(table.bucket_columns), how)
        .drop("lane")
    )


def _find_skewed_sensors(readings: DataFrame, n_splits: int) -> DataFrame:
    """Return salt counts for sensors with over 1/`n_splits` of the rows. The result has fewer than `n_splits` rows."""
    counts = checkpoint(
        readings.groupBy(F.xxhash64("signal_no").alias("sensor_hash")).count()
    )
    n_salts = F.ceil(
        F.col("count") * n_splits / counts.agg(F.sum("count")).scalar()
    ).cast("int")
    return counts.select("sensor_hash", n_salts.alias("n_lanes")).filter("n_lanes > 1")


def _salt_count() -> Column:
    return F.coalesce("n_lanes", F.lit(1))


def _with_salt(df: DataFrame, salt_counts: DataFrame, lane: Column) -> DataFrame:
    joined = df.join(
        salt_counts, F.xxhash64("signal_no") == F.col("sensor_hash"), "left"
    )
    return joined.select(*df.columns, lane.alias("lane"))

"""Move readings between the key-value store's format, the live feed and a date-partitioned table.

Any number of these loads may run concurrently, even on the same days. Each reading is stored exactly once.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import SECONDS_PER_HOUR, in_time_range
from fluewatch.functions.row_keys import SECONDS_SUFFIX, TimeSuffix
from fluewatch.jobs.races import InsertRequest, insert_if_absent, retry_on_conflict
from fluewatch.operators.keys import resolve_keys
from fluewatch.operators.readings import (
    decode_cells,
    has_key,
    filter_invalid_readings,
    deduplicate_per_second,
    add_validation_status,
)
from fluewatch.plans.lineage import COMPRESSION_OPTIONS, cached, written
from fluewatch.sources.schemas import INPUT_SCHEMAS
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import (
    DATA_SKIPPING_OPTIONS,
    Table,
    partition_by_day,
    filter_day_partitions,
)

_READING_SCHEMA = INPUT_SCHEMAS["readings"]

# One row per key-value store key. `stored_at` is from the feed row kept by deduplication, or null for exported rows.
# Sorted by both hour and sensor: the hourly job reads one hour of all sensors, while a fetch reads many hours of one.
STORED_READINGS = Table(
    "stored_readings",
    _READING_SCHEMA,
    partition_by_day("ts"),
    sorted_by=(f"floor(unix_seconds(ts) / {SECONDS_PER_HOUR})", "signal_no", "ts"),
    clustered=True,
    bloom_columns=("signal_no",),
)
REJECTED_CELLS = Table("rejected_cells", f"{INPUT_SCHEMAS['exceed']}, status string")
UNRESOLVED_CELLS = Table("unresolved_cells", REJECTED_CELLS.schema)
REJECTED_READINGS = Table(
    "rejected_readings",
    f"{_READING_SCHEMA}, status string",
    partition_by_day("stored_at"),
)


def ingest_raw_cells(
    store: TableStore, raw_cells: DataFrame, suffix: TimeSuffix = SECONDS_SUFFIX
) -> DataFrame:
    """Insert an export's new readings and quarantine undecodable rows with their raw bytes.

    The export is read and decoded once. Returns the `decode_cells` output, with `cells` kept only for rejected rows.
    """
    is_rejected = F.col("status").isin("bad_key", "bad_cell")
    decoded = written(
        decode_cells(raw_cells, suffix).withColumn(
            "cells", F.when(is_rejected, F.col("cells"))
        )
    )
    accepted = decoded.filter(has_key()).withColumn(
        "stored_at", F.lit(None).cast("timestamp")
    )
    insert_if_absent(
        store,
        InsertRequest(STORED_READINGS, accepted, ["signal_no", "ts"]),
        InsertRequest(REJECTED_CELLS, decoded.filter(is_rejected), ["row_key"]),
    )
    return decoded


def ingest_with_catalog(
    store: TableStore,
    raw_cells: DataFrame,
    signals: DataFrame,
    suffixes: Sequence[TimeSuffix],
) -> DataFrame:
    """Like `ingest_raw_cells`, for keys that may end in any of the `suffixes`. Returns the `resolve_keys` output.

    A previously unresolved row is removed from quarantine when it is re-ingested with a catalog that resolves it.
    The quarantine table can therefore be passed as the export to reprocess it.

    The initial load skips the shuffle: an export is sorted by key, so each sensor already spans only a few tasks.
    """
    is_ok = F.col("status") == "ok"
    decoded = written(
        resolve_keys(raw_cells, signals, suffixes).withColumn(
            "cells", F.when(~is_ok, F.col("cells"))
        )
    )
    accepted = decoded.filter(is_ok).withColumn(
        "stored_at", F.lit(None).cast("timestamp")
    )

    def ingest() -> None:
        still_unresolved = store.read(UNRESOLVED_CELLS).join(
            decoded, "row_key", "left_anti"
        )
        append_write = STORED_READINGS.append(_exclude_already_stored(store, accepted))
        store.commit(
            (
                append_write
                if store.partitions(STORED_READINGS)
                else append_write.in_place()
            ),
            UNRESOLVED_CELLS.overwrite(
                still_unresolved.union(
                    decoded.filter(~is_ok).select(*still_unresolved.columns)
                )
            ),
        )

    retry_on_conflict(store, ingest)
    return decoded


def _exclude_already_stored(store: TableStore, accepted: DataFrame) -> DataFrame:
    """Skip as many rows per (sensor, timestamp) as are already stored, since each may have one row key per suffix."""
    join_keys = ["signal_no", "ts"]
    stored = store.read_overlap(STORED_READINGS, accepted)
    if not store.partitions(STORED_READINGS):
        return accepted
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("row_key"))
    numbered = accepted.withColumn("number", row_number).join(
        stored.groupBy(*join_keys).count(), join_keys, "left"
    )
    return numbered.filter(F.col("number") > F.coalesce("count", F.lit(0)))


def stored_readings(
    store: TableStore, start: datetime | None = None, stop: datetime | None = None
) -> DataFrame:
    """Read the stored readings in [`start`, `stop`). Other date partitions are pruned before file listing."""
    if not store.has(STORED_READINGS):
        raise FileNotFoundError(f"{store.root} holds no ingested readings")
    days = filter_day_partitions(store.partitions(STORED_READINGS), start, stop)
    return store.read(STORED_READINGS, days).filter(in_time_range("ts", start, stop))


def quarantine_invalid_readings(store: TableStore, readings: DataFrame) -> None:
    """Quarantine invalid readings with their original text and the rejection reason."""
    insert_if_absent(
        store, InsertRequest(REJECTED_READINGS, filter_invalid_readings(readings))
    )


def upsert_feed(store: TableStore, feed: DataFrame) -> None:
    """Upsert feed rows into the stored readings, rewriting only the affected date partitions.

    Stored and new rows are deduplicated by the same rule, so the upsert is idempotent and independent of batch order.
    """

    def merge() -> None:
        keyed = feed.filter(has_key())
        merged = deduplicate_per_second(
            store.read_overlap(STORED_READINGS, keyed).unionByName(keyed),
            in_ranges=True,
        )
        rejected = store.unseen(
            REJECTED_READINGS, add_validation_status(feed.filter(~has_key()))
        )
        store.commit(
            STORED_READINGS.replace(merged).in_place(),
            REJECTED_READINGS.append(rejected),
        )

    with cached(feed):
        retry_on_conflict(store, merge)


def write_sorted_export(
    raw_cells: DataFrame,
    output_dir: str,
    merge_versions: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write cells to a new directory as key-sorted files with non-overlapping key ranges.

    Bulk loads require this order, and `filter_cells` uses it to skip row groups and pages. If the rows are cell
    versions, `merge_versions` groups them by `row_key` into the final cells, reusing the sort's shuffle.
    """
    partitioned_cells = raw_cells.repartitionByRange("row_key")
    sorted_cells = (
        merge_versions(partitioned_cells) if merge_versions else partitioned_cells
    ).sortWithinPartitions("row_key")
    sorted_cells.write.options(**COMPRESSION_OPTIONS, **DATA_SKIPPING_OPTIONS).parquet(
        output_dir
    )

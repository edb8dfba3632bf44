"""Ingestion, validation, range scans, upserts and retention for raw readings."""

from collections.abc import Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluewatch.functions.clock import SECONDS_PER_HOUR, timestamp_literal, in_time_range
from fluewatch.functions.row_keys import MILLISECONDS_SUFFIX, SECONDS_SUFFIX, TimeSuffix
from fluewatch.jobs import bucketing, compaction, retention
from fluewatch.jobs import readings as jobs
from fluewatch.jobs.fetching import fetch_ranges
from fluewatch.operators import readings
from fluewatch.operators.catalog import get_metric_signals
from fluewatch.operators.compliance import build_evidence_requests, exceedance_episodes
from fluewatch.operators.keys import filter_cells
from fluewatch.plans.lineage import checkpoint, new_scratch_dir, written
from fluewatch.queries.views import (
    FILE_CATALOG_SOURCE,
    CatalogSource,
    Views,
    open_store,
)
from fluewatch.settings import METRICS
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, filter_day_partitions
from fluewatch.streaming.ingest import CLEAN_READINGS


def _list_reading_tables(store: TableStore) -> dict[str, Table]:
    """Return the readings tables that exist in a store, keyed by name."""
    tables = (
        retention.RAW_READINGS,
        jobs.STORED_READINGS,
        CLEAN_READINGS,
        bucketing.bucketed_readings(store),
    )
    return {table.name: table for table in tables if store.has(table)}


def _get_reading_table(store: TableStore, name: str | None) -> Table:
    tables = _list_reading_tables(store)
    matches = [table for table in tables.values() if name in (None, table.name)]
    if len(matches) != 1:
        raise ValueError(
            f"name one of the tables of readings in {store.root}, which are {sorted(tables)}"
        )
    return matches[0]


def _format_decode_results(decoded_cells: DataFrame) -> DataFrame:
    return decoded_cells.select(
        F.hex("row_key").alias("row_key_hex"), "signal_no", "ts", "val", "status"
    )


def ingest_raw_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    suffix: TimeSuffix = SECONDS_SUFFIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Decode the key-value store export into a readings table and return each row's decode status."""
    return _format_decode_results(
        jobs.ingest_raw_cells(
            open_store(spark, output_dir),
            InputTables(spark, data_dir).raw_cells(),
            suffix,
        )
    )


def ingest_keys_by_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    suffixes: Sequence[TimeSuffix] = (SECONDS_SUFFIX, MILLISECONDS_SUFFIX),
    signals: Sequence[str] | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    export_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Decode an export with second or millisecond row key suffixes, using the catalog to find where each sensor ID ends.

    Readings are written to the table that report jobs read via `ingested_dir`; other rows are quarantined. Passing
    `signals` or a time range ingests only the matching keys and skips most other data if the export is sorted.
    """
    inputs = catalog.inputs(spark, data_dir, exceed=export_dir)
    store = open_store(spark, output_dir)
    cells = filter_cells(inputs.raw_cells(), suffixes, signals, start, stop)
    return _format_decode_results(
        jobs.ingest_with_catalog(store, cells, inputs.catalog().signals, suffixes)
    )


def validate_readings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each reading's parsed value or rejection reason. Invalid readings are quarantined with their raw text."""
    feed = InputTables(spark, data_dir).readings()
    jobs.quarantine_invalid_readings(open_store(spark, output_dir), feed)
    return readings.add_validation_status(readings.add_parsed_value(feed)).drop("val")


def signal_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    signals: Sequence[str] | None = None,
    metric: str = "so2",
    start: datetime = datetime(2024, 2, 28, 22, tzinfo=timezone.utc),
    stop: datetime = datetime(2024, 2, 29, 1, 59, 59, tzinfo=timezone.utc),
    store_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Return raw readings in a time range for `signals`, defaulting to all sensors that measure `metric`.

    Reads from the feed unless `store_dir` is set, in which case the scan skips other sensors' stored rows.
    If the store has multiple readings tables, `table` selects one.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}")
    inputs = InputTables(spark, data_dir)
    if signals is None:
        requested_signals = get_metric_signals(inputs.table("t_signal")).filter(
            F.col("metric") == metric
        )
    else:
        requested_signals = spark.createDataFrame(
            pa.table({"signal_no": pa.array(signals, pa.string())})
        )
    if store_dir is None:
        return readings.range_scan(
            inputs.readings().drop("stored_at"), requested_signals, start, stop
        )
    store = TableStore(spark, store_dir)
    source_table = _get_reading_table(store, table)
    requests = requested_signals.withColumns(
        {"range_start": timestamp_literal(start), "range_stop": timestamp_literal(stop)}
    )
    return fetch_ranges(store, source_table, requests).select(*source_table.columns[:3])


def serve_signal_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    requests_dir: str | None = None,
    margin_seconds: int = SECONDS_PER_HOUR,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch stored readings for per-sensor time ranges, defaulting to the evidence for all exceedance episodes.

    For custom requests, point `requests_dir` to a Parquet table of signal_no, range_start and range_stop. A request
    with no matching readings returns a row of nulls. The store is seeded from the feed only if empty.
    """
    views = Views(spark, data_dir)
    store = open_store(spark, output_dir)
    if not store.version:
        feed_write, progress = retention.build_initial_load(views.readings)
        store.commit(feed_write, progress=progress)
    if requests_dir is None:
        episodes = checkpoint(exceedance_episodes(views.emissions, views.limits))
        requests = build_evidence_requests(episodes, views.sensors, margin_seconds)
    else:
        requests = spark.read.parquet(requests_dir)
    return fetch_ranges(
        store, _get_reading_table(store, table), requests, keep_unanswered=True
    ).drop("lane", "minute")


def tag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from the sensors included in reports, enriched with metric, customer and device."""
    views = Views(spark, data_dir)
    return readings.tag_readings(views.readings, views.sensors)


def tag_stored_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    load_feed: bool = True,
    n_buckets: int | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Like `tag_readings`, but use a copy bucketed by sensor to avoid shuffling readings regardless of catalog size.

    If `load_feed` is set, the copy is first incrementally loaded from the feed. Otherwise the feed is not read.
    """
    views = Views(spark, data_dir, catalog)
    store = open_store(spark, output_dir)
    if load_feed:
        bucketing.load_buckets(store, views.readings, n_buckets)
    day_partitions = filter_day_partitions(
        store.partitions(bucketing.bucketed_readings(store)), start, stop
    )
    joined = bucketing.join_bucketed_readings(
        store, views.sensors, days=day_partitions
    ).filter(in_time_range("ts", start, stop))
    return readings.select_tagged_columns(joined, views.sensors)


def union_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the decoded export and the live feed without deduplicating."""
    inputs = InputTables(spark, data_dir)
    return readings.union_sources(
        store=readings.decode_exported_readings(inputs.raw_cells()),
        feed=inputs.readings(),
    )


def merge_readings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the live feed into the decoded export, keeping one reading per sensor and second."""
    inputs = InputTables(spark, data_dir)
    store = open_store(spark, output_dir)
    exported_readings = jobs.ingest_raw_cells(store, inputs.raw_cells()).filter(
        readings.has_key()
    )
    jobs.upsert_feed(store, inputs.readings())
    return readings.classify_merge_actions(
        exported_readings, store.read(jobs.STORED_READINGS)
    )


def export_row_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    suffix: TimeSuffix = SECONDS_SUFFIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the feed in the key-value store's layout, sorted for bulk loading. The output directory must be new."""
    keyed_readings = written(
        readings.deduplicate_by_row_key(InputTables(spark, data_dir).readings(), suffix)
    )
    jobs.write_sorted_export(
        readings.encode_cells(keyed_readings),
        output_dir or new_scratch_dir(spark, "bulk-load"),
    )
    return keyed_readings


def refresh_signal_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    arrived_before: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge each day's new readings into a stored rollup per sensor and hour, from which reports can be rebuilt."""
    store = open_store(spark, output_dir)
    retention.refresh_rollup(
        store, InputTables(spark, data_dir).readings(), arrived_before
    )
    return retention.read_rollup(store)


def downsample_old_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
    output_dir: str | None = None,
) -> DataFrame:
    """Replace old raw readings in the job's own copy with hourly aggregates and return the resulting archive."""
    store = open_store(spark, output_dir)
    retention.sync_raw_readings(store, InputTables(spark, data_dir).readings(), cutoff)
    retention.downsample(store, cutoff)
    return retention.read_archive(store)


def compact_stored_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_per_file: int = 1_000_000,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compact the small files in each day partition of a readings table and return a summary of the compacted table.

    Loads can run concurrently. If `output_dir` has multiple readings tables, `table` selects one. If it has none,
    the feed is loaded first, with one file per arrival hour.
    """
    store = open_store(spark, output_dir)
    if table is None and not _list_reading_tables(store):
        retention.load_by_arrival_hour(store, InputTables(spark, data_dir).readings())
    return compaction.compact_days(
        store, _get_reading_table(store, table), rows_per_file
    )

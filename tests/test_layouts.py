"""Tests that table layouts limit the rows scanned by lookups and shuffled by joins."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fluewatch.functions.clock import epoch_seconds
from fluewatch.jobs import bucketing, compaction, retention, serving
from fluewatch.jobs.fetching import fetch_ranges
from fluewatch.jobs.reports import REPORT_TABLES
from fluewatch.queries import customers, readings
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.store import TableStore
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    utc_time,
    cell,
    deliver,
    hour,
    make_reading,
    rows,
)

RAW_TABLE = retention.RAW_READINGS
REQUEST_SCHEMA = "signal_no string, range_start timestamp, range_stop timestamp"


def generate_ordered_readings(spark, signal_expr: str = "concat('S', id % 200)"):
    """Generate 72,000 synthetic readings over three days, ordered by timestamp."""
    ts_expr = f"timestamp_millis({1000 * epoch_seconds(hour(0))} + id * 3600)"
    columns = (
        f"{signal_expr} AS signal_no",
        f"{ts_expr} AS ts",
        "string(id) AS val",
        f"{ts_expr} AS stored_at",
    )
    return spark.range(0, 72_000, numPartitions=3).selectExpr(*columns)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("loaded")))
    retention.sync_raw_readings(store, generate_ordered_readings(spark))
    return store


def test_single_sensor_range_scan_prunes_partitions_and_reads_about_one_page(
    spark, loaded, rows_moved
):
    with rows_moved() as metrics:
        result_df = readings.signal_range_scan(
            spark,
            "unused",
            signals=["S7"],
            start=hour(24),
            stop=hour(25),
            store_dir=loaded.root,
        )
        assert rows(result_df, "val") == [(str(n),) for n in range(24_007, 25_000, 200)]
    assert metrics["read"] < 2_100 and all(
        "2024-01-02" in file for file in result_df.inputFiles()
    )
    assert TableStore(spark, loaded.root).version == 1


def test_bloom_filters_exclude_absent_sensor_within_min_max_range(loaded):
    def is_excluded(signal_no: str) -> bool:
        probe_sql = "SELECT bool_and(bloom_filter_excludes) FROM parquet_bloom_probe(?, 'signal_no', ?)"
        return duckdb.execute(
            probe_sql, [f"{loaded.root}/{RAW_TABLE.name}/*/*/*.parquet", signal_no]
        ).fetchone()[0]

    assert is_excluded("S7x") and not is_excluded("S7")


def test_compaction_range_partitions_hourly_loads_by_sensor(spark, reopen):
    retention.load_by_arrival_hour(
        reopen(), generate_ordered_readings(spark).where("int(val) < 9000")
    )
    ((n_files,),) = rows(
        compaction.compact_days(reopen(), RAW_TABLE, 2_250), "files_after"
    )
    paths = (
        file.removeprefix("file://") for file in reopen().read(RAW_TABLE).inputFiles()
    )
    signals_per_file = sorted(
        pq.ParquetFile(path).read()["signal_no"].to_pylist() for path in paths
    )
    assert (
        4 <= n_files <= 5
        and max(map(len, signals_per_file)) <= 2_250
        and sum(signals_per_file, []) == sorted(sum(signals_per_file, []))
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_fetch_ranges_matches_brute_force_for_random_requests(
    spark, stack, reopen, configure, settings
):
    configure(settings)
    choice = random.Random(1).choice
    sensors = [f"S{n}" for n in range(40)] + ["S1 ", "", "传感器", None]
    timestamps = [*map(hour, range(0, 60, 3)), None]
    feed = [
        (choice(sensors), choice(timestamps), choice(["1", "ERR", None]), hour(99))
        for _ in range(600)
    ]
    requests = [
        (choice(sensors), choice(timestamps), choice(timestamps)) for _ in range(200)
    ] * 2
    requests += [
        ("S1", hour(-900_000), hour(900_000)),
        ("S2", hour(500), hour(600)),
        ("S", hour(0), hour(60)),
    ]
    retention.sync_raw_readings(
        reopen(), InputTables(spark, stack(readings=feed)).readings()
    )

    def get_expected_rows(sensor, start, stop):
        candidates = (row for row in feed if None not in (sensor, start, stop, row[1]))
        return [
            row[1:] for row in candidates if row[0] == sensor and start <= row[1] < stop
        ] or [(None,) * 3]

    result_df = fetch_ranges(
        reopen(),
        RAW_TABLE,
        spark.createDataFrame(requests, REQUEST_SCHEMA),
        keep_unanswered=True,
    )
    assert_same_rows(
        rows(result_df),
        [
            (*request, *row)
            for request in set(requests)
            for row in get_expected_rows(*request)
        ],
    )


def test_serves_ingested_readings_without_feed_or_catalog(
    spark, stack, tmp_path, output_dir
):
    export = [
        cell(signal_no, utc_time(time), 1)
        for signal_no in ("S1", "S11")
        for time in ("10:00", "10:59:59", "11:00")
    ]
    readings.ingest_raw_cells(spark, stack(exceed=export), output_dir=output_dir)
    spark.createDataFrame([("S1", hour(10), hour(11))], REQUEST_SCHEMA).write.parquet(
        requests_dir := str(tmp_path / "asked")
    )
    result_df = readings.serve_signal_ranges(
        spark, "unused", requests_dir=requests_dir, output_dir=output_dir
    )
    assert rows(result_df, "signal_no", "ts") == [
        ("S1", utc_time("10:00")),
        ("S1", utc_time("10:59:59")),
    ]


def test_bucketed_join_avoids_shuffling_readings_and_spreads_skewed_key(
    spark, reopen, configure, rows_moved
):
    configure(LARGE_DATA_CONF)
    feed_df = generate_ordered_readings(
        spark, "CASE id % 3 WHEN 0 THEN 'fast' WHEN 1 THEN concat('S', id % 200) END"
    )
    bucketing.load_buckets(reopen(), feed_df, n_buckets=12)
    sensors_df = spark.range(101).selectExpr(
        "if(id = 100, 'fast', concat('S', id)) AS signal_no", "id AS device"
    )
    with rows_moved() as metrics:
        joined_table = (
            bucketing.join_bucketed_readings(reopen(), sensors_df, "left")
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    joined_pdf = joined_table.to_pandas()
    assert metrics["shuffled"] < 500 and (
        len(joined_pdf),
        joined_pdf["device"].count(),
    ) == (72_000, 36_000)
    assert (
        joined_pdf[joined_pdf["signal_no"] == "fast"]["task"].nunique() > 6
        and joined_pdf["task"].value_counts().max() < 14_000
    )


def test_bucketed_table_stays_in_sync_after_incremental_loads_and_compaction(
    spark, stack, output_dir
):
    data_dir = stack(readings=[make_reading("so2", hour(n / 10), n) for n in range(50)])
    readings.tag_stored_readings(spark, data_dir, n_buckets=3, output_dir=output_dir)
    deliver(
        data_dir,
        make_reading("so2", hour(1), "ERR"),
        make_reading("flow", None, 1, hour(2)),
    )
    readings.tag_stored_readings(spark, data_dir, output_dir=output_dir)
    deliver(
        data_dir, *(make_reading("flow", hour(n / 10), n, hour(30)) for n in range(50))
    )
    readings.tag_stored_readings(spark, data_dir, output_dir=output_dir)
    compaction_stats_df = readings.compact_stored_readings(
        spark, "unused", output_dir=output_dir
    )
    assert rows(compaction_stats_df.dropna(), "files_before", "files_after") == [(6, 3)]
    tagged_df = readings.tag_stored_readings(
        spark, stack(), load_feed=False, output_dir=output_dir
    )
    assert_matches_sql(tagged_df, data_dir, "tag_readings")
    with pytest.raises(ValueError, match="3 buckets"):
        readings.tag_stored_readings(
            spark, data_dir, n_buckets=4, output_dir=output_dir
        )


@pytest.mark.parametrize("n_customers", [2_000, 40_000])
def test_customer_lookup_reads_about_one_page_regardless_of_customer_count(
    spark, reopen, output_dir, configure, rows_moved, n_customers
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "6",
        }
    )
    report_df = spark.range(10 * n_customers).selectExpr(
        f"timestamp_seconds(3600 * (id div {5 * n_customers})) AS hour_start",
        "string(id) AS device_no",
        *(f"1D AS {pollutant}_emission" for pollutant in ("so2", "nox", "tdc")),
        f"id % {n_customers} AS customer_id",
    )
    reopen().commit(REPORT_TABLES["device"].replace(report_df))
    with rows_moved() as latest_metrics:
        assert len(serving.read_customer_report(reopen(), "device", 777).collect()) == 5
    with rows_moved() as history_metrics:
        history_df = customers.customer_report_history(
            spark, "unused", customer_id=777, output_dir=output_dir
        )
        assert len(history_df.collect()) == 10
    assert latest_metrics["read"] <= 2_000 and history_metrics["read"] <= 4_000

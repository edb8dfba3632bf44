"""Test that scans over many non-contiguous sensors return all matching rows and skip unrelated data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fluewatch.functions.clock import epoch_seconds
from fluewatch.functions.row_keys import SECONDS_SUFFIX
from fluewatch.jobs import retention
from fluewatch.operators.keys import filter_cells
from fluewatch.plans.skipping import (
    EXACT_TERMS,
    SHARED_TERMS,
    coalesce_ranges,
    build_range_predicate,
)
from fluewatch.queries.readings import signal_range_scan
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import DATA_SKIPPING_OPTIONS
from tests.support import hour, rows

N_SENSORS, N_HOURS = 50_000, 20
N_ROWS = N_SENSORS * N_HOURS


def expand_key_ranges(ranges) -> list[int]:
    return [key for first, last in ranges for key in range(first, last + 1)]


def scattered(n_sensors: int) -> list[str]:
    return [f"S{i * (N_SENSORS // n_sensors):05d}" for i in range(n_sensors)]


@pytest.fixture(scope="module")
def feed(spark):
    """Generate one synthetic reading per sensor and hour."""
    signal_expr = f"format_string('S%05d', id div {N_HOURS}) AS signal_no"
    ts_expr = f"timestamp_seconds({epoch_seconds(hour(0))} + id % {N_HOURS} * 3600)"
    columns = signal_expr, f"{ts_expr} AS ts", "'1' AS val", f"{ts_expr} AS stored_at"
    return spark.range(0, N_ROWS, numPartitions=3).selectExpr(*columns)


@pytest.fixture(scope="module")
def store_dir(spark, feed, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("scattered")))
    retention.sync_raw_readings(store, feed)
    return store.root


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=8))
def test_coalescing_few_ranges_covers_exact_keys_without_overlap(ranges):
    assert expand_key_ranges(coalesce_ranges(ranges)) == sorted(
        set(expand_key_ranges(ranges))
    )


def test_coalescing_many_ranges_caps_term_count_and_covers_all_keys():
    ranges = [(10 * i, 10 * i + 1) for i in range(1000)]
    assert len(coalesce_ranges(ranges)) == SHARED_TERMS and set(
        expand_key_ranges(coalesce_ranges(ranges))
    ) >= set(expand_key_ranges(ranges))


def test_range_predicate_matches_spark_string_ordering(spark):
    keys = ["", "A", "a", "a ", "é", "传感器", "～", "😀", "😀😀"]
    df = spark.createDataFrame([(key,) for key in (*keys, None)], "key string")
    for selected_keys in (keys, keys[::2], keys[1::2], []):
        actual = df.filter(
            build_range_predicate(F.col("key"), zip(selected_keys, selected_keys))
        )
        assert rows(actual) == [(key,) for key in selected_keys]


@pytest.mark.parametrize(
    "n_sensors, most_read", [(EXACT_TERMS, N_ROWS // 6), (EXACT_TERMS + 1, N_ROWS)]
)
def test_sparse_sensor_scan_skips_unrelated_stored_readings(
    spark, store_dir, rows_moved, n_sensors, most_read
):
    signals = scattered(n_sensors)
    with rows_moved() as metrics:
        actual = signal_range_scan(
            spark,
            "unused",
            signals=signals,
            start=hour(3),
            stop=hour(5),
            store_dir=store_dir,
        )
        assert rows(actual, "signal_no", "ts") == [
            (signal, hour(n)) for signal in signals for n in (3, 4)
        ]
    assert metrics["read"] < most_read


def test_sparse_sensor_scan_skips_parquet_pages_in_sorted_export(
    spark, feed, output_dir, rows_moved
):
    keys = feed.selectExpr("binary(concat(signal_no, unix_seconds(ts))) AS row_key")
    keys.write.options(**DATA_SKIPPING_OPTIONS).parquet(output_dir)
    signals = scattered(EXACT_TERMS)
    with rows_moved() as metrics:
        actual = filter_cells(
            spark.read.parquet(output_dir), [SECONDS_SUFFIX], signals, hour(3), hour(4)
        )
        assert rows(actual) == [
            (f"{signal}{epoch_seconds(hour(3))}".encode(),) for signal in signals
        ]
    assert metrics["read"] < N_ROWS // 6

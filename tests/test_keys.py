"""Tests for row keys with time suffixes of any width and unit. All keys, including malformed ones, are synthetic."""

from datetime import timedelta

import pytest

from fluewatch.functions.clock import epoch_seconds
from fluewatch.functions.row_keys import MILLISECONDS_SUFFIX, SECONDS_SUFFIX, TimeSuffix
from fluewatch.jobs.readings import (
    STORED_READINGS,
    UNRESOLVED_CELLS,
    ingest_with_catalog,
    write_sorted_export,
)
from fluewatch.operators.keys import filter_cells
from fluewatch.operators.readings import (
    encode_cells,
    decode_exported_readings,
    deduplicate_by_row_key,
)
from fluewatch.queries import readings, reports, steps
from tests.support import (
    SO2,
    assert_matches_sql,
    utc_time,
    cell,
    hour,
    make_reading,
    rows,
)

TIME_UNITS = (SECONDS_SUFFIX, MILLISECONDS_SUFFIX)


def fine_cell(signal_no, ts, val):
    return f"{signal_no}{round(ts.timestamp() * 1000)}".encode(), {
        "f1:val": str(val).encode()
    }


def make_signal_rows(*signal_nos) -> list[tuple]:
    return [(signal_no, "出口", 1, 1, SO2) for signal_no in signal_nos]


@pytest.mark.parametrize(
    "suffix, kept", [("10s", "00"), ("13ms", "00.123"), ("16us", "00.123456")]
)
def test_export_round_trips_at_suffix_precision(spark, stack, output_dir, suffix, kept):
    signal_nos = ["S1", "S1170", "传感器"]
    suffix = TimeSuffix.parse(suffix)
    feed = [
        make_reading(signal_no, utc_time("10:00:00.123456"), n, hour(n))
        for signal_no in signal_nos
        for n in (11, 12)
    ]
    readings.export_row_keys(
        spark, stack(readings=feed), suffix=suffix, output_dir=output_dir
    )
    decoded_df = decode_exported_readings(spark.read.parquet(output_dir), suffix)
    assert rows(decoded_df) == [
        (signal_no, utc_time(f"10:00:{kept}"), "12") for signal_no in signal_nos
    ]


@pytest.mark.parametrize("spelling", ["13", "0s", "13s", "10min"])
def test_rejects_invalid_time_suffix(spelling):
    with pytest.raises(ValueError):
        TimeSuffix.parse(spelling)


def test_ingestion_splits_row_keys_using_catalog_signal_ids(
    spark, stack, output_dir, reopen
):
    ts = utc_time("10:00")
    fractional_ts = utc_time("10:00:00.25")
    export = [
        cell("A", ts, 1),
        fine_cell("A", ts, 1),
        fine_cell("A", fractional_ts, 2),
        (cell("D170", ts, 0)[0], {}),
    ]
    export += [
        fine_cell("B", ts, 3),
        cell("C", ts, 4),
        (b"\xffA1704103200", {}),
        (b"1704103200", {}),
    ]
    data_dir = stack(
        exceed=export,
        t_signal=make_signal_rows("A", "A", "B", "B170", "D170", "", None),
    )
    readings.ingest_keys_by_catalog(
        spark,
        stack(exceed=export[:1], t_signal=make_signal_rows("A")),
        output_dir=output_dir,
    )
    for _ in range(2):
        result_df = readings.ingest_keys_by_catalog(
            spark, data_dir, output_dir=output_dir
        )
    assert_matches_sql(result_df, data_dir, "ingest_keys_by_catalog")
    accepted = [
        ("A", ts, "1"),
        ("A", ts, "1"),
        ("A", fractional_ts, "2"),
        ("D170", ts, None),
    ]
    assert rows(reopen().read(STORED_READINGS).drop("stored_at")) == accepted
    assert rows(reopen().read(UNRESOLVED_CELLS), "status", "row_key") == [
        ("ambiguous", b"B1704103200000"),
        ("bad_key", b"1704103200"),
        ("bad_key", b"\xffA1704103200"),
        ("unknown_signal", b"C1704103200"),
    ]

    ingest_with_catalog(
        reopen(),
        reopen().read(UNRESOLVED_CELLS),
        spark.sql("SELECT 'C' AS signal_no"),
        TIME_UNITS,
    )
    assert rows(reopen().read(STORED_READINGS).drop("stored_at")) == sorted(
        [*accepted, ("C", ts, "4")]
    )
    assert reopen().read(UNRESOLVED_CELLS).count() == 3


def test_hourly_job_supports_raw_and_ingested_millisecond_keys(
    spark, stack, output_dir
):
    data_dir = stack(
        exceed=[
            fine_cell("so2", utc_time("10:59:58.999"), 10),
            fine_cell("flow", utc_time("10:00"), 2000),
        ]
    )
    readings.ingest_keys_by_catalog(spark, data_dir, output_dir=output_dir)
    for source_options in (
        {"suffix": MILLISECONDS_SUFFIX},
        {"ingested_dir": output_dir},
    ):
        result_df = reports.hourly_emission_run(
            spark, data_dir, as_of=hour(11), **source_options
        )
        assert rows(result_df, "so2_emission") == [(20.0,)] * 3


@pytest.fixture(scope="module")
def sorted_export(spark, tmp_path_factory):
    """Return a sorted two-day export for sensors S0 to S199, with one key per suffix every 20 minutes."""
    ts_expr = f"timestamp_seconds({epoch_seconds(hour(0))} + id div 200 * 1200) AS ts"
    feed_df = spark.range(200 * 144).selectExpr(
        "concat('S', id % 200) AS signal_no", ts_expr, "'1' AS val", "0 AS stored_at"
    )
    export_dir = str(tmp_path_factory.mktemp("export") / "cells")
    write_sorted_export(
        encode_cells(
            deduplicate_by_row_key(feed_df).union(
                deduplicate_by_row_key(feed_df, MILLISECONDS_SUFFIX)
            )
        ),
        export_dir,
    )
    return spark.read.parquet(export_dir)


def test_single_sensor_hour_scan_skips_most_of_sorted_export(sorted_export, rows_moved):
    with rows_moved() as metrics:
        actual = rows(
            filter_cells(sorted_export, TIME_UNITS, ["S1"], hour(10), hour(11)),
            "row_key",
        )
    timestamps = [utc_time("10:00"), utc_time("10:20"), utc_time("10:40")]
    assert actual == sorted(
        (make_cell("S1", ts, 1)[0],)
        for ts in timestamps
        for make_cell in (cell, fine_cell)
    )
    assert metrics["read"] <= 2_000


def test_filter_cells_handles_many_sensors_and_open_or_fractional_bounds(sorted_export):
    signal_nos = [f"S{n}" for n in range(0, 200, 2)]
    epsilon = timedelta(microseconds=1)
    assert (
        filter_cells(sorted_export, TIME_UNITS, signal_nos, hour(47)).count()
        == 100 * 3 * 2
    )
    assert (
        filter_cells(
            sorted_export, TIME_UNITS, ["S1"], hour(10) + epsilon, hour(11) + epsilon
        ).count()
        == 3 * 2
    )
    assert (
        filter_cells(sorted_export, TIME_UNITS, None, hour(10), hour(11)).count()
        == 200 * 3 * 2
    )
    assert filter_cells(sorted_export, TIME_UNITS, []).isEmpty()


def test_range_scan_excludes_longer_signal_id_within_key_range(spark, stack):
    export = [
        cell("S1", utc_time("10:30"), 1),
        cell("S11704103", utc_time("10:30"), 2),
        cell("S1", utc_time("10:59:59"), 3),
    ]
    result_df = steps.decode_cells(
        spark,
        stack(exceed=export),
        signals=["S1"],
        start=hour(9),
        stop=utc_time("10:59:59"),
    )
    assert rows(result_df) == [("S1", utc_time("10:30"), "1")]

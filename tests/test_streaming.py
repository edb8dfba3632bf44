"""Tests for the streaming jobs across micro-batches, restarts and crashes."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from fluewatch.jobs.readings import REJECTED_READINGS
from fluewatch.jobs.reports import OUTBOX
from fluewatch.queries import catalog, streams
from fluewatch.queries.streams import StreamOptions
from fluewatch.queries.views import CatalogSource
from fluewatch.sources.store import TableStore
from fluewatch.streaming.arrivals import missed_table, open_table
from fluewatch.streaming.monitoring import ALERT_LOG, PAIRING_BUFFER
from tests.plants import build_single_stack_catalog
from tests.support import (
    SO2,
    STACK,
    utc_time,
    hour,
    make_reading,
    rows,
    write_inputs,
    write_table,
)

STREAMING_QUERIES = [
    "stream_hourly_reports",
    "stream_revised_reports",
    "stream_ingest_feed",
    "stream_signal_status",
    "stream_device_sessions",
    "stream_limit_alerts",
    "stream_late_readings",
    "stream_sliding_means",
    "stream_inlet_outlet_pairs",
    "stream_live_catalog_reports",
]


class LiveJob:
    """Test harness that feeds a streaming job one file at a time. Each run restarts the job."""

    def __init__(
        self, spark, base_dir: Path, query_name: str, tables: dict, **query_kwargs
    ):
        self.spark = spark
        self.query = getattr(streams, query_name)
        self.arguments = query_kwargs
        self.data_dir = write_inputs(base_dir / "in", **tables | {"readings": []})
        self.options = StreamOptions(str(base_dir / "out"), str(base_dir / "progress"))
        self.feed_dir = base_dir / "in" / "readings.parquet"
        os.utime(self.feed_dir / "part-0.parquet", (0, 1_700_000_000))

    def deliver(self, *readings) -> "LiveJob":
        file_index = len(list(self.feed_dir.iterdir()))
        write_table(self.feed_dir / f"part-{file_index}.parquet", "readings", readings)
        os.utime(
            self.feed_dir / f"part-{file_index}.parquet",
            (0, 1_700_000_000 + file_index),
        )
        return self

    def run(self, **options):
        return self.query(
            self.spark,
            self.data_dir,
            options=replace(self.options, **options),
            **self.arguments,
        )

    def stored(self, table):
        return TableStore(self.spark, self.options.output_dir).read(table)


def test_hour_closes_by_arrival_time_and_is_never_revised(spark, tmp_path):
    job = LiveJob(
        spark,
        tmp_path,
        "stream_hourly_reports",
        build_single_stack_catalog(),
        grace_seconds=60,
    )

    def collect_branch_reports(result):
        return rows(
            result.filter("report = 'branch'"),
            "hour_start",
            "branch_factory",
            "so2_emission",
        )

    future_reading = make_reading(
        "so2", utc_time("15:00"), 7, stored_at=utc_time("10:30")
    )
    job.deliver(
        make_reading("so2", utc_time("10:10"), 10),
        make_reading("flow", utc_time("10:10"), 2000),
        future_reading,
    )
    assert collect_branch_reports(job.run()) == []

    write_table(
        Path(job.data_dir) / "t_device.parquet" / "part-0.parquet",
        "t_device",
        [("D", "", "moved", 1, STACK)],
    )
    within_grace = make_reading("so2", utc_time("10:20"), 20, utc_time("11:00:59"))
    after_grace = make_reading("so2", utc_time("10:25"), 900, utc_time("11:01"))
    assert collect_branch_reports(job.deliver(within_grace).run()) == []
    assert collect_branch_reports(job.deliver(after_grace).run()) == [
        (utc_time("10:00"), "moved", 30.0)
    ]
    assert job.stored(open_table("hourly_reports")).count() == 1

    job.deliver(make_reading("so2", utc_time("10:15"), 400, utc_time("11:30")))
    assert collect_branch_reports(job.run(end_feed=True)) == [
        (utc_time("10:00"), "moved", 30.0),
        (utc_time("15:00"), "moved", 0.0),
    ]
    assert (
        job.stored(open_table("hourly_reports")).count(),
        job.stored(OUTBOX).count(),
    ) == (0, 6)


def test_on_time_out_of_order_reading_is_recorded_as_missed_with_its_hour(
    spark, tmp_path
):
    job = LiveJob(
        spark, tmp_path, "stream_hourly_reports", build_single_stack_catalog()
    )
    out_of_order = make_reading("so2", utc_time("10:10"), 10)
    after_feed_end = make_reading("so2", utc_time("13:10"), 10)
    job.deliver(make_reading("so2", utc_time("12:10"), 10)).deliver(
        out_of_order, out_of_order
    ).run(files_per_batch=1)
    assert (
        job.run(end_feed=True).count()
        == job.deliver(after_feed_end).run(end_feed=True).count()
        == 3
    )
    missed = rows(job.stored(missed_table("hourly_reports")))
    assert missed == [
        (*out_of_order, hour(10)),
        (*out_of_order, hour(10)),
        (*after_feed_end, hour(13)),
    ]


@pytest.mark.parametrize(
    "name, counted",
    [
        ("stream_late_readings", "would_count"),
        ("stream_sliding_means", "true"),
        ("stream_inlet_outlet_pairs", "true"),
    ],
)
def test_sensor_added_while_job_is_running_is_included(
    spark, tmp_path, monkeypatch, name, counted
):
    job = LiveJob(
        spark, tmp_path, name, build_single_stack_catalog() | {"t_signal": []}
    )
    signals_path = Path(job.data_dir, "t_signal.parquet", "part-0.parquet")
    monkeypatch.setattr(
        TableStore,
        "merge_appends",
        lambda _: write_table(
            signals_path, "t_signal", build_single_stack_catalog()["t_signal"]
        ),
    )
    job.deliver(
        *(
            make_reading(signal, utc_time("10:58"), 5, utc_time("11:01"))
            for signal in ("so2", "so2-in")
        )
    )
    assert not job.run(files_per_batch=1, end_feed=True).filter(counted).isEmpty()


def test_stream_can_load_catalog_from_snapshot(spark, tmp_path):
    snapshot_dir = str(tmp_path / "snapshot")
    catalog.snapshot_catalog(
        spark,
        write_inputs(tmp_path / "catalog", **build_single_stack_catalog()),
        output_dir=snapshot_dir,
    )
    job = LiveJob(
        spark,
        tmp_path,
        "stream_live_catalog_reports",
        {},
        catalog=CatalogSource(snapshot_dir=snapshot_dir),
    )
    result = job.deliver(
        make_reading("so2", utc_time("10:10"), 10),
        make_reading("flow", utc_time("10:10"), 2000),
    ).run(end_feed=True)
    assert rows(result, "hour_start", "so2_emission") == [(utc_time("09:30"), 20.0)] * 3


@pytest.mark.parametrize(
    "name", ["stream_limit_alerts", "stream_sliding_means", "stream_inlet_outlet_pairs"]
)
def test_micro_batch_is_read_once(spark, tmp_path, rows_moved, name):
    job = LiveJob(spark, tmp_path, name, build_single_stack_catalog()).deliver(
        *[make_reading("so2", utc_time("10:10"), 5)] * 5000
    )
    with rows_moved() as row_counts:
        job.run(end_feed=True)
    assert 5000 <= row_counts["read"] < 5500


@pytest.mark.parametrize(
    "name", ["stream_ingest_feed", "stream_device_sessions", "stream_revised_reports"]
)
def test_small_batch_io_does_not_grow_with_stored_history(
    spark, tmp_path, rows_moved, name
):
    def measure_batch_io(history_days: int):
        job = LiveJob(
            spark, tmp_path / str(history_days), name, build_single_stack_catalog()
        )
        job.deliver(
            *(make_reading("so2", hour(10 - 4 * n), n) for n in range(6 * history_days))
        ).run()
        with rows_moved() as row_counts:
            job.deliver(make_reading("so2", utc_time("10:00:30"), 5)).run()
        return row_counts["read"], row_counts["written"]

    assert measure_batch_io(12) == measure_batch_io(2)


def test_late_flow_reading_revises_live_report(spark, tmp_path):
    job = LiveJob(
        spark, tmp_path, "stream_revised_reports", build_single_stack_catalog()
    )
    assert rows(
        job.deliver(make_reading("so2", utc_time("10:10"), 10)).run(), "so2_emission"
    ) == [(0.0,)]
    assert rows(
        job.deliver(
            make_reading("flow", utc_time("10:10"), 3000, utc_time("10:00", day=9))
        ).run(),
        "so2_emission",
    ) == [(30.0,)]


def test_ingest_drops_late_duplicates_and_keeps_corrections(spark, tmp_path):
    job = LiveJob(spark, tmp_path, "stream_ingest_feed", {})
    late_stored_at = utc_time("10:00", day=90)
    job.deliver(make_reading("a", utc_time("10:00"), "12.5")).run()
    result = job.deliver(
        *(
            make_reading("a", utc_time("10:00"), val, late_stored_at)
            for val in ("+12.50", "13", "ERR")
        )
    ).run()
    assert rows(result, "value", "first_stored_at") == [
        (12.5, utc_time("10:00")),
        (13, late_stored_at),
    ]
    assert rows(job.stored(REJECTED_READINGS), "val", "status") == [
        ("ERR", "not_numeric")
    ]


def test_late_reading_merges_two_sessions(spark, tmp_path):
    job = LiveJob(
        spark, tmp_path, "stream_device_sessions", build_single_stack_catalog()
    )
    assert (
        job.deliver(
            make_reading("so2", utc_time("10:00"), 1),
            make_reading("so2", utc_time("13:00"), 1),
        )
        .run()
        .count()
        == 2
    )
    assert rows(job.deliver(make_reading("flow", utc_time("11:30"), "ERR")).run()) == [
        ("D", utc_time("10:00"), utc_time("13:00"), 3)
    ]


def test_exceedance_streaks_and_open_alerts_persist_across_restarts(spark, tmp_path):
    tables = build_single_stack_catalog() | {
        "emission_limits": [("D", SO2, 35.0, None, None)]
    }
    job = LiveJob(spark, tmp_path, "stream_limit_alerts", tables)

    def run_and_collect_alerts(so2_by_hour: dict, **options):
        result = job.deliver(
            *(
                make_reading("so2", hour(n), concentration)
                for n, concentration in so2_by_hour.items()
            )
        ).run(**options)
        return rows(result, "raised_hour", "cleared_hour", "raised_mean")

    assert run_and_collect_alerts({0: 50, 2: 50, 3: 50, 4: 60}) == []
    assert run_and_collect_alerts({5: "ERR", 8: 50, 9: 35}) == [(hour(4), None, 60.0)]
    assert run_and_collect_alerts({10: 50, 11: 50, 12: 70}, end_feed=True) == [
        (hour(4), hour(9), 60.0),
        (hour(12), None, 70.0),
    ]
    assert rows(job.stored(ALERT_LOG), "hour_start", "event") == [
        (hour(4), "raised"),
        (hour(9), "cleared"),
        (hour(12), "raised"),
    ]


def test_sliding_windows_are_evicted_from_state_at_deadline(spark, tmp_path):
    job = LiveJob(spark, tmp_path, "stream_sliding_means", build_single_stack_catalog())
    result = job.deliver(
        make_reading("so2", utc_time("10:05"), 4),
        make_reading("so2", utc_time("10:06"), 8, utc_time("10:25")),
    ).run()
    assert rows(result) == [(utc_time("09:15"), "D", "so2", 1, 4.0, 4.0)]
    assert job.stored(open_table("sliding_means")).count() == 3


def test_pairing_allows_either_arrival_order_and_evicts_expired_readings(
    spark, tmp_path
):
    job = LiveJob(
        spark, tmp_path, "stream_inlet_outlet_pairs", build_single_stack_catalog()
    )
    job.deliver(
        *(
            make_reading(signal, utc_time(time), 5)
            for signal, time in [("so2", "10:04"), ("so2", "10:05")]
        )
    ).run()
    job.deliver(
        make_reading("so2", utc_time("18:00"), 1, utc_time("11:00")),
        make_reading("so2-in", utc_time("19:00"), 1, utc_time("11:00")),
    ).run()
    job.deliver(
        make_reading("so2-in", utc_time("10:00"), 90, utc_time("11:00")),
        make_reading("flow", utc_time("12:00"), 1),
    )
    assert rows(job.run(), "inlet_ts", "outlet_ts") == [
        (utc_time("10:00"), utc_time("10:04"))
    ]
    assert rows(job.stored(PAIRING_BUFFER), "ts") == [
        (utc_time("18:00"),),
        (utc_time("19:00"),),
    ]

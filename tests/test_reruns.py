"""Test reruns into the same output directory after the inputs change or another job writes to it."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fluewatch.functions.clock import epoch_seconds
from fluewatch.jobs import compaction, retention
from fluewatch.jobs.reports import OUTBOX, ClockOverrides, read_reports
from fluewatch.queries import customers, readings, reports, streams
from fluewatch.sources.store import TableStore
from tests.plants import build_small_plant
from tests.support import (
    SO2,
    STACK,
    assert_matches_sql,
    utc_time,
    hour,
    make_reading,
    rows,
    write_inputs,
)

ON_TIME_READINGS = [
    make_reading(signal, hour(n), value)
    for n in (9, 10)
    for signal, value in (("so2", 10), ("flow", 2000))
]
LATE_READING = make_reading("so2", utc_time("10:30"), 90, stored_at=hour(12))


def test_lookups_return_published_reports_without_modifying_store(
    spark, stack, output_dir
):
    requests = [
        (n, hour(13), route, 1)
        for n, route in enumerate(["bydevice", "bysubfactory", "byfactory"])
    ]
    data_dir = stack(
        readings=[*ON_TIME_READINGS, LATE_READING], lookup_requests=requests
    )
    streams.stream_hourly_reports(
        spark, data_dir, options=streams.StreamOptions(output_dir)
    )
    publisher = TableStore(spark, output_dir)
    # Corrupt the feed to verify that lookups never read it.
    Path(data_dir, "readings.parquet", "part-0.parquet").write_bytes(b"not parquet")
    for name in (
        "latest_snapshot",
        "latest_customer_reports",
        "serve_published_reports",
    ):
        assert (
            rows(
                getattr(customers, name)(spark, data_dir, output_dir=output_dir),
                "so2_emission",
            )
            == [(20.0,)] * 3
        )
    for report in ("device", "branch", "factory"):
        lookup = getattr(customers, f"customer_{report}_report")
        assert rows(
            lookup(spark, data_dir, customer_id=1, output_dir=output_dir),
            "so2_emission",
        ) == [(20.0,)]
    documents = rows(
        customers.customer_documents(spark, data_dir, output_dir=output_dir), "document"
    )
    assert [
        json.loads(document)["data"][0]["so2_emission"] for (document,) in documents
    ] == [20.0] * 3
    assert TableStore(spark, output_dir).version == publisher.version
    publisher.commit(progress={"still": "running"})


def test_lookup_does_not_write_to_empty_store(spark, stack, output_dir):
    assert (
        customers.latest_snapshot(
            spark, stack(readings=ON_TIME_READINGS), output_dir=output_dir
        ).count()
        == 3
    )
    assert TableStore(spark, output_dir).version == 0


@pytest.mark.parametrize(
    "name",
    [
        "emissions_by_device",
        "emissions_by_branch",
        "emissions_by_factory",
        "write_reports",
        "report_messages",
    ],
)
def test_rerun_clears_hour_with_no_results_and_preserves_other_hours(
    spark, stack, output_dir, name
):
    query = getattr(reports, name)
    inlet_signals = [("so2", "进口", 1, 1, SO2)]
    query(spark, stack(readings=ON_TIME_READINGS), output_dir=output_dir)
    corrected = query(
        spark,
        stack(readings=ON_TIME_READINGS[2:], t_signal=inlet_signals),
        output_dir=output_dir,
    )
    assert set(rows(corrected, "hour_start")) == {(hour(9),)}


INCREMENTAL_BATCHES = [
    [
        make_reading("so2", utc_time("10:10"), 10),
        make_reading("so2", None, 1, utc_time("10:10")),
        make_reading("flow", utc_time("10:10"), 2000),
    ],
    [
        make_reading("so2", utc_time("15:10"), 30),
        make_reading("so2", utc_time("10:10"), 10),
        make_reading("so2", utc_time("10:05"), 5, utc_time("10:06")),
    ],
    [
        make_reading("so2", utc_time("10:01"), 7, utc_time("09:00", day=3)),
        make_reading("so2", utc_time("10:00", day=70), 2),
    ],
]


def test_incremental_rollup_matches_full_recompute(spark, stack, output_dir):
    for n in (1, 2, 3):
        data_dir = stack(readings=sum(INCREMENTAL_BATCHES[:n], []))
        rollup = readings.refresh_signal_rollup(spark, data_dir, output_dir=output_dir)
        assert_matches_sql(rollup, data_dir, "refresh_signal_rollup")
    after_pruning = reports.reports_from_rollup(
        spark, stack(readings=INCREMENTAL_BATCHES[2]), output_dir=output_dir
    )
    assert_matches_sql(after_pruning, data_dir, "reports_from_rollup")


def test_incremental_downsampling_accounts_for_every_input_row(
    spark, stack, output_dir
):
    for n in (1, 2, 3):
        feed = sum(INCREMENTAL_BATCHES[:n], [])
        archive = readings.downsample_old_readings(
            spark, data_dir := stack(readings=feed), output_dir=output_dir
        )
        assert_matches_sql(archive, data_dir, "downsample_old_readings")
        raw = TableStore(spark, output_dir).read(retention.RAW_READINGS)
        assert archive.agg(F.sum("n_rows")).first()[0] + raw.count() == len(feed)
    rebuilt = reports.reports_from_archive(
        spark, stack(), load_feed=False, output_dir=output_dir
    )
    assert_matches_sql(rebuilt, data_dir, "reports_from_archive")
    reports.reports_from_archive(
        spark, stack(readings=feed, t_signal=[]), output_dir=output_dir
    )
    assert read_reports(TableStore(spark, output_dir)).isEmpty()


def test_backfill_in_local_timezone_matches_hourly_runs(spark, tmp_path, output_dir):
    data_dir = write_inputs(tmp_path / "in", **build_small_plant())
    ist_clock = ClockOverrides("Asia/Kolkata")
    backfilled = rows(reports.backfill_reports(spark, data_dir, clock=ist_clock))
    first = reports.hourly_emission_run(
        spark, data_dir, as_of=utc_time("10:30"), clock=ist_clock, output_dir=output_dir
    )
    second = reports.hourly_emission_run(
        spark, data_dir, as_of=utc_time("11:30"), output_dir=output_dir
    )
    assert rows(first.union(second)) == backfilled and {
        row[1] for row in backfilled
    } == {utc_time("09:30"), utc_time("10:30")}
    with pytest.raises(ValueError, match="another clock"):
        reports.backfill_reports(
            spark, data_dir, clock=ClockOverrides("UTC"), output_dir=output_dir
        )


OWNERSHIP_CHANGE_EDITS = [(1, utc_time("10:30"), "upsert", "D", "Stack", "B", 2, STACK)]


@pytest.mark.parametrize("stop", [3, 8])
def test_delivery_sends_only_changed_pages_and_deletes_stale_pages(
    spark, stack, output_dir, stop_at_commit, stop
):
    data_dir = stack(
        readings=ON_TIME_READINGS[2:],
        t_device=[(device, "Stack", "B", 1, STACK) for device in "BCD"],
        t_device_signal=[
            (signal, device) for signal in ("so2", "flow") for device in "BCD"
        ],
        device_changes=OWNERSHIP_CHANGE_EDITS,
    )
    with stop_at_commit(stop):
        reports.deliver_report_messages(spark, data_dir, output_dir=output_dir)
    hour_epoch = epoch_seconds(hour(10))
    for publish in (True, False):
        delivery_log = reports.deliver_report_messages(
            spark, data_dir, publish=publish, output_dir=output_dir
        )
        assert rows(delivery_log.drop("value")) == [
            (1, "by_device", f"{hour_epoch}/1/1", "put", 2),
            (1, "by_device", f"{hour_epoch}/1/2", "put", 1),
            (1, "by_factory", f"{hour_epoch}/1/1", "put", 1),
            (1, "by_subfactory", f"{hour_epoch}/1/1", "put", 1),
            (2, "by_device", f"{hour_epoch}/1/2", "delete", 0),
            (2, "by_device", f"{hour_epoch}/2/1", "put", 1),
        ]


OUT_OF_ORDER_READINGS = [
    make_reading("a", hour(1), n % 3, hour(n)) for n in range(1, 10)
] * 2 + [
    make_reading("b", utc_time("10:00", day=1), "ERR"),
    *(make_reading(None, None, None, hour(n)) for n in range(3)),
]


def test_compaction_preserves_all_rows_and_is_idempotent(spark, stack, output_dir):
    data_dir = stack(readings=OUT_OF_ORDER_READINGS)
    daily_stats = rows(
        readings.compact_stored_readings(
            spark, data_dir, rows_per_file=10, output_dir=output_dir
        )
    )
    assert [row[1:5] for row in daily_stats] == [
        (3, 0, 3, 3),
        (18, 1, 9, 9),
        (1, 1, 1, 1),
    ]
    assert daily_stats[0][5] == daily_stats[2][5] == 1 and 2 <= daily_stats[1][5] <= 4
    store = TableStore(spark, output_dir)
    stored_df = store.read(retention.RAW_READINGS)
    assert rows(stored_df) == rows(spark.read.parquet(f"{data_dir}/readings.parquet"))
    assert (
        max(
            pq.read_metadata(file.removeprefix("file://")).num_rows
            for file in stored_df.inputFiles()
        )
        <= 10
    )
    readings.compact_stored_readings(
        spark, data_dir, rows_per_file=10, output_dir=output_dir
    )
    assert TableStore(spark, output_dir).version == store.version


def test_compaction_preserves_concurrent_appends_and_rejects_mismatched_files(
    spark, stack, output_dir, monkeypatch
):
    table = retention.RAW_READINGS
    read_staged = TableStore.read_staged
    feed = spark.read.parquet(
        f"{stack(readings=OUT_OF_ORDER_READINGS)}/readings.parquet"
    )
    retention.load_by_arrival_hour(TableStore(spark, output_dir), feed)
    monkeypatch.setattr(
        TableStore,
        "read_staged",
        lambda store, staged: read_staged(store, staged).fillna("wrong"),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_days(TableStore(spark, output_dir), table, 100)

    def append_then_read(store, staged):
        TableStore(spark, output_dir).commit(table.append(feed))
        return read_staged(store, staged)

    monkeypatch.setattr(TableStore, "read_staged", append_then_read)
    compaction.compact_days(TableStore(spark, output_dir), table, 100)
    assert rows(TableStore(spark, output_dir).read(table)) == rows(feed.union(feed))

"""Tests for correcting published hours from the late-reading logs or the feed, alongside a live stream."""

import json
from datetime import date
from pathlib import Path

import pytest

from fluewatch.functions.clock import epoch_seconds
from fluewatch.jobs.reports import OUTBOX, REPORT_TABLES
from fluewatch.operators.messages import MessageFormat
from fluewatch.queries import reports, streams
from fluewatch.streaming.arrivals import missed_table
from fluewatch.streaming.reports import (
    LATE_READINGS,
    REPORTS_JOB,
    open_late_readings_store,
)
from tests.support import (
    STACK,
    utc_time,
    corrupt_feed_files,
    cell,
    deliver,
    hour,
    make_reading,
    rows,
    write_table,
)

ON_TIME_READINGS = [
    make_reading(signal, hour(n), value)
    for n in (9, 10)
    for signal, value in (("so2", 10), ("flow", 2000))
]
LATE_READING = make_reading("so2", utc_time("10:30"), 90, stored_at=hour(12))
DAYS = [date(2024, 1, day) for day in (1, 2, 3)]


@pytest.fixture
def run(spark, output_dir):
    """Return a function that runs a job from `streams` or `reports` by name against the output directory."""

    def run_job(name: str, data_dir: str, **kwargs):
        if name.startswith("stream_"):
            return getattr(streams, name)(
                spark, data_dir, options=streams.StreamOptions(output_dir), **kwargs
            )
        return getattr(reports, name)(spark, data_dir, output_dir=output_dir, **kwargs)

    return run_job


def factory(reports_df, *columns) -> list[tuple]:
    return rows(
        reports_df.filter("report = 'factory'"), "hour_start", *columns, "so2_emission"
    )


def test_each_log_day_is_committed_exactly_once_across_restarts(
    run, stack, reopen, stop_at_commit
):
    same_mean_reading = make_reading("so2", hour(9), 10, hour(30))
    late_flow = make_reading("flow", hour(10), 4000, hour(50))
    data_dir = stack(
        readings=[
            *ON_TIME_READINGS,
            LATE_READING,
            same_mean_reading,
            make_reading("so2", hour(8), "ERR", hour(30)),
            late_flow,
        ]
    )
    with stop_at_commit(4):
        run("apply_late_log", data_dir)
    corrupt_feed_files(data_dir)
    hour_9_dirs = reopen().folders(OUTBOX, [epoch_seconds(hour(9))])
    for _ in range(2):
        assert factory(run("apply_late_log", data_dir), "batch_day", "is_current") == [
            (hour(8), DAYS[1], True, 0.0),
            (hour(9), None, True, 20.0),
            (hour(10), None, False, 20.0),
            (hour(10), DAYS[0], False, 100.0),
            (hour(10), DAYS[2], True, 150.0),
        ]
    assert (
        reopen().version == 4
        and reopen().folders(OUTBOX, [epoch_seconds(hour(9))]) == hour_9_dirs
    )


def test_late_logs_correct_closed_stream_hours_and_preserve_topics_and_keys(
    run, stack, reopen
):
    data_dir = stack(readings=ON_TIME_READINGS)
    run("stream_hourly_reports", data_dir, messages=MessageFormat("p_", 2))
    deliver(data_dir, LATE_READING)
    run("stream_late_readings", data_dir)
    assert factory(run("apply_late_log", data_dir)) == [(hour(9), 20.0)]

    deliver(data_dir, make_reading("so2", utc_time("09:40"), 30))
    run("stream_hourly_reports", data_dir)
    corrupt_feed_files(data_dir)
    assert factory(run("apply_late_log", data_dir).filter("is_current")) == [
        (hour(9), 40.0),
        (hour(10), 100.0),
    ]
    messages = rows(
        reopen().read(OUTBOX).filter("topic LIKE '%by_factory'"),
        "topic",
        "key",
        "value",
    )
    assert [
        (topic, key, json.loads(value)[0]["so2_emission"])
        for topic, key, value in messages
    ] == [
        ("p_by_factory", f"{epoch_seconds(hour(9))}/1/1", 40.0),
        ("p_by_factory", f"{epoch_seconds(hour(10))}/1/1", 100.0),
    ]


def test_readings_included_by_delayed_tick_are_not_double_counted(run, stack):
    data_dir = stack(
        readings=[
            *ON_TIME_READINGS[2:],
            make_reading("so2", utc_time("10:20"), 20, utc_time("11:04")),
            LATE_READING,
        ]
    )
    assert factory(
        run("stream_reports_by_clock", data_dir, ticks=[[utc_time("11:05")]])
    ) == [(hour(10), 30.0)]
    run("stream_late_readings", data_dir)
    assert factory(run("apply_late_log", data_dir)) == [
        (hour(10), 30.0),
        (hour(10), 80.0),
    ]
    assert factory(run("restate_all_reports", data_dir)) == [(hour(10), 80.0)]


def test_delivery_is_read_only_and_restatement_preserves_data_on_live_store(
    run, stack, reopen
):
    data_dir = stack()
    first_file = deliver(
        data_dir, *ON_TIME_READINGS[2:], make_reading("so2", hour(12), 1)
    )
    run("stream_hourly_reports", data_dir, messages=MessageFormat("p_", 2))
    deliver(data_dir, LATE_READING)
    first_file.unlink()
    version = reopen().version
    published = rows(reopen().read(OUTBOX), "topic", "key")
    assert (
        rows(run("deliver_report_messages", data_dir), "topic", "key") == published
        and reopen().version == version
    )
    assert factory(run("restate_all_reports", data_dir), "change") == [
        (hour(10), "revised", 100.0)
    ]
    assert rows(reopen().read(OUTBOX), "topic", "key") == published


def test_restatement_reads_only_changed_data(run, stack, rows_moved):
    data_dir = stack(readings=[*ON_TIME_READINGS[:2] * 2500])
    run("restate_all_reports", data_dir)
    deliver(data_dir, *ON_TIME_READINGS[2:])
    owner_changes = [(1, utc_time("09:30"), "upsert", "D", "Stack", "B", 2, STACK)]
    write_table(
        Path(data_dir, "device_changes.parquet", "part-1.parquet"),
        "device_changes",
        owner_changes,
    )
    with rows_moved() as row_counts:
        result_df = run("restate_all_reports", data_dir)
    assert row_counts["read"] < 1000
    assert rows(
        result_df.filter("report = 'device'"), "hour_start", "customer_id", "change"
    ) == [
        (hour(9), 1, "removed"),
        (hour(9), 2, "added"),
        (hour(10), 2, "added"),
    ]


def test_hour_published_from_another_source_is_restated_only_with_trust_feed(
    run, stack
):
    data_dir = stack(
        exceed=[cell(*row[:3]) for row in ON_TIME_READINGS], readings=[LATE_READING]
    )
    run("hourly_emission_run", data_dir, as_of=hour(11))
    with pytest.raises(FileNotFoundError, match="without their totals"):
        run("apply_late_log", data_dir)
    assert factory(run("restate_all_reports", data_dir)) == [(hour(10), 20.0)]
    assert factory(run("restate_all_reports", data_dir, trust_feed=True)) == [
        (hour(10), 0.0)
    ]


def to_export_cells(*readings) -> list[tuple]:
    return [cell(*row[:3]) for row in readings]


def test_readings_stored_at_or_after_export_time_are_added_exactly_once(run, stack):
    exported_readings = [
        *ON_TIME_READINGS[2:],
        make_reading("so2", utc_time("10:20"), 20, utc_time("11:59:59")),
    ]
    data_dir = stack(
        exceed=to_export_cells(*exported_readings),
        readings=[
            *exported_readings,
            LATE_READING,
            make_reading("so2", hour(11), 5, hour(13)),
        ],
    )
    result_df = run("correct_exported_reports", data_dir, exported_at=hour(12))
    assert factory(result_df, "change") == [(hour(10), "revised", 80.0)]
    deliver(data_dir, make_reading("flow", utc_time("10:50"), 4000, hour(30)))
    assert factory(run("correct_exported_reports", data_dir, exported_at=hour(12))) == [
        (hour(10), 120.0)
    ]


def test_rerun_preserves_corrections_and_newer_export_does_not_double_count_them(
    run, stack
):
    data_dir = stack(exceed=to_export_cells(*ON_TIME_READINGS), readings=[LATE_READING])
    assert factory(
        run("hourly_emission_run", data_dir, as_of=hour(11), exported_at=hour(11))
    ) == [(hour(10), 20.0)]
    run("stream_late_readings", data_dir)
    assert factory(run("apply_late_log", data_dir)) == [
        (hour(10), 20.0),
        (hour(10), 100.0),
    ]
    for export_dir, exported_at in [
        (data_dir, hour(11)),
        (stack(exceed=to_export_cells(*ON_TIME_READINGS, LATE_READING)), hour(13)),
    ]:
        assert factory(
            run(
                "hourly_emission_run",
                export_dir,
                as_of=hour(11),
                exported_at=exported_at,
            )
        ) == [(hour(10), 100.0)]


def test_restatement_of_exported_hour_uses_only_later_arrivals_from_feed(run, stack):
    data_dir = stack(
        exceed=to_export_cells(*ON_TIME_READINGS),
        readings=[*ON_TIME_READINGS[2:] * 2, LATE_READING],
    )
    run("hourly_emission_run", data_dir, as_of=hour(11), exported_at=hour(11))
    assert factory(run("restate_all_reports", data_dir), "change") == [
        (hour(10), "revised", 100.0)
    ]


def test_late_readings_are_applied_only_after_hourly_run_even_if_run_is_empty(
    run, stack
):
    data_dir = stack(
        readings=ON_TIME_READINGS, job_runs=[(1, hour(10)), (2, hour(12))], exceed=[]
    )
    assert factory(run("catch_up_missed_hours", data_dir)) == [(hour(10), 20.0)]
    deliver(
        data_dir,
        LATE_READING,
        make_reading("so2", hour(11), 5, hour(13)),
        make_reading("flow", hour(11), 1000, hour(13)),
    )
    run("stream_late_readings", data_dir)
    assert factory(run("apply_late_log", data_dir).filter("is_current")) == [
        (hour(10), 100.0)
    ]
    assert (
        factory(
            run("hourly_emission_run", data_dir, as_of=hour(12), exported_at=hour(12))
        )
        == []
    )
    assert factory(run("apply_late_log", data_dir).filter("is_current")) == [
        (hour(10), 100.0),
        (hour(11), 5.0),
    ]


def test_backfilled_hours_before_first_clock_tick_are_corrected(run, stack):
    data_dir = stack(
        exceed=to_export_cells(*ON_TIME_READINGS[2:]), readings=[LATE_READING]
    )
    run("stream_reports_by_clock", data_dir, ticks=[[hour(14)]])
    assert factory(run("correct_exported_reports", data_dir, exported_at=hour(11))) == [
        (hour(10), 100.0)
    ]


def test_appending_to_log_day_recomputes_only_affected_hours(run, stack, rows_moved):
    filler_readings = [make_reading(f"other{i}", hour(9), 1) for i in range(3000)]
    data_dir = stack(
        readings=[
            *ON_TIME_READINGS,
            *filler_readings,
            make_reading("so2", utc_time("09:30"), 30, hour(11)),
        ]
    )
    run("apply_late_log", data_dir)
    deliver(data_dir, LATE_READING)
    run("stream_late_readings", data_dir)
    with rows_moved() as row_counts:
        result_df = run("apply_late_log", data_dir)
    assert row_counts["read"] < len(filler_readings) / 10
    assert factory(result_df.filter("is_current")) == [
        (hour(9), 40.0),
        (hour(10), 100.0),
    ]


def test_late_readings_are_reapplied_after_rerun_from_older_export(run, stack, reopen):
    data_dir = stack(exceed=to_export_cells(*ON_TIME_READINGS), readings=[LATE_READING])
    run(
        "hourly_emission_run",
        stack(exceed=to_export_cells(*ON_TIME_READINGS, LATE_READING)),
        as_of=hour(11),
        exported_at=hour(13),
    )
    run("stream_late_readings", data_dir)
    assert factory(run("apply_late_log", data_dir)) == [(hour(10), 100.0)]
    assert factory(
        run("hourly_emission_run", data_dir, as_of=hour(11), exported_at=hour(11))
    ) == [(hour(10), 20.0)]
    assert factory(run("apply_late_log", data_dir).filter("is_current")) == [
        (hour(10), 100.0)
    ]
    version = reopen().version
    run("apply_late_log", data_dir)
    assert reopen().version == version


def test_log_polling_picks_up_new_readings_and_recovers_from_commit_conflict(
    run, stack, overtaken, monkeypatch
):
    data_dir = stack(readings=ON_TIME_READINGS)

    def fake_wall_clock(every_seconds: int):
        yield
        deliver(data_dir, LATE_READING)
        run("stream_late_readings", data_dir)
        with overtaken(lambda: run("apply_late_log", data_dir)):
            yield
        deliver(data_dir, make_reading("flow", hour(10), 4000, hour(13)))
        run("stream_late_readings", data_dir)
        yield

    monkeypatch.setattr(reports, "wall_clock", fake_wall_clock)
    result_df = run("apply_late_log", data_dir, every_seconds=1)
    assert factory(result_df.filter("is_current")) == [
        (hour(9), 20.0),
        (hour(10), 150.0),
    ]


def test_delayed_reading_is_counted_once_after_full_republish(run, stack):
    data_dir = stack(readings=ON_TIME_READINGS)
    run("stream_hourly_reports", data_dir)
    deliver(data_dir, make_reading("so2", utc_time("09:40"), 40))
    assert factory(run("write_reports", data_dir)) == [
        (hour(9), 50.0),
        (hour(10), 20.0),
    ]
    deliver(data_dir, make_reading("so2", utc_time("09:50"), 100), LATE_READING)
    run("stream_hourly_reports", data_dir)
    run("stream_late_readings", data_dir)
    assert factory(run("apply_late_log", data_dir).filter("is_current")) == [
        (hour(9), 100.0),
        (hour(10), 100.0),
    ]

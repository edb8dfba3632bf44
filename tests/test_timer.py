"""Tests for closing and publishing hourly windows on clock ticks."""

from datetime import datetime, timedelta, timezone

import pytest

from fluewatch.jobs.reports import OUTBOX
from fluewatch.queries import streams
from fluewatch.streaming import timer
from fluewatch.streaming.arrivals import missed_table
from fluewatch.streaming.reports import REPORTS_JOB
from tests.plants import generate_dirty_plant
from tests.support import (
    assert_matches_sql,
    utc_time,
    deliver,
    hour,
    make_reading,
    rows,
    write_inputs,
)

HOUR_10_READINGS = [
    make_reading("so2", utc_time("10:10"), 10),
    make_reading("flow", utc_time("10:10"), 2000),
]


@pytest.fixture
def publish(spark, output_dir):
    def run(data_dir, ticks, files_per_batch=None, **query_kwargs):
        options = streams.StreamOptions(output_dir, files_per_batch=files_per_batch)
        return streams.stream_reports_by_clock(
            spark, data_dir, ticks=ticks, options=options, **query_kwargs
        )

    return run


def hours(result) -> list[tuple]:
    return rows(
        result.filter("report IN ('factory', 'empty')"),
        "hour_start",
        "report",
        "so2_emission",
        "published_at",
    )


def test_idle_feed_hours_are_published_exactly_once_across_restarts(
    publish, stack, reopen, stop_at_commit
):
    data_dir = stack(readings=[*HOUR_10_READINGS, make_reading("so2", hour(20), 1)])
    with stop_at_commit(4):
        publish(
            data_dir,
            [[utc_time("10:30")], [utc_time("10:59:59.9")], [utc_time("11:00")]],
        )
    assert rows(reopen().read(timer.PUBLISHED_HOURS)) == [(hour(9), utc_time("10:30"))]
    for restart_time in (utc_time("12:10"), utc_time("12:20")):
        assert hours(publish(data_dir, [[restart_time]])) == [
            (hour(9), "empty", None, utc_time("10:30")),
            (hour(10), "factory", 20.0, utc_time("12:10")),
            (hour(11), "empty", None, utc_time("12:10")),
        ]
    assert reopen().read(OUTBOX).count() == 3
    assert rows(reopen().read(timer.UNPUBLISHED_TOTALS), "hour_start") == [(hour(20),)]


def test_reading_is_included_if_stored_before_closing_tick(publish, stack, reopen):
    data_dir = stack(readings=HOUR_10_READINGS)
    delayed_reading = make_reading("so2", utc_time("10:40"), 500)

    def generate_ticks():
        yield [utc_time("11:00:59")]
        deliver(
            data_dir,
            make_reading("so2", utc_time("10:20"), 20, utc_time("11:04:59")),
            make_reading("so2", hour(10), 900, utc_time("11:05")),
        )
        yield [utc_time("11:05")]
        deliver(data_dir, delayed_reading)
        yield [utc_time("11:30")]

    assert hours(publish(data_dir, generate_ticks(), grace_seconds=60)) == [
        (hour(10), "factory", 30.0, utc_time("11:05"))
    ]
    assert rows(reopen().read(missed_table(REPORTS_JOB))) == [
        (*delayed_reading, hour(10))
    ]


def test_results_match_sql_across_batches_and_restarts(publish, tmp_path):
    tables = generate_dirty_plant(seed=3)
    readings = tables.pop("readings")
    ticks = sorted(fired_at for _, fired_at in tables["job_runs"])
    data_dir = write_inputs(tmp_path / "in", **tables)
    middle_tick = ticks[len(ticks) // 2]
    arrival_cutoff = middle_tick + timedelta(hours=9)
    deliver(data_dir, *(row for row in readings if row[3] < arrival_cutoff))
    publish(
        data_dir, [[tick for tick in ticks if tick <= middle_tick]], files_per_batch=1
    )
    deliver(data_dir, *(row for row in readings if row[3] >= arrival_cutoff))
    assert_matches_sql(publish(data_dir, [ticks]), data_dir, "stream_scheduled_reports")


def test_defaults_to_wall_clock_and_store_rejects_different_closing_mode(
    spark, publish, stack, output_dir
):
    data_dir = stack(readings=HOUR_10_READINGS)
    started_at = datetime.now(timezone.utc)
    ((hour_start, report, _, published_at),) = hours(publish(data_dir, None))
    assert (
        report == "empty"
        and started_at <= published_at
        and 1 <= (published_at - hour_start) / timedelta(hours=1) < 2
    )
    with pytest.raises(ValueError, match="closed by a clock"):
        streams.stream_hourly_reports(
            spark, data_dir, options=streams.StreamOptions(output_dir)
        )

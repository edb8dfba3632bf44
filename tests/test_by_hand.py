"""Edge-case tests for individual queries, using small synthetic inputs and hand-calculated results."""

import json
from datetime import date

import pytest

from fluewatch.cli import get_all_queries
from tests.plants import build_single_stack_catalog, build_small_plant
from tests.support import (
    FLOW,
    NOX,
    SO2,
    STACK,
    utc_time,
    cell,
    hour,
    make_reading,
    rows,
    write_inputs,
)

DAY = date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the single-stack catalog, with optional extra rows per table."""

    def run_query(name: str, **extra_rows):
        tables = {
            table: build_single_stack_catalog().get(table, [])
            + extra_rows.get(table, [])
            for table in {*build_single_stack_catalog(), *extra_rows}
        }
        return get_all_queries()[name](spark, write_inputs(tmp_path, **tables))

    return run_query


def make_constant_readings(*hours: int) -> list:
    """Build readings that produce an SO2 emission of 20 in each given hour."""
    return [
        make_reading(signal, hour(n), value)
        for n in hours
        for signal, value in (("so2", 10), ("flow", 2000))
    ]


@pytest.mark.parametrize(
    "name, expected",
    {
        "emissions_by_device": [
            (None, 0.0, None, None, None),
            ("D1", 60.0, 80.0, 10.0, 1),
            ("D2", 0.0312, None, None, 1),
            ("D3", None, 0.0, None, 1),
            ("D4", 4.0, None, None, 1),
            ("D5", None, None, 4.5, 2),
            ("D6", None, 0.0, None, None),
        ],
        "emissions_by_branch": [
            ("B1", 60.0312, 80.0, 10.0, 1),
            ("B2", None, 0.0, None, 1),
            ("B3", None, None, 4.5, 2),
        ],
        "emissions_by_factory": [(1, 64.0312, 80.0, 10.0), (2, 0.0, None, 4.5)],
    }.items(),
)
def test_small_plant_reports_match_expected_values(spark, tmp_path, name, expected):
    report_df = get_all_queries()[name](
        spark, write_inputs(tmp_path, **build_small_plant())
    )
    assert [row[1:] for row in rows(report_df) if row[0] == hour(10)] == expected


JOB_RUN_TABLES = {
    "readings": [
        *make_constant_readings(9, 10),
        make_reading("so2", utc_time("10:30"), 30, stored_at=hour(11)),
    ],
    "job_runs": [
        (1, utc_time("10:59:59.96")),
        (2, hour(11)),
        (3, utc_time("11:00:01")),
        (4, utc_time("11:00:01")),
        (5, hour(12)),
    ],
}


def test_run_reports_previous_hour_from_readings_stored_strictly_before_run_time(run):
    factory_df = run("scheduled_run_reports", **JOB_RUN_TABLES).filter(
        "report = 'factory'"
    )
    actual = rows(factory_df, "run_id", "hour_start", "so2_emission")
    assert actual == [
        (1, hour(9), 20.0),
        (2, hour(10), 20.0),
        (3, hour(10), 40.0),
        (4, hour(10), 40.0),
    ]


def test_lookup_uses_only_latest_run(run):
    requests = [
        (1, hour(10), "byfactory", 1),
        (2, hour(10), "ByFactory", 1),
        (3, hour(11), "bydevice", -1),
        (4, hour(11), "bydevice", 1),
        (4, hour(11), "bydevice", 1),
        (5, utc_time("11:30"), "bysubfactory", 1),
        (6, utc_time("11:30"), "byfactory", 77),
        (7, hour(12), "byfactory", 1),
    ]
    assert [
        row[:6]
        for row in rows(
            run("answer_lookups", **JOB_RUN_TABLES, lookup_requests=requests)
        )
    ] == [
        (1, "not_ready", None, None, None, None),
        (2, "bad_request", None, None, None, None),
        (3, "bad_request", None, None, None, None),
        (4, "ok", 2, hour(10), 1, 20.0),
        (5, "ok", 4, hour(10), 1, 40.0),
        (6, "ok", 4, hour(10), 0, None),
        (7, "ok", 5, hour(11), 0, None),
    ]


def test_lookup_is_stale_from_next_hour_boundary_until_next_run(run):
    requests = [
        (n, utc_time(time), "byfactory", 1)
        for n, time in enumerate(["10:00", "11:59:59", "12:00", "14:30"])
    ]
    assert rows(
        run("lookup_freshness", job_runs=[(1, hour(11))], lookup_requests=requests)
    ) == [(DAY, 1, 3, 2, 3)]


def test_request_returns_latest_completed_hour(run):
    request_params = [
        ("09:59:59", 1),
        ("10:00", 1),
        ("12:59", 1),
        ("13:00", 1),
        ("13:00", 77),
        ("13:00", -1),
    ]
    requests = [
        (n, utc_time(time), "byfactory", customer)
        for n, (time, customer) in enumerate(request_params)
    ] * 2
    late_reading = make_reading("so2", utc_time("12:30"), 900, stored_at=hour(13))
    actual = rows(
        run(
            "serve_published_reports",
            readings=[*make_constant_readings(9, 12), late_reading],
            lookup_requests=requests,
        )
    )
    expected_data = [
        {
            "customer_id": 1,
            "so2_emission": 20.0,
            "nox_emission": None,
            "tdc_emission": None,
        }
    ]
    assert [(*row[1:6], row[-1] and json.loads(row[-1])["data"]) for row in actual] == [
        (None, 1, 1, 0, None, None),
        (hour(9), 1, 2, 1, 20.0, expected_data),
        (hour(12), 1, 1, 1, 20.0, expected_data),
        (hour(12), 77, 1, 0, None, []),
    ]


def test_device_change_at_end_of_hour_applies_to_that_hour(run):
    changes = [
        (1, hour(2), "upsert", "D", "Stack", "moved", 1, STACK),
        (2, utc_time("03:00:01"), "upsert", "D", "Fan", "moved", 1, 5),
        (3, utc_time("04:30"), "delete", "D", None, None, None, None),
    ]
    actual = rows(
        run(
            "branch_emissions_as_of",
            readings=make_constant_readings(0, 1, 2, 3, 4),
            device_changes=changes,
        )
    )
    expected = [
        (hour(0), "B", 20.0),
        (hour(1), "moved", 20.0),
        (hour(2), "moved", 20.0),
        (hour(3), "moved", 0.0),
    ]
    assert [row[:3] for row in actual] == expected


def test_legacy_rules_count_duplicate_rows_and_emit_once_per_flow_customer(run):
    extra_rows = {
        "t_signal": [
            ("spare", "出口", 1, 1, SO2),
            ("spare", "again", 1, 1, SO2),
            ("theirs", "出口", 2, 1, FLOW),
        ],
        "t_device_signal": [("spare", "D"), ("spare", "D"), ("theirs", "D")],
    }
    values = {"so2": 10, "spare": 20, "flow": 2000, "theirs": 4000}
    cells = [cell(signal, hour(10), value) for signal, value in values.items()]
    assert rows(run("migration_differences", **extra_rows, exceed=cells)) == [
        (hour(10), 1, "so2", 108.0, 45.0, -63.0)
    ]


def test_longer_signal_id_collides_only_within_scan_range(run):
    start = int(hour(10).timestamp())
    longer_ids = [f"so2{start + seconds}" for seconds in (-1, 0, 3598, 3599)]
    cells = [cell(signal, utc_time("10:30"), 1) for signal in ("so2", *longer_ids)]
    assert rows(run("row_key_collisions", exceed=cells)) == [
        ("so2", hour(10), signal, 1) for signal in longer_ids[1:3]
    ]


def test_catalog_audit_reports_each_issue_and_ignores_exact_duplicates(run):
    signals = [
        ("so2", "出口", 1, 1, SO2),
        ("a", None, None, 1, NOX),
        ("b", "x", 2, 1, FLOW),
        ("b", "y", 2, 1, FLOW),
    ]
    links = [("so2", "D"), ("b", "D"), ("b", "d"), ("ghost", "D"), ("a", None)]
    devices = [
        ("D", "Stack", "B", 1, STACK),
        ("E", "one", None, 1, 1),
        ("E", "two", None, 1, 1),
        ("F", "", None, 1, 1),
    ]
    assert rows(
        run("catalog_audit", t_signal=signals, t_device_signal=links, t_device=devices)
    ) == [
        ("conflicting_device", "E"),
        ("conflicting_signal", "b"),
        ("flow_off_stack", "b"),
        ("no_branch", "F"),
        ("no_customer", "a"),
        ("no_name", "a"),
        ("owner_mismatch", "b"),
        ("shared_signal", "b"),
        ("unknown_device", "d"),
        ("unknown_signal", "ghost"),
        ("unlinked", "a"),
    ]


def test_reading_disposition_uses_first_matching_reason(run):
    signals = [
        ("o2", None, None, 1, 9),
        ("lost", None, None, 1, SO2),
        ("mute", None, 1, 1, SO2),
    ]
    signals.append(("fan", "", 1, 1, FLOW))
    signal_ids = None, "SO2", "o2", "lost", "mute", "so2-in", "fan", "so2"
    feed = [make_reading(signal, utc_time("10:59:59"), "ERR") for signal in signal_ids]
    feed += [
        make_reading("so2", utc_time("10:59:58"), "ERR"),
        *make_constant_readings(10, 10),
    ]
    reasons = [
        "bad_value",
        "flow_off_stack",
        "inlet",
        "last_second",
        "no_customer",
        "no_name",
        "other_category",
    ]
    expected = [(DAY, reason, 1, 1) for reason in (*reasons, "unknown_signal")]
    expected += [(DAY, "counted", 4, 2), (DAY, "no_key", 1, 0)]
    assert rows(run("reading_disposition", t_signal=signals, readings=feed)) == sorted(
        expected
    )


def test_exceedance_requires_mean_above_lowest_limit_in_effect_at_hour_start(run):
    limits = [
        ("D", SO2, 10.0, None, None),
        ("D", SO2, float("nan"), None, None),
        ("D", NOX, 1.0, None, None),
    ]
    limits += [
        ("D", SO2, 9.0, utc_time("00:30"), hour(3)),
        ("D", SO2, 8.0, hour(2), utc_time("02:01")),
    ]
    actual = rows(
        run(
            "limit_exceedances",
            readings=make_constant_readings(0, 1, 2, 3),
            emission_limits=limits,
        )
    )
    assert actual == [
        (hour(1), 1, "D", "so2", 1, 10.0, 9.0),
        (hour(2), 1, "D", "so2", 1, 10.0, 8.0),
    ]


def test_gap_requires_more_than_two_hours_between_valid_readings(run):
    feed = [
        make_reading("a", utc_time(time), 1)
        for time in ("00:00", "02:00", "04:00:00.5")
    ]
    feed += [
        make_reading("a", utc_time(time), "ERR")
        for time in ("02:00", "03:00", "03:00", "09:00")
    ]
    assert rows(run("signal_gaps", readings=feed)) == [
        ("a", hour(2), utc_time("04:00:00.5"), 7200.5, 2)
    ]


def test_time_weighted_mean_forward_fills_for_at_most_one_hour(run):
    feed = [
        make_reading("a", utc_time("10:15"), 99),
        make_reading("a", utc_time("10:15"), 10, hour(12)),
        make_reading("a", utc_time("10:45"), 40),
    ]
    actual = rows(run("time_weighted_mean", readings=feed))
    assert actual == [("a", hour(10), 2700.0, 20.0), ("a", hour(11), 2700.0, 40.0)]


def test_operating_hour_without_valid_mean_is_imputed_from_other_hours(run):
    feed = [
        *make_constant_readings(1, 2),
        make_reading("flow", hour(3), 30_000),
        make_reading("so2", hour(3), "ERR"),
    ]
    feed.append(make_reading("flow", hour(4), 0))
    assert rows(run("unmonitored_operation", readings=feed)) == [
        (DAY, "D", "so2", 3, 1, 300.0)
    ]


def test_exceedance_is_spike_driven_only_if_mean_without_spikes_is_within_limit(run):
    values_by_hour = {
        1: [9, 10, 11, 9, 10, 11, 9, 11],
        2: [10, 10, 10, 210],
        3: [13, 13, 13, 201],
    }
    feed = [
        make_reading("so2", hour(n + i / 10), value)
        for n, values in values_by_hour.items()
        for i, value in enumerate(values)
    ]
    actual = rows(
        run(
            "spike_driven_exceedances",
            readings=feed,
            emission_limits=[("D", SO2, 12.0, None, None)],
        )
    )
    assert actual == [(hour(2), 1, "D", "so2", 12.0, 60.0, 1, 10.0)]


def test_reading_arriving_exactly_at_end_of_grace_period_is_late(run):
    actual = rows(
        run(
            "grace_period_tradeoff",
            readings=[
                *make_constant_readings(9),
                make_reading("so2", hour(10), 1, utc_time("11:01")),
            ],
        )
    )
    assert actual[:2] == [(1, 0, 3, 1, 2, 1), (1, 60, 3, 1, 2, 1)] and {
        row[2:] for row in actual[2:]
    } == {(3, 0, 2, 0)}

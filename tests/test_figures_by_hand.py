"""Tests for detail, audit and trend queries on small synthetic datasets with hand-calculated expected values."""

from datetime import date, datetime, timedelta, timezone

import pytest

from fluewatch.cli import get_all_queries
from tests.plants import build_single_stack_catalog, build_small_plant
from tests.support import (
    FLOW,
    NOX,
    SO2,
    STACK,
    assert_same_rows,
    utc_time,
    cell,
    hour,
    make_reading,
    rows,
    write_inputs,
)

DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)
SERIES_KEY = (1, "D", "so2")


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the single-stack catalog plus any extra rows and asserts its output."""

    def assert_query_result(name: str, expected: list[tuple], **extra_rows) -> None:
        tables = {
            table: build_single_stack_catalog().get(table, [])
            + extra_rows.get(table, [])
            for table in {*build_single_stack_catalog(), *extra_rows}
        }
        assert_same_rows(
            rows(get_all_queries()[name](spark, write_inputs(tmp_path, **tables))),
            expected,
        )

    return assert_query_result


def hourly(signal_no: str, values_by_hour: dict) -> list:
    return [
        make_reading(signal_no, hour(offset), value)
        for offset, value in values_by_hour.items()
    ]


def make_emission_readings(emissions: dict) -> list:
    """Build SO2 and flow readings with the flow fixed at 1000, so the emission equals the concentration."""
    return hourly("so2", emissions) + hourly("flow", dict.fromkeys(emissions, 1000))


@pytest.mark.parametrize(
    "name, expected",
    {
        "device_emission_detail": [
            (1, "D1", "so2", "Stack 1", 30.0, 2000.0, 60.0),
            (1, "D2", "so2", "Stack 2", 0.25, 125.0, 0.0312),
            (1, "D4", "so2", "Stack 4", 8.0, 500.0, 4.0),
            (2, None, "so2", None, 9.0, 0.0, 0.0),
            (1, "D1", "nox", "Stack 1", 40.0, 2000.0, 80.0),
            (1, "D3", "nox", "Vent 3", 70.0, 0.0, 0.0),
            (1, "D6", "nox", None, 11.0, 0.0, 0.0),
        ],
        "attach_device_name": [
            (1, "D1", "so2", 60.0, "Stack 1"),
            (1, "D2", "so2", 0.0312, "Stack 2"),
            (1, "D4", "so2", 4.0, "Stack 4"),
            (2, None, "so2", 0.0, None),
            (1, "D1", "nox", 80.0, "Stack 1"),
            (1, "D3", "nox", 0.0, "Vent 3"),
            (1, "D6", "nox", 0.0, None),
        ],
        "emission_hierarchy": [
            ("device", 1, "B1", "D1", "so2", 60.0, 1),
            ("device", 1, "B1", "D2", "so2", 0.0312, 1),
            ("device", 1, None, "D4", "so2", 4.0, 1),
            ("branch", 1, "B1", None, "so2", 60.0312, 2),
            ("factory", 1, None, None, "so2", 64.0312, 3),
            ("device", 2, None, None, "so2", 0.0, 1),
            ("factory", 2, None, None, "so2", 0.0, 1),
            ("device", 1, "B1", "D1", "nox", 80.0, 1),
            ("device", 1, "B2", "D3", "nox", 0.0, 1),
            ("device", 1, None, "D6", "nox", 0.0, 1),
            ("branch", 1, "B1", None, "nox", 80.0, 1),
            ("branch", 1, "B2", None, "nox", 0.0, 1),
            ("factory", 1, None, None, "nox", 80.0, 3),
        ],
    }.items(),
)
def test_small_plant_gas_emissions_for_hour_10(spark, tmp_path, name, expected):
    result_df = get_all_queries()[name](
        spark, write_inputs(tmp_path, **build_small_plant())
    ).filter("metric != 'tdc'")
    assert_same_rows(
        rows(result_df.filter(result_df["hour_start"] == hour(10)).drop("hour_start")),
        expected,
    )


def test_union_preserves_duplicates_nulls_and_rows_from_both_sources(check):
    ts = hour(10)
    export = [cell("a", ts, 1), (cell("b", ts, 0)[0], {}), (b"no time", {})]
    feed = [("a", ts, "1", ts), ("a", ts, "1", ts), (None, None, None, ts)]
    store_rows = [("store", "a", ts, "1", None), ("store", "b", ts, None, None)]
    check(
        "union_readings",
        store_rows + [("feed", *row) for row in feed],
        exceed=export,
        readings=feed,
    )


@pytest.mark.parametrize(
    "name, n_columns", [("customers_by_metric", 3), ("distinct_customers", 2)]
)
def test_customer_queries_include_inlets_and_sensors_with_null_name_or_id(
    check, name, n_columns
):
    extra_signals = [("SO2", None, 1, 1, SO2)] * 2 + [
        (None, "", 2, 1, NOX),
        ("a", "", None, 1, NOX),
        ("b", "", 3, 1, 99),
    ]
    check(
        name,
        [row[:n_columns] for row in [("so2", 1, 3), ("gasflow", 1, 1), ("nox", 2, 0)]],
        t_signal=extra_signals,
    )


def test_unmatched_signals_include_mistyped_ids_and_outlets_without_readings(check):
    feed = hourly(" SO2", {1: 1, 3: "ERR"}) + [
        make_reading(signal, None, 1, hour(1)) for signal in ("flow", "x", None)
    ]
    expected = [
        (" SO2", "uncatalogued", 2, hour(1), hour(3), "so2"),
        ("x", "uncatalogued", 1, None, None, None),
        ("so2", "silent", 0, None, None, None),
    ]
    check("unmatched_signals", expected, readings=feed)


def test_reconciles_store_and_feed_by_parsed_value_at_second_precision(check):
    timestamps = [
        datetime(2024, 2, 27, tzinfo=timezone.utc) + timedelta(seconds=n)
        for n in (0, 1, 2, 3, 14_399, 14_400)
    ]
    export = [
        cell("a", timestamps[n], val)
        for n, val in {0: "12.5", 1: "nan", 2: "7", 3: "7", 5: "7"}.items()
    ]
    feed = [
        make_reading("a", timestamps[n], val)
        for n, val in {0: "+12.50", 1: None, 2: "7", 4: "7", 5: "7"}.items()
    ]
    correction = make_reading(
        "a", timestamps[2] + timedelta(seconds=0.5), "6", timestamps[3]
    )
    check(
        "reconcile_store_and_feed",
        [("a", 2, 1, 1, 1)],
        exceed=export,
        readings=[*feed, correction],
    )


def test_report_levels_differ_for_devices_with_null_branch_or_different_owner(check):
    devices = [("E", "", None, 1, STACK), ("F", "", "B", 2, STACK)]
    links = [
        (signal_no, device_no) for signal_no in ("so2", "flow") for device_no in "EF"
    ]
    expected = [
        (hour(0), 1, "so2", 15.0, 10.0, 10.0, 5.0, 5.0),
        (hour(0), 2, "so2", 0.0, 0.0, 5.0, 0.0, -5.0),
    ]
    check(
        "reconcile_report_levels",
        expected,
        t_device=devices,
        t_device_signal=links,
        readings=make_emission_readings({0: 5, 1: 0}),
    )


def test_zero_emissions_are_classified_by_first_matching_cause(check):
    causes_by_device = {
        None: "unlinked",
        "unknown": "unregistered",
        "vent": "not_stack",
        "bare": "no_flow_signal",
    }
    causes_by_hour = {1: "no_flow_reading", 2: "no_concentration", 3: "measured_zero"}
    check(
        "zero_emission_causes",
        [
            (hour(0), 1, device_no, "nox", cause)
            for device_no, cause in causes_by_device.items()
        ]
        + [
            (hour(offset), *SERIES_KEY, cause)
            for offset, cause in causes_by_hour.items()
        ],
        t_signal=[("loose", "", 1, 1, NOX), ("nox", "", 1, 1, NOX)],
        t_device=[("vent", "", "B", 1, 1), ("bare", "", "B", 1, STACK)],
        t_device_signal=[("nox", device_no) for device_no in causes_by_device],
        readings=[
            *hourly("loose", {0: 1}),
            *hourly("nox", {0: 1}),
            *hourly("so2", {1: "ERR"}),
        ]
        + make_emission_readings({2: "ERR", 3: 0.00004, 4: -1}),
    )


def test_capture_rate_covers_every_day_in_feed(check):
    feed = hourly("so2", {0: 1, 0.5: "ERR", 1: 1, 2: "ERR"}) + [
        make_reading("so2", utc_time("03:59:59"), 1)
    ]
    missing = [(DAY, "gasflow"), (NEXT_DAY, "gasflow"), (NEXT_DAY, "so2")]
    expected = [
        (DAY, *SERIES_KEY, 2, 1, 21, 2 / 24),
        *((day, 1, "D", metric, 0, 0, 24, 0.0) for day, metric in missing),
    ]
    check("data_capture_rate", expected, readings=feed + hourly("stray", {30: 1}))


def test_flags_signal_as_stuck_after_five_equal_samples_over_three_hours(check):
    feed = hourly(
        "stuck",
        {22: 12.5, 23: "+12.50", 23.2: "ERR", 23.5: 12.5, 24: 12.5, 25: 12.5, 26: 13},
    )
    feed += hourly("few", dict.fromkeys([0, 1, 2, 9], 5)) * 2 + hourly(
        "off", dict.fromkeys(range(9), 0)
    )
    feed += hourly("brief", dict.fromkeys([0, 0.5, 1, 2, 2.99], 5))
    check("stuck_signals", [("stuck", hour(22), hour(25), 12.5, 5)], readings=feed)


def test_parallel_sensor_agreement_uses_overlapping_full_hours(check):
    feed = (
        hourly("so2", {0: 10, 1: 20, 2: 99})
        + hourly("Spare", {0: 11})
        + [make_reading("Spare", utc_time("01:59:59"), 15)]
    )
    spare_sensor = {
        "t_signal": [("Spare", "", 1, 1, SO2)],
        "t_device_signal": [("Spare", "D")],
    }
    check(
        "parallel_sensor_agreement",
        [("D", "so2", "Spare", "so2", 2, 13.0, 15.0, 3.0, 5.0)],
        readings=feed,
        **spare_sensor,
    )


def test_correlation_requires_24_overlapping_hours_and_nonzero_variance(check):
    feed = hourly("so2", {n: n for n in range(25)}) + hourly(
        "flow", {n: 100 - 2 * n for n in range(24)}
    )
    feed += hourly("nox", dict.fromkeys(range(1, 25), 0.1))
    nox_sensor = {
        "t_signal": [("nox", "", 1, 1, NOX)],
        "t_device_signal": [("nox", "D")],
    }
    expected = [(1, "D", "gasflow", "so2", 24, -1.0), (1, "D", "nox", "so2", 24, None)]
    check("metric_correlation", expected, readings=feed, **nox_sensor)


def test_asof_join_uses_latest_flow_within_one_hour_and_max_on_ties(check):
    feed = hourly("flow", {0.5: 1000, 1.75: 4000}) + hourly("flow2", {0.5: 3000})
    feed += hourly("so2", {0: 9, 1.5: 10, 1.6: 99, 1.75: 5})
    second_flow_sensor = {
        "t_signal": [("flow2", "", 2, 1, FLOW)],
        "t_device_signal": [("flow2", "D")],
    }
    expected = [(hour(0), *SERIES_KEY, 1, 0, None), (hour(1), *SERIES_KEY, 3, 2, 25.0)]
    check("paired_sample_emissions", expected, readings=feed, **second_flow_sensor)


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(check):
    expected = [
        (hour(n), *SERIES_KEY, 2.0 * (n - 20), 20 < n < 27) for n in range(20, 28)
    ]
    feed = hourly("so2", {19: "ERR", 20: 0, 22: "ERR", 27: 14, 35: 1})
    check(
        "fill_missing_hours",
        [*expected, (hour(35), *SERIES_KEY, 1.0, False)],
        readings=feed,
    )


def test_daily_totals_use_local_day_and_month_boundaries(check):
    expected = [
        (1, "so2", date(2023, 12, 31), 1, 7.0, hour(-9), 7.0),
        (1, "so2", DAY, 3, 0.4, hour(-8), 0.4),
        (1, "so2", NEXT_DAY, 1, 1.0, hour(16), 1.4),
    ]
    check(
        "daily_emission_totals",
        expected,
        readings=make_emission_readings({-9: 7, -8: 0.2, 3: 0, 15: 0.2, 16: 1}),
    )


def test_top_five_emitter_shares_are_relative_to_all_positive_totals(check):
    emissions = {"a": 4, "B": 4, "c": 6, "d": 3, "e": 2, "f": 1, "g": -5}
    check(
        "top_emitters",
        [
            (
                DAY,
                1,
                "nox",
                rank,
                name,
                None,
                float(emissions[name]),
                emissions[name] / 20,
            )
            for rank, name in enumerate("cBade", 1)
        ],
        t_signal=[(name, "", 1, 1, NOX) for name in emissions],
        t_device=[(name, None, "B", 1, STACK) for name in emissions],
        t_device_signal=[
            (signal_no, name) for name in emissions for signal_no in (name, "flow")
        ],
        readings=[
            make_reading(name, hour(0), value)
            for name, value in (emissions | {"flow": 1000}).items()
        ],
    )


def test_day_over_day_change_uses_only_hours_present_in_both_days(check):
    expected = [
        (NEXT_DAY, 1, "B", "so2", 2, 3.0, 4.0, -0.25),
        (date(2024, 1, 3), 1, "B", "so2", 1, 5.0, 0.0, None),
    ]
    check(
        "day_over_day_change",
        expected,
        readings=make_emission_readings(
            {0: 1, 1: 3, 2: 50, 24: 0, 25: 3, 27: 70, 48: 5}
        ),
    )


def test_hour_of_day_profile_uses_local_hours_and_exact_medians(check):
    expected = [(1, "so2", 8, 4, 4.0, 2.5, 2 / 3), (1, "so2", 0, 1, 14.0, 14.0, 7 / 3)]
    check(
        "hour_of_day_profile",
        expected,
        readings=make_emission_readings({0: 0, 24: 2, 48: 3, 72: 11, 16: 14}),
    )


def test_rolling_window_spans_24_clock_hours(check):
    feed = hourly("so2", {0: 8, 0.5: 10, 5: "ERR", 23: 3, 24: 1})
    stats_by_hour = {0: (1, 9.0, 9.0), 23: (2, 6.0, 9.0), 24: (2, 2.0, 3.0)}
    check(
        "rolling_concentration",
        [(hour(n), *SERIES_KEY, *stats) for n, stats in stats_by_hour.items()],
        readings=feed,
    )


def test_detects_starts_and_stops_across_missing_hours_and_days(check):
    feed = hourly("flow", {0: 1001, 1: "ERR", 5: 1000, 50: 2000, 51: 2000})
    check(
        "operating_time",
        [("D", DAY, 1, 1, 22, 0, 1), ("D", date(2024, 1, 3), 2, 0, 22, 1, 0)],
        readings=feed,
    )


def test_exceedance_episode_spans_midnight_but_ends_at_missing_hour(check):
    expected = [
        (*SERIES_KEY, hour(23), hour(26), 3, 50.0, hour(24), 140.0),
        (*SERIES_KEY, hour(27), hour(28), 1, 36.0, hour(27), 36.0),
    ]
    feed = make_emission_readings({22: 35, 23: 40, 24: 50, 25: 50, 27: 36})
    check(
        "exceedance_episodes",
        expected,
        readings=feed,
        emission_limits=[("D", SO2, 35.0, None, None)],
    )


def test_episode_signal_ranges_are_padded_by_one_hour_on_each_side(check):
    feed = hourly("so2", {8.5: 1, 9: "ERR", 10: 40, 11.5: 1, 12: 1})
    time_range = (hour(9), hour(12))
    expected = [
        ("flow", *time_range, None, None, None),
        *(("so2", *time_range, *row[1:]) for row in feed[1:4]),
    ]
    check(
        "serve_signal_ranges",
        expected,
        readings=feed,
        emission_limits=[("D", SO2, 35.0, None, None)],
    )


def test_removal_efficiency_is_not_clamped_and_requires_positive_inlet(check):
    feed = hourly("so2-in", {0: 100, 1: 10, 2: 0, 3: "ERR"}) + hourly(
        "so2", {0: 5, 1: 30, 2: 1, 3: 1}
    )
    stats_by_hour = {0: (100.0, 5.0, 0.95), 1: (10.0, 30.0, -2.0), 2: (0.0, 1.0, None)}
    expected = [
        (hour(offset), *SERIES_KEY, *stats) for offset, stats in stats_by_hour.items()
    ]
    check(
        "removal_efficiency",
        expected,
        readings=[*feed, make_reading("so2-in", utc_time("00:59:59"), 900)],
    )

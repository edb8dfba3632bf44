"""Synthetic input tables for the tests, including deliberately malformed rows."""

import random
from datetime import datetime, timedelta, timezone

from tests.support import FLOW, NOX, SO2, STACK, TDC, utc_time, cell, make_reading

# signal_no, name, customer, category, device (None if unlinked), and readings by time of day.
_SENSORS = [
    (
        "S01",
        "出口SO2",
        1,
        SO2,
        "D1",
        {"09:59:58": 999, "10:00": 10, "10:30": 20, "10:59:59": 999, "11:00": 999},
    ),
    ("S02", "SO2 spare", 1, SO2, "D1", {"10:59:58": 60}),
    ("S03", "脱硫进口SO2", 1, SO2, "D1", {"10:10": 500}),
    ("S04", "出口NOx", 1, NOX, "D1", {"10:10": 40}),
    ("S05", "出口烟尘", 1, TDC, "D1", {"10:10": 5, "10:20": "nan"}),
    ("S06", "出口流量", 1, FLOW, "D1", {"10:00": 1000, "10:30": 3000}),
    ("S07", "入口流量", 1, FLOW, "D1", {"10:10": 9000}),
    ("S08", "出口SO2", 1, SO2, "D2", {"10:10": 0.25}),
    ("S09", "出口流量", 1, FLOW, "D2", {"10:10": 125}),
    ("S10", "出口NOx", 1, NOX, "D3", {"10:10": 70}),
    ("S11", "出口流量", 1, FLOW, "D3", {"10:10": 500}),
    ("S12", "出口SO2", 1, SO2, "D4", {"10:10": 8}),
    ("S13", "出口流量", 1, FLOW, "D4", {"10:10": 500}),
    ("S14", "出口烟尘", 2, TDC, "D5", {"10:10": 3}),
    ("S15", "出口流量", 2, FLOW, "D5", {"10:10": 1500}),
    ("S16", "出口SO2", 2, SO2, None, {"10:10": 9}),
    ("S17", "出口NOx", 1, NOX, "D6", {"10:10": 11}),
    ("S18", "氧含量", 1, 99, "D1", {"10:10": 21}),
    ("S19", "出口流量", 2, FLOW, "D7", {"10:10": 700}),
    ("S20", "出口SO2", None, SO2, "D1", {"10:10": 999}),
]


def build_small_plant() -> dict[str, list]:
    """Build input tables for two customers, small enough to calculate the 10:00 reports by hand."""
    measurements = [
        (sensor[0], utc_time(time), value)
        for sensor in _SENSORS
        for time, value in sensor[-1].items()
    ]
    return {
        "t_device": [
            ("D1", "Stack 1", "B1", 1, STACK),
            ("D2", "Stack 2", "B1", 1, STACK),
            ("D3", "Vent 3", "B2", 1, 1),
            ("D4", "Stack 4", None, 1, STACK),
            ("D5", "Stack 5", "B3", 2, STACK),
            ("D7", "Stack 7", "B3", 2, STACK),
        ],
        "t_signal": [
            (signal, name, customer, 1, category)
            for signal, name, customer, category, _, _ in _SENSORS
        ],
        "t_device_signal": [
            (signal, device) for signal, _, _, _, device, _ in _SENSORS if device
        ],
        "readings": [make_reading(*row) for row in measurements],
        "exceed": [cell(*row) for row in measurements],
    }


def build_single_stack_catalog() -> dict[str, list]:
    """Build the catalog tables for a single stack, D, with the sensors `so2`, `so2-in` and `flow`."""
    sensors = {"so2": ("出口", SO2), "so2-in": ("进口", SO2), "flow": ("出口", FLOW)}
    return {
        "t_device": [("D", "Stack", "B", 1, STACK)],
        "t_signal": [
            (signal, name, 1, 1, category)
            for signal, (name, category) in sensors.items()
        ],
        "t_device_signal": [(signal, "D") for signal in sensors],
    }


def generate_dirty_plant(seed: int) -> dict[str, list]:
    """Generate all input tables from small value pools, so nulls, duplicates, ties and edge cases are common."""
    rng = random.Random(seed)
    pick = rng.choice
    start = datetime(2024, 2, 27, tzinfo=timezone.utc)
    signals = [f"S{n}" for n in range(22)] + [
        "s1",
        "S1 ",
        "",
        "Ｓ1",
        "传感器",
        "S117089",
        "S11708941",
        "D1",
        "😀",
    ]
    devices = [f"D{n}" for n in range(6)] + ["d1", "", "～", "😀"]
    branches = ["B1", "B1", "b1", "B1 ", "", '一"分\\厂', None]
    valid_values = [
        "12.5",
        "+12.50",
        " 3",
        "0",
        "-0.5",
        "1e3",
        "1000",
        "2500.25",
        ".5",
        "7.",
        "0.0000005",
        "40000",
    ]
    invalid_values = [
        None,
        "",
        "nan",
        "inf",
        "12,5",
        "3.4028235E38",
        "１２",
        "\t5",
        "5\n",
        "1e18",
        "0x10",
        "1d",
    ]

    def or_null(value):
        return None if rng.random() < 0.06 else value

    def random_ts(hours: int = 110) -> datetime:
        offset = pick([0, 0, 300, 900, 1800, 1800.25, 3300, 3598, 3599, 3599.5])
        return start + timedelta(hours=rng.randrange(hours), seconds=offset)

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_device_attrs() -> tuple:
        return (
            or_null(pick(["Stack", "烟囱"])),
            pick(branches),
            or_null(pick([1, 1, 2, 4])),
            or_null(pick([STACK] * 4 + [1])),
        )

    def make_signal_row(signal_no: str) -> tuple:
        name = pick(["出口", "出口", "inlet", "進口", "", "脱硫进口", "入口"])
        categories = [SO2, SO2, NOX, TDC, FLOW, FLOW, 9]
        return (
            signal_no,
            or_null(name),
            or_null(pick([1, 1, 2])),
            or_null(1),
            or_null(pick(categories)),
        )

    def make_request_row(request_id: int) -> tuple:
        return (
            request_id,
            pick([random_ts(70), pick(run_times)]),
            or_null(pick(routes)),
            or_null(pick([1, 2, 4, 9, -1])),
        )

    def make_limit_row() -> tuple:
        limit_key = or_null(pick(devices)), or_null(pick([SO2, NOX, TDC, FLOW]))
        return (
            *limit_key,
            or_null(pick([3.0, 12.5, 500.0, float("nan")])),
            pick([None, random_ts()]),
            pick([None, random_ts()]),
        )

    def make_feed_row(signal_no: str, value_pool: list) -> tuple:
        ts = random_ts(pick([5, 60, 110]))
        delay = timedelta(
            seconds=pick([0, 0, 0, 1, 2, 300, 600, 1800, 3600, 3601, 90000, -4000])
        )
        val = pick(invalid_values) if rng.random() < 0.12 else pick(value_pool)
        return or_null(signal_no), or_null(ts), val, ts.replace(microsecond=0) + delay

    def make_change_row(change_id: int) -> tuple:
        changed_at = pick([random_ts(), start + timedelta(hours=rng.randrange(3))])
        device = or_null(pick(devices + ["new"]))
        op = pick(["upsert"] * 4 + ["delete", "UPSERT"])
        values = (
            (None,) * 4
            if op == "delete"
            else pick([make_device_attrs(), ("Stack", "B1", 1, STACK), (None,) * 4])
        )
        return change_id, changed_at, op, device, *values

    feed = [
        make_feed_row(signal_no, value_pool)
        for signal_no in signals[1:] + ["S1  ", " s2", "unknown"]
        for value_pool in [
            pick([valid_values, valid_values, valid_values[:2] * 6 + ["0"]])
        ]
        for _ in range(pick([3, 100, 300, 300, 300]))
    ]
    cell_times = [random_ts(30) - timedelta(hours=pick([0, 16])) for _ in range(60)] + [
        start - timedelta(hours=14)
    ]
    cells = dict(
        cell(signal_no, ts, pick(valid_values + invalid_values))
        for signal_no in signals
        for ts in cell_times
    )
    for key in rng.sample(sorted(cells), 60):
        cells[key] = pick(
            [
                {},
                {"f1:val": None},
                {"f1:val": b"\xff"},
                {"F1:VAL": b"1", "f1:note": b"x"},
            ]
        )
    malformed_keys = [
        b"",
        b"\xffS11708941600",
        b"S1170894160x",
        b"S11708941600\n",
        "S1１708941600".encode(),
    ]
    cells |= {
        key: {"f1:val": b"1"}
        for key in [*malformed_keys, b"S1170894!1708941600", b"S1170894~1708941600"]
    }
    run_times = [
        start
        + timedelta(hours=rng.randrange(2, 60), seconds=pick([0, 0, 1, 900, -0.04]))
        for _ in range(70)
    ]
    # Include four fully configured stacks so there are valid results for the dirty rows to affect.
    sensor_specs = [("出口", SO2), ("出口", NOX), ("出口", FLOW), ("进口", SO2)]
    stack_signals = [
        (f"S{n}", sensor_specs[n % 4][0], 1 + n // 8, 1, sensor_specs[n % 4][1])
        for n in range(16)
    ]
    stack_links = [(f"S{n}", f"D{n // 4}") for n in range(16)]
    stacks = [
        (f"D{n}", "Stack", branch, 1, STACK)
        for n, branch in enumerate(["B1", None, "B1", ""])
    ]
    random_links = [
        (or_null(pick(signals + ["x"])), or_null(pick(devices + ["y"])))
        for _ in range(40)
    ]
    routes = ["bydevice", "bysubfactory", "byfactory", "ByDevice"]
    return {
        "t_signal": with_duplicates(
            stack_signals
            + [
                make_signal_row(s)
                for s in signals[16:] + rng.sample(signals, 10) + [None]
            ]
        ),
        "t_device_signal": with_duplicates(stack_links + random_links),
        "t_device": with_duplicates(
            stacks
            + [(device, *make_device_attrs()) for device in [*devices[4:], "D4", None]]
        ),
        "readings": with_duplicates(feed),
        "exceed": list(cells.items()),
        "job_runs": list(enumerate(run_times)),
        "lookup_requests": with_duplicates([make_request_row(n) for n in range(300)]),
        "device_changes": with_duplicates([make_change_row(n) for n in range(80)]),
        "emission_limits": with_duplicates([make_limit_row() for _ in range(90)]),
    }

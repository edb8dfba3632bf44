"""Test the device, branch and factory reports against hand-calculated results for a small plant."""

import json

import pytest

from fluewatch.functions.clock import ReportClock
from fluewatch.operators.hourly import compute_signal_totals
from fluewatch.operators.reports import REPORT_COLUMNS, build_all_reports
from fluewatch.queries import customers, reports
from fluewatch.settings import CatalogCodes
from fluewatch.sources.inputs import InputTables
from tests.plants import build_small_plant, generate_dirty_plant
from tests.support import (
    FLOW,
    SO2,
    STACK,
    utc_time,
    cell,
    make_reading,
    records,
    rows,
    fetch_sql_records,
    write_inputs,
)

# Maps (report, customer, branch, device) to (so2, nox, tdc) for the 10:00 hour.
EXPECTED_METRICS = {
    ("device", 1, None, "D1"): (60.0, 80.0, 10.0),
    ("device", 1, None, "D2"): (0.0312, None, None),
    ("device", 1, None, "D3"): (None, 0.0, None),
    ("device", 1, None, "D4"): (4.0, None, None),
    ("device", 2, None, "D5"): (None, None, 4.5),
    ("device", None, None, "D6"): (None, 0.0, None),
    ("device", None, None, None): (0.0, None, None),
    ("branch", 1, "B1", None): (60.0312, 80.0, 10.0),
    ("branch", 1, "B2", None): (None, 0.0, None),
    ("branch", 2, "B3", None): (None, None, 4.5),
    ("factory", 1, None, None): (64.0312, 80.0, 10.0),
    ("factory", 2, None, None): (0.0, None, 4.5),
}
D1 = ("device", 1, None, "D1")
D2 = ("device", 1, None, "D2")


@pytest.fixture
def plant():
    return build_small_plant()


def collect_metrics_by_key(reports_df) -> dict:
    hour_rows = [row for row in rows(reports_df) if row[1] == utc_time("10:00")]
    metrics_by_key = {(row[0], *row[2:5]): row[5:] for row in hour_rows}
    assert len(metrics_by_key) == len(hour_rows)
    return metrics_by_key


@pytest.fixture
def report(spark, tmp_path, plant):
    def compute_metrics(clock=ReportClock(), codes=CatalogCodes()):
        inputs = InputTables(spark, write_inputs(tmp_path, **plant), codes=codes)
        return collect_metrics_by_key(
            build_all_reports(
                compute_signal_totals(inputs.readings(), clock), inputs.catalog()
            )
        )

    return compute_metrics


def add_sensor(plant, signal_no, customer, category, device, value):
    plant["t_signal"].append((signal_no, "出口", customer, 1, category))
    plant["t_device_signal"].append((signal_no, device))
    plant["readings"].append(make_reading(signal_no, utc_time("10:10"), value))


def test_reports_from_feed_match_expected_metrics(report):
    assert report() == EXPECTED_METRICS


def test_hourly_run_ignores_id_within_another_signals_row_key_range(
    spark, tmp_path, plant
):
    plant["exceed"].append(cell("S0117041040", utc_time("10:10"), 999))
    assert (
        collect_metrics_by_key(
            reports.hourly_emission_run(
                spark, write_inputs(tmp_path, **plant), as_of=utc_time("11:00")
            )
        )
        == EXPECTED_METRICS
    )


def test_last_second_is_included_only_when_enabled(report):
    assert report(ReportClock(include_last_second=True))[D1][0] == 544.5


def test_duplicate_catalog_rows_and_inlet_readings_are_ignored(report, plant):
    for table in ("t_signal", "t_device_signal", "t_device"):
        plant[table] *= 2
    plant["readings"].append(make_reading("S03", utc_time("10:20"), 1e6))
    assert report() == EXPECTED_METRICS


def test_shared_sensor_contributes_to_both_devices(report, plant):
    plant["t_device_signal"].append(("S04", "D2"))
    actual = report()
    assert (actual[D2][1], actual["factory", 1, None, None][1]) == (5.0, 85.0)


def test_device_emissions_are_rounded_before_summing(report, plant):
    plant["t_device"].append(("D8", "Stack 8", "B1", 1, STACK))
    add_sensor(plant, "S21", 1, SO2, "D8", 0.25)
    add_sensor(plant, "S22", 1, FLOW, "D8", 125)
    assert report()["branch", 1, "B1", None][0] == 60.0624


def test_only_device_report_uses_device_owner_and_branch_keys_are_per_customer(
    report, plant
):
    plant["t_device"][4] = ("D5", "Stack 5", "B1", 3, STACK)
    key_map = {
        ("device", 2, None, "D5"): ("device", 3, None, "D5"),
        ("branch", 2, "B3", None): ("branch", 2, "B1", None),
    }
    assert report() == {
        key_map.get(key, key): value for key, value in EXPECTED_METRICS.items()
    }


def test_flow_is_aggregated_across_customers(report, plant):
    add_sensor(plant, "S21", 2, FLOW, "D2", 375)
    assert report()[D2] == (0.0625, None, None)


def test_unlinked_sensors_of_all_customers_share_one_device_row(report, plant):
    add_sensor(plant, "S21", 1, SO2, None, 5)
    assert report() == EXPECTED_METRICS


def test_device_with_conflicting_rows_is_treated_as_unregistered(report, plant):
    plant["t_device"].append(("D1", "Stack 1", "B9", 1, STACK))
    actual = report()
    assert actual["device", None, None, "D1"] == (0.0, 0.0, 0.0)
    assert actual["branch", 1, "B1", None] == (0.0312, None, None)


def test_unnamed_sensor_is_dropped_and_invalid_value_yields_zero(report, plant):
    plant["t_signal"][1] = ("S02", None, 1, 1, SO2)
    plant["readings"] = [
        make_reading("S04", row[1], "abc") if row[0] == "S04" else row
        for row in plant["readings"]
    ]
    assert report()[D1] == (30.0, 0.0, 10.0)


def test_emissions_are_zero_without_flow_readings(report, plant):
    flow_sensors = {row[0] for row in plant["t_signal"] if row[-1] == FLOW}
    plant["readings"] = [row for row in plant["readings"] if row[0] not in flow_sensors]
    assert report() == {
        key: tuple(None if v is None else 0.0 for v in values)
        for key, values in EXPECTED_METRICS.items()
    }


def test_largest_valid_readings_do_not_overflow(report, plant):
    plant["readings"] = [
        make_reading(sensor, utc_time("10:10"), "9.9e17")
        for sensor in ("S01", "S06")
        for _ in range(50)
    ]
    assert report()[D1][0] == pytest.approx(9.801e32)


def test_catalog_codes_are_configurable(report):
    actual = report(codes=CatalogCodes(inlet_words=("spare",), stack_type_id=1))
    assert (actual["device", 1, None, "D3"][1], actual[D1][0]) == (35.0, 0.0)


def test_lookups_return_latest_hour_and_no_rows_for_unknown_or_inactive_customers(
    spark, tmp_path, plant
):
    data_dir = write_inputs(tmp_path, **plant)
    latest_report = customers.customer_factory_report(spark, data_dir, customer_id=1)
    assert rows(latest_report) == [(utc_time("11:00"), 1, 0.0, None, None)]
    assert rows(customers.customer_branch_report(spark, data_dir, customer_id=2)) == []
    assert rows(customers.customer_device_report(spark, data_dir, customer_id=42)) == []


def parse_strict_json(text: str):
    return json.loads(
        text, parse_constant=lambda constant: pytest.fail(f"{constant} is not JSON")
    )


def get_expected_records(data_dir, query_name: str) -> dict:
    """Return the expected rows as ordered (column, value) lists, grouped by (report, hour, customer)."""

    def get_sort_key(row):
        key = row["device_no" if row["report"] == "device" else "branch_factory"]
        return key is not None, key or ""

    groups = {}
    for row in sorted(fetch_sql_records(data_dir, query_name), key=get_sort_key):
        record = [(column, row[column]) for column in REPORT_COLUMNS[row["report"]]]
        groups.setdefault(
            (row["report"], row["hour_start"], row["customer_id"]), []
        ).append(record)
    return groups


@pytest.fixture(scope="module")
def untidy_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("untidy"), **generate_dirty_plant(seed=1)
    )


REPORT_BY_TOPIC = {
    "x.by_device": "device",
    "x.by_subfactory": "branch",
    "x.by_factory": "factory",
}


def test_documents_contain_latest_rows_for_every_known_customer(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    expected = get_expected_records(data_dir, "latest_snapshot")
    documents = records(customers.customer_documents(spark, data_dir))
    for row in documents:
        data = [
            dict(record)
            for record in expected.pop(
                (row["report"], row["hour_start"], row["customer_id"]), []
            )
        ]
        assert parse_strict_json(row["document"]) == {
            "code": 0,
            "msg": "成功",
            "data": data,
        }
        assert row["n_records"] == len(data) and "成功" in row["document"]
    assert all(customer is None for _, _, customer in expected)
    assert any("分厂" in row["document"] for row in documents) and any(
        row["n_records"] == 0 for row in documents
    )

"""Compare approximate aggregates with exact results and check that audit sampling is unbiased."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from fluewatch.operators import sketches
from fluewatch.queries import audits, compliance, quality
from fluewatch.queries.views import Views
from tests.plants import build_single_stack_catalog, generate_dirty_plant
from tests.support import (
    utc_time,
    make_reading,
    records,
    rows,
    fetch_sql_records,
    write_inputs,
)


@pytest.fixture(scope="module", params=["sample", "untidy"])
def data_dir(request, sample_root, tmp_path_factory):
    if request.param == "sample":
        return str(sample_root / "sf0.01")
    return write_inputs(
        tmp_path_factory.mktemp("untidy"), **generate_dirty_plant(seed=5)
    )


def assert_quantiles(row: dict, values: list, rank_error: float) -> None:
    values, n = sorted(values), len(values)
    assert row["n_readings"] == n and row["p50"] <= row["p95"] <= row["p99"]
    for name, quantile in sketches.QUANTILES.items():
        min_rank = bisect_left(values, row[name]) + 1
        max_rank = bisect_right(values, row[name])
        assert (
            min_rank <= max_rank
            and min_rank - rank_error * n - 1
            <= quantile * n
            <= max_rank + rank_error * n + 1
        )


def test_concentration_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in fetch_sql_records(data_dir, "tag_readings"):
        if row["metric"] != "gasflow" and row["value"] is not None:
            groups[row["customer_id"], row["metric"]].append(float(row["value"]))
    for row in records(compliance.approx_concentration_quantiles(spark, data_dir)):
        assert_quantiles(row, groups.pop((row["customer_id"], row["metric"])), 0.002)
    assert not groups


def test_arrival_delays(spark, data_dir):
    times_by_day = defaultdict(list)
    for row in fetch_sql_records(data_dir, "validate_readings"):
        if row["ts"] is not None:
            times_by_day[row["ts"].date()].append((row["ts"], row["stored_at"]))
    for row in records(quality.approx_arrival_delay(spark, data_dir)):
        times = times_by_day.pop(row["day"])
        assert_quantiles(
            row, [(stored_at - ts).total_seconds() for ts, stored_at in times], 0.001
        )
        since_hour_start = [
            stored_at - ts.replace(minute=0, second=0, microsecond=0)
            for ts, stored_at in times
        ]
        assert row["n_late"] == sum(
            elapsed >= timedelta(hours=1) for elapsed in since_hour_start
        )
    assert not times_by_day


def test_active_signal_estimates_for_all_grouping_sets(spark, data_dir):
    customers_by_signal = defaultdict(set)
    active_signals = defaultdict(set)
    for row in fetch_sql_records(data_dir, "catalog_scan"):
        customers_by_signal[row["signal_no"]].add(row["customer_id"])
    for row in fetch_sql_records(data_dir, "stream_ingest_feed"):
        for customer in customers_by_signal[row["signal_no"]] - {None}:
            for group in (
                (customer, row["ts"].date()),
                (customer, None),
                (None, row["ts"].date()),
                (None, None),
            ):
                active_signals[group].add(row["signal_no"])
    for customer, day, estimate in rows(quality.approx_active_signals(spark, data_dir)):
        assert estimate == pytest.approx(
            len(active_signals.pop((customer, day))), rel=0.03
        )
    assert not active_signals


def test_audit_sample_draws_input_rows_without_replacement(spark, data_dir):
    groups = defaultdict(Counter)
    for row in fetch_sql_records(data_dir, "tag_readings"):
        if row["device_no"] is not None and row["value"] is not None:
            groups[row["ts"].date(), row["device_no"], row["metric"]][
                row["signal_no"], row["ts"], row["value"]
            ] += 1
    samples_by_group = defaultdict(list)
    for row in rows(audits.audit_sample(spark, data_dir)):
        samples_by_group[row[:3]].append(row[3:])
    assert samples_by_group.keys() == groups.keys()
    for group, sample in samples_by_group.items():
        population_size = groups[group].total()
        assert [row[:2] for row in sample] == [
            (n + 1, population_size) for n in range(min(5, population_size))
        ]
        assert Counter(row[2:] for row in sample) <= groups[group]


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, data_dir):
    views = Views(spark, data_dir)
    sample = rows(sketches.audit_sample(views.readings, views.sensors))
    assert (
        rows(sketches.audit_sample(views.readings.repartition(7), views.sensors))
        == sample
    )
    assert rows(sketches.audit_sample(views.readings, views.sensors, seed=1)) != sample


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark, tmp_path):
    days = range(400)
    duplicates = [
        make_reading("so2", utc_time("10:00", day), 1)
        for day in days
        for _ in range(30)
    ]
    uniques = [
        make_reading("so2", utc_time(f"11:0{n}", day), 2)
        for day in days
        for n in range(10)
    ]
    sample = audits.audit_sample(
        spark,
        write_inputs(
            tmp_path, **build_single_stack_catalog(), readings=duplicates + uniques
        ),
    )
    assert sample.filter("value = 1").count() / (5 * len(days)) == pytest.approx(
        0.75, abs=0.03
    )

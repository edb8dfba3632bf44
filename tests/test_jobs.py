"""Tests that jobs write the same tables when rerun, split into batches, or interrupted and resumed."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from fluewatch.jobs import catalog as catalog_jobs
from fluewatch.jobs import delivery
from fluewatch.jobs import readings as reading_jobs
from fluewatch.jobs import reports as report_jobs
from fluewatch.operators.messages import MessageFormat
from fluewatch.operators.readings import (
    decode_cells,
    decode_exported_readings,
    classify_merge_actions,
)
from fluewatch.operators.reports import build_all_reports
from fluewatch.queries import catalog, readings, reports
from fluewatch.queries.views import CatalogSource
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.store import TableStore
from tests.plants import build_small_plant, generate_dirty_plant
from tests.support import (
    assert_matches_sql,
    utc_time,
    rows,
    fetch_sql_records,
    write_inputs,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return InputTables(
        spark,
        write_inputs(tmp_path_factory.mktemp("untidy"), **generate_dirty_plant(seed=2)),
    )


def test_hourly_run_overwrites_only_target_hour_even_with_empty_input(
    spark, tmp_path, output_dir, reopen, stop_at_commit
):
    plant = build_small_plant()
    plant["t_device"] += [("D9", "One", "B1", 1, 1), ("D9", "Other", "B1", 1, 1)]
    data_dir = write_inputs(tmp_path / "in", **plant)
    empty_dir = write_inputs(tmp_path / "silent")

    def run_hourly_job(input_dir, as_of):
        reports.hourly_emission_run(
            spark, input_dir, as_of=utc_time(as_of), output_dir=output_dir
        )
        return read_outputs()

    def read_outputs():
        return rows(report_jobs.read_reports(reopen())), rows(
            reopen().read(report_jobs.OUTBOX)
        )

    first_hour_only = run_hourly_job(data_dir, "10:59:59.96")
    both_hours = run_hourly_job(data_dir, "11:00")
    assert (
        len(both_hours[0]) - len(first_hour_only[0]),
        len(both_hours[1]) - len(first_hour_only[1]),
    ) == (12, 7)
    assert run_hourly_job(data_dir, "11:20") == both_hours
    assert (
        rows(reopen().read(catalog_jobs.REJECTED_DEVICES), "device_no", "reason")
        == [("D9", "conflicting_rows")] * 2
    )
    with stop_at_commit(1):
        run_hourly_job(empty_dir, "11:00")
    assert read_outputs() == both_hours
    assert run_hourly_job(empty_dir, "11:00") == first_hour_only


def test_hourly_run_with_half_hour_utc_offset_and_catalog_snapshot(
    spark, tmp_path, output_dir
):
    plant = build_small_plant()
    catalog.snapshot_catalog(
        spark, write_inputs(tmp_path / "old"), output_dir=output_dir
    )
    catalog.snapshot_catalog(
        spark, write_inputs(tmp_path / "new", **plant), output_dir=output_dir
    )
    cells_only_dir = write_inputs(tmp_path / "cells", exceed=plant["exceed"])
    india_clock = report_jobs.ClockOverrides("Asia/Kolkata")
    snapshot = CatalogSource(snapshot_dir=output_dir)
    result_df = reports.hourly_emission_run(
        spark,
        cells_only_dir,
        as_of=utc_time("10:45"),
        clock=india_clock,
        catalog=snapshot,
    )
    assert ("device", utc_time("09:30"), 1, None, "D1", 504.5, 40.0, 5.0) in rows(
        result_df
    )


def test_hourly_run_from_ingested_readings_with_paginated_outbox(
    spark, inputs, output_dir, reopen
):
    readings.ingest_raw_cells(spark, inputs.folder, output_dir=output_dir)
    paginated_format = MessageFormat(records_per_page=1)
    result_df = reports.hourly_emission_run(
        spark,
        inputs.folder,
        messages=paginated_format,
        ingested_dir=output_dir,
        output_dir=output_dir,
    )
    assert_matches_sql(result_df, inputs.folder, "hourly_emission_run")
    outbox_df = reopen().read(report_jobs.OUTBOX)
    assert outbox_df.select("topic", "key").distinct().count() == result_df.count()
    assert outbox_df.agg(F.sum("n_records")).first()[0] == result_df.count()
    midnight = datetime(2024, 2, 27, tzinfo=timezone.utc)
    files = reading_jobs.stored_readings(
        reopen(), midnight - timedelta(hours=1), midnight
    ).inputFiles()
    assert files and all("2024-02-26" in file for file in files)


def test_spark_sink_receives_republished_messages_only_once(
    spark, tmp_path, output_dir, reopen
):
    data_dir = write_inputs(tmp_path / "in", **build_small_plant())
    sent_dir = str(tmp_path / "sent")
    sink = delivery.spark_sink("json", {"path": sent_dir})
    columns = ("topic", "key", "value")
    for _ in range(2):
        reports.backfill_reports(spark, data_dir, recompute=True, output_dir=output_dir)
        delivery.deliver_outbox(
            reopen(), TableStore(spark, str(tmp_path / "receipts")), sink
        )
        assert rows(spark.read.json(sent_dir), *columns) == rows(
            reopen().read(report_jobs.OUTBOX), *columns
        )


def test_backfill_resumes_after_interruption_and_skips_completed_hours(
    inputs, reopen, stop_at_commit
):
    backfill_args = decode_exported_readings(inputs.raw_cells()), inputs.catalog()
    start = datetime(2024, 2, 27, 2, tzinfo=timezone.utc)
    initial_hours = report_jobs.backfill(
        reopen(), *backfill_args, start, start + timedelta(hours=6)
    )
    with stop_at_commit(2):
        report_jobs.backfill(reopen(), *backfill_args, hours_per_commit=4)
    completed_hours = reopen().progress["backfilled_hours"]
    assert initial_hours and len(completed_hours) == len(initial_hours) + 4
    remaining_hours = report_jobs.backfill(reopen(), *backfill_args)
    assert remaining_hours and not set(remaining_hours) & set(completed_hours)
    assert report_jobs.backfill(reopen(), *backfill_args) == []
    assert_matches_sql(
        report_jobs.read_reports(reopen()), inputs.folder, "backfill_reports"
    )


def test_backfill_recovers_from_loss_of_all_cached_blocks_and_shuffle_files(
    spark, inputs, reopen, monkeypatch
):
    original_commit = TableStore.commit
    jsc = spark.sparkContext._jsc

    def commit_and_simulate_executor_loss(store, *writes, **kwargs):
        original_commit(store, *writes, **kwargs)
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)

    monkeypatch.setattr(TableStore, "commit", commit_and_simulate_executor_loss)
    report_jobs.backfill(
        reopen(),
        decode_exported_readings(inputs.raw_cells()),
        inputs.catalog(),
        hours_per_commit=15,
    )
    assert reopen().version > 1
    assert_matches_sql(
        report_jobs.read_reports(reopen()), inputs.folder, "backfill_reports"
    )


def test_recompute_clears_hour_with_no_remaining_readings(spark, tmp_path, output_dir):
    data_dir = write_inputs(tmp_path / "in", **build_small_plant())
    empty_dir = write_inputs(tmp_path / "silent")
    before_rows = rows(reports.backfill_reports(spark, data_dir, output_dir=output_dir))
    after_df = reports.backfill_reports(
        spark,
        empty_dir,
        start=utc_time("10:00"),
        stop=utc_time("11:00"),
        recompute=True,
        output_dir=output_dir,
    )
    assert (
        rows(after_df)
        == [row for row in before_rows if row[1] != utc_time("10:00")]
        != []
    )


def test_catch_up_adds_only_the_missed_hour(spark, tmp_path, output_dir, reopen):
    runs = [
        (1, utc_time("10:00:02")),
        (2, utc_time("10:59:59.96")),
        (3, utc_time("12:00:01")),
    ]
    data_dir = write_inputs(tmp_path / "in", **build_small_plant(), job_runs=runs)
    published = rows(
        reports.hourly_emission_run(
            spark, data_dir, as_of=utc_time("10:00:02"), output_dir=output_dir
        )
    )
    for _ in range(2):
        added = rows(
            reports.catch_up_missed_hours(spark, data_dir, output_dir=output_dir)
        )
    assert {row[1] for row in added} == {utc_time("10:00")}
    assert sorted(rows(report_jobs.read_reports(reopen())), key=repr) == sorted(
        published + added, key=repr
    )
    irregular_hours_df = reopen().read(report_jobs.IRREGULAR_HOURS)
    assert rows(irregular_hours_df) == [
        (utc_time("09:00"), 2, "repeated"),
        (utc_time("10:00"), 0, "missed"),
    ]


def test_ingesting_overlapping_exports_creates_no_duplicates(inputs, reopen):
    cells_df = inputs.raw_cells()
    for export_df in (cells_df.filter(F.hash("row_key") > 0), cells_df, cells_df):
        reading_jobs.ingest_raw_cells(reopen(), export_df)
    assert_matches_sql(
        reopen().read(reading_jobs.STORED_READINGS).drop("stored_at"),
        inputs.folder,
        "decode_cells",
    )
    invalid_rows = [
        row
        for row in fetch_sql_records(inputs.folder, "ingest_raw_cells")
        if row["status"].startswith("bad")
    ]
    quarantine_df = reopen().read(reading_jobs.REJECTED_CELLS)
    assert rows(quarantine_df, F.hex("row_key"), "status") == sorted(
        (row["row_key_hex"], row["status"]) for row in invalid_rows
    )


def test_validating_twice_quarantines_each_invalid_reading_once(
    spark, inputs, output_dir, reopen
):
    for _ in range(2):
        validated_df = readings.validate_readings(
            spark, inputs.folder, output_dir=output_dir
        )
    invalid_df = validated_df.filter("status != 'valid'").drop("value")
    assert rows(reopen().read(reading_jobs.REJECTED_READINGS).drop("val")) == rows(
        invalid_df
    )


def test_feed_upsert_result_is_independent_of_batching(inputs, reopen):
    table = reading_jobs.STORED_READINGS
    feed_df = inputs.readings()
    reading_jobs.ingest_raw_cells(reopen(), inputs.raw_cells())
    before_df = reopen().read(table)
    unaffected_dirs = reopen().folders(table, ["2024-02-26"])
    for batch_id in (1, 0, 1):
        reading_jobs.upsert_feed(
            reopen(),
            feed_df.filter(F.pmod(F.hash(*feed_df.columns), F.lit(2)) == batch_id),
        )
    assert_matches_sql(
        classify_merge_actions(before_df, reopen().read(table)),
        inputs.folder,
        "merge_readings",
    )
    assert reopen().folders(table, ["2024-02-26"]) == unaffected_dirs != []
    null_key_df = feed_df.filter("signal_no IS NULL OR ts IS NULL")
    assert rows(reopen().read(reading_jobs.REJECTED_READINGS).drop("status")) == rows(
        null_key_df
    )


def test_bulk_load_files_are_sorted_disjoint_and_round_trip(
    spark, sample_root, output_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keyed_df = readings.export_row_keys(
        spark, str(sample_root / "sf0.001"), output_dir=output_dir
    )
    keys_per_file = sorted(
        pq.read_table(file)["row_key"].to_pylist()
        for file in Path(output_dir).glob("*.parquet")
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 1 and keys == sorted(set(keys))
    decoded_df = decode_cells(spark.read.parquet(output_dir)).filter("status = 'ok'")
    assert rows(decoded_df, F.concat("signal_no", F.unix_seconds("ts")), "val") == rows(
        keyed_df, "row_key", "val"
    )

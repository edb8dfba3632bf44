"""Tests for the command-line interface."""

import pytest

from fluewatch import cli
from fluewatch.functions.row_keys import MILLISECONDS_SUFFIX
from tests.plants import build_small_plant
from tests.support import utc_time, rows, write_inputs


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = write_inputs(tmp_path / "in", **build_small_plant())

    def run_command(query, *options):
        cli.main(
            [
                query,
                data_dir,
                "--output-dir",
                str(tmp_path / "out"),
                "--save",
                str(tmp_path / "result"),
                *options,
            ]
        )
        return rows(spark.read.parquet(str(tmp_path / "result")))

    return run_command


def test_options_are_passed_to_hourly_job(run, tmp_path):
    result = run(
        "hourly_emission_run",
        "--as-of",
        "2024-01-01T19:00:05+08:00",
        "--include-last-second",
    )
    assert ("device", utc_time("10:00"), 1, None, "D1", 544.5, 80.0, 10.0) in result
    assert list(tmp_path.glob("out/outbox/*/hour_epoch=1704103200/*.parquet"))


def test_stream_options_are_exposed_as_cli_options(run, tmp_path):
    result = run("stream_hourly_reports", "--progress-dir", str(tmp_path / "progress"))
    assert {row[1] for row in result} == {utc_time("09:00"), utc_time("10:00")}
    assert (tmp_path / "progress" / "checkpoint").is_dir()


def test_every_query_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(
        query.__doc__ and name in help_text
        for name, query in cli.get_all_queries().items()
    )


def test_timestamp_without_offset_is_parsed_as_utc():
    assert cli.moment("2024-01-01 10:00") == utc_time("10:00")


def test_grouped_option_uses_query_specific_default():
    parse = cli.build_parser().parse_args
    assert parse(["stream_live_catalog_reports", "in"]).time_zone == "Asia/Kolkata"
    assert parse(["stream_hourly_reports", "in"]).time_zone is None


def test_parses_list_and_key_value_options():
    parse = cli.build_parser().parse_args
    args = parse(
        ["ingest_keys_by_catalog", "in", "--signals", "S1", "S 2", "--suffixes", "13ms"]
    )
    assert (args.signals, args.suffixes) == (["S1", "S 2"], [MILLISECONDS_SUFFIX])
    assert parse(
        ["load_query_results", "in", "--statements", "one=SELECT 1=1"]
    ).statements == {"one": "SELECT 1=1"}

"""Tests that compare column expressions with plain Python reference implementations."""

import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fluewatch.functions import clock, row_keys
from fluewatch.functions.emission import emission_rate, exact_sum
from fluewatch.functions.values import is_valid_value, parse_reading_value
from tests.support import utc_time, rows

# All input strings, including the malformed ones, are synthetic.
VALID_NUMBERS = {
    "12.5": "12.5",
    " +12.50 ": "12.5",
    "-.5": "-0.5",
    "7.": "7",
    "1.25E2": "125",
    "0.0000005": "0.000001",
    "-0.0000005": "-0.000001",
    "0.00000049999999999999999999999999999999999999999": "0",
    "999999999999999999.999999": "999999999999999999.999999",
    "0" * 60 + "3": "3",
    "0e99": "0",
    "1e-99999999": "0",
    "1e-99999999999999": "0",
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "-",
    "e5",
    "1e",
    "nan",
    "inf",
    "12,5",
    "1.2.3",
    "0x10",
    "1d",
    "1f",
    "１２",
    "٣",
]
INVALID_NUMBERS += [
    "\t5",
    "5\n",
    "1 2",
    "1e18",
    "-1e18",
    "1" + "0" * 18,
    "3.4028235E38",
    "1e2147483647",
    "9" * 5000,
]


def parse_values(spark, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_rows = rows(
        df.select(
            "text", parse_reading_value(F.col("text")), is_valid_value(F.col("text"))
        )
    )
    assert all(is_valid == (value is not None) for _, value, is_valid in parsed_rows)
    return {text: value for text, value, _ in parsed_rows}


def test_parse_reading_value(spark):
    expected = {
        text: Decimal(number) for text, number in VALID_NUMBERS.items()
    } | dict.fromkeys(INVALID_NUMBERS)
    assert parse_values(spark, expected) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0159.-+e ", max_size=7), min_size=150, max_size=150))
def test_parse_reading_value_matches_reference_parser(spark, texts):
    def parse_number(text):
        if (
            re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
            and abs(Decimal(text)) < 10**18
        ):
            return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        return None

    assert parse_values(spark, texts) == {text: parse_number(text) for text in texts}


def test_emission_rate_rounds_ties_like_numpy(spark):
    df = spark.range(-5000, 5000).select((F.col("id") / 20).alias("concentration"))
    actual = np.array(
        rows(
            df.withColumn(
                "emission", emission_rate(F.col("concentration"), F.lit(125.0))
            )
        )
    )
    assert (actual[:, 1] == np.round(actual[:, 0] * 125.0 / 1000, 4)).all()


def test_exact_sum_avoids_floating_point_error(spark):
    assert spark.range(1000).agg(exact_sum(F.lit(0.1))).first()[0] == 100.0


@pytest.mark.parametrize(
    "zone", ["UTC", "Asia/Kolkata", "Asia/Kathmandu", "Europe/Berlin"]
)
def test_report_clock_handles_dst_transition(spark, zone):
    report_clock = clock.ReportClock(zone)
    timestamps = [
        datetime(2024, 10, 26, 22, tzinfo=timezone.utc) + timedelta(seconds=899.9 * n)
        for n in range(24)
    ]
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "ts timestamp"
    )
    columns = (
        report_clock.hour_start("ts"),
        report_clock.previous_hour("ts"),
        report_clock.counts("ts"),
    )
    for ts, hour_start, previous_hour, is_included in rows(df.select("ts", *columns)):
        local_ts = ts.astimezone(ZoneInfo(zone))
        assert (
            hour_start.timestamp()
            == local_ts.replace(minute=0, second=0, microsecond=0).timestamp()
        )
        assert (
            previous_hour
            == hour_start - timedelta(hours=1)
            == report_clock.hour_before(ts)
        )
        assert is_included == ((local_ts.minute, local_ts.second) != (59, 59))


def test_pre_epoch_timestamps_round_to_hour_boundaries(spark):
    ts = clock.timestamp_literal(
        datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=timezone.utc)
    )
    df = spark.range(1).select(
        F.unix_seconds(clock.utc_hour(ts)), F.unix_seconds(clock.ceil_hour(ts))
    )
    assert rows(df) == [(-3600, 0)]


def test_rejects_naive_datetimes_and_unknown_time_zones():
    with pytest.raises(ValueError, match="no time zone"):
        clock.DEFAULT_CLOCK.hour_before(datetime(2024, 1, 1))
    with pytest.raises(ZoneInfoNotFoundError):
        clock.ReportClock("Mars/Olympus")


def test_row_key_encoding_round_trips(spark):
    signal_nos = ["S1", "S11704103200", "传感器", " ", "a\nb"]
    df = spark.createDataFrame(
        [(signal_no, utc_time("10:00")) for signal_no in signal_nos],
        "signal_no string, ts timestamp",
    )
    key = row_keys.encode_key("signal_no", "ts").cast("binary")
    decoded_df = df.select(
        row_keys.key_signal(key), row_keys.key_time(key), row_keys.is_valid_row_key(key)
    )
    assert rows(decoded_df) == [
        (signal_no, utc_time("10:00"), True) for signal_no in sorted(signal_nos)
    ]


def test_lexicographic_floor_second(spark):
    texts = [
        "1708900000",
        "17089000001",
        "17089",
        "17089!",
        "17089~",
        "17089中",
        "170890000",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, second in rows(
        df.withColumn("second", row_keys.lexicographic_floor_second(F.col("text")))
    ):
        assert str(second) <= text < str(second + 1)

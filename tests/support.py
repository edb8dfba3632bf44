"""Helpers for writing small input datasets and comparing results."""

import math
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fluewatch.queries import sql
from fluewatch.sources.schemas import INPUT_SCHEMAS

STACK = 1539730750575002
SO2, NOX, TDC, FLOW = 17, 18, 19, 113

# Session config that forces small tables through the code paths for large or skewed data.
LARGE_DATA_CONF = {
    "spark.fluewatch.broadcastBytes": "-1",
    "spark.fluewatch.rowsPerTask": "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "map<string,binary>": pa.map_(pa.string(), pa.binary()),
}


def utc_time(time: str, day: int = 0) -> datetime:
    """Return the given UTC time on 2024-01-01, offset by `day` days."""
    return datetime.fromisoformat(f"2024-01-01T{time}+00:00") + timedelta(days=day)


def hour(number: float) -> datetime:
    return utc_time("00:00") + timedelta(hours=number)


def make_reading(signal_no, ts, val, stored_at=None):
    """Build a feed row. `stored_at` defaults to the event time, truncated to the second."""
    return (
        signal_no,
        ts,
        None if val is None else str(val),
        stored_at or ts.replace(microsecond=0),
    )


def cell(signal_no, ts, val):
    return (f"{signal_no}{int(ts.timestamp())}".encode(), {"f1:val": str(val).encode()})


def write_table(path: Path, table_name: str, table_rows) -> None:
    fields = [column.split(" ") for column in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        ),
        path,
    )


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet" / "part-0.parquet",
            table_name,
            tables.pop(table_name, []),
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def deliver(data_dir: str, *readings) -> Path:
    """Append a file to the feed with a later modification time than any existing file."""
    feed_dir = Path(data_dir, "readings.parquet")
    next_mtime = int(max(file.stat().st_mtime for file in feed_dir.iterdir())) + 1
    write_table(path := feed_dir / f"part-{next_mtime}.parquet", "readings", readings)
    os.utime(path, (next_mtime, next_mtime))
    return path


def corrupt_feed_files(data_dir: str) -> None:
    """Overwrite the test's feed files with invalid Parquet to verify that a job does not read them."""
    for file in Path(data_dir, "readings.parquet").iterdir():
        file.write_bytes(b"not parquet")


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=timezone.utc)
            if value.tzinfo is None
            else value.astimezone(timezone.utc)
        )
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _sort_rows(table_rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [repr(part) for part in non_floats], [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(table_rows, key=sort_key)


def rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    collected = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def records(df) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in rows(df)]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(_sort_rows(actual), _sort_rows(expected)):
        for a, b in zip(left, right, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
                if both_floats
                else a == b
            ), (left, right)


def run_sql(data_dir, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(sql.load_statement(query_name)))


def fetch_sql_rows(data_dir, query_name: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, query_name))


def fetch_sql_records(data_dir, query_name: str) -> list[dict]:
    table = run_sql(data_dir, query_name)
    return [dict(zip(table.column_names, row)) for row in _to_tuples(table)]


def assert_matches_sql(df, data_dir, query_name: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the query's reference SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query_name)

    def normalize_schema(table):
        return [
            (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
            for f in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))

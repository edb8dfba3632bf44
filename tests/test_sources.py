"""Test the input readers and the output table store."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fluewatch.functions.clock import epoch_seconds
from fluewatch.operators.catalog import get_reportable_sensors
from fluewatch.sources.database import Database
from fluewatch.sources.files import HadoopDirectory
from fluewatch.sources.inputs import CATALOG_TABLES, InputTables
from fluewatch.sources.schemas import SchemaMismatchError
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, partition_by_day, partition_by_hour
from tests.plants import build_small_plant
from tests.support import hour, rows, write_inputs

HOURLY_TABLE = Table("hourly", "hour_start timestamp, note string", partition_by_hour())
UNPARTITIONED_TABLE = Table("plain", "hour_start timestamp, note string")


@pytest.mark.parametrize(
    "columns, fault",
    [
        ({"signal_no": ["S"]}, "device_no should be string but is missing"),
        (
            {"signal_no": ["S"], "device_no": [1]},
            "device_no should be string but is bigint",
        ),
    ],
)
def test_input_schema_mismatch_raises(spark, tmp_path, columns, fault):
    pq.write_table(pa.table(columns), tmp_path / "t_device_signal.parquet")
    with pytest.raises(SchemaMismatchError, match=fault):
        InputTables(spark, str(tmp_path)).table("t_device_signal")


def test_corrupt_file_raises_even_with_ignore_corrupt_files_enabled(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    data_dir = write_inputs(tmp_path, **build_small_plant())
    # Simulate a corrupt file with arbitrary bytes.
    (tmp_path / "readings.parquet" / "part-1.parquet").write_bytes(
        b"not parquet at all"
    )
    with pytest.raises(Exception, match="part-1.parquet"):
        InputTables(spark, data_dir).readings().count()


def test_catalog_can_be_read_over_jdbc(spark, tmp_path):
    # Spark's bundled Derby runs in-process, so no server or port is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:catalog;create=true"
    file_inputs = InputTables(spark, write_inputs(tmp_path, **build_small_plant()))
    for table in CATALOG_TABLES:
        file_inputs.table(table).write.jdbc(url, table)
    partition_options = {
        "partitionColumn": "customer_id",
        "lowerBound": "1",
        "upperBound": "3",
        "numPartitions": "2",
    }
    catalog = InputTables(
        spark, "unused", Database(url, table_options={"t_signal": partition_options})
    ).catalog()
    assert catalog.signals.rdd.getNumPartitions() == 2
    assert rows(catalog.signals) == rows(file_inputs.table("t_signal"))
    assert rows(get_reportable_sensors(catalog)) == rows(
        get_reportable_sensors(file_inputs.catalog())
    )
    devices = InputTables(spark, "unused", Database(url, partitions=2)).table(
        "t_device"
    )
    assert devices.rdd.getNumPartitions() == 2 and rows(devices) == rows(
        file_inputs.table("t_device")
    )


@pytest.fixture
def notes(spark):
    return lambda *pairs: spark.createDataFrame(
        [(hour(n), note) for n, note in pairs], HOURLY_TABLE.schema
    )


@pytest.fixture
def store(spark, tmp_path, notes):
    table_store = TableStore(spark, str(tmp_path))
    table_store.commit(
        HOURLY_TABLE.append(notes((0, "a"), (1, "b"), (2, "c"))),
        UNPARTITIONED_TABLE.append(notes((0, "a"))),
    )
    return table_store


def read_stored_notes(store, table=HOURLY_TABLE) -> list:
    return [
        note
        for (note,) in rows(TableStore(store.spark, store.root).read(table), "note")
    ]


def test_replace_overwrites_only_target_partitions_and_clears_empty_ones(store, notes):
    untouched_folders = store.folders(HOURLY_TABLE, [epoch_seconds(hour(2))])
    store.commit(HOURLY_TABLE.replace(notes((0, "new")), [epoch_seconds(hour(1))]))
    assert read_stored_notes(store) == ["c", "new"]
    assert store.folders(HOURLY_TABLE, [epoch_seconds(hour(2))]) == untouched_folders


def test_append_adds_rows_and_overwrite_replaces_table(store, notes):
    store.commit(
        HOURLY_TABLE.append(notes((0, "a"))), UNPARTITIONED_TABLE.overwrite(notes())
    )
    assert (
        read_stored_notes(store),
        read_stored_notes(store, UNPARTITIONED_TABLE),
    ) == (["a", "a", "b", "c"], [])


def test_files_are_sorted_by_table_sort_columns(store, notes):
    sorted_table = Table(
        "ordered",
        HOURLY_TABLE.schema,
        partition_by_day("hour_start"),
        sorted_by=("note",),
    )
    store.commit(
        sorted_table.append(
            notes(*((n % 3, f"{n * 37 % 100:02d}") for n in range(100)))
        )
    )
    (folder,) = store.folders(sorted_table, ["2024-01-01"])
    notes_per_file = [
        pq.read_table(file)["note"].to_pylist()
        for file in Path(folder).glob("*.parquet")
    ]
    assert sum(map(len, notes_per_file)) == 100 and all(
        values == sorted(values) for values in notes_per_file
    )


def test_unseen_excludes_existing_rows_using_null_safe_equality(store, notes):
    store.commit(HOURLY_TABLE.append(notes((0, None))))
    assert rows(store.unseen(HOURLY_TABLE, notes((0, None), (0, "a"), (1, "a")))) == [
        (hour(1), "a")
    ]


def test_failed_commit_leaves_all_tables_and_progress_unchanged(store, notes):
    failing_df = notes((0, "x")).withColumn(
        "note", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            HOURLY_TABLE.overwrite(notes((0, "new"))),
            UNPARTITIONED_TABLE.overwrite(failing_df),
            progress={"batch": 1},
        )
    assert (
        read_stored_notes(store),
        read_stored_notes(store, UNPARTITIONED_TABLE),
    ) == (["a", "b", "c"], ["a"])
    assert store.progress == TableStore(store.spark, store.root).progress == {}


def test_reads_are_snapshot_isolated_and_conflicting_commit_raises(store, notes):
    stale_store = TableStore(store.spark, store.root)
    store.commit(HOURLY_TABLE.overwrite(notes((0, "first"))))
    assert stale_store.read(HOURLY_TABLE).count() == 3
    with pytest.raises(FileExistsError):
        stale_store.commit(HOURLY_TABLE.overwrite(notes((0, "second"))))
    assert read_stored_notes(store) == ["first"]


def test_cleanup_deletes_only_folders_written_by_current_run(store, notes):
    earlier_run_folders = store.folders(HOURLY_TABLE)
    later_run = TableStore(store.spark, store.root)
    later_run.commit(HOURLY_TABLE.overwrite(notes((0, "draft"))))
    draft_folders = later_run.folders(HOURLY_TABLE)
    later_run.commit(HOURLY_TABLE.overwrite(notes((0, "final"))))
    later_run.discard_own_superseded(HOURLY_TABLE)
    assert (
        all(Path(folder).exists() for folder in earlier_run_folders)
        and not Path(draft_folders[0]).exists()
    )
    assert [
        f"{store.root}/{folder}" for folder in later_run.superseded(HOURLY_TABLE)
    ] == earlier_run_folders
    assert read_stored_notes(store) == ["final"]


def test_frequent_appends_are_compacted_into_few_folders(store, notes, monkeypatch):
    monkeypatch.setattr("fluewatch.sources.store._FOLDERS_PER_MERGE", 3)
    for number in range(9):
        store.commit(UNPARTITIONED_TABLE.append(notes((0, str(number)))))
        store.merge_appends()
    assert len(store.folders(UNPARTITIONED_TABLE)) == 2 and read_stored_notes(
        store, UNPARTITIONED_TABLE
    ) == [*"012345678", "a"]


def test_latest_commit_is_found_without_listing_older_commits(store, monkeypatch):
    store._snapshot.version = 980
    for _ in range(21):
        store.commit()
    # Simulate the empty directory left by a writer that stopped just before committing.
    Path(store.root, "_commits", "v000", "v000", "v002").mkdir()
    listed_entries = []
    list_children = HadoopDirectory.children
    monkeypatch.setattr(
        HadoopDirectory,
        "children",
        lambda *args: listed_entries.extend(entries := list_children(*args)) or entries,
    )
    assert (
        TableStore(store.spark, store.root).version == 1001 and len(listed_entries) < 10
    )

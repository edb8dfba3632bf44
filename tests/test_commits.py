"""Tests for concurrent writes to a single table store."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fluewatch.functions.clock import epoch_seconds
from fluewatch.jobs import readings as reading_jobs
from fluewatch.jobs import reports as report_jobs
from fluewatch.queries import readings, streams
from fluewatch.sources.commits import CommitConflict
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, partition_by_hour
from fluewatch.streaming.ingest import CLEAN_READINGS
from tests.support import cell, deliver, hour, make_reading, rows

NOTES_TABLE = Table("notes", "hour_start timestamp, note string", partition_by_hour())
FIRST_HOUR = [epoch_seconds(hour(0))]


@pytest.fixture
def note(spark):
    return lambda hour_index, text: spark.sql(
        "SELECT ? AS hour_start, ? AS note", [hour(hour_index), text]
    )


@pytest.fixture
def writers(reopen, note):
    """Return two stores opened at the same version, where the first hour's partition spans two directories."""
    reopen().commit(NOTES_TABLE.append(note(0, "a")), NOTES_TABLE.append(note(0, "b")))
    return reopen(), reopen()


def stored(store) -> str:
    return "".join(text for (text,) in rows(store.read(NOTES_TABLE), "note"))


def commit_action(store, note, action: str, text: str) -> None:
    partition_dirs = store.folders(NOTES_TABLE, FIRST_HOUR)
    write_builders = {
        "append": lambda: NOTES_TABLE.append(note(0, text)),
        "append_if_new": lambda: NOTES_TABLE.append(
            store.unseen(NOTES_TABLE, note(0, text))
        ),
        "replace": lambda: NOTES_TABLE.replace(note(0, text)),
        "replace_next": lambda: NOTES_TABLE.replace(note(1, text)),
        "overwrite": lambda: NOTES_TABLE.overwrite(note(0, text)),
        "mirror": lambda: NOTES_TABLE.overwrite(note(0, text), last_wins=True),
        "merge": lambda: NOTES_TABLE.rearrange(
            store.read_folders(NOTES_TABLE, partition_dirs), partition_dirs
        ),
    }
    store.commit(write_builders[action]())


@pytest.mark.parametrize(
    "first, second, expected",
    [
        ("append", "append", "abxy"),
        ("replace", "append", "xy"),
        ("replace", "replace_next", "xy"),
        ("replace_next", "append_if_new", "abxy"),
        ("append", "merge", "abx"),
        ("merge", "append_if_new", "aby"),
        ("merge", "replace", "y"),
        ("replace", "merge", "x"),
        ("merge", "merge", "ab"),
        ("mirror", "mirror", "y"),
    ],
)
def test_non_conflicting_writers_both_commit(
    writers, note, reopen, first, second, expected
):
    for store, action, text in zip(writers, (first, second), "xy"):
        commit_action(store, note, action, text)
    assert stored(reopen()) == expected and writers[1].version == 3


@pytest.mark.parametrize(
    "first, second, expected",
    [
        ("replace", "replace", "x"),
        ("append", "replace", "abx"),
        ("replace_next", "replace_next", "abx"),
        ("replace_next", "overwrite", "abx"),
        ("append_if_new", "append_if_new", "abx"),
    ],
)
def test_write_to_concurrently_modified_rows_raises_conflict(
    writers, note, reopen, first, second, expected
):
    commit_action(writers[0], note, first, "x")
    with pytest.raises(CommitConflict, match="notes"):
        commit_action(writers[1], note, second, "x")
    assert stored(reopen()) == expected and reopen().unread_folders(
        NOTES_TABLE
    ) == reopen().superseded(NOTES_TABLE)


def test_concurrent_progress_update_or_mismatched_setting_raises_conflict(reopen):
    stores = [reopen() for _ in range(4)]
    stores[0].commit(progress={"batch": 1, "hours": [1, 2]}, settings={"zone": "UTC"})
    stores[1].commit(progress={"other": 7, "hours": [3]}, settings={"zone": "UTC"})
    for store, metadata in zip(
        stores[2:], [{"progress": {"batch": 1}}, {"settings": {"zone": "Asia/Kolkata"}}]
    ):
        with pytest.raises(CommitConflict):
            store.commit(**metadata)
    assert (reopen().progress, reopen().settings) == (
        {"batch": 1, "other": 7, "hours": [1, 2, 3]},
        {"zone": "UTC"},
    )


def test_concurrent_writers_do_not_lose_commits(reopen):
    def commit_progress(key: str) -> None:
        store = reopen()
        for i in range(10):
            store.commit(progress={key: i})

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(commit_progress, "abcdef"))
    assert (reopen().version, reopen().progress) == (60, dict.fromkeys("abcdef", 9))


def test_staged_write_is_not_listed_as_superseded(writers, note):
    slow_writer, fast_writer = writers
    staged = slow_writer.stage(NOTES_TABLE.append(note(1, "y")))
    old_dirs = fast_writer.folders(NOTES_TABLE)
    fast_writer.commit(NOTES_TABLE.replace(note(0, "x")))
    assert [
        f"{fast_writer.root}/{path}" for path in fast_writer.superseded(NOTES_TABLE)
    ] == sorted(old_dirs)
    slow_writer.commit(staged)
    assert stored(slow_writer) == "xy"


def test_concurrent_hourly_runs_conflict_only_on_same_hour(spark, stack, reopen):
    inputs = InputTables(
        spark, stack(readings=[make_reading("so2", hour(n), 10) for n in (9, 10)])
    )
    first = reopen()
    second = reopen()
    third = reopen()
    report_jobs.run_hour(first, inputs.readings(), inputs.catalog(), hour(10))
    report_jobs.run_hour(second, inputs.readings(), inputs.catalog(), hour(11))
    with pytest.raises(CommitConflict):
        report_jobs.run_hour(third, inputs.readings(), inputs.catalog(), hour(11))
    assert (
        rows(report_jobs.read_reports(reopen()), "hour_start")
        == [(hour(9),)] * 3 + [(hour(10),)] * 3
    )


def test_compaction_does_not_conflict_with_previously_opened_ingest_writer(
    spark, stack, reopen, output_dir
):
    def make_export(*hours):
        return InputTables(
            spark, stack(exceed=[cell("so2", hour(n), n) for n in hours])
        ).raw_cells()

    ingest_store = reopen()
    for hour_index in range(3):
        reading_jobs.ingest_raw_cells(ingest_store, make_export(hour_index))
    stats_df = readings.compact_stored_readings(spark, "unused", output_dir=output_dir)
    assert rows(stats_df, "n_rows", "files_before", "files_after") == [(3, 3, 1)]
    reading_jobs.ingest_raw_cells(ingest_store, make_export(2, 3))
    assert rows(reopen().read(reading_jobs.STORED_READINGS), "val") == [
        (val,) for val in "0123"
    ]


def test_stream_continues_when_table_is_compacted_mid_batch(
    spark, stack, reopen, output_dir, monkeypatch
):
    data_dir = stack(readings=[make_reading("so2", hour(0), 0)])
    options = streams.StreamOptions(output_dir, None, 1)
    for hour_index in (1, 2, 3):
        deliver(
            data_dir,
            make_reading("so2", hour(hour_index), hour_index),
            make_reading("so2", hour(0), 0),
        )
    original_commit = TableStore.commit
    compaction_stats = []

    def compact_then_commit(store, *writes, **metadata):
        if metadata and len(store.folders(CLEAN_READINGS)) == 3:
            compaction_stats.extend(
                rows(
                    readings.compact_stored_readings(
                        spark, "unused", output_dir=output_dir
                    )
                )
            )
        original_commit(store, *writes, **metadata)

    monkeypatch.setattr(TableStore, "commit", compact_then_commit)
    assert rows(
        streams.stream_ingest_feed(spark, data_dir, options=options), "value"
    ) == [(n,) for n in range(4)]
    assert (
        compaction_stats == [(hour(0).date(), 3, 1, 3, 3, 1)]
        and len(reopen().folders(CLEAN_READINGS)) == 2
    )

"""Test batch and streaming jobs when a concurrent writer commits between their read and their commit."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from fluewatch.jobs import readings as reading_jobs
from fluewatch.jobs.races import COMMIT_ATTEMPTS_CONF, InsertRequest, insert_if_absent
from fluewatch.jobs.readings import REJECTED_CELLS, STORED_READINGS
from fluewatch.queries import readings, streams
from fluewatch.sources.commits import CommitConflict
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.tables import Table, partition_by_hour
from tests.support import cell, hour, make_reading, rows

NOTES_TABLE = Table("notes", "hour_start timestamp, note string", partition_by_hour())


@pytest.fixture
def notes(spark):
    """Return a DataFrame factory that creates one row per letter at hour 0, treating `-` as null."""
    statement = (
        "SELECT ? AS hour_start, nullif(col, '-') AS note FROM explode(split(?, ''))"
    )
    return lambda letters: spark.sql(statement, [hour(0), letters])


def stored(store) -> str:
    return "".join(text or "-" for (text,) in rows(store.read(NOTES_TABLE), "note"))


@pytest.mark.parametrize(
    "rivals, expected, n_written",
    [
        ([("append", "z")], "-abxyz", 3),
        ([("append", "z"), ("append", "w")], "-abwxyz", 3),
        ([("append", "-x")], "-abxy", 3 + 1),
        ([("append", "x"), ("append", "-y")], "-abxy", 3 + 2),
        ([("replace", "bx")], "-abxy", 3 + 3),
        ([("append", "z"), ("replace", "z")], "-axyz", 3 + 4),
    ],
)
def test_conflicting_insert_is_applied_after_concurrent_writes(
    reopen, notes, overtaken, rivals, expected, n_written
):
    reopen().commit(NOTES_TABLE.append(notes("ab")))
    store, staged_counts = reopen(), []
    original_stage = store.stage
    store.stage = lambda write: staged_counts.append(
        write.rows.count()
    ) or original_stage(write)
    concurrent_writes = [
        getattr(NOTES_TABLE, action)(notes(letters)) for action, letters in rivals
    ]
    with overtaken(
        *(lambda write=write: reopen().commit(write) for write in concurrent_writes)
    ):
        insert_if_absent(store, InsertRequest(NOTES_TABLE, notes("a-xy")))
    assert stored(reopen()) == expected and sum(staged_counts) == n_written
    assert reopen().unread_folders(NOTES_TABLE) == reopen().superseded(NOTES_TABLE)


def test_exhausted_commit_retries_raise_and_leave_no_orphan_files(
    reopen, notes, overtaken, configure
):
    configure({COMMIT_ATTEMPTS_CONF: "2"})
    with overtaken(
        *[lambda: reopen().commit(NOTES_TABLE.append(notes("z")))] * 2
    ), pytest.raises(CommitConflict):
        insert_if_absent(reopen(), InsertRequest(NOTES_TABLE, notes("x")))
    assert stored(reopen()) == "zz" and reopen().unread_folders(NOTES_TABLE) == []


def test_concurrent_loads_deduplicate_overlapping_exports(spark, stack, reopen):
    # The row key without a timestamp is synthetic test data.
    exports = [
        [*(cell("so2", hour(n), n) for n in range(first, first + 3)), (b"broken", {})]
        for first in range(3)
    ]
    start_barrier = Barrier(len(exports))

    def load(data_dir: str) -> None:
        store = reopen()
        start_barrier.wait()
        reading_jobs.ingest_raw_cells(store, InputTables(spark, data_dir).raw_cells())

    with ThreadPoolExecutor(len(exports)) as pool:
        list(pool.map(load, [stack(exceed=export) for export in exports]))
    assert rows(reopen().read(STORED_READINGS), "val") == [(val,) for val in "01234"]
    assert (
        rows(reopen().read(REJECTED_CELLS), "row_key") == [(b"broken",)]
        and reopen().version == 3
    )


def test_concurrent_loads_deduplicate_catalog_decoded_keys(
    spark, stack, reopen, output_dir, overtaken
):
    def load(*hours: int) -> None:
        data_dir = stack(exceed=[cell("so2", hour(n), n) for n in hours])
        readings.ingest_keys_by_catalog(spark, data_dir, output_dir=output_dir)

    with overtaken(lambda: load(1, 2)):
        load(0, 1)
    assert rows(reopen().read(STORED_READINGS), "val") == [(val,) for val in "012"]


def test_concurrent_upserts_keep_latest_arrival_regardless_of_commit_order(
    spark, stack, reopen, overtaken
):
    def upsert(*feed: tuple) -> None:
        reading_jobs.upsert_feed(
            reopen(), InputTables(spark, stack(readings=feed)).readings()
        )

    with overtaken(
        lambda: upsert(
            make_reading("so2", hour(0), "new", hour(5)),
            make_reading("so2", hour(1), "old"),
        )
    ):
        upsert(
            make_reading("so2", hour(0), "old"),
            make_reading("so2", hour(1), "new", hour(5)),
        )
    assert rows(reopen().read(STORED_READINGS), "ts", "val") == [
        (hour(0), "new"),
        (hour(1), "new"),
    ]


def test_concurrent_streams_write_to_same_table(
    spark, stack, output_dir, tmp_path, overtaken
):
    def ingest(name: str, *hours: int):
        data_dir = stack(readings=[make_reading("so2", hour(n), n) for n in hours])
        options = streams.StreamOptions(output_dir, str(tmp_path / name))
        return streams.stream_ingest_feed(spark, data_dir, options=options)

    with overtaken(lambda: ingest("second", 1, 2)):
        assert rows(ingest("first", 0, 1), "value") == [(0,), (1,), (2,)]

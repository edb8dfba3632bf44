"""Tests for erasing a customer's data from a store. All rows, including the undecodable cells, are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fluewatch.jobs import erasure, retention, totals
from fluewatch.jobs.readings import REJECTED_CELLS
from fluewatch.jobs.reports import OUTBOX
from fluewatch.jobs.serving import CUSTOMER_DOCUMENTS
from fluewatch.queries import catalog, customers, readings, reports
from fluewatch.queries.erasure import list_erasable_tables, erase_customer_data
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table
from tests.support import (
    LARGE_DATA_CONF,
    SO2,
    STACK,
    hour,
    make_reading,
    rows,
    write_inputs,
)

SENSOR_OWNERS = [
    ("theirs", 1),
    ("theirs", 1),
    ("shared", 1),
    ("shared", 2),
    ("unclear", 1),
    ("unclear", None),
    ("other", 2),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    feed = [
        make_reading(signal_no, hour(10), 1)
        for signal_no in ("theirs", "shared", "unclear", "other", "stray", None)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("two_customers"),
        t_signal=[
            (signal_no, "出口", customer_id, 1, SO2)
            for signal_no, customer_id in SENSOR_OWNERS
        ],
        t_device=[("D1", "Stack", "B", 1, STACK), ("D2", "Stack", "B", 2, STACK)],
        t_device_signal=[
            ("theirs", "D2"),
            ("shared", "D1"),
            ("shared", "D2"),
            ("other", "D2"),
            (None, None),
        ],
        exceed=[
            (b"theirs1704103200", {"f1:val": b"\xff"}),
            (b"other1704103200", {"f1:val": b"\xff"}),
        ],
        readings=[
            *feed,
            make_reading("theirs", None, "ERR", hour(10)),
            make_reading("other", hour(40), 1),
        ],
    )


def test_erases_exclusively_owned_rows_from_all_files_and_keeps_receipt(
    spark, data_dir, output_dir, reopen
):
    for _ in range(2):
        assert rows(erase_customer_data(spark, data_dir, output_dir=output_dir)) == [
            ("emissions_by_branch", 3, 1, 2),
            ("emissions_by_device", 4, 1, 3),
            ("emissions_by_factory", 3, 1, 2),
            ("readings", 8, 2, 6),
            ("t_device", 2, 1, 1),
            ("t_device_signal", 5, 2, 3),
            ("t_signal", 7, 4, 3),
        ]
    on_disk = [
        row
        for file in Path(output_dir).rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert on_disk and not [
        row
        for row in on_disk
        if row.get("customer_id") == 1 or row.get("signal_no") == "theirs"
    ]
    assert reopen().version == 2 and reopen().read(retention.RAW_READINGS).count() == 6


def test_erasure_on_existing_store_removes_outbox_messages_and_lists_stale_files(
    spark, data_dir, output_dir, reopen, stop_at_commit
):
    catalog.snapshot_catalog(spark, data_dir, output_dir=output_dir)
    reports.write_reports(spark, data_dir, output_dir=output_dir)
    affected_dir, unaffected_dir = reopen().folders(OUTBOX)
    with pytest.raises(ValueError, match="name the customer"):
        erase_customer_data(spark, data_dir, output_dir=output_dir)
    with stop_at_commit(1):
        erase_customer_data(spark, "unused", customer_id=1, output_dir=output_dir)
    stale_paths = erasure.erase_customer(reopen(), 1, list_erasable_tables(reopen()))
    assert set(rows(reopen().read(OUTBOX), "customer_id")) == {(None,), (2,)}
    signals_with_totals = {
        signal_no
        for (signal_no,) in rows(reopen().read(totals.PUBLISHED_TOTALS), "signal_no")
    }
    assert signals_with_totals == {"other", "shared", "stray", "unclear"}
    assert (
        affected_dir in stale_paths
        and Path(affected_dir).exists()
        and unaffected_dir in reopen().folders(OUTBOX)
    )

    reopen().commit(Table("notes", "id bigint").append(spark.range(1)))
    with pytest.raises(ValueError, match="notes"):
        erase_customer_data(spark, "unused", customer_id=2, output_dir=output_dir)


def test_erases_quarantined_cells_and_serving_documents(
    spark, data_dir, output_dir, reopen, configure
):
    for query in (
        catalog.snapshot_catalog,
        readings.ingest_raw_cells,
        customers.customer_documents,
    ):
        query(spark, data_dir, output_dir=output_dir)
    configure(LARGE_DATA_CONF)
    erase_customer_data(spark, "unused", customer_id=1, output_dir=output_dir)
    assert rows(reopen().read(REJECTED_CELLS), "row_key") == [(b"other1704103200",)]
    assert (
        rows(
            TableStore(spark, f"{output_dir}/serving").read(CUSTOMER_DOCUMENTS),
            "customer_id",
        )
        == [(2,)] * 3
    )

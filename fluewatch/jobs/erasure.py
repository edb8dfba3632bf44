"""Erase a customer's data from a store while preserving data shared with other customers.

A sensor or device is exclusive to a customer if it appears in the catalog snapshot and all of its rows there have
that customer's ID. A row is deleted if it has the customer's ID or, in tables without a customer_id column,
references one of their exclusive sensors or devices. Aggregates are not recomputed.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.row_keys import (
    MILLISECONDS_SUFFIX,
    SECONDS_SUFFIX,
    is_valid_row_key,
    key_signal,
)
from fluewatch.plans.concurrency import run_concurrently
from fluewatch.plans.joins import lookup_join
from fluewatch.plans.lineage import checkpoint
from fluewatch.sources.buckets import BucketedTable
from fluewatch.sources.inputs import SNAPSHOT_TABLES
from fluewatch.sources.store import StagedWrite, TableStore
from fluewatch.sources.tables import Table, Write

ERASURE_RECEIPTS = Table(
    "erasure_receipts",
    "erased_customer bigint, table_name string, n_before bigint, n_deleted bigint, n_after bigint",
)
# Maps each column that references a sensor or device to the corresponding catalog column.
_ID_COLUMNS = {
    "signal_no": "signal_no",
    "inlet_signal": "signal_no",
    "outlet_signal": "signal_no",
    "device_no": "device_no",
}


class _ErasureResult(NamedTuple):
    n_before: int
    n_deleted: int
    n_after: int
    staged: StagedWrite | None = None


def erase_customer(
    store: TableStore,
    customer_id: int,
    known_tables: Sequence[Table],
    dependent_stores: Sequence[TableStore] = (),
) -> list[str]:
    """Delete the customer's rows from every table and write a receipt, in one commit per store. Idempotent.

    `dependent_stores` share this store's catalog, so they are processed first, while it still lists the customer.
    Raises ValueError if any store has a table that is not in `known_tables`.

    Only affected partitions are rewritten. Superseded files are deleted only if this run wrote them. Files from
    other runs are never deleted here: their folders are returned (see `list_folders_to_purge`), and the
    erasure is complete only once those have been deleted.
    """
    if not all(map(store.has, SNAPSHOT_TABLES)):
        raise FileNotFoundError(
            f"{store.root} needs a catalog snapshot to tell whose its rows are"
        )
    stores = [target for target in (*dependent_stores, store) if target.table_names()]
    progress_key = f"erased:{customer_id:d}"
    known_names = {table.name for table in (*known_tables, ERASURE_RECEIPTS)}
    if (
        unknown_names := {name for target in stores for name in target.table_names()}
        - known_names
    ):
        raise ValueError(
            f"cannot tell whose rows these tables hold: {sorted(unknown_names)}"
        )
    if progress_key not in store.progress:
        signals, _, devices = map(store.read, SNAPSHOT_TABLES)
        catalog_by_id_column = {"signal_no": signals, "device_no": devices}
        exclusive_ids = {
            name: _get_exclusive_ids(df, name, customer_id)
            for name, df in catalog_by_id_column.items()
        }
        for target in (
            target for target in stores if progress_key not in target.progress
        ):
            writes = _build_erasure_writes(
                target,
                list(filter(target.has, known_tables)),
                customer_id,
                exclusive_ids,
            )
            target.commit(*writes, progress={progress_key: target.version})
    for table in filter(store.has, known_tables):
        store.discard_own_superseded(table)
    if remaining_folders := [
        folder
        for target in stores
        for folder in list_folders_to_purge(target, known_tables)
    ]:
        logging.getLogger(__name__).warning(
            "erased rows may remain until these are deleted: %s",
            " ".join(remaining_folders),
        )
    return remaining_folders


def list_folders_to_purge(store: TableStore, tables: Sequence[Table]) -> list[str]:
    """List the folders from older versions and aborted writes, which may still contain erased rows.

    Delete them only while no other job is using the store, since in-progress writes are listed too.
    """
    return [
        f"{store.root}/{folder}"
        for table in tables
        for folder in store.unread_folders(table)
    ]


def read_receipt(store: TableStore, customer_id: int) -> DataFrame:
    """Return per-table row counts for a customer's erasure: before, deleted, and remaining in storage."""
    return (
        store.read(ERASURE_RECEIPTS)
        .filter(F.col("erased_customer") == customer_id)
        .drop("erased_customer")
    )


def _get_exclusive_ids(
    catalog_df: DataFrame, id_column: str, customer_id: int
) -> DataFrame:
    is_exclusive = F.every(F.col("customer_id").eqNullSafe(customer_id)).alias(
        "_is_own"
    )
    return checkpoint(
        catalog_df.dropna(subset=id_column)
        .groupBy(id_column)
        .agg(is_exclusive)
        .filter("_is_own")
    )


def _build_erasure_writes(
    store: TableStore,
    tables: Sequence[Table],
    customer_id: int,
    own: Mapping[str, DataFrame],
) -> list[Write | StagedWrite]:
    flag_rows = partial(_flag_rows_to_delete, customer_id=customer_id, own=own)
    results = run_concurrently(
        store.spark,
        [partial(_stage_table_erasure, store, table, flag_rows) for table in tables],
    )
    receipt_rows = [
        (customer_id, table.name, *result[:-1])
        for table, result in zip(tables, results)
    ]
    receipt = store.spark.createDataFrame(
        pa.table(list(zip(*receipt_rows)), ERASURE_RECEIPTS.columns)
    )
    return [
        ERASURE_RECEIPTS.append(receipt),
        *(result.staged for result in results if result.staged),
    ]


def _flag_rows_to_delete(
    rows: DataFrame, customer_id: int, own: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the `_goes` deletion flag. A quarantined cell is flagged if its row key decodes to an exclusive sensor."""
    columns = set(map(str.lower, rows.columns))
    row_key = F.col("row_key")
    if "customer_id" in columns:
        return rows.withColumn("_goes", F.col("customer_id").eqNullSafe(customer_id))
    join_keys = [
        (catalog_column, F.col(name))
        for name, catalog_column in _ID_COLUMNS.items()
        if name in columns
    ]
    for suffix in (SECONDS_SUFFIX, MILLISECONDS_SUFFIX) if "row_key" in columns else ():
        join_keys.append(
            (
                "signal_no",
                F.when(is_valid_row_key(row_key, suffix), key_signal(row_key, suffix)),
            )
        )
    rows = rows.withColumn("_goes", F.lit(False))
    for catalog_column, join_key in join_keys:
        joined = lookup_join(
            rows.withColumn("_id", join_key),
            own[catalog_column].toDF("_id", "_is_own"),
            ["_id"],
            "left",
        )
        rows = joined.withColumn(
            "_goes", F.col("_goes") | F.col("_is_own").isNotNull()
        ).drop("_id", "_is_own")
    return rows


def _stage_table_erasure(
    store: TableStore, table: Table, mark: Callable[[DataFrame], DataFrame]
) -> _ErasureResult:
    partition_counts = (
        mark(store.read(table))
        .groupBy(table.label())
        .agg(F.count("*"), F.count_if("_goes"))
        .collect()
    )
    n_before, n_deleted = (
        sum(row[index] for row in partition_counts) for index in (1, 2)
    )
    if not n_deleted:
        return _ErasureResult(n_before, 0, n_before)
    affected_partitions = {
        partition: n_rows
        for partition, n_rows, n_flagged in partition_counts
        if n_flagged
    }
    write = table.replace(
        mark(store.read(table, affected_partitions)).filter(~F.col("_goes")),
        affected_partitions,
    )
    # The remaining rows are already in the table's layout, so only bucketed tables need repartitioning.
    staged = store.stage(
        write if isinstance(table, BucketedTable) else write.in_place()
    )
    return _ErasureResult(
        n_before,
        n_deleted,
        n_before
        - sum(affected_partitions.values())
        + store.read_staged(staged).count(),
        staged,
    )

"""Commit conflict handling for concurrent writers (optimistic concurrency control).

A commit fails if the rows it depends on have changed. Jobs that merge into a table produce the same result
in any order, so they can retry against the latest version. Jobs that overwrite an hour do not retry: two such
jobs disagree about that hour, and the conflict is the only thing that surfaces the disagreement.
"""

import logging
import random
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.plans.concurrency import run_concurrently
from fluewatch.sources.commits import CommitConflict
from fluewatch.sources.store import StagedWrite, TableStore
from fluewatch.sources.tables import Table

Result = TypeVar("Result")

COMMIT_ATTEMPTS_CONF = "spark.fluewatch.commitAttempts"
_FIRST_PAUSE_SECONDS = 0.1
_LONGEST_PAUSE_SECONDS = 30


def retry_on_conflict(store: TableStore, operation: Callable[[], Result]) -> Result:
    """Run `operation`, retrying on the latest version after a commit conflict. It must read the store on each call.

    Exponential backoff with jitter keeps jobs from colliding repeatedly. A conflict on the last attempt is raised.
    """
    for attempt in range(int(store.spark.conf.get(COMMIT_ATTEMPTS_CONF, "10")) - 1):
        try:
            return operation()
        except CommitConflict as conflict:
            logging.getLogger(__name__).warning(
                "%s; trying again on the newer version", conflict
            )
        time.sleep(
            random.uniform(
                0, min(_FIRST_PAUSE_SECONDS * 2**attempt, _LONGEST_PAUSE_SECONDS)
            )
        )
        store.refresh()
    return operation()


@dataclass(frozen=True)
class InsertRequest:
    """Rows to insert if absent, matched null-safely on the unique `keys`, or on all columns if none are given."""

    table: Table
    rows: DataFrame
    keys: Sequence[str] | None = None


def insert_if_absent(store: TableStore, *requests: InsertRequest) -> None:
    """Append the rows missing from their tables in one commit. Safe under concurrent appends to the same days.

    After a conflict, staged rows are compared only with newly committed data and rewritten only if their keys
    overlap. This keeps a long load from restarting each time a short one commits.
    """
    inserts = [_StagedInsert(store, request) for request in requests]
    try:
        retry_on_conflict(
            store,
            lambda: store.commit(
                *run_concurrently(store.spark, [insert.updated for insert in inserts])
            ),
        )
    except CommitConflict:
        store.discard(*(insert.staged for insert in inserts))
        raise


class _StagedInsert:
    """An insert's staged files and the table folders they have already been deduplicated against."""

    def __init__(self, store: TableStore, request: InsertRequest):
        self.store = store
        self.table = request.table
        self.rows = request.rows
        self.keys = request.keys
        self.staged: StagedWrite | None = None
        self._compared: dict[str, set[str]] = {}

    def updated(self) -> StagedWrite:
        """Return a staged write containing exactly the rows missing from the store's current version."""
        store = self.store
        table = self.table
        previous_write = self.staged
        current_folders = {
            partition: set(store.folders(table, [partition]))
            for partition in store.partitions(table)
        }
        rewritten = {
            partition
            for partition, folders in self._compared.items()
            if not folders <= current_folders.get(partition, set())
        }
        # A partition rewrite may have removed rows that caused some input rows to be skipped as duplicates.
        if previous_write is None or (
            rewritten and not rewritten.isdisjoint(self._labels)
        ):
            self.staged = store.stage(
                table.append(store.unseen(table, self.rows, self.keys))
            )
        else:
            new_folders = (
                current_folders.get(partition, set())
                - self._compared.get(partition, set())
                for partition in previous_write.folders
            )
            self.staged = self._without(sorted(set().union(*new_folders)))
            store.rest_on(table, self._labels)
        if previous_write is not None and previous_write is not self.staged:
            store.discard(previous_write)
        self._compared = current_folders
        return self.staged

    @cached_property
    def _labels(self) -> list[str]:
        return self.table.partitions_of(self.rows)

    def _without(self, folders: Sequence[str]) -> StagedWrite:
        """Drop staged rows whose keys exist in `folders`. Reuses the staged files if no keys match."""
        if not folders:
            return self.staged
        staged_df = self.store.read_staged(self.staged)
        join_key = F.struct(*(self.keys or self.table.columns))
        existing_keys = (
            self.store.read_folders(self.table, folders)
            .select(join_key.alias("_seen"))
            .distinct()
        )
        if staged_df.join(
            existing_keys, join_key == F.col("_seen"), "left_semi"
        ).isEmpty():
            return self.staged
        return self.store.stage(
            self.table.append(
                staged_df.join(existing_keys, join_key == F.col("_seen"), "left_anti")
            )
        )

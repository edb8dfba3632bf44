"""Parquet output tables with atomic multi-table commits.

Spark's built-in overwrite is not atomic across tables, and it leaves a partition in place when its
new content is empty. Instead, every write goes to a new folder, and a small commit file then lists
the folders that make up each table. A job that stops before committing leaves the tables unchanged.

    <root>/<table>/<write id>/<partition>=<value>/*.parquet
    <root>/_commits/v000/v000/v000/v001.json   (the version, three digits per level)

Any number of jobs may read and write concurrently. A commit is rejected only if a concurrent commit changed
the rows of a partition it replaces or has read, or a progress entry it sets.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fluewatch.plans.concurrency import run_concurrently
from fluewatch.sources.commits import (
    CommitConflict,
    Snapshot,
    iter_snapshot_history,
    get_latest_snapshot,
    try_publish_snapshot,
)
from fluewatch.sources.files import HadoopDirectory
from fluewatch.sources.tables import Table, Write

_FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class StagedWrite:
    """A write whose files exist but are not yet visible to readers. `folders` is keyed by partition label."""

    write: Write
    folders: Mapping[str, str]

    @property
    def cleared(self) -> frozenset[str] | None:
        return (
            self.write.cleared | set(self.folders)
            if self.write.clears_own
            else self.write.cleared
        )


class TableStore:
    """The tables under one root folder, pinned to the latest snapshot at the time the store was opened.

    Only `commit` and `refresh` advance the snapshot, so all reads in between are consistent.
    `progress` holds metadata that jobs record with their commits, such as the batches they have applied.
    `settings` holds values that the first writer fixes for all later writers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = HadoopDirectory(spark, root)
        self._snapshot = get_latest_snapshot(self._root)
        self._reads: dict[tuple[str, frozenset[str] | None], dict[str, int]] = {}
        self._own_folders: set[str] = set()
        self._own_tables: set[Table] = set()

    @property
    def root(self) -> str:
        return self._root.path

    @property
    def version(self) -> int:
        return self._snapshot.version

    @property
    def progress(self) -> Mapping[str, Any]:
        return self._snapshot.progress

    @property
    def settings(self) -> Mapping[str, Any]:
        return self._snapshot.settings

    def refresh(self) -> None:
        """Load the latest snapshot and clear the read set. Data read earlier must not be used in a later commit."""
        self._snapshot, self._reads = (
            get_latest_snapshot(self._root, self._snapshot),
            {},
        )

    def table_names(self) -> list[str]:
        return sorted(self._snapshot.tables)

    def has(self, table: Table) -> bool:
        return table.name in self._snapshot.tables

    def partitions(self, table: Table) -> list[str]:
        """Return the labels of the non-empty partitions."""
        return sorted(self.revisions(table))

    def revisions(self, table: Table) -> dict[str, int]:
        """Return the version in which each partition's rows last changed."""
        return self._snapshot.revisions_of(table.name)

    def folders(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> list[str]:
        """Return the paths of the table's data folders, for Spark or any other Parquet reader."""
        partition_folders = self._snapshot.tables.get(table.name, {})
        labels = partition_folders if partitions is None else set(map(str, partitions))
        return [
            f"{self.root}/{folder}"
            for label in sorted(labels)
            for folder in partition_folders.get(label, [])
        ]

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions and add them to the read set. An unwritten table reads as empty."""
        labels = None if partitions is None else frozenset(map(str, partitions))
        self.rest_on(table, labels)
        return self.read_folders(table, self.folders(table, labels))

    def rest_on(self, table: Table, labels: Iterable[str] | None = None) -> None:
        """Add the table or the given partitions to the read set, so the next commit fails if their rows change."""
        labels = None if labels is None else frozenset(labels)
        self._reads.setdefault(
            (table.name, labels), self._snapshot.revisions_of(table.name, labels)
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self.read_folders(
            staged.write.table,
            [f"{self.root}/{name}" for name in staged.folders.values()],
        )

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders. Unlike `read`, this does not track their partitions for conflict detection."""
        if not folders:
            null_columns = (
                F.lit(None).cast(f.dataType).alias(f.name)
                for f in StructType.fromDDL(table.schema)
            )
            return self.spark.range(0).select(*null_columns).filter(F.lit(False))
        return (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def read_overlap(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that `df` touches."""
        has_partitions = table.partitioning is not None and self.partitions(table)
        return self.read(table, table.partitions_of(df) if has_partitions else None)

    def unseen(
        self, table: Table, df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return rows not yet in the table, using a null-safe anti join on its unique `keys` (default: all columns)."""
        join_key = F.struct(*(keys or table.columns))
        existing_df = self.read_overlap(table, df)
        if not self.partitions(table):
            return df
        existing_keys_df = (existing_df if keys else existing_df.distinct()).select(
            join_key.alias("_seen")
        )
        return df.join(existing_keys_df, join_key == F.col("_seen"), "left_anti")

    def commit(
        self,
        *writes: Write | StagedWrite,
        progress: Mapping[str, Any] | None = None,
        settings: Mapping[str, Any] | None = None,
    ) -> None:
        """Stage the writes, then publish them atomically together with `progress` and `settings`.

        Data files are written once, however often concurrent commits force a retry. Raises CommitConflict if one of
        them changed state this commit depends on. Writes staged by the caller are then kept, so they can be retried.
        """
        newly_staged = run_concurrently(
            self.spark,
            [
                partial(self.stage, write)
                for write in writes
                if isinstance(write, Write)
            ],
        )
        staged_writes = newly_staged + [
            write for write in writes if isinstance(write, StagedWrite)
        ]
        try:
            while not self._try_to_commit(
                staged_writes, progress or {}, settings or {}
            ):
                continue
        except CommitConflict:
            self.discard(*newly_staged)
            raise

    def _try_to_commit(
        self,
        staged_writes: list[StagedWrite],
        progress: Mapping[str, Any],
        settings: Mapping[str, Any],
    ) -> bool:
        next_snapshot = get_latest_snapshot(self._root, self._snapshot).successor()
        # Compaction changes no rows and does not depend on earlier reads, so it is exempt from conflict checks.
        data_changes = [
            staged for staged in staged_writes if staged.write.rearranged is None
        ]
        replaced = [
            (staged.write.table.name, staged.cleared)
            for staged in data_changes
            if not staged.write.last_wins
        ]
        expected_revisions = {
            key: self._snapshot.revisions_of(*key) for key in replaced
        } | (self._reads if data_changes else {})
        for (table_name, labels), revisions in expected_revisions.items():
            if next_snapshot.revisions_of(table_name, labels) != revisions:
                raise CommitConflict(
                    f"another writer has changed {table_name} in {self.root}"
                )
        next_snapshot.note(progress, settings, self._snapshot)
        for staged in staged_writes:
            self._apply(staged, next_snapshot)
        if is_published := try_publish_snapshot(self._root, next_snapshot):
            self._snapshot, self._reads = next_snapshot, (
                {} if data_changes else self._reads
            )
        return is_published

    def _apply(self, staged: StagedWrite, next_snapshot: Snapshot) -> None:
        table = staged.write.table
        compacted_paths = staged.write.rearranged
        partition_folders = next_snapshot.tables.setdefault(table.name, {})
        for label in (
            list(partition_folders) if staged.cleared is None else staged.cleared
        ):
            next_snapshot.put(table.name, label, [], has_other_rows=True)
        for label, folder in staged.folders.items():
            source_paths = {
                path
                for path in self.folders(table, [label])
                if path in (compacted_paths or ())
            }
            active_folders = {
                f"{self.root}/{name}": name for name in partition_folders.get(label, [])
            }
            if compacted_paths is None or (
                source_paths and source_paths <= active_folders.keys()
            ):
                retained_folders = [
                    name
                    for path, name in active_folders.items()
                    if path not in source_paths
                ]
                next_snapshot.put(
                    table.name,
                    label,
                    [*retained_folders, folder],
                    has_other_rows=compacted_paths is None,
                )
            else:
                # A concurrent writer has rewritten this partition, so the compaction output is stale.
                next_snapshot.retired.append(folder)

    def stage(
        self, write: Write, writer: DataFrameWriter | None = None, merges: int = 0
    ) -> StagedWrite:
        """Write to a new folder without committing. Pass a `writer` for the same rows to customize the file layout."""
        folder = (
            f"{write.table.name}/{self.version + 1:012d}-m{merges}-{uuid.uuid4().hex}"
        )
        (writer.parquet if writer else write.save)(f"{self.root}/{folder}")
        partition_folders = self._partition_folders(write.table, folder)
        self._own_folders.update(partition_folders.values())
        self._own_tables.add(write.table)
        return StagedWrite(write, partition_folders)

    def merge_appends(self) -> None:
        """Compact the folders created by frequent appends to keep the commit file small.

        Only folders at the same compaction level are merged, which limits write amplification.
        """
        for table in list(self._own_tables):
            for level in count():
                level_marker, partitions = (
                    f"-m{level}-",
                    self._snapshot.tables.get(table.name, {}).values(),
                )
                groups = (
                    [name for name in names if level_marker in name]
                    for names in partitions
                )
                folders = [
                    f"{self.root}/{name}"
                    for group in groups
                    if len(group) >= _FOLDERS_PER_MERGE
                    for name in group
                ]
                if not folders:
                    break
                compaction = table.rearrange(self.read_folders(table, folders), folders)
                self.commit(self.stage(compaction, merges=level + 1))

    def _partition_folders(self, table: Table, folder: str) -> dict[str, str]:
        if table.partitioning is None:
            return {"": folder}
        prefix = f"{table.partitioning.name}="
        names = [
            name for name in self._root.children(folder) if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}

    def unread_folders(self, table: Table) -> list[str]:
        """List the table's root-relative folders not referenced by this snapshot, including in-progress writes."""
        folders_per_write = (
            self._partition_folders(table, f"{table.name}/{name}")
            for name in self._root.children(table.name)
        )
        all_folders = {
            folder for folders in folders_per_write for folder in folders.values()
        }
        return sorted(
            all_folders.difference(*self._snapshot.tables.get(table.name, {}).values())
        )

    def superseded(self, table: Table) -> list[str]:
        """List the `unread_folders` retired by a commit. They may be deleted once older readers have finished."""
        retired = {
            folder
            for snapshot in iter_snapshot_history(self._root, self.version)
            for folder in snapshot.retired
        }
        return [folder for folder in self.unread_folders(table) if folder in retired]

    def discard_own_superseded(self, table: Table) -> None:
        """Delete the superseded folders written by this instance, leaving other runs' files untouched."""
        own_folders = {
            folder
            for folder in self._own_folders
            if folder.startswith(f"{table.name}/")
        }
        self._discard(
            own_folders.difference(*self._snapshot.tables.get(table.name, {}).values())
        )

    def discard(self, *staged_writes: StagedWrite) -> None:
        """Delete the files of writes that this instance has staged and will not commit."""
        self._discard(
            {folder for staged in staged_writes for folder in staged.folders.values()}
        )

    def _discard(self, folders: set[str]) -> None:
        for folder in folders & self._own_folders:
            self._root.remove(folder)
            self._own_folders.remove(folder)

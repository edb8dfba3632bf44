"""Table store snapshots, the commit log and conflict detection.

Writers use optimistic concurrency control. Each works from the version it opened. If a newer version exists
at commit time, the commit is rebased onto it, unless a concurrent writer changed something it depends on.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from fluewatch.sources.files import HadoopDirectory

_COMMITS_DIR = "_commits"


class CommitConflict(FileExistsError):
    """A concurrent writer changed state this commit depends on. Nothing was committed, so the job can be retried."""


@dataclass
class Snapshot:
    """One version of a store, as recorded in its commit file.

    `tables` lists the folders of each partition. `revisions` holds the version in which each partition's rows
    last changed; compaction does not affect it. `retired` lists the folders dropped by this version.
    """

    version: int = 0
    progress: dict[str, Any] = field(default_factory=dict)
    settings: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    revisions: dict[str, dict[str, int]] = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)

    def revisions_of(
        self, table_name: str, labels: Iterable[str] | None = None
    ) -> dict[str, int]:
        """Return the revision of each non-empty partition, optionally restricted to `labels`."""
        partitions = self.tables.get(table_name, {})
        revisions = self.revisions.get(table_name, {})
        return {
            label: revisions.get(label, 0)
            for label in (partitions if labels is None else labels)
            if label in partitions
        }

    def successor(self) -> "Snapshot":
        tables, revisions = (
            {name: dict(entries) for name, entries in mapping.items()}
            for mapping in (self.tables, self.revisions)
        )
        return Snapshot(
            self.version + 1,
            dict(self.progress),
            dict(self.settings),
            tables,
            revisions,
        )

    def put(
        self, table_name: str, label: str, folders: list[str], has_other_rows: bool
    ) -> None:
        """Set a partition's folders, retiring any it no longer references."""
        partitions = self.tables[table_name]
        revisions = self.revisions.setdefault(table_name, {})
        self.retired += [
            folder for folder in partitions.pop(label, []) if folder not in folders
        ]
        revision = revisions.pop(label, 0)
        if folders:
            partitions[label], revisions[label] = folders, (
                self.version if has_other_rows else revision
            )

    def note(
        self,
        progress: Mapping[str, Any],
        settings: Mapping[str, Any],
        base_snapshot: "Snapshot",
    ) -> None:
        """Merge a writer's metadata relative to `base_snapshot`. Concurrently updated progress lists merge as sets."""
        for key, value in progress.items():
            base, current = base_snapshot.progress.get(key), self.progress.get(key)
            if current != base and not isinstance(value, list):
                raise CommitConflict(f"another writer has moved the progress of {key}")
            if current != base:
                value = sorted(
                    {*value, *current}
                    - {
                        item
                        for item in base or ()
                        if item not in value or item not in current
                    }
                )
            self.progress[key] = value
        for key, value in settings.items():
            if self.settings.setdefault(key, value) != value:
                raise CommitConflict(
                    f"another writer has set {key} to {self.settings[key]}"
                )


def get_latest_snapshot(
    root: HadoopDirectory, cached_snapshot: Snapshot | None = None
) -> Snapshot:
    """Return the latest snapshot, reusing `cached_snapshot` if it is still current."""
    path = _find_latest_commit_file(root, _COMMITS_DIR)
    cached_snapshot = cached_snapshot or Snapshot()
    return (
        _read_snapshot(root, path)
        if path and path > _commit_file_path(cached_snapshot.version)
        else cached_snapshot
    )


def iter_snapshot_history(root: HadoopDirectory, version: int) -> Iterator[Snapshot]:
    """Yield snapshots from `version` backwards, stopping at the first missing commit file."""
    while root.exists(_commit_file_path(version)):
        yield _read_snapshot(root, _commit_file_path(version))
        version -= 1


def try_publish_snapshot(root: HadoopDirectory, snapshot: Snapshot) -> bool:
    """Write the snapshot's commit file. Return False if another writer already committed this version."""
    try:
        root.create_text(
            _commit_file_path(snapshot.version), json.dumps(vars(snapshot))
        )
    except FileExistsError:
        return False
    return True


def _read_snapshot(root: HadoopDirectory, path: str) -> Snapshot:
    return Snapshot(**json.loads(root.read_text(path)))


def _commit_file_path(version: int) -> str:
    return "/v".join([_COMMITS_DIR, *f"{version:015,d}".split(",")]) + ".json"


def _find_latest_commit_file(root: HadoopDirectory, path: str) -> str | None:
    """Find the latest commit file by following the last entry at each level, without listing the full history."""
    if path.endswith(".json"):
        return path
    candidates = (
        _find_latest_commit_file(root, f"{path}/{child}")
        for child in reversed(root.children(path))
    )
    return next(filter(None, candidates), None)

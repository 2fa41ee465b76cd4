"""A commit log of each write's catalog changes, stored alongside the table's data files.

Spark's default catalog is lost when the process exits. Any process can replay the log to register
the table again. A write is committed as soon as its commit file exists.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from lotlake.lake.partitions import parse_partition_values
from lotlake.sources import folders


class Change(NamedTuple):
    """Metadata for one write. Paths are relative to the table root, so a lake can be relocated.

    `schema` is the full table schema after the write. `partitions` maps each added or replaced
    partition to its folder, and `emptied` lists the values whose existing partitions are dropped.
    If `replaces` is true, the change is a full snapshot of the table.
    """

    schema: str
    partition_columns: list[str]
    folder: str
    partitions: dict[str, str]
    emptied: list[str | None]
    batches: list[str]
    replaces: bool

    def followed_by(self, next_change: "Change") -> "Change":
        """Return a single change equivalent to applying this one and then `next_change`."""
        retained, dropped_values = self.partitions, set(next_change.emptied)
        if dropped_values:
            column = self.partition_columns[0]
            retained = {
                name: path
                for name, path in retained.items()
                if parse_partition_values(name)[column] not in dropped_values
            }
        return self._replace(
            schema=next_change.schema,
            folder=next_change.folder,
            partitions=retained | next_change.partitions,
            batches=self.batches + next_change.batches,
        )


@dataclass(frozen=True)
class ChangeLog:
    """Commit log for the table in `folder`. Versions start at 1."""

    spark: SparkSession
    folder: str

    def latest(self, known_version: int = 0) -> int:
        """Return the latest version, or 0. Lists the log only if it is ahead of `known_version`."""
        if not folders.exists(self.spark, self._file(known_version + 1)):
            return known_version
        names = folders.list_names(self.spark, f"{self.folder}/_changes")
        return max(int(name.removesuffix(".json")) for name in names)

    def add(self, version: int, change: Change) -> None:
        """Commit a change. Raises `FileExistsError` if another writer has committed `version`."""
        payload = json.dumps(change._asdict())
        folders.create_file_atomically(
            self.spark, self._file(version), payload.encode()
        )

    def read(self, version: int) -> Change:
        return Change(**json.loads(folders.read_bytes(self.spark, self._file(version))))

    def table_after(self, version: int) -> Change:
        """Return the table snapshot at `version`, replaying commits from the last full replace."""
        changes = []
        while not (changes and changes[-1].replaces):
            changes.append(self.read(version - len(changes)))
        snapshot = changes.pop()
        for change in reversed(changes):
            snapshot = snapshot.followed_by(change)
        return snapshot

    def _file(self, version: int) -> str:
        return f"{self.folder}/_changes/{version:08d}.json"

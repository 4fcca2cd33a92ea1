"""Atomic commits for a folder of plain Parquet and CSV tables."""

import json
import uuid
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

from holdfast.storage.files import SharedPath

CommitEntry = dict[str, Any]

# Entries are immutable, so recently read ones can be cached.
_MAX_RETAINED_ENTRIES = 1_000


class CommitLog:
    """Versioned JSON entries under ``root/_commits`` that reference the active data folders.

    A writer populates new folders and then commits an entry that points to them. Readers follow the
    latest entry, so they never see partial output from a failed writer. Nothing is overwritten or
    deleted. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._known = 0
        self._read = lru_cache(_MAX_RETAINED_ENTRIES)(self._read_entry)

    def path(self, folder: str) -> str:
        """Return a data folder's full path. Entries use relative names, so the root can be moved."""
        return f"{self._root}/{folder}"

    def new_folder(self) -> str:
        """Return a unique data folder name for the next commit."""
        self._catch_up()
        return f"v{self._known + 1:06d}-{uuid.uuid4().hex[:12]}"

    def latest(self) -> CommitEntry | None:
        """Return the latest entry, or None if nothing has been committed."""
        self._catch_up()
        return self._read(self._known) if self._known else None

    def require_latest(self) -> CommitEntry:
        """Return the latest entry, raising FileNotFoundError if nothing has been committed."""
        entry = self.latest()
        if entry is None:
            raise FileNotFoundError(f"Nothing has been committed in {self._root}")
        return entry

    def history(self) -> list[CommitEntry]:
        """Return all entries, oldest first."""
        self._catch_up()
        return [self._read(version) for version in range(1, self._known + 1)]

    def commit(self, entry: CommitEntry) -> None:
        """Append an entry after the last version read. Fails if another writer committed since."""
        self._file(self._known + 1).create_atomically(json.dumps(entry))
        self._known += 1

    def _catch_up(self) -> None:
        """Find the latest version by exponential search, to avoid listing a long log."""
        step = 1
        while step:
            if self._file(self._known + step).exists():
                self._known += step
                step *= 2
            else:
                step //= 2

    def _read_entry(self, version: int) -> CommitEntry:
        return json.loads(self._file(version).read_text())

    def _file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._root}/_commits/{version:012d}.json")

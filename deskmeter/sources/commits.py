"""A commit log of versioned manifests that list the Parquet directories of a stored table.

Data is always written to a new directory before a manifest references it. Readers use the latest manifest, so they
never see a partial write, and a job that fails at any point leaves the table intact. This module never deletes files.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_COMMITS_DIR = "_commits"


@dataclass(frozen=True)
class Commit:
    """One version of a table. `marks` holds the progress markers of the job that wrote it."""

    number: int
    schema: dict[str, Any]
    contents: Any
    marks: dict[str, Any]

    @classmethod
    def after(
        cls,
        parent: Commit | None,
        schema: StructType,
        contents: Any,
        marks: dict[str, Any],
    ) -> Commit:
        """Create the commit that follows `parent`, or the initial commit if `parent` is None."""
        return cls(
            parent.number + 1 if parent else 1, schema.jsonValue(), contents, marks
        )


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the same table concurrently."""


class CommitLog:
    """The commit log of the table at `location`, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def latest(self) -> Commit | None:
        """Return the latest commit, if any. Uses binary search because streaming jobs create too many to list."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(
            range(1, upper_bound), True, key=lambda version: not self._exists(version)
        )
        if not latest_version:
            return None
        stream = self._files.open(self._manifest(latest_version))
        try:
            return Commit(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def add(self, commit: Commit) -> None:
        """Write `commit` to a temporary file, then publish it with a single rename."""
        temp_path = self._path(
            f"{self.location}/{_COMMITS_DIR}/draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(commit), indent=1).encode())
        finally:
            stream.close()
        if self._exists(commit.number) or not self._files.rename(
            temp_path, self._manifest(commit.number)
        ):
            raise ConcurrentWriteError(
                f"version {commit.number} of {self.location} was written by another job"
            )

    def reveal(self, directory: str) -> None:
        """Rename the hidden `.<directory>` to `<directory>`, if it exists."""
        hidden_path = self._path(f"{self.location}/.{directory}")
        if self._files.exists(hidden_path):
            self._files.rename(hidden_path, self._path(f"{self.location}/{directory}"))

    def subfolders(self, directory: str, depth: int) -> list[str]:
        """List the relative paths of the subdirectories exactly `depth` levels below `directory`."""
        entries = self._files.listStatus(self._path(f"{self.location}/{directory}"))
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        if depth == 1:
            return names
        return [
            f"{name}/{subpath}"
            for name in names
            for subpath in self.subfolders(f"{directory}/{name}", depth - 1)
        ]

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest commit. Delete them only when no job or reader is active."""
        latest_commit = self.latest()
        contents_json = json.dumps(latest_commit.contents) if latest_commit else ""
        return [
            f"{self.location}/{name}"
            for name in self.subfolders("", 1)
            if name != _COMMITS_DIR and name not in contents_json
        ]

    def size(self, directory: str) -> int:
        """Return the size in bytes of one of the table's directories."""
        return self._files.getContentSummary(
            self._path(f"{self.location}/{directory}")
        ).getLength()

    def _exists(self, version: int) -> bool:
        return self._files.exists(self._manifest(version))

    def _manifest(self, version: int) -> Any:
        return self._path(f"{self.location}/{_COMMITS_DIR}/{version:010d}.json")

"""File operations built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def mounted(self, path: str) -> str | None:
        """Return the local file system path, or None if the file is in remote storage."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def count(self, directory: str, pattern: str) -> int:
        """Count the directory entries that match a glob pattern."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return len(self._system.listStatus(self._path(directory), glob_filter))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(f"Cannot move {source} onto {target}")
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, sorted by modification time, oldest first."""
        statuses = self._system.globStatus(self._path(pattern)) or ()
        sorted_statuses = sorted(
            statuses, key=lambda status: status.getModificationTime()
        )
        return [status.getPath().toString() for status in sorted_statuses]

    def below(self, directory: str, deep: bool = False) -> list[str]:
        """List a directory's entries, or all files recursively if ``deep``, as relative paths."""
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        as_sequence = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray
        root, paths, listing = (
            f"{self.absolute(directory)}/",
            self._path(directory),
            None,
        )
        while True:
            # List and serialize a whole level at once. Listing a file returns the file itself.
            paths = to_paths(self._system.listStatus(paths))
            previous_listing, listing = listing, as_sequence(paths).mkString("\0")
            if not deep or listing == previous_listing:
                return sorted(
                    path.removeprefix(root) for path in listing.split("\0") if path
                )

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._system.setTimes(self._path(path), epoch_millis, -1)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)


class OwnFolder(FileSystem):
    """A new, uniquely named directory. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(self.path)

    def remove(self) -> None:
        self._system.delete(self._path(self.path), True)
        self._system.cancelDeleteOnExit(self._path(self.path))

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path(self.path))


class MetadataStore:
    """A small key-value store for metadata persisted between runs, such as a table's schema.

    Each update writes a new versioned JSON file, so an interrupted write leaves the previous
    version in effect.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self.files = FileSystem(spark, directory)
        self._folder = directory
        self._version = 0
        self._values: dict[str, Any] = {}

    def version(self) -> int:
        """Return the latest version number, loading any updates written by other instances."""
        if self.files.exists(self._file(self._version + 1)):
            latest_version = self.files.count(self._folder, "*.json")
            self._values = json.loads(self.files.read_text(self._file(latest_version)))
            self._version = latest_version
        return self._version

    def get(self, key: str, default: Any = None) -> Any:
        self.version()
        return self._values.get(key, default)

    def since(self, version: int) -> list[dict[str, Any]]:
        """Return a snapshot of the values for each version after ``version``."""
        newer_versions = range(version + 1, self.version() + 1)
        return [json.loads(self.files.read_text(self._file(v))) for v in newer_versions]

    def set(self, **updates: Any) -> None:
        next_version = self.version() + 1
        values = self._values | updates
        if values != self._values:
            self.files.write_text(self._file(next_version), json.dumps(values))
            self._values, self._version = values, next_version

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"

"""Path operations for any file system the Spark session is configured to use.

PySpark can read and write tables but not list or rename them. This is the only module that uses
Hadoop's ``FileSystem`` API to do so, which lets it share the session's path resolution and credentials.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_RENAMES_PER_THREAD = 16
_MAX_RENAME_THREADS = 16


class DirectoryEntry(NamedTuple):
    """A file or subfolder in a directory listing."""

    name: str
    is_folder: bool
    size: int


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith((".", "_"))


def is_data_file(name: str) -> bool:
    """Return whether the name denotes a non-hidden Parquet file."""
    return name.endswith(".parquet") and not is_hidden(name)


def escape_glob(path: Location) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class StoragePath:
    """A path with file system operations that Spark's readers and writers lack. Deletion is not supported."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __repr__(self) -> str:
        return f"StoragePath({self._location!r})"

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._location}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def sibling(self, name: str) -> StoragePath:
        """Resolve ``name`` relative to this path's parent."""
        return StoragePath(
            self.spark, f"{str(self.absolute()).rpartition('/')[0]}/{name}"
        )

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, including the file system scheme."""
        return StoragePath(self.spark, self._files.makeQualified(self._path).toString())

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def as_uri(self) -> str:
        """Return the absolute, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def matches(self) -> tuple[StoragePath, list[str]]:
        """Resolve this file, folder or glob to a base folder and the matching paths relative to it."""
        if self._files.isDirectory(self._path):
            return self, [""]
        if self.exists():
            return self.sibling(""), [self.name]
        base_path = re.split(r"[*?\[{\\]", str(self.absolute()))[0].rpartition("/")[0]
        matched_paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        )
        return StoragePath(self.spark, base_path), [
            path[len(base_path) + 1 :] for path in matched_paths
        ]

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        """Create the folder and its parents, unless they exist."""
        self._files.mkdirs(self._path)

    def make_scratch_folder(self, prefix: str) -> ScratchFolder:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        scratch = ScratchFolder(self.spark, self / f"{prefix}-{generate_unique_name()}")
        scratch.make_folder()
        self._files.deleteOnExit(scratch._path)
        return scratch

    def entries(self) -> list[DirectoryEntry]:
        """Return the folder's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        return sorted(
            DirectoryEntry(
                status.getPath().getName(), status.isDirectory(), status.getLen()
            )
            for status in statuses
        )

    def holds_data_file(self) -> bool:
        """Return whether the folder directly contains a non-hidden Parquet file, stopping at the first match."""
        if not self.exists():
            return False
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            if status.isFile() and is_data_file(status.getPath().getName()):
                return True
        return False

    def move_to(self, target: StoragePath) -> None:
        """Rename this path, raising ``FileExistsError`` if the target exists or is created concurrently."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        self._files.mkdirs(target._path.getParent())
        # Hadoop moves the source inside an existing target folder, so nesting means another run created it first.
        can_detect_race = (
            self._files.isDirectory(self._path) and not (self / self.name).exists()
        )
        self._rename(target)
        if can_detect_race and (target / self.name).exists():
            (target / self.name)._rename(self)
            raise FileExistsError(f"{target} was created by another run")

    def merge_into(self, target: StoragePath) -> None:
        """Move this folder's Spark output into ``target``. If interrupted, call again to resume."""
        moves = list(self._moves_into(target))
        num_threads = min(len(moves) // _RENAMES_PER_THREAD, _MAX_RENAME_THREADS)
        with ThreadPoolExecutor(max(num_threads, 1)) as pool:
            list(
                (pool.map if num_threads else map)(
                    lambda move: StoragePath._rename(*move), moves
                )
            )

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _moves_into(
        self, target: StoragePath
    ) -> Iterator[tuple[StoragePath, StoragePath]]:
        """Yield the fewest renames needed to merge this folder into ``target``. New subfolders take one rename each."""
        for entry in self.entries():
            source = self / entry.name
            destination = target / entry.name
            if entry.is_folder and destination.exists():
                yield from source._moves_into(destination)
            elif entry.name != "_SUCCESS":
                yield source, destination

    def _rename(self, target: StoragePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            self._location
        )

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )


class ScratchFolder(StoragePath):
    """A temporary folder owned by the current run, and therefore the only kind of path it may delete."""

    def remove(self) -> None:
        """Delete the folder to free space before the application exits."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


Location = str | os.PathLike | StoragePath

"""Versioned snapshot tables, fully overwritten on each publish and readable as plain Parquet at a fixed path.

Each version is first written to an immutable path in the sibling ``_versions`` folder. A copy then replaces the table
folder. As a result, a failed write leaves the previous snapshot intact, a snapshot can be computed from its predecessor
without caching, and versions opened by this library stay readable while external readers see the new one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripmesh.schemas import Schema
from tripmesh.sources.parquet import (
    recover_interrupted_swap,
    publishing,
    read_parquet,
    write_parquet,
)
from tripmesh.sources.paths import Location, StoragePath, generate_unique_name

_VERSION_FILE = "_version.json"


class Snapshot(NamedTuple):
    """A table version and the loads it was published for. ``path`` is None if no snapshot exists."""

    version: int
    path: StoragePath | None
    loads: frozenset[str] = frozenset()


class SnapshotTable:
    """A table whose folder exposes only the current version's data files to readers."""

    def __init__(self, spark: SparkSession, path: Location, schema: Schema) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.schema = schema

    def current(self) -> Snapshot:
        """Return the current snapshot, falling back to legacy layouts if there is no version file."""
        recover_interrupted_swap(self.path)
        if not (self.path / _VERSION_FILE).exists():
            return self._taken_over()
        metadata = json.loads((self.path / _VERSION_FILE).read_text())
        version_path = self.path.sibling(metadata["original"])
        return Snapshot(
            metadata["version"],
            version_path if version_path.exists() else self.path,
            frozenset(metadata["loads"]),
        )

    def read(
        self, snapshot: Snapshot | None = None, schema: Schema | None = None
    ) -> DataFrame:
        """Read a snapshot (default: the current one), or return an empty DataFrame if none exists."""
        path = (snapshot or self.current()).path
        return read_parquet(
            self.spark, schema or self.schema, *([path] if path else [])
        )

    def publish(
        self,
        df: DataFrame,
        based_on: Snapshot | None = None,
        loads: Collection[str] = (),
    ) -> None:
        """Publish the DataFrame as the next version, failing if a concurrent run has replaced ``based_on``.

        Columns outside the table schema are omitted from the table folder, but can be requested through :meth:`read`.
        """
        base_version = (based_on or self.current()).version
        version_path = f"_versions/{self.path.name}-{generate_unique_name()}"
        write_parquet(df, self.path.sibling(version_path))
        with publishing(self.path, overwrite=True) as staging_path:
            write_parquet(
                read_parquet(self.spark, self.schema, self.path.sibling(version_path)),
                staging_path,
            )
            metadata = {
                "version": base_version + 1,
                "original": version_path,
                "loads": sorted(loads),
            }
            (staging_path / _VERSION_FILE).write_text(json.dumps(metadata))
            if self.current().version != base_version:
                raise FileExistsError(
                    f"another run replaced {self.path} in the meantime"
                )

    def _taken_over(self) -> Snapshot:
        """Return a legacy snapshot: the latest numbered subfolder, or else plain Parquet files as version 0."""
        version_folders = [
            entry.name
            for entry in self.path.entries()
            if re.fullmatch(r"v\d{8}", entry.name)
        ]
        if not version_folders:
            return Snapshot(0, self.path if self.path.holds_data_file() else None)
        latest_path = self.path / version_folders[-1]
        loads_file = latest_path / "_loads.txt"
        return Snapshot(
            int(latest_path.name[1:]),
            latest_path,
            frozenset(loads_file.read_text().split() if loads_file.exists() else ()),
        )

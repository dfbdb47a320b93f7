"""Named, idempotent commits to a plain Parquet folder, so that a job can be restarted at any point.

Data is written to a hidden staging folder and committed with a single rename. The files are then
moved into place. A failure before the rename leaves the table unchanged; after the rename, the next
reader or writer completes the commit. The table itself remains a plain folder that any engine can
read. Requires a file system with atomic renames and a single writer application at a time.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmesh.schemas import Schema
from tripmesh.sources.parquet import read_parquet, write_parquet
from tripmesh.sources.paths import (
    Location,
    StoragePath,
    escape_glob,
    is_data_file,
    generate_unique_name,
)

_REMOVAL_MANIFEST = "retire.txt"
_LEDGERS_DIR = "_ledgers"

# Compaction thresholds: the minimum number of small files, and the size below which a file counts as small.
_CROWD, _SMALL_BYTES = 16, 1 << 20


def has_commits(folder: StoragePath) -> bool:
    """Return whether the folder is managed by a :class:`CommittedTable`."""
    return (folder / "_commits").exists()


def get_ledger_folder(root: StoragePath, ledger: str) -> StoragePath:
    """Return the hidden folder that holds a ledger's commit metadata under a table or staging root."""
    return root / f"{_LEDGERS_DIR}/{ledger}"


class CommittedTable:
    """A Parquet table that applies each named commit exactly once. Instances can be shared between threads."""

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self._moving_files = threading.RLock()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        return read_parquet(self.spark, self.schema, *self._existing(self.path)).select(
            *self.schema
        )

    def read_ledger(self, ledger: str, schema: Schema) -> DataFrame:
        """Read all rows committed to a ledger (see :func:`get_ledger_folder`)."""
        folders = self._existing(get_ledger_folder(self.path, ledger))
        return read_parquet(self.spark, schema, *folders, recursiveFileLookup=True)

    def compact_ledger(self, ledger: str) -> None:
        """Compact the data files at the top level of a ledger's folder."""
        folder = get_ledger_folder(self.path, ledger)
        file_names = [
            entry.name for entry in folder.entries() if is_data_file(entry.name)
        ]
        if len(file_names) > 1:
            df = self.spark.read.parquet(
                *(escape_glob(folder / name) for name in file_names)
            )
            with self.commit(
                generate_unique_name(),
                retire=[f"{_LEDGERS_DIR}/{ledger}/{name}" for name in file_names],
            ) as staging_path:
                write_parquet(
                    df.hint("rebalance"), get_ledger_folder(staging_path, ledger)
                )

    def merge_if_crowded(self, ledger: str | None = None) -> None:
        """Compact small files in a ledger, or by default in an unpartitioned table, once there are ``_CROWD`` or more.

        Larger files are skipped, so the amount of data rewritten does not grow with the table's history.
        """
        prefix = f"{_LEDGERS_DIR}/{ledger}/" if ledger else ""
        self.recover()
        entries = (self.path / prefix).entries()
        small_files = [
            prefix + entry.name
            for entry in entries
            if is_data_file(entry.name) and entry.size < _SMALL_BYTES
        ]
        if len(small_files) >= _CROWD:
            df = self.spark.read.parquet(
                *(escape_glob(self.path / file) for file in small_files)
            )
            with self.commit(
                generate_unique_name(), retire=small_files
            ) as staging_path:
                write_parquet(
                    df.coalesce(len(small_files) // _CROWD), staging_path / prefix
                )

    def has_commit(self, commit_name: str) -> bool:
        """Return whether the named commit has been applied."""
        return bool(self._existing(self._record("applied", commit_name)))

    def append(self, df: DataFrame, commit_name: str | None = None) -> None:
        """Append ``df`` unless the named commit was already applied. Columns not in the table schema are dropped."""
        commit_name = commit_name or generate_unique_name()
        if not self.has_commit(commit_name):
            input_columns = {column.lower() for column in df.columns}
            projected_df = df.select(
                *(column for column in self.schema if column in input_columns)
            )
            with self.commit(commit_name) as staging_path:
                self.stage(projected_df, staging_path, commit_name)

    def replace(self, files: Collection[str], df: DataFrame) -> None:
        """Replace ``files``, given relative to the table root, with the rows of ``df``."""
        commit_name = generate_unique_name()
        with self.commit(commit_name, retire=files) as staging_path:
            self.stage(df, staging_path, commit_name, files)

    def stage(
        self,
        df: DataFrame,
        staging_path: StoragePath,
        commit_name: str,
        instead_of: Collection[str] = (),
    ) -> None:
        """Write a commit's rows to the staging path. ``instead_of`` lists the files it replaces, if any."""
        write_parquet(df, staging_path, self.partition_by)

    @contextmanager
    def commit(
        self, commit_name: str, retire: Collection[str] = ()
    ) -> Iterator[StoragePath]:
        """Yield a staging path for files in the table's layout, and commit them if the block succeeds.

        The files in ``retire``, relative to the table root, are removed in the same commit. They are
        archived in the commit's folder under ``_commits/applied``.
        """
        pending_path = self._record("pending", commit_name)
        commit_path = self._record("staging", generate_unique_name())
        yield commit_path / "files"
        if retire:
            (commit_path / _REMOVAL_MANIFEST).write_text("\n".join(retire))
        with self._moving_files:
            if self.has_commit(commit_name):
                raise FileExistsError(
                    f"another run applied {commit_name!r} to {self.path} in the meantime"
                )
            if not all((self.path / file).exists() for file in retire):
                raise FileNotFoundError(
                    f"another run rewrote files of {self.path} in the meantime"
                )
            commit_path.move_to(pending_path)
            self.recover()

    def recover(self) -> None:
        """Roll forward pending commits that have not been fully applied."""
        with self._moving_files:
            for entry in (self.path / "_commits/pending").entries():
                commit_path = self._record("pending", entry.name)
                if (commit_path / _REMOVAL_MANIFEST).exists():
                    for file in (
                        (commit_path / _REMOVAL_MANIFEST).read_text().splitlines()
                    ):
                        if (self.path / file).exists():
                            (self.path / file).move_to(commit_path / f"retired/{file}")
                (commit_path / "files").merge_into(self.path)
                commit_path.move_to(self._record("applied", entry.name))

    def _existing(self, *paths: StoragePath) -> list[StoragePath]:
        """Apply any pending commits, then return the paths that exist."""
        self.recover()
        return [path for path in paths if path.exists()]

    def _record(self, state: str, commit_name: str) -> StoragePath:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", commit_name):
            raise ValueError(
                f"{commit_name!r} is no usable name: take letters, digits, dots, dashes and underscores"
            )
        return self.path / f"_commits/{state}/{commit_name}"

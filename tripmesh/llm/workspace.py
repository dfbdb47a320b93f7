"""Manage intermediate tables in the shared scratch folder to limit the disk usage of multi-step jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tripmesh.session import changed_setting
from tripmesh.sources.parquet import write_parquet
from tripmesh.sources.paths import ScratchFolder, escape_glob
from tripmesh.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager that stores a job's intermediate tables until they are discarded or the context exits.

    A stored table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
        folder = create_scratch_folder(df.sparkSession, "step")
        stored_df = _write_and_read_back(df, folder)
        self._folders[stored_df] = folder
        return stored_df

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Store ``new_df``, then discard the stored ``old_df`` it was derived from."""
        stored_df = self.store(new_df)
        self.discard(old_df)
        return stored_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete stored tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` for the lifetime of the Spark application, so that a returned DataFrame can depend on it."""
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, "result"))


def materialize_sequentially(dfs: Iterator[DataFrame]) -> DataFrame:
    """Like ``materialize``, for the union of one or more DataFrames whose shuffle files would not fit on disk together."""
    first_df = next(dfs)
    folder = create_scratch_folder(first_df.sparkSession, "result")
    for df in chain([first_df], dfs):
        _write(df, folder)
    return _read(first_df, folder)


def compute_num_groups(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of groups needed for each to fit in a task, and at least the number of shuffle partitions."""
    return max(
        math.ceil(total_size / group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _write_and_read_back(df: DataFrame, folder: ScratchFolder) -> DataFrame:
    _write(df, folder)
    return _read(df, folder)


def _write(df: DataFrame, folder: ScratchFolder) -> None:
    with changed_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        write_parquet(df, folder)


def _read(reference_df: DataFrame, folder: ScratchFolder) -> DataFrame:
    return reference_df.sparkSession.read.schema(reference_df.schema).parquet(
        escape_glob(folder)
    )

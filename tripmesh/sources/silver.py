"""Silver layer: cleaned trips stored as Parquet, partitioned by pickup year and month.

Every change also records its deltas to the cell-hour totals in a change log. Gold and other aggregates consume that
log, so they never rescan trips, and a compaction, which logs nothing, cannot be mistaken for new trips.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripmesh.operators.enrichment import repartition_by_day
from tripmesh.operators.gold import (
    aggregate_with_value_counts,
    merge_totals_with_counts,
    negate_totals,
)
from tripmesh.schemas import COUNTED_TOTALS, MONTH_COLUMNS, SILVER
from tripmesh.sources.commits import CommittedTable, get_ledger_folder
from tripmesh.sources.parquet import read_parquet, write_parquet
from tripmesh.sources.paths import (
    Location,
    StoragePath,
    escape_glob,
    is_data_file,
    generate_unique_name,
)

_CHANGES = "changes"


class Month(NamedTuple):
    """A year-month partition of the Silver table."""

    year: int
    month: int

    @property
    def folder(self) -> str:
        """The partition path, relative to the table root."""
        return f"pickup_year={self.year}/pickup_month={self.month}"


class SilverTable(CommittedTable):
    """The Silver trips table. With ``keep_batch``, each row also stores its ingestion ``batch_id``."""

    def __init__(
        self, spark: SparkSession, path: Location, keep_batch: bool = False
    ) -> None:
        super().__init__(
            spark,
            path,
            {**SILVER, "batch_id": "bigint"} if keep_batch else SILVER,
            MONTH_COLUMNS,
        )

    @property
    def change_log(self) -> StoragePath:
        """The path of the append-only change log, which has one subfolder of totals per change."""
        return get_ledger_folder(self.path, _CHANGES)

    def append(
        self, df: DataFrame, commit_name: str | None = None, gathered: bool = False
    ) -> None:
        """Append trips, repartitioning by day to limit files per month. Set ``gathered`` if already repartitioned."""
        super().append(df if gathered else repartition_by_day(df), commit_name)

    def rearrange(self, files: Collection[str], trips_df: DataFrame) -> None:
        """Replace ``files`` with new files written from ``trips_df``, which must contain the same trips."""
        with self.commit(generate_unique_name(), retire=files) as staging_path:
            write_parquet(_sort_by_time(trips_df), staging_path, MONTH_COLUMNS)

    def stage(
        self,
        df: DataFrame,
        staging_path: StoragePath,
        commit_name: str,
        instead_of: Collection[str] = (),
    ) -> None:
        """Write a commit's trips and its change log entry to the staging path."""
        write_parquet(_sort_by_time(df), staging_path, MONTH_COLUMNS)
        # Rereading five columns is cheaper than caching all of them, and aggregates exactly what was written.
        totals_df = aggregate_with_value_counts(
            read_parquet(self.spark, self.schema, staging_path)
        )
        if instead_of:
            totals_df = merge_totals_with_counts(
                totals_df,
                negate_totals(aggregate_with_value_counts(self.read_files(instead_of))),
            )
        write_parquet(
            totals_df, get_ledger_folder(staging_path, _CHANGES) / commit_name
        )

    def read_changes(self, commit_names: Iterable[str]) -> DataFrame:
        """Read the totals logged by the given commits."""
        return read_parquet(
            self.spark,
            COUNTED_TOTALS,
            *(self.change_log / name for name in commit_names),
        )

    def unlogged_totals(self) -> DataFrame:
        """Compute totals for externally written trips missing from the change log. Requires a full table scan."""
        while True:
            log_entries, trips_df = self.change_log.entries(), self.read()
            self.recover()
            if self.change_log.entries() == log_entries:
                return merge_totals_with_counts(
                    aggregate_with_value_counts(trips_df),
                    negate_totals(
                        self.read_changes(entry.name for entry in log_entries)
                    ),
                )

    def months(self, besides: Collection[Month] = ()) -> list[Month]:
        """List non-empty partitions, oldest first, without reading data. Folders of months in ``besides`` are skipped."""
        self.recover()
        partitions = (
            Month(year, month)
            for year in _list_partition_values(self.path, "pickup_year")
            for month in _list_partition_values(
                self.path / f"pickup_year={year}", "pickup_month"
            )
        )
        return sorted(
            month
            for month in partitions
            if month not in besides and (self.path / month.folder).holds_data_file()
        )

    def files(self, month: Month) -> dict[str, int]:
        """Return the sizes of a partition's data files, keyed by path relative to the table root."""
        self.recover()
        entries = (self.path / month.folder).entries()
        return {
            f"{month.folder}/{entry.name}": entry.size
            for entry in entries
            if is_data_file(entry.name)
        }

    def read_months(self, months: Iterable[Month]) -> DataFrame:
        """Read the trips for the given months without listing or scanning other partitions."""
        partition_paths = self._existing(
            *(self.path / month.folder for month in months)
        )
        return read_parquet(
            self.spark, self.schema, *partition_paths, basePath=str(self.path)
        )

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read paths returned by :meth:`files` with schema merging, so that a rewrite preserves undeclared columns."""
        paths = (escape_glob(self.path / file) for file in files)
        return self.spark.read.options(
            basePath=str(self.path), mergeSchema=True
        ).parquet(*paths)


def count_rows_per_month(trips_df: DataFrame) -> dict[Month, int]:
    """Count trips per partition. The result has one row per month, so it is safe to collect."""
    return {
        Month(year, month): row_count
        for year, month, row_count in trips_df.groupBy(*MONTH_COLUMNS).count().collect()
    }


def _sort_by_time(trips_df: DataFrame) -> DataFrame:
    """Sort within partitions by month and start time.

    The writer sorts by month anyway. Adding start time lets time filters skip row groups and pages.
    """
    return trips_df.sortWithinPartitions(*MONTH_COLUMNS, "start_time")


def _list_partition_values(folder: StoragePath, column: str) -> list[int]:
    matches = (
        re.fullmatch(rf"{column}=(-?\d+)", entry.name) for entry in folder.entries()
    )
    return [int(match[1]) for match in matches if match]

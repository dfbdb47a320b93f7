"""Exactly-once ingestion of raw files in bounded batches, with a quarantine for invalid files and rows.

A table records each batch's files in a ledger, in the same commit as their rows. A file is identified by its path,
size and footer, so a new modification time alone does not trigger re-ingestion, but a changed size or footer does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmesh.schemas import REJECTED_ROWS
from tripmesh.sources.commits import CommittedTable, get_ledger_folder
from tripmesh.sources.inspection import (
    INSPECTION_SCHEMA,
    LISTING_SCHEMA,
    copy_files,
    inspect_files,
    list_files,
)
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.parquet import write_parquet
from tripmesh.sources.paths import Location, StoragePath, generate_unique_name
from tripmesh.sources.raw import make_no_raw_files_error, read_inspected
from tripmesh.sources.scratch import cached

FILES_PER_COMMIT = 10_000
FILE_LEDGER = "files"
FILE_LEDGER_SCHEMA = {
    "path": "string",
    **LISTING_SCHEMA,
    "digest": "string",
    "fault": "string",
    "is_new": "boolean",
}

_LISTING_KEY = ["path", "file_bytes", "modified_at"]
_CONTENT_KEY = ["path", "file_bytes", "digest"]

_MIN_BYTES_PER_TASK = 4 << 20


class FileBatch(NamedTuple):
    """A bounded batch of inspected files under one root folder."""

    root: StoragePath
    files: list[Row]

    def faulty(self) -> FileBatch:
        """Return the new files that failed inspection."""
        return FileBatch(
            self.root, [file for file in self.files if file.is_new and file.fault]
        )

    def rows(self) -> DataFrame:
        """Read the new, valid files with the Bronze schema."""
        return read_inspected(
            [file for file in self.files if file.is_new and not file.fault], self.root
        )

    def tasks(self) -> int:
        """Return a task count based on total size alone. Spark also factors in file count, even for tiny files."""
        return max(
            math.ceil(
                sum(file.file_bytes for file in self.files) / _MIN_BYTES_PER_TASK
            ),
            1,
        )

    def records(self) -> DataFrame:
        """Return one :data:`FILE_LEDGER_SCHEMA` row per file."""
        rows = ([file[name] for name in FILE_LEDGER_SCHEMA] for file in self.files)
        return create_local_df(self.root.spark, FILE_LEDGER_SCHEMA, rows).coalesce(1)

    def record_in(self, staging: StoragePath) -> None:
        """Add the files to the ledger of the staged commit."""
        write_parquet(self.records(), get_ledger_folder(staging, FILE_LEDGER))


class Quarantine:
    """Stores copies of invalid files under ``files``, their errors in ``faults``, and rejected rows in ``rows``."""

    def __init__(self, spark: SparkSession, path: Location) -> None:
        self.path = StoragePath(spark, path)
        self.faults = CommittedTable(spark, self.path / "faults", FILE_LEDGER_SCHEMA)
        self.rows = CommittedTable(spark, self.path / "rows", REJECTED_ROWS)

    def set_aside(self, file_batch: FileBatch) -> None:
        """Copy the batch's invalid files to the quarantine, skipping any already there. Originals stay in place."""
        invalid_batch = file_batch.faulty()
        if invalid_batch.files:
            self.faults.merge_if_crowded()
            new_faults = invalid_batch.records().join(
                _lookup_file_records(invalid_batch.files, self.faults.read()),
                _CONTENT_KEY,
                "anti",
            )
            copied = copy_files(
                new_faults,
                file_batch.root,
                self.path / f"files/{generate_unique_name()}",
            )
            self.faults.append(copied.coalesce(invalid_batch.tasks()))


def read_file_ledger(table: CommittedTable) -> DataFrame:
    """Read the ledger of files that the table's commits have ingested or quarantined."""
    return table.read_ledger(FILE_LEDGER, FILE_LEDGER_SCHEMA)


def iter_new_file_batches(
    table: CommittedTable,
    path: Location,
    decode_rows: bool,
    allow_empty: bool = False,
    files_per_commit: int = FILES_PER_COMMIT,
) -> Iterator[FileBatch]:
    """List a file, folder or glob once, and yield unprocessed files in batches of about ``files_per_commit``."""
    root, start_paths = StoragePath(table.spark, path).matches()
    ledger = read_file_ledger(table)
    with cached(
        _with_seen_flag(list_files(root, start_paths), root, ledger)
    ) as listing:
        n_files, n_unseen = listing.agg(
            F.count("*"), F.count_if(~F.col("seen"))
        ).first()
        if not (n_files or allow_empty):
            raise make_no_raw_files_error(path)
        n_commits = math.ceil(n_unseen / files_per_commit)
        for bucket in range(n_commits):
            bucket_files = listing.where(
                ~F.col("seen")
                & (F.pmod(F.xxhash64("source_file"), F.lit(n_commits)) == bucket)
            )
            yield _inspect_listing(bucket_files, root, ledger, decode_rows)


def collect_listed_files(listing: DataFrame, root: StoragePath) -> list[Row]:
    """Collect a small listing to the driver, adding each file's absolute ``path``."""
    return _collect_via_arrow(_with_path(listing, root).coalesce(1))


def find_new_empty_files(root: StoragePath, ledger: DataFrame) -> list[Row]:
    """Return the zero-byte files that are not in ``ledger``. This lists the whole folder."""
    empty_files = _with_seen_flag(
        list_files(root).where(F.col("file_bytes") == 0), root, ledger
    )
    return _collect_via_arrow(
        empty_files.where(~F.col("seen")).select("path", *LISTING_SCHEMA)
    )


def build_file_batch(
    files: list[Row], root: StoragePath, ledger: DataFrame
) -> FileBatch:
    """Build a batch from a small file list by decoding the files that are not in ``ledger``."""
    records = _collect_via_arrow(_lookup_file_records(files, ledger))
    get_listing_key = itemgetter(*_LISTING_KEY)
    get_content_key = itemgetter(*_CONTENT_KEY)
    listing_keys = set(map(get_listing_key, records))
    content_keys = set(map(get_content_key, records))
    unseen = (
        [file[name] for name in LISTING_SCHEMA]
        for file in files
        if get_listing_key(file) not in listing_keys
    )
    inspected = _collect_via_arrow(
        _with_path(
            inspect_files(
                create_local_df(root.spark, LISTING_SCHEMA, unseen),
                root,
                decode_rows=True,
            ),
            root,
        )
    )
    return FileBatch(
        root,
        [
            Row(**file.asDict(), is_new=get_content_key(file) not in content_keys)
            for file in inspected
        ],
    )


def _lookup_file_records(files: list[Row], ledger: DataFrame) -> DataFrame:
    """Return the ledger records for a small file list, using a broadcast semi join to avoid a shuffle."""
    paths = create_local_df(
        ledger.sparkSession, {"path": "string"}, ([file.path] for file in files)
    )
    return ledger.join(F.broadcast(paths), "path", "semi")


def _with_path(files: DataFrame, root: StoragePath) -> DataFrame:
    return files.select(
        F.concat(F.lit(f"{root.absolute()}/"), "source_file").alias("path"), "*"
    )


def _with_seen_flag(
    files: DataFrame,
    root: StoragePath,
    ledger: DataFrame,
    join_keys: list[str] = _LISTING_KEY,
) -> DataFrame:
    seen = ledger.select(*join_keys, F.lit(True).alias("seen")).distinct()
    return _with_path(files, root).join(seen, join_keys, "left").fillna(False)


def _inspect_listing(
    listing: DataFrame, root: StoragePath, ledger: DataFrame, decode_rows: bool
) -> FileBatch:
    files = _with_seen_flag(
        inspect_files(listing, root, decode_rows), root, ledger, _CONTENT_KEY
    )
    return FileBatch(
        root,
        _collect_via_arrow(
            files.select(
                "path",
                *LISTING_SCHEMA,
                *INSPECTION_SCHEMA,
                (~F.col("seen")).alias("is_new"),
            )
        ),
    )


def _collect_via_arrow(files: DataFrame) -> list[Row]:
    """Collect rows via Arrow so that timestamps are in UTC regardless of the system time zone."""
    return [Row(**file) for file in files.toArrow().to_pylist()]

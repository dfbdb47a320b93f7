"""Read Parquet with explicit schemas and publish outputs atomically."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmesh.schemas import Schema, to_ddl
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.paths import (
    Location,
    StoragePath,
    escape_glob,
    generate_unique_name,
)


def read_parquet(
    spark: SparkSession, schema: Schema, *paths: Location, **options: str | bool
) -> DataFrame:
    """Read Parquet files with an explicit schema, or return an empty DataFrame if no paths are given.

    Column names are matched case-insensitively, and missing columns are null.
    """
    if not paths:
        return create_local_df(spark, schema)
    return (
        spark.read.schema(to_ddl(schema))
        .options(**options)
        .parquet(*map(escape_glob, paths))
    )


def write_parquet(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Append the DataFrame to a folder as Snappy-compressed Parquet."""
    df.write.partitionBy(*partition_by).parquet(
        str(folder), mode="append", compression="snappy"
    )


def read_back(df: DataFrame, folder: Location) -> DataFrame:
    """Read the folder that ``df`` was written to, preserving its schema and column order."""
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(folder))
        .select(*df.columns)
    )


def recover_interrupted_swap(target: StoragePath) -> None:
    """Complete a swap that was interrupted between moving the old output away and moving the new one in."""
    if not target.exists() and _get_ready_path(target).exists():
        _get_ready_path(target).move_to(target)


def check_overwrite_allowed(target: StoragePath, overwrite: bool) -> None:
    """Recover any interrupted swap, then fail fast if the target exists and ``overwrite`` is false."""
    recover_interrupted_swap(target)
    if not overwrite and target.exists():
        raise FileExistsError(f"{target} exists already; ask to overwrite it")


@contextmanager
def publishing(target: StoragePath, overwrite: bool) -> Iterator[StoragePath]:
    """Yield a staging path that is renamed to ``target`` if the block succeeds.

    Spark's overwrite mode clears the target before writing. Here the previous output stays in
    place until the new one is complete, and is then moved to the sibling ``_replaced`` folder.
    """
    check_overwrite_allowed(target, overwrite)
    attempt_id = f"{target.name}-{generate_unique_name()}"
    ready_path = _get_ready_path(target)
    staging_path = target.sibling(f"_staging/{attempt_id}")
    backup_path = target.sibling(f"_replaced/{attempt_id}")
    yield staging_path
    if ready_path.exists():
        ready_path.move_to(target.sibling(f"_staging/{attempt_id}-unpublished"))
    staging_path.move_to(ready_path)
    if overwrite and target.exists():
        target.move_to(backup_path)
    try:
        # A concurrent reader may have already completed the swap.
        if ready_path.exists():
            ready_path.move_to(target)
    finally:
        if not target.exists() and backup_path.exists():
            backup_path.move_to(target)


def publish_parquet(
    df: DataFrame, folder: Location, overwrite: bool, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically publish the DataFrame as the folder's entire contents, then read it back."""
    with publishing(StoragePath(df.sparkSession, folder), overwrite) as staging_path:
        write_parquet(df, staging_path, partition_by)
    return read_back(df, folder)


def _get_ready_path(target: StoragePath) -> StoragePath:
    return target.sibling(f"_ready/{target.name}")

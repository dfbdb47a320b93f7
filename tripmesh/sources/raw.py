"""Read each raw trip file with its own schema, then cast it to the raw schema.

All readers select the same files: non-hidden ``*.parquet`` files, including those in non-hidden subfolders.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmesh.functions.times import utc_text
from tripmesh.schemas import BRONZE, RAW_TRIPS
from tripmesh.session import changed_setting
from tripmesh.sources.inspection import inspect_files, list_files
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.paths import Location, StoragePath, escape_glob

RAW_FILE_PATTERN = "*.parquet"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_raw(
    spark: SparkSession, path: Location, allow_empty: bool = False
) -> DataFrame:
    """Read a file, folder or glob, tolerating differences in column case, order, types and charge columns.

    Spark cannot read one column as two physical types in one scan, so executors first read each file's
    footer, and each distinct schema gets its own scan. Invalid files raise an error that names them.
    """
    root, start_paths = StoragePath(spark, path).matches()
    inspected_df = inspect_files(
        list_files(root, start_paths), root, decode_rows=False
    ).select("source_file", "layout", "fault")
    files = inspected_df.collect()
    if not (files or allow_empty):
        raise make_no_raw_files_error(path)
    return read_inspected(files, root).select(*RAW_TRIPS)


def make_no_raw_files_error(path: Location) -> FileNotFoundError:
    """Build the error to raise when a path contains no raw files."""
    return FileNotFoundError(f"no file named {RAW_FILE_PATTERN} at {path}")


def require_valid_files(files: Iterable[Row], root: StoragePath) -> None:
    """Raise ``ValueError`` if any files failed inspection, listing all of them."""
    if errors := sorted(
        f"{root}/{file.source_file}: {file.fault}" for file in files if file.fault
    ):
        raise ValueError(f"cannot read {'; '.join(errors)}")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing in batch and streaming reads to one task per core instead of one per file."""
    return changed_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def read_inspected(files: list[Row], root: StoragePath) -> DataFrame:
    """Read inspected files as Bronze rows: the raw schema, any ``other_columns`` as JSON, and the ``source_file``."""
    require_valid_files(files, root)
    spark, paths_by_schema = root.spark, {}
    for file in files:
        paths_by_schema.setdefault(file.layout, []).append(
            escape_glob(root / file.source_file)
        )
    if not paths_by_schema:
        return create_local_df(spark, BRONZE)
    with limit_listing_parallelism(spark):
        source_dfs = [
            spark.read.schema(StructType.fromJson(json.loads(schema_json))).parquet(
                *sorted(paths)
            )
            for schema_json, paths in sorted(paths_by_schema.items())
        ]
    return reduce(
        DataFrame.union,
        (
            df.select(*_build_bronze_columns(df), _build_source_file_column(root))
            for df in source_dfs
        ),
    )


def _build_bronze_columns(df: DataFrame) -> list[Column]:
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}

    def get_source_column(name: str) -> Column:
        if name not in source_types:
            return F.lit(None)
        return (
            utc_text(F.col(name)) if source_types[name] == "timestamp" else F.col(name)
        )

    extra_columns = [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in RAW_TRIPS
    ]
    return [
        *(
            get_source_column(name).cast(data_type).alias(name)
            for name, data_type in RAW_TRIPS.items()
        ),
        (
            F.to_json(F.struct(*extra_columns))
            if extra_columns
            else F.lit(None).cast("string")
        ).alias("other_columns"),
    ]


def _build_source_file_column(root: StoragePath) -> Column:
    depth = root.depth()
    encoded_path = F.regexp_extract(
        "_metadata.file_path", rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)", 1
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "source_file"
    )

"""List raw files, infer their schemas and detect corrupt files, all on the executors.

Spark's ``ignoreCorruptFiles`` is not sufficient: it reports no cause, returns the rows that precede the
corruption, and makes a corrupt file look like an empty one. The files are opened with PyArrow, which
supports local and mounted folders, HDFS, S3, GCS and ABFS. The tasks are nested functions, which are
serialized by value, so this library does not need to be installed on the executors.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType, TimestampType

from tripmesh.schemas import RAW_TRIPS, REQUIRED_RAW, to_ddl
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.paths import StoragePath

LISTING_SCHEMA = {
    "source_file": "string",
    "file_bytes": "bigint",
    "modified_at": "timestamp",
}
INSPECTION_SCHEMA = {"layout": "string", "digest": "string", "fault": "string"}
SPLIT_BYTES = 128 << 20

ArrowMapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Source types accepted for the raw schema's string and numeric columns, respectively.
_TIME_TYPES = ("string", "timestamp", "timestamp_ntz")
_NUMERIC_TYPES = ("byte", "short", "integer", "long", "float", "double", "decimal")
# Potentially lossy casts to the raw schema, keyed by target type.
_NARROWING_CASTS = {"bigint": ("float", "double", "decimal"), "double": ("long",)}

# Hash the end of the file, where the footer stores the sizes and statistics of all its pages.
_DIGEST_BYTES = 1 << 18
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]")


def to_arrow_uri(path: StoragePath) -> str:
    """Convert a path to a PyArrow-compatible URI."""
    return re.sub(r"^s3a:", "s3:", path.as_uri())


def list_files(root: StoragePath, start_paths: Sequence[str] = ("",)) -> DataFrame:
    """Recursively list non-hidden ``*.parquet`` files at or under ``start_paths`` (default: all of ``root``).

    Subfolders are listed by separate tasks. Empty files, which Spark's listing omits, are included.
    """
    uri = to_arrow_uri(root)
    schema = pa.schema(
        zip(
            LISTING_SCHEMA,
            (pa.string(), pa.int64(), pa.timestamp("us", "UTC")),
            strict=True,
        )
    )

    def make_listing_task(recursive: bool) -> ArrowMapFunction:
        def expand_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Replace each row that has a null size with the listing of its path."""
            fs, base_path = FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(batch["file_bytes"].is_valid()).cast(schema)
                for start_path in (
                    batch["source_file"]
                    .filter(batch["file_bytes"].is_null())
                    .to_pylist()
                ):
                    file_info = fs.get_file_info(
                        f"{base_path}/{start_path}".rstrip("/")
                    )
                    selector = FileSelector(file_info.path, recursive=recursive)
                    entries = (
                        [file_info] if file_info.is_file else fs.get_file_info(selector)
                    )
                    rows = (
                        (name, entry.size, entry.mtime)
                        for entry in entries
                        if not _HIDDEN_PATH_PATTERN.search(
                            name := entry.path[len(base_path) + 1 :]
                        )
                        and (
                            name.endswith(".parquet")
                            if entry.is_file
                            else not recursive
                        )
                    )
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(LISTING_SCHEMA, row, strict=True)) for row in rows],
                        schema,
                    )

        return expand_paths

    start_paths_df = create_local_df(
        root.spark,
        LISTING_SCHEMA,
        ((start_path, None, None) for start_path in start_paths),
    )
    return _repartition_listing(
        start_paths_df.mapInArrow(make_listing_task(False), to_ddl(LISTING_SCHEMA))
    ).mapInArrow(make_listing_task(True), to_ddl(LISTING_SCHEMA))


def inspect_files(
    listing_df: DataFrame,
    root: StoragePath,
    decode_rows: bool,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Add each file's JSON schema (``layout``), footer hash (``digest``) and validation error, if any (``fault``).

    A file is invalid if it lacks a required column or has a value that cannot be cast losslessly to the raw schema,
    such as a fractional passenger count. With ``decode_rows``, every page is also decoded and ``layout`` includes
    columns outside the raw schema. The row groups of a large file are split across several tasks.
    """
    num_splits = F.greatest(F.ceil(F.col("file_bytes") / piece_bytes), F.lit(1))
    splits_df = listing_df.select(
        *LISTING_SCHEMA,
        num_splits.alias("pieces"),
        F.explode(F.sequence(F.lit(0), num_splits - 1)).alias("piece"),
    )
    inspected_df = _repartition_listing(splits_df).mapInArrow(
        _make_inspection_task(to_arrow_uri(root), decode_rows),
        to_ddl({**LISTING_SCHEMA, **INSPECTION_SCHEMA}),
    )
    return inspected_df.groupBy(*LISTING_SCHEMA).agg(
        *(F.min(name).alias(name) for name in INSPECTION_SCHEMA)
    )


def copy_files(
    listing_df: DataFrame, root: StoragePath, target: StoragePath
) -> DataFrame:
    """Return the listing's rows, copying each file to ``target`` as they are evaluated. Task retries are idempotent."""
    source_uri = to_arrow_uri(root)
    target_uri = to_arrow_uri(target)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_base), (target_fs, target_base) = map(
            FileSystem.from_uri, (source_uri, target_uri)
        )
        for batch in batches:
            for name in batch["source_file"].to_pylist():
                target_fs.create_dir(f"{target_base}/{name}".rpartition("/")[0])
                with (
                    source_fs.open_input_stream(
                        f"{source_base}/{name}"
                    ) as input_stream,
                    target_fs.open_output_stream(
                        f"{target_base}/{name}"
                    ) as output_stream,
                ):
                    while chunk := input_stream.read(1 << 23):
                        output_stream.write(chunk)
            yield batch

    return _repartition_listing(listing_df).mapInArrow(
        copy_partition, listing_df.schema
    )


def _make_inspection_task(uri: str, decode_rows: bool) -> ArrowMapFunction:
    """Build the ``mapInArrow`` function for :func:`inspect_files`.

    Storage errors do not mark a file as invalid: they fail the task, which Spark then retries.
    """

    def infer_schema(file: pq.ParquetFile) -> StructType:
        column_names = {name.lower() for name in file.schema_arrow.names}
        if missing := sorted(REQUIRED_RAW.keys() - column_names):
            raise ValueError(f"lacks required columns: {', '.join(missing)}")
        if len(column_names) < len(file.schema_arrow):
            raise ValueError("has columns whose names differ only in case")
        selected_fields = (
            field
            for field in file.schema_arrow
            if decode_rows or field.name.lower() in RAW_TRIPS
        )
        return StructType(
            [
                to_spark_field(field, file)
                for field in selected_fields
                if not pa.types.is_null(field.type)
            ]
        )

    def to_spark_field(field: pa.Field, file: pq.ParquetFile) -> StructField:
        leaf_columns = [
            leaf for leaf in file.schema if f"{leaf.path}.".startswith(f"{field.name}.")
        ]
        if any("nanoseconds" in str(leaf.logical_type) for leaf in leaf_columns):
            raise ValueError(
                f"holds {field.name} in nanoseconds, which Spark cannot read"
            )
        is_int96_timestamp = (
            pa.types.is_timestamp(field.type)
            and leaf_columns[0].physical_type == "INT96"
        )
        spark_type = (
            TimestampType()
            if is_int96_timestamp
            else from_arrow_type(field.type, prefer_timestamp_ntz=True)
        )
        expected_type = RAW_TRIPS.get(field.name.lower())
        if expected_type and spark_type.typeName() not in (
            _TIME_TYPES if expected_type == "string" else _NUMERIC_TYPES
        ):
            raise ValueError(
                f"holds {field.name.lower()} as {spark_type.simpleString()}"
            )
        return StructField(field.name, spark_type)

    def validate_values(
        file: pq.ParquetFile, schema: StructType, row_groups: range
    ) -> None:
        narrowing_casts = {
            field.name: pa.int64() if expected_type == "bigint" else pa.float64()
            for field in schema
            if field.dataType.typeName()
            in _NARROWING_CASTS.get(
                expected_type := RAW_TRIPS.get(field.name.lower()), ()
            )
        }
        columns = None if decode_rows else list(narrowing_casts)
        for batch in file.iter_batches(
            row_groups=row_groups, columns=columns, use_threads=False
        ):
            for name, target_type in narrowing_casts.items():
                try:
                    batch[name].cast(target_type, safe=True)
                except pa.ArrowInvalid as error:
                    raise ValueError(
                        f"holds a {name.lower()} that does not fit: {error}"
                    ) from error

    def inspect_split(
        source: pa.NativeFile, split_index: int, num_splits: int
    ) -> tuple[str | None, str, str | None]:
        source.seek(max(source.size() - _DIGEST_BYTES, 0))
        digest = hashlib.sha256(source.read()).hexdigest()[:32]
        try:
            file = pq.ParquetFile(source, page_checksum_verification=True)
            schema = infer_schema(file)
            validate_values(
                file, schema, range(split_index, file.num_row_groups, num_splits)
            )
        except (pa.ArrowException, OSError, TypeError, ValueError) as error:
            if getattr(error, "errno", None) or isinstance(error, MemoryError):
                raise
            return None, digest, str(error).strip()
        return schema.json(), digest, None

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            results = []
            for row in batch.select(["source_file", "piece", "pieces"]).to_pylist():
                with fs.open_input_file(f"{base_path}/{row['source_file']}") as source:
                    results.append(inspect_split(source, row["piece"], row["pieces"]))
            result_columns = [
                pa.array([result[index] for result in results], pa.string())
                for index in range(len(INSPECTION_SCHEMA))
            ]
            yield pa.record_batch(
                [*batch.select(list(LISTING_SCHEMA)).columns, *result_columns],
                names=[*LISTING_SCHEMA, *INSPECTION_SCHEMA],
            )

    return inspect_partition


def _repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Repartition across all cores. A listing is so small that Spark would otherwise process all files in one task."""
    return listing_df.repartition(
        listing_df.sparkSession.sparkContext.defaultParallelism, *listing_df.columns
    )

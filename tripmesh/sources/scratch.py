"""Scratch storage, caching and checkpointing for intermediate results, all tolerant of executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmesh.sources.parquet import read_back, write_parquet
from tripmesh.sources.paths import ScratchFolder, StoragePath


def create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """A new folder under ``spark.checkpoint.dir``, removed when the application ends.

    Only a session that runs on one machine may leave that setting out.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    return StoragePath(spark, base_dir).make_scratch_folder(f"tripmesh-{purpose}")


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to a scratch table, which supports column pruning and predicate pushdown."""
    table_path = create_scratch_folder(rows.sparkSession, "table") / "rows"
    write_parquet(rows, table_path)
    return read_back(rows, table_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set so that iterative algorithms can truncate their lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(
            str(create_scratch_folder(spark, "checkpoints"))
        )

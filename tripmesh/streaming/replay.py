"""Replay a stored table through a streaming job to backfill its output from historical data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmesh.sources.parquet import write_parquet
from tripmesh.sources.paths import Location, StoragePath, generate_unique_name
from tripmesh.streaming.intake import Watch


def deliver_files_incrementally(
    df: DataFrame, folder: Location, num_batches: int
) -> Iterator[StoragePath]:
    """Stage all rows next to the watched folder, then move one batch of files into it per iteration.

    Moves are atomic, so the stream never sees a partially written file. Each iteration yields the new subfolder.
    """
    watched_path = StoragePath(df.sparkSession, folder)
    delivery_id = generate_unique_name()
    staging_path = watched_path.sibling(f"_staging/{delivery_id}")
    write_parquet(
        df.withColumn("turn", F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))),
        staging_path,
        ["turn"],
    )
    watched_path.make_folder()
    for batch_index in range(num_batches):
        partition_path = staging_path / f"turn={batch_index}"
        target_path = watched_path / f"{delivery_id}-{batch_index}"
        partition_path.make_folder()
        partition_path.move_to(target_path)
        yield target_path


def replay(
    df: DataFrame,
    watch: Watch,
    start_query: Callable[[Watch], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Deliver all rows to the watched folder in batches, running the streaming query to completion after each."""
    if watch.interval:
        raise ValueError(
            "a replay needs a watch without an interval, so that the job stops after each turn"
        )
    for _ in deliver_files_incrementally(df, watch.folder, num_batches):
        start_query(watch).awaitTermination()

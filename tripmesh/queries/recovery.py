"""Recovery scenarios. Each interrupts or rolls back part of a full raw trip load to show the tables end up consistent."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.functions.times import utc_hour
from tripmesh.operators.audits import reconcile_silver_and_gold
from tripmesh.operators.gold import get_pickups, build_gold
from tripmesh.plans.deliveries import (
    RetryingLoader,
    split_batches_in_two,
    summarise_loaded_batches,
)
from tripmesh.plans.files import FileBatch
from tripmesh.plans.retry import RetryPolicy
from tripmesh.queries.stores import (
    create_lake,
    create_quarantine_table,
    create_watched_folder,
    reopen_lake,
)
from tripmesh.schemas import CELL_HOUR_COLUMNS, GOLD, QUARANTINED_BATCHES
from tripmesh.sources.parquet import write_parquet
from tripmesh.sources.paths import escape_glob
from tripmesh.sources.scratch import materialise
from tripmesh.sources.tables import read_table
from tripmesh.streaming.jobs import start_load
from tripmesh.streaming.replay import deliver_files_incrementally

_INJECTED_FAULT_MESSAGE = "fault planned by a recovery drill"


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between its Silver and Gold writes, restart it, and replay a completed load.

    Returns Silver row counts and Gold trip and fare totals per hour of day. Gold includes its pre-existing totals.
    """
    earlier_batches, later_batches = split_batches_in_two(
        read_table(spark, data_dir, "raw_trips")
    )
    interrupted_lake = create_lake(spark, read_table(spark, data_dir, "gold_state"))
    interrupted_lake.load(earlier_batches, "earlier")
    interrupted_lake.append_to_silver(later_batches, "later")

    restarted_lake = reopen_lake(interrupted_lake)
    restarted_lake.load(later_batches, "later")
    restarted_lake.load(earlier_batches, "earlier")
    trips = restarted_lake.silver.read().withColumn(
        "pickup_hour", utc_hour(F.col("start_time"))
    )
    return reconcile_silver_and_gold(trips, restarted_lake.gold.read(), "pickup_hour")


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the stream after a micro-batch is written but before it is checkpointed, then restart with more files.

    Returns Silver row counts and Gold trip and fare totals per pickup cell. The replayed micro-batch is counted once.
    """
    lake = create_lake(spark)
    watcher = create_watched_folder(spark)
    deliveries = deliver_files_incrementally(
        read_table(spark, data_dir, "raw_trips"), watcher.folder, 2
    )

    def load_and_fail(micro_batch: FileBatch, load_id: str) -> None:
        lake.load(micro_batch.rows(), load_id, files=micro_batch)
        raise InterruptedError(_INJECTED_FAULT_MESSAGE)

    next(deliveries)
    with _suppress_injected_fault():
        watcher.for_each_raw_intake(load_and_fail).awaitTermination()
    next(deliveries)
    start_load(watcher, reopen_lake(lake)).awaitTermination()
    return reconcile_silver_and_gold(
        get_pickups(lake.silver.read()), lake.gold.read(), "start_geo_hash"
    )


def transient_failure_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered batches in two ingestion runs, injecting the faults listed in ``load_faults``.

    Failed batches are retried before the next run starts. Batches that fail all three attempts or have no complete
    transfer are quarantined. Returns transfer and attempt counts, outcome, failure cause and row count per batch.
    """
    raw_trips = read_table(spark, data_dir, "raw_trips")
    lake = create_lake(spark, keep_batch=True)
    faults = read_table(spark, data_dir, "load_faults")
    loader = RetryingLoader(
        lake,
        fetch=lambda batches: raw_trips.where(batches.holds_row()),
        quarantine=create_quarantine_table(spark, QUARANTINED_BATCHES),
        policy=RetryPolicy(first_wait_seconds=0.1),
        unreachable=lambda batches, attempt: faults.where(
            faults.attempt == attempt
        ).join(batches, "batch_id", "semi"),
    )
    report = loader.load(read_table(spark, data_dir, "landing_files"), intakes=2)
    silver_counts = summarise_loaded_batches(lake).select("batch_id", "silver_rows")
    return report.join(silver_counts, "batch_id", "left").fillna({"silver_rows": 0})


def batch_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches into the existing totals, retract recalled batches, and return Gold with Silver row counts."""
    lake = create_lake(
        spark, read_table(spark, data_dir, "gold_state"), keep_batch=True
    )
    lake.load(read_table(spark, data_dir, "raw_trips"), "all-batches")
    reopen_lake(lake).retract_batches(read_table(spark, data_dir, "batch_recalls"))
    silver_counts = (
        get_pickups(lake.silver.read())
        .groupBy(*CELL_HOUR_COLUMNS)
        .agg(F.count("*").alias("silver_rows"))
    )
    gold_with_counts = (
        lake.gold.read()
        .join(silver_counts, list(CELL_HOUR_COLUMNS), "full")
        .fillna({"silver_rows": 0})
    )
    return gold_with_counts.select(
        *dict.fromkeys([*CELL_HOUR_COLUMNS, "silver_rows", *GOLD])
    )


def gold_folder_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the Gold path as an external reader after a load over existing Parquet, a failed rebuild and a rebuild."""
    lake = create_lake(spark)

    def snapshot_gold(stage: str) -> DataFrame:
        gold_df = spark.read.parquet(escape_glob(lake.gold.path))
        return materialise(
            gold_df.select(
                F.lit(stage).alias("stage"),
                *CELL_HOUR_COLUMNS,
                "total_trips",
                "total_fare",
            )
        )

    write_parquet(read_table(spark, data_dir, "gold_state"), lake.gold.path)
    lake.load(read_table(spark, data_dir, "raw_trips"), "all-batches")
    post_load_snapshot = snapshot_gold("loaded")
    with _suppress_injected_fault():
        failing_df = spark.range(1).select(
            F.raise_error(_INJECTED_FAULT_MESSAGE).cast("bigint").alias("total_trips")
        )
        lake.gold.publish(
            build_gold(lake.silver.read()).unionByName(
                failing_df, allowMissingColumns=True
            )
        )
    post_failure_snapshot = snapshot_gold("failed")
    lake.rebuild_gold()
    return post_load_snapshot.union(post_failure_snapshot).union(
        snapshot_gold("rebuilt")
    )


@contextmanager
def _suppress_injected_fault() -> Iterator[None]:
    try:
        yield
    except Exception as error:
        if _INJECTED_FAULT_MESSAGE not in str(error):
            raise

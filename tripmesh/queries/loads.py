"""Queries that load raw trips into Silver and Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.operators.audits import compute_arrival_delays
from tripmesh.operators.cleaning import clean_trips
from tripmesh.operators.dashboard import build_dashboard_feed, build_tiles
from tripmesh.operators.enrichment import (
    silver_rows,
    with_pickup_cell,
    with_haversine_distance,
)
from tripmesh.operators.gold import MEASURES, aggregate_by_cell_hour
from tripmesh.operators.landing import pickup_verdicts, transfer_status
from tripmesh.plans.deliveries import (
    split_batches_in_two,
    load_delivered_batches,
    summarise_loaded_batches,
)
from tripmesh.plans.upsert import insert_new_trips
from tripmesh.queries.stores import create_lake, create_silver_table, reopen_lake
from tripmesh.sources.feed import read_feed, write_feed
from tripmesh.sources.scratch import create_scratch_folder
from tripmesh.sources.tables import read_table, get_table_path


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: load raw files, merge them into the existing totals, and return the updated Gold table."""
    lake = create_lake(spark, read_table(spark, data_dir, "gold_state"))
    lake.load_files(get_table_path(data_dir, "raw_trips"))
    return lake.gold.read()


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the tables from the first batch, load the remaining batches incrementally, and return Gold."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    lake = create_lake(spark)
    in_first_batch = F.col("batch_id") == F.lit(
        raw_trips.agg(F.min("batch_id")).first()[0]
    )
    lake.load(raw_trips.where(in_first_batch), "first-batch")
    reopen_lake(lake).load(raw_trips.where(~in_first_batch), "other-batches")
    return lake.gold.read()


def silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the earlier batches, then the later ones, to an empty Silver table and return all rows."""
    silver = create_silver_table(spark)
    for batches in split_batches_in_two(read_table(spark, data_dir, "raw_trips")):
        silver.append(silver_rows(batches), gathered=True)
    return silver.read()


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert trips over two runs, skipping duplicates, and return each trip with its first batch ID."""
    silver = create_silver_table(spark, keep_batch=True)
    for batches in split_batches_in_two(read_table(spark, data_dir, "raw_trips")):
        insert_new_trips(silver, batches)
    return silver.read().select(
        "trip_id", F.col("batch_id").alias("first_batch_id"), "start_time", "fare_amt"
    )


def batch_redelivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load initial deliveries, then redeliveries, and return the delivery count and loaded totals per batch."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    lake = create_lake(spark, keep_batch=True)
    status = transfer_status(read_table(spark, data_dir, "landing_files"))
    delivery_counts = status.select(
        "batch_id", F.col("intact_transfers").alias("deliveries")
    )
    load_delivered_batches(
        lake, raw_trips, delivery_counts.where(F.col("deliveries") >= 1)
    )
    load_delivered_batches(
        reopen_lake(lake), raw_trips, delivery_counts.where(F.col("deliveries") >= 2)
    )
    return delivery_counts.join(summarise_loaded_batches(lake), "batch_id")


def landing_file_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's ingestion status (taken, stale or filtered) and, if taken, its 200-file micro-batch."""
    return pickup_verdicts(read_table(spark, data_dir, "landing_files"))


def trip_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned trips and fares by the delay in days between pickup and batch delivery."""
    trips = clean_trips(read_table(spark, data_dir, "raw_trips"))
    return compute_arrival_delays(trips, read_table(spark, data_dir, "landing_files"))


def batch_cell_hour_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's contribution to Gold: trip counts and totals by pickup cell and hour."""
    trips = with_haversine_distance(
        with_pickup_cell(clean_trips(read_table(spark, data_dir, "raw_trips")))
    )
    renames = {f"total_{measure}": f"batch_total_{measure}" for measure in MEASURES}
    return aggregate_by_cell_hour(trips, ["batch_id"]).withColumnsRenamed(
        {"total_trips": "batch_trip_count", **renames}
    )


def raw_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from raw files through Silver, Gold and the CSV feed to dashboard tiles."""
    lake = create_lake(spark)
    feed_path = create_scratch_folder(spark, "dashboard") / "feed"
    lake.load_files(get_table_path(data_dir, "raw_trips"))
    write_feed(build_dashboard_feed(lake.gold.read()), feed_path)
    return build_tiles(read_feed(spark, feed_path))

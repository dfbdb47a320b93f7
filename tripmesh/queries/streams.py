"""Queries that replay a table through a streaming job, restarting it between input batches, and read its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.functions.numbers import exact_sum
from tripmesh.models.features import FARE
from tripmesh.models.store import load_latest_model
from tripmesh.operators.demand import compute_daily_demand
from tripmesh.queries.stores import (
    create_lake,
    create_quarantine_table,
    create_silver_table,
    create_watched_folder,
)
from tripmesh.schemas import (
    CELL_PEAKS,
    FARE_QUOTES,
    MONTH_COLUMNS,
    RAW_TRIPS,
    REJECTED_ROWS,
)
from tripmesh.sources.commits import CommittedTable
from tripmesh.sources.parquet import read_back, read_parquet
from tripmesh.sources.scratch import create_scratch_folder
from tripmesh.sources.snapshots import SnapshotTable
from tripmesh.sources.tables import read_table
from tripmesh.streaming import jobs
from tripmesh.streaming.intake import Watch
from tripmesh.streaming.replay import deliver_files_incrementally, replay


def stream_bronze_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into Bronze and return each batch's row count, total fare and total pickup string length."""
    bronze_path = create_scratch_folder(spark, "bronze") / "trips"
    start_query = partial(jobs.start_bronze_copy, bronze_path=bronze_path)
    replay(
        read_table(spark, data_dir, "raw_trips"),
        create_watched_folder(spark),
        start_query,
    )
    return (
        CommittedTable(spark, bronze_path, RAW_TRIPS)
        .read()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_rows"),
            exact_sum("fare_amt").alias("total_fare"),
            F.sum(F.coalesce(F.length("trip_pickup_datetime"), F.lit(0))).alias(
                "pickup_text_chars"
            ),
        )
    )


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into Silver, merge them into the existing totals, and return the final Gold table."""
    lake = create_lake(spark, read_table(spark, data_dir, "gold_state"))
    replay(
        read_table(spark, data_dir, "raw_trips"),
        create_watched_folder(spark),
        partial(jobs.start_load, lake=lake),
    )
    return lake.gold.read()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed rows to Silver or quarantine and count the rows in both tables by batch and outcome."""
    silver = create_silver_table(spark, keep_batch=True)
    quarantine = create_quarantine_table(spark, REJECTED_ROWS)
    start_query = partial(jobs.start_routing, silver=silver, quarantine=quarantine)
    replay(
        read_table(spark, data_dir, "raw_trips"),
        create_watched_folder(spark),
        start_query,
    )
    clean_df = silver.read().select("batch_id", F.lit("clean").alias("outcome"))
    rejected_df = quarantine.read().select("batch_id", F.col("reason").alias("outcome"))
    return (
        clean_df.unionByName(rejected_df)
        .groupBy("batch_id", "outcome")
        .agg(F.count("*").alias("n_rows"))
    )


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed trips into Silver and return trip counts and fares per pickup date."""
    silver = create_silver_table(spark)
    start_query = partial(jobs.start_distinct_trips, silver=silver)
    replay(
        read_table(spark, data_dir, "raw_trips"),
        create_watched_folder(spark),
        start_query,
    )
    return compute_daily_demand(silver.read()).drop(*MONTH_COLUMNS)


def stream_cell_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append trips to Silver in three batches and return the latest snapshot of each cell's demand and peak hour."""
    folder = create_scratch_folder(spark, "peaks")
    silver = create_silver_table(spark)
    peaks_table = SnapshotTable(spark, folder / "cells", CELL_PEAKS)
    watch = Watch(spark, silver.path, folder / "checkpoint")
    trips_df = read_table(spark, data_dir, "silver_trips")
    for batch_path in deliver_files_incrementally(trips_df, folder / "incoming", 3):
        silver.append(read_back(trips_df, batch_path))
        jobs.start_cell_peaks(watch, peaks_table).awaitTermination()
    return peaks_table.read()


def stream_fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed trip requests with the latest saved fare model and return all quotes."""
    model = load_latest_model(read_table(spark, data_dir, "saved_models"), FARE)
    quotes_path = create_scratch_folder(spark, "quotes") / "fares"
    start_query = partial(jobs.start_fare_quotes, model=model, quotes_path=quotes_path)
    replay(
        read_table(spark, data_dir, "trip_requests"),
        create_watched_folder(spark),
        start_query,
    )
    return read_parquet(spark, FARE_QUOTES, quotes_path)

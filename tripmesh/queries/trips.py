"""Queries on raw trips: parsing, cleaning, distances, H3 cells and exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.functions import times
from tripmesh.operators import cleaning
from tripmesh.operators.cells import with_cell
from tripmesh.operators.columns import alias_columns, explode_cases
from tripmesh.operators.enrichment import with_haversine_distance
from tripmesh.operators.exploration import deterministic_sample
from tripmesh.plans import exploration
from tripmesh.schemas import COORDINATE_COLUMNS, REQUIRED_RAW
from tripmesh.sources.parquet import publish_parquet
from tripmesh.sources.raw import read_raw
from tripmesh.sources.scratch import create_scratch_folder
from tripmesh.sources.tables import read_table, get_table_path


def trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's parsed timestamps, duration and calendar fields, with nulls where parsing fails."""
    start_time = F.col("start_time")
    hour = times.utc_hour(start_time)
    weekday = times.day_of_week(start_time)
    derived_columns = {
        "trip_duration_sec": times.seconds_between(start_time, F.col("end_time")),
        **times.year_and_month(start_time),
        "pickup_hour": hour,
        "day_of_week": weekday,
        "is_weekend": times.weekend_flag(weekday),
        "is_rush_hour": times.rush_hour_flag(hour),
    }
    return cleaning.with_parsed_times(read_table(spark, data_dir, "raw_trips")).select(
        "batch_id",
        "trip_pickup_datetime",
        "trip_dropoff_datetime",
        "start_time",
        "end_time",
        *alias_columns(derived_columns),
    )


def trip_haversine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's great-circle distance in miles, without filtering out invalid coordinates."""
    return with_haversine_distance(
        read_table(spark, data_dir, "raw_trips").select("batch_id", *COORDINATE_COLUMNS)
    )


def point_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pickup or drop-off point with its H3 cell and occurrence count."""
    endpoints = [
        {"point_lat": F.col(f"{prefix}_lat"), "point_lon": F.col(f"{prefix}_lon")}
        for prefix in ("start", "end")
    ]
    points_df = (
        read_table(spark, data_dir, "raw_trips")
        .select(explode_cases(endpoints))
        .where(F.col("point_lat").isNotNull() & F.col("point_lon").isNotNull())
        .groupBy("point_lat", "point_lon")
        .agg(F.count("*").alias("n_points"))
    )
    indexed_df = with_cell(points_df, "point_lat", "point_lon", "geo_hash")
    return indexed_df.select("point_lat", "point_lon", "geo_hash", "n_points")


def batch_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rows and violations of each cleaning rule per batch."""
    return cleaning.count_rule_violations(read_table(spark, data_dir, "raw_trips"))


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows and their rejection reasons to a quarantine table and read it back."""
    rejected_df = cleaning.get_rejected_rows(read_table(spark, data_dir, "raw_trips"))
    return publish_parquet(
        rejected_df,
        create_scratch_folder(spark, "rejects") / "quarantine",
        overwrite=False,
    )


def trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the plausible raw rows."""
    plausible_df = cleaning.filter_plausible_rows(
        read_table(spark, data_dir, "raw_trips")
    )
    return deterministic_sample(plausible_df).select("batch_id", *REQUIRED_RAW)


def sampled_hotspot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the exploration tables from a deterministic sample and return the hotspot summary."""
    folder = create_scratch_folder(spark, "exploration")
    raw_path = get_table_path(data_dir, "raw_trips")
    return exploration.refresh_sample(
        spark, raw_path, folder / "trips", folder / "hotspots"
    ).hotspots


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the wide exploration table from all plausible raw rows and read it back."""
    raw_df = read_raw(spark, get_table_path(data_dir, "raw_trips"))
    return exploration.refresh_wide_trips(
        raw_df, create_scratch_folder(spark, "exploration") / "trips"
    )


def hotspot_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hotspot summary from all plausible raw rows and read it back."""
    raw_df = read_raw(spark, get_table_path(data_dir, "raw_trips"))
    return exploration.refresh_hotspots(
        raw_df, create_scratch_folder(spark, "exploration") / "hotspots"
    )

"""Spatial and temporal demand queries over Silver trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmesh.operators import demand, zones
from tripmesh.sources.tables import read_table


def cell_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct cell with its centre in degrees and projected metres."""
    return demand.get_distinct_cells(read_table(spark, data_dir, "silver_trips"))


def cell_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundary vertices of each distinct cell, so maps can render hexagons instead of points."""
    return zones.compute_cell_outlines(read_table(spark, data_dir, "silver_trips"))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hour's high-demand pickup cells into contiguous zones, with trip and fare totals."""
    return zones.find_hotspot_zones(read_table(spark, data_dir, "silver_trips"))


def parent_cell_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pickups and fares to ancestor cells at resolutions 5, 6 and 7, for coarser map zoom levels."""
    return demand.rollup_to_ancestors(read_table(spark, data_dir, "silver_trips"))


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by pickup and drop-off cell, with average duration and detour ratio."""
    return demand.compute_cell_flows(read_table(spark, data_dir, "silver_trips"))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-offs minus pickups per cell and hour to identify cab surpluses and shortages."""
    return demand.compute_net_flows(read_table(spark, data_dir, "silver_trips"))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, fares and durations by day of week and hour, with weekend and rush-hour flags."""
    return demand.compute_weekly_profile(read_table(spark, data_dir, "silver_trips"))


def airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of trips that start or end within a mile of each airport."""
    return demand.compute_airport_traffic(read_table(spark, data_dir, "silver_trips"))


def approx_cell_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and 90th-percentile fare per pickup cell."""
    return demand.estimate_fare_quantiles(read_table(spark, data_dir, "silver_trips"))

"""Demand and fare reports over Silver trips, by location and time.

Each report uses one scan with map-side aggregation, so a hot cell or hour adds one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmesh.functions import cell_ids, times
from tripmesh.functions.geo import (
    AIRPORTS,
    airport_miles,
    web_mercator_columns,
    is_valid_coordinate,
)
from tripmesh.functions.numbers import exact_sum, is_at_least_zero, is_positive
from tripmesh.operators.cells import with_cell_centre
from tripmesh.operators.columns import explode_cases, with_computed_once
from tripmesh.schemas import MONTH_COLUMNS, ENDPOINT_PREFIXES

# Approximate fare quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_daily_demand(trips: DataFrame) -> DataFrame:
    """Aggregate trips and fares by month partition and pickup date."""
    day = times.utc_date(F.col("start_time")).alias("pickup_date")
    return trips.groupBy(*MONTH_COLUMNS, day).agg(
        F.count("*").alias("total_trips"), exact_sum("fare_amt").alias("total_fare")
    )


def compute_weekly_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean fare and mean duration per weekday and hour. The means exclude invalid values."""
    start = F.col("start_time")
    fare = F.col("fare_amt")
    duration = F.col("trip_duration_sec")
    group_cols = (
        times.day_of_week(start).alias("day_of_week"),
        times.utc_hour(start).alias("pickup_hour"),
    )
    profile = trips.groupBy(*group_cols).agg(
        F.count("*").alias("total_trips"),
        F.avg(F.when(is_at_least_zero(fare), fare)).alias("avg_fare"),
        F.avg(F.when(duration > 0, duration)).alias("avg_duration_sec"),
    )
    return profile.select(
        "day_of_week",
        "pickup_hour",
        times.weekend_flag(F.col("day_of_week")).alias("is_weekend"),
        times.rush_hour_flag(F.col("pickup_hour")).alias("is_rush_hour"),
        "total_trips",
        "avg_fare",
        "avg_duration_sec",
    )


def compute_cell_flows(trips: DataFrame) -> DataFrame:
    """Compute trips, fares, mean duration and recorded-to-haversine distance ratio per origin-destination cell pair."""
    duration = F.col("trip_duration_sec")
    haversine = F.col("haversine_miles")
    has_moved = is_positive(haversine)
    routes = trips.where(
        F.col("start_geo_hash").isNotNull() & F.col("end_geo_hash").isNotNull()
    )
    return routes.groupBy("start_geo_hash", "end_geo_hash").agg(
        F.count("*").alias("total_trips"),
        exact_sum("fare_amt").alias("total_fare"),
        F.avg(F.when(duration > 0, duration)).alias("avg_duration_sec"),
        (
            exact_sum(F.when(has_moved, F.col("trip_distance")))
            / exact_sum(F.when(has_moved, haversine))
        ).alias("detour_ratio"),
    )


def compute_net_flows(trips: DataFrame) -> DataFrame:
    """Count pickups, drop-offs and net arrivals per cell and hour of day, using each endpoint's own timestamp."""
    endpoints = [
        {
            "geo_hash": F.col(f"{prefix}_geo_hash"),
            "hour_of_day": times.utc_hour(F.col(f"{prefix}_time")),
            "is_pickup": F.lit(direction == "pickup"),
        }
        for direction, prefix in ENDPOINT_PREFIXES.items()
    ]
    return (
        trips.select(explode_cases(endpoints))
        .where(F.col("geo_hash").isNotNull())
        .groupBy("geo_hash", "hour_of_day")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))
    )


def compute_airport_traffic(trips: DataFrame, radius_miles: float = 1.0) -> DataFrame:
    """Compute the count, total fare and overall share of trips that start or end near each airport."""
    is_near = {}
    for direction, prefix in ENDPOINT_PREFIXES.items():
        lat = F.col(f"{prefix}_lat")
        lon = F.col(f"{prefix}_lon")
        for airport in AIRPORTS:
            is_near[airport, direction] = is_valid_coordinate(lat, lon) & (
                airport_miles(lat, lon, airport) <= radius_miles
            )
    flagged = trips.select(
        "fare_amt",
        *(condition.alias("_".join(key)) for key, condition in is_near.items()),
    )
    metrics = [
        {
            "airport": F.lit(airport),
            "direction": F.lit(direction),
            "total_trips": F.count_if(f"{airport}_{direction}"),
            "trip_share": F.try_divide(
                F.count_if(f"{airport}_{direction}"), F.count("*")
            ),
            "total_fare": exact_sum(
                F.when(F.col(f"{airport}_{direction}"), F.col("fare_amt"))
            ),
        }
        for airport, direction in is_near
    ]
    return flagged.agg(explode_cases(metrics)).where(F.col("total_trips") > 0)


def estimate_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile fare per pickup cell using mergeable sketches."""
    valid_trips = trips.where(
        F.col("start_geo_hash").isNotNull() & is_at_least_zero(F.col("fare_amt"))
    )
    quantiles = F.percentile_approx("fare_amt", [0.5, 0.9], _QUANTILE_ACCURACY)
    return valid_trips.groupBy("start_geo_hash").agg(
        F.count("*").alias("n_fares"),
        quantiles[0].alias("median_fare"),
        quantiles[1].alias("p90_fare"),
    )


def rollup_to_ancestors(
    trips: DataFrame, resolutions: Sequence[int] = (5, 6, 7)
) -> DataFrame:
    """Roll up trips and fares to coarser cells. Cell ids are validated and truncated once per cell, not per trip."""
    cell = F.col("start_geo_hash")
    cell_totals = trips.groupBy(cell).agg(
        F.count("*").alias("trips"), exact_sum("fare_amt").alias("fare")
    )
    is_valid = cell_ids.is_valid_cell(cell) & (
        cell_ids.cell_resolution(cell) == cell_ids.TRIP_RESOLUTION
    )
    valid_cells = with_computed_once(cell_totals, {"usable": is_valid}).where("usable")
    ancestors = [
        {"resolution": F.lit(level), "parent_cell": cell_ids.ancestor_cell(cell, level)}
        for level in resolutions
    ]
    return (
        valid_cells.select(explode_cases(ancestors), "trips", "fare")
        .groupBy("resolution", "parent_cell")
        .agg(
            F.count("*").alias("child_cells"),
            F.sum("trips").alias("total_trips"),
            exact_sum("fare").alias("total_fare"),
        )
    )


def get_distinct_cells(trips: DataFrame) -> DataFrame:
    """Return the distinct pickup and drop-off cells, with their centres in degrees and Web Mercator metres."""
    endpoints = trips.select(
        F.explode(F.array("start_geo_hash", "end_geo_hash")).alias("geo_hash")
    )
    cells = endpoints.where(F.col("geo_hash").isNotNull()).distinct()
    cell_centres = with_cell_centre(cells, "geo_hash", "centre_lat", "centre_lon")
    return cell_centres.withColumns(
        web_mercator_columns(F.col("centre_lat"), F.col("centre_lon"))
    )

"""Cell geometry for maps: cell outlines and contiguous zones of busy cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmesh.functions import cell_ids
from tripmesh.functions.numbers import exact_sum
from tripmesh.operators.cells import with_cell_corners, with_neighbour_cells
from tripmesh.operators.gold import get_pickups
from tripmesh.operators.graph import connected_components
from tripmesh.schemas import CELL_HOUR_COLUMNS
from tripmesh.sources.scratch import materialise


def compute_cell_outlines(trips: DataFrame) -> DataFrame:
    """Return the corners of each trip cell, numbered counter-clockwise from the northernmost (westernmost on a tie)."""
    cells = trips.select(
        F.explode(F.array("start_geo_hash", "end_geo_hash")).alias("geo_hash")
    ).distinct()
    corners = with_cell_corners(cells, "geo_hash", "side", "corner_lat", "corner_lon")
    cell_window = Window.partitionBy("geo_hash")
    first_side = F.max_by("side", F.struct("corner_lat", -F.col("corner_lon"))).over(
        cell_window
    )
    corner_no = F.pmod(F.col("side") - first_side, F.count("*").over(cell_window)) + 1
    valid_corners = corners.where(
        cell_ids.cell_resolution(F.col("geo_hash")) == cell_ids.TRIP_RESOLUTION
    )
    return valid_corners.select(
        "geo_hash", corner_no.cast("int").alias("corner_no"), "corner_lat", "corner_lon"
    )


def find_busy_cells(trips: DataFrame) -> DataFrame:
    """For each hour of day, return the valid cells whose pickup count exceeds the mean of valid cells with pickups."""
    cell = F.col("start_geo_hash")
    metrics = (F.count("*").alias("cell_trips"), exact_sum("fare_amt").alias("fare"))
    totals = materialise(get_pickups(trips).groupBy(*CELL_HOUR_COLUMNS).agg(*metrics))
    valid_cells = totals.where(
        cell_ids.is_valid_cell(cell)
        & (cell_ids.cell_resolution(cell) == cell_ids.TRIP_RESOLUTION)
    )
    # Integer division is safe: an integer exceeds the mean if and only if it exceeds the floor of the mean.
    means = valid_cells.groupBy("pickup_hour").agg(
        F.expr("sum(cell_trips) div count(*)").alias("mean")
    )
    return (
        valid_cells.join(F.broadcast(means), "pickup_hour")
        .where(F.col("cell_trips") > F.col("mean"))
        .drop("mean")
    )


def find_hotspot_zones(trips: DataFrame) -> DataFrame:
    """Assign each hour's busy cells to zones, the connected components of adjacent busy cells in that hour.

    Each zone is identified by its smallest cell id and includes its cell count, trip count and total fare.
    """
    busy_cells = materialise(
        find_busy_cells(trips).withColumn("node", F.monotonically_increasing_id())
    )
    neighbours = busy_cells.select(
        "pickup_hour",
        F.col("start_geo_hash").alias("neighbour"),
        F.col("node").alias("parent"),
    )
    edges = with_neighbour_cells(busy_cells, "start_geo_hash", "neighbour").join(
        neighbours, ["pickup_hour", "neighbour"]
    )
    cell_zones = busy_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("zone", F.coalesce("component", "node"))
    zone_totals = cell_zones.groupBy("zone").agg(
        F.min("start_geo_hash").alias("zone_id"),
        F.count("*").alias("zone_cells"),
        F.sum("cell_trips").alias("zone_trips"),
        exact_sum("fare").alias("zone_fare"),
    )
    return (
        cell_zones.select("zone", "pickup_hour", "start_geo_hash", "cell_trips")
        .join(zone_totals, "zone")
        .drop("zone")
    )

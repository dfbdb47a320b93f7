"""Queries for the dashboard's tiles and charts. Each takes Gold rows or the feed, never individual trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmesh.functions.geo import web_mercator_columns
from tripmesh.functions.numbers import exact_sum
from tripmesh.operators.cells import with_cell_centre
from tripmesh.operators.ordering import exact_percentile
from tripmesh.schemas import CELL_HOUR_COLUMNS
from tripmesh.sources.scratch import materialise

# The pickup map's fixed viewport, as (min, max) bounds in Web Mercator metres.
MAP_VIEW_X = (-8262016.4325652542, -8208118.293362678)
MAP_VIEW_Y = (4957537.7744370596, 4996619.0217949534)


def build_dashboard_feed(gold: DataFrame) -> DataFrame:
    """Build the dashboard feed by adding each cell's centre to Gold as ``start_lat`` and ``start_lon``."""
    return with_cell_centre(gold, "start_geo_hash", "start_lat", "start_lon")


def compute_kpi_totals(gold: DataFrame) -> DataFrame:
    """Return one row with total trips and fares, the tile's sum of hourly averages, and the weighted average fare."""
    return _with_weighted_fare(gold.agg(*_tile_aggregates())).drop(
        "total_recorded_distance"
    )


def compute_cell_totals(gold: DataFrame) -> DataFrame:
    """Compute per-cell metrics for the scatter plot of fare against trip volume."""
    return _with_weighted_fare(gold.groupBy("start_geo_hash").agg(*_tile_aggregates()))


def build_tiles(gold: DataFrame) -> DataFrame:
    """Build the ``total``, ``hour`` and ``cell`` tiles in a single scan. A tile's unused grouping keys are null."""
    cell, hour = map(F.col, CELL_HOUR_COLUMNS)
    tile = (
        F.when(F.grouping(cell) == 0, "cell")
        .when(F.grouping(hour) == 0, "hour")
        .otherwise("total")
    )
    # Grouping sets return no rows for empty input, so add an all-null row to ensure the total tile exists.
    null_row = gold.sparkSession.range(1).select()
    grouped = gold.unionByName(null_row, allowMissingColumns=True).groupingSets(
        [[], [hour], [cell]], cell, hour
    )
    totals = grouped.agg(*_tile_aggregates(), tile.alias("tile"))
    visible_tiles = totals.where(
        (F.col("tile") == "total") | (F.col("total_trips") > 0)
    )
    return visible_tiles.select(
        "tile", *(name for name in totals.columns if name != "tile")
    )


def trips_by_hour(gold: DataFrame) -> DataFrame:
    """Compute trip count and share per hour of day, and flag the peak hour. Ties go to the earliest hour."""
    trips = F.col("total_trips")
    hourly_totals = gold.groupBy("pickup_hour").agg(F.sum(trips).alias("total_trips"))
    day_summary = hourly_totals.agg(
        F.collect_list(F.struct("pickup_hour", trips)).alias("at_most_24_hours"),
        F.sum(trips).alias("all_trips"),
        F.max_by("pickup_hour", F.struct(trips, -F.col("pickup_hour"))).alias(
            "peak_hour"
        ),
    )
    return day_summary.select(
        F.inline(F.sort_array("at_most_24_hours")), "all_trips", "peak_hour"
    ).select(
        "pickup_hour",
        trips,
        (trips / F.col("all_trips")).alias("trip_share"),
        (F.col("pickup_hour") == F.col("peak_hour")).alias("is_peak"),
    )


def map_marks(gold: DataFrame) -> DataFrame:
    """Return one mark per cell and hour, for cells whose centre is inside the map viewport."""
    projected = build_dashboard_feed(gold).withColumns(
        web_mercator_columns(F.col("start_lat"), F.col("start_lon"))
    )
    visible = projected.where(
        F.col("map_x").between(*MAP_VIEW_X) & F.col("map_y").between(*MAP_VIEW_Y)
    )
    return visible.select(
        *CELL_HOUR_COLUMNS,
        "start_lat",
        "start_lon",
        "map_x",
        "map_y",
        "total_trips",
        "total_fare",
        "avg_fare",
    )


def cheap_high_revenue_cells(
    gold: DataFrame, revenue_percentile: float = 0.9
) -> DataFrame:
    """Return cells with revenue above the given percentile and an average fare below the overall average."""
    avg_fare = F.col("weighted_avg_fare").alias("avg_fare")
    cells = materialise(
        compute_cell_totals(gold).select(
            "start_geo_hash", "total_trips", "total_fare", avg_fare
        )
    )
    overall_avg_fare = F.lit(
        cells.agg(exact_sum("total_fare") / F.sum("total_trips")).first()[0]
    ).cast("double")
    threshold = F.lit(exact_percentile(cells, "total_fare", revenue_percentile)).cast(
        "double"
    )
    matching_cells = cells.where(
        (F.col("total_fare") > threshold) & (F.col("avg_fare") < overall_avg_fare)
    )
    return matching_cells.withColumns(
        {"fare_threshold": threshold, "overall_avg_fare": overall_avg_fare}
    )


def busiest_cells(gold: DataFrame, top: int = 20) -> DataFrame:
    """Rank the top cells by pickup count, with their individual and cumulative shares of all pickups."""
    trips = F.col("total_trips")
    top_rows = _rollup_cells(gold).orderBy(*_order_by_trips_desc()).limit(top + 1)
    # This window has a single partition, but it only processes the few rows left after the limit.
    window = Window.orderBy(*_order_by_trips_desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    grand_total = F.first(trips).over(window)
    return top_rows.select(
        (F.row_number().over(window) - 1).alias("density_rank"),
        "start_geo_hash",
        trips,
        (trips / grand_total).alias("trip_share"),
        ((F.sum(trips).over(window) - grand_total) / grand_total).alias(
            "cumulative_share"
        ),
    ).where(F.col("density_rank") > 0)


def rank_cells_by_hour(gold: DataFrame, top: int = 5) -> DataFrame:
    """Rank the top cells by pickup count within each hour, with their share of that hour's pickups.

    The rank filter is applied first and on its own, so that each task keeps only its top rows per hour
    before the shuffle.
    """
    trips, rank = F.col("total_trips"), F.col("place")
    hour_window = Window.partitionBy("pickup_hour").orderBy(*_order_by_trips_desc())
    ranked = _rollup_cells(gold, "pickup_hour").withColumn(
        "place", F.row_number().over(hour_window)
    )
    top_rows = ranked.where(rank <= top + 1).withColumn(
        "hour_share", trips / F.first(trips).over(hour_window)
    )
    return top_rows.where(rank > 1).select(
        "pickup_hour",
        (rank - 1).alias("density_rank"),
        "start_geo_hash",
        trips,
        "total_fare",
        "hour_share",
    )


def _rollup_cells(gold: DataFrame, *group_cols: str) -> DataFrame:
    """Sum trips and fares per cell within each group, plus a subtotal row with a null cell.

    The subtotal row ranks above every cell, so rankings can use it as the share denominator without a second scan.
    """
    keys = [*group_cols, "start_geo_hash"]
    sums = (
        F.sum("total_trips").alias("total_trips"),
        exact_sum("total_fare").alias("total_fare"),
    )
    return gold.groupingSets([keys, list(group_cols)], *keys).agg(*sums)


def _order_by_trips_desc() -> list[Column]:
    return [F.desc("total_trips"), F.asc_nulls_first("start_geo_hash")]


def _tile_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("total_trips"), F.lit(0)).alias("total_trips"),
        exact_sum("total_fare").alias("total_fare"),
        exact_sum("total_recorded_distance").alias("total_recorded_distance"),
        exact_sum("avg_fare").alias("sum_avg_fare"),
    ]


def _with_weighted_fare(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "weighted_avg_fare", F.try_divide("total_fare", "total_trips")
    )

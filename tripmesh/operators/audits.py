"""Data quality checks for the stored tables."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.functions.geo import is_valid_coordinate
from tripmesh.functions.numbers import exact_sum, is_at_least_zero
from tripmesh.functions.times import epoch_day
from tripmesh.operators.gold import get_pickups
from tripmesh.operators.landing import deliveries
from tripmesh.schemas import CELL_HOUR_COLUMNS, COORDINATE_COLUMNS, MONTH_COLUMNS

# Thresholds for suspect trips: duration, speed, and the ratio of metered to straight-line distance.
MAX_TRIP_SECONDS = 3 * 3600
MAX_TRIP_MPH = 80
MIN_RECORDED_DISTANCE_RATIO = 0.9

# HyperLogLog sketches with 2 ** 14 buckets have a standard error below 1%.
_SKETCH_BITS = 14


def reconcile_silver_and_gold(
    trips: DataFrame, gold: DataFrame, group_key: str
) -> DataFrame:
    """Compare Silver row counts with Gold trip and fare totals, grouped by a column present in both tables."""
    silver_df = trips.select(
        group_key, F.lit(1).alias("silver_rows"), F.lit(0).alias("total_trips")
    )
    gold_df = gold.select(
        group_key, F.lit(0).alias("silver_rows"), "total_trips", "total_fare"
    )
    combined_df = silver_df.unionByName(gold_df, allowMissingColumns=True)
    return combined_df.groupBy(group_key).agg(
        F.sum("silver_rows").alias("silver_rows"),
        F.sum("total_trips").alias("gold_trips"),
        exact_sum("total_fare").alias("gold_fare"),
    )


def summarise_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return the cell-hours that contain duplicate trips, with the trip count and fare that the duplicates add.

    Duplicates are counted with ``groupBy`` rather than a window, to allow partial aggregation before the shuffle.
    """
    copies = F.col("copies")
    trip_counts_df = (
        get_pickups(trips)
        .groupBy(*CELL_HOUR_COLUMNS, "trip_id", "fare_amt")
        .agg(F.count("*").alias("copies"))
    )
    hourly_df = trip_counts_df.groupBy(*CELL_HOUR_COLUMNS).agg(
        F.sum(copies).alias("stored_trips"),
        F.count("*").alias("distinct_trips"),
        F.sum(copies - 1).alias("extra_trips"),
        F.coalesce(exact_sum("fare_amt", times=copies - 1), F.lit(0.0)).alias(
            "extra_fare"
        ),
        F.max(copies).alias("max_copies"),
    )
    return hourly_df.where(F.col("extra_trips") > 0)


def count_suspect_trips(trips: DataFrame) -> DataFrame:
    """Count cleaned but implausible trips per month partition. A trip counts towards every anomaly rule it matches.

    Gold still includes these trips, so a rising share indicates a faulty meter or upstream source.
    """
    start_lat, start_lon, end_lat, end_lon = map(F.col, COORDINATE_COLUMNS)
    seconds = F.col("trip_duration_sec")
    miles = F.col("trip_distance")
    anomaly_rules = {
        "off_earth": ~(
            is_valid_coordinate(start_lat, start_lon)
            & is_valid_coordinate(end_lat, end_lon)
        ),
        "no_duration": seconds <= 0,
        "too_long": seconds > MAX_TRIP_SECONDS,
        "too_fast": (seconds > 0) & (miles * 3600 > seconds * MAX_TRIP_MPH),
        "shorter_than_straight": miles
        < F.col("haversine_miles") * MIN_RECORDED_DISTANCE_RATIO,
        "no_fare": ~F.coalesce(is_at_least_zero(F.col("fare_amt")), F.lit(False)),
    }
    counts_df = trips.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in anomaly_rules.items()
        ),
        F.count_if(reduce(operator.or_, anomaly_rules.values())).alias("suspect_rows"),
    )
    return counts_df.withColumn(
        "suspect_share", F.col("suspect_rows") / F.col("n_rows")
    )


def compute_arrival_delays(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate cleaned trips by calendar days from pickup to their batch's first intact delivery (null if none).

    This shows how long late-arriving data keeps changing a day's totals. Trips are pre-aggregated by batch
    and day, so that a large batch does not skew the join.
    """
    intact_df = deliveries(files).where("is_intact")
    arrivals_df = intact_df.groupBy("batch_id").agg(
        epoch_day(F.min("listed_at")).alias("arrival_day")
    )
    daily_totals_df = trips.groupBy(
        "batch_id", epoch_day(F.col("start_time")).alias("pickup_day")
    ).agg(F.count("*").alias("trips"), exact_sum("fare_amt").alias("fare"))
    return (
        daily_totals_df.join(arrivals_df, "batch_id", "left")
        .groupBy((F.col("arrival_day") - F.col("pickup_day")).alias("delay_days"))
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.sum("trips").alias("total_trips"),
            exact_sum("fare").alias("total_fare"),
        )
    )


def estimate_monthly_distinct_counts(trips: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct counts of trips, pickup cells and routes per month partition."""
    start_cell = F.col("start_geo_hash")
    end_cell = F.col("end_geo_hash")
    return trips.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        _approx_distinct_count(F.xxhash64("trip_id")).alias("distinct_trips"),
        _approx_distinct_count(
            F.when(start_cell.isNotNull(), F.xxhash64(start_cell))
        ).alias("distinct_cells"),
        _approx_distinct_count(
            F.when(
                start_cell.isNotNull() & end_cell.isNotNull(),
                F.xxhash64(start_cell, end_cell),
            )
        ).alias("distinct_routes"),
    )


def _approx_distinct_count(hash_col: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(hash_col, _SKETCH_BITS))

"""Gold aggregates: trips, fares and distances per pickup cell and hour of day.

Gold stores counts and sums and derives the averages from them. Totals from separate loads can therefore
be merged in any order, and a hot cell adds only one row per task and hour to the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmesh.functions.numbers import (
    exact_sum,
    is_finite,
    rounded_mean,
    rounded_quotient,
)
from tripmesh.functions.times import utc_hour
from tripmesh.schemas import (
    CELL_HOUR_COLUMNS,
    COUNTED_TOTALS,
    GOLD,
    GOLD_TOTALS,
    VALUE_COUNTS,
)

# Maps each Gold measure (the suffix of its ``total_`` and ``avg_`` columns) to its source trip column.
MEASURES = {
    "fare": "fare_amt",
    "recorded_distance": "trip_distance",
    "haversine_distance": "haversine_miles",
}


def get_pickups(trips: DataFrame) -> DataFrame:
    """Return the trips that have a pickup cell, with ``pickup_hour`` added."""
    return trips.where(F.col("start_geo_hash").isNotNull()).withColumn(
        "pickup_hour", utc_hour(F.col("start_time"))
    )


def running_day_window(cell_col: str) -> WindowSpec:
    """Return a per-cell window from midnight through the current hour. A partition has at most one row per hour."""
    return (
        Window.partitionBy(cell_col)
        .orderBy("pickup_hour")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def aggregate_by_cell_hour(
    trips: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Count trips and sum their measures by pickup cell and hour."""
    sums = (
        exact_sum(source).alias(f"total_{measure}")
        for measure, source in MEASURES.items()
    )
    return (
        get_pickups(trips)
        .groupBy(*extra_keys, *CELL_HOUR_COLUMNS)
        .agg(F.count("*").alias("total_trips"), *sums)
    )


def aggregate_with_value_counts(trips: DataFrame) -> DataFrame:
    """Aggregate like :func:`aggregate_by_cell_hour`, and also count the values in each sum."""
    sums = (
        exact_sum(source).alias(f"total_{measure}")
        for measure, source in MEASURES.items()
    )
    counts = (
        F.count_if(is_finite(F.col(source))).alias(f"n_{measure}")
        for measure, source in MEASURES.items()
    )
    return (
        get_pickups(trips)
        .groupBy(*CELL_HOUR_COLUMNS)
        .agg(F.count("*").alias("total_trips"), *sums, *counts)
    )


def merge_totals(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add deltas to the existing totals. If a total is null on one side, the other side's value is kept."""
    return merge_totals_with_counts(existing, deltas).select(*GOLD_TOTALS)


def merge_totals_with_counts(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    """Merge deltas, which may be negative. Sums with no values left become null, and rows with no trips are dropped.

    Both inputs are already aggregated, so they are partitioned by cell only. This lets the aggregation
    and the downstream running average share a single exchange.
    """
    combined = (
        with_value_counts(existing)
        .union(with_value_counts(deltas))
        .repartition("start_geo_hash")
    )
    return sum_totals(combined).where(F.col("total_trips") != 0)


def sum_totals(totals: DataFrame) -> DataFrame:
    """Sum totals and value counts from a batch or streaming DataFrame into one row per cell and hour."""
    sums = (
        F.when(F.sum(f"n_{name}") != 0, exact_sum(f"total_{name}")).alias(
            f"total_{name}"
        )
        for name in MEASURES
    )
    counts = (F.sum(name).alias(name) for name in VALUE_COUNTS)
    return totals.groupBy(*CELL_HOUR_COLUMNS).agg(
        F.sum("total_trips").alias("total_trips"), *sums, *counts
    )


def with_value_counts(totals: DataFrame) -> DataFrame:
    """Fill in missing value counts, assuming that a non-null sum includes a value from every trip."""
    defaults = {
        f"n_{name}": F.nvl2(f"total_{name}", "total_trips", F.lit(0))
        for name in MEASURES
    }
    counts = {
        name: F.coalesce(name, count) if name in totals.columns else count
        for name, count in defaults.items()
    }
    return totals.withColumns(counts).select(*COUNTED_TOTALS)


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate totals, so that merging the result retracts the original values."""
    return totals.withColumns(
        {name: -F.col(name) for name in totals.columns if name not in CELL_HOUR_COLUMNS}
    )


def diff_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the post-merge totals with ``added_trips`` and a ``change_kind`` of inserted, updated or unchanged."""
    trips_before = F.col("trips_before")
    added_trips = F.col("total_trips") - F.coalesce(trips_before, F.lit(0))
    change_kind = (
        F.when(trips_before.isNull(), "inserted")
        .when(added_trips > 0, "updated")
        .otherwise("unchanged")
    )
    joined = after.join(
        before.select(*CELL_HOUR_COLUMNS, F.col("total_trips").alias("trips_before")),
        list(CELL_HOUR_COLUMNS),
        "left",
    )
    return joined.select(
        *GOLD_TOTALS, added_trips.alias("added_trips"), change_kind.alias("change_kind")
    )


def with_averages(totals: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Add averages to produce the ten Gold columns. Denominators include trips with a missing fare or distance."""
    trips = F.col("total_trips")
    window = running_day_window("start_geo_hash")
    averages = {
        f"avg_{measure}": rounded_quotient(F.col(f"total_{measure}"), trips)
        for measure in MEASURES
    }
    running_avg = rounded_quotient(
        exact_sum("total_fare", window), F.sum(trips).over(window)
    )
    return totals.withColumns({**averages, "running_avg_fare": running_avg}).select(
        *GOLD, *also
    )


def build_gold(trips: DataFrame) -> DataFrame:
    """Aggregate Silver trips into Gold rows."""
    return with_averages(aggregate_by_cell_hour(trips))


def compute_running_fares(trips: DataFrame) -> DataFrame:
    """Compute each cell's running average fare by hour, both trip-weighted and as an unweighted mean of hourly means."""
    fare_metrics = (
        exact_sum("fare_amt").alias("fare"),
        rounded_mean("fare_amt").alias("hour_mean_fare"),
    )
    hourly_stats = (
        get_pickups(trips)
        .groupBy(*CELL_HOUR_COLUMNS)
        .agg(F.count("*").alias("trips"), *fare_metrics)
    )
    window = running_day_window("start_geo_hash")
    cumulative_trips = F.sum("trips").over(window)
    cumulative_fare = exact_sum("fare", window)
    return hourly_stats.select(
        *CELL_HOUR_COLUMNS,
        cumulative_trips.alias("cumulative_trips"),
        cumulative_fare.alias("cumulative_fare"),
        rounded_quotient(cumulative_fare, cumulative_trips).alias(
            "weighted_running_fare"
        ),
        "hour_mean_fare",
        rounded_mean("hour_mean_fare", window).alias("unweighted_running_fare"),
    )


def compute_cell_peaks(totals: DataFrame) -> DataFrame:
    """Compute total trips, total fare and the peak hour per cell. Ties go to the earliest hour."""
    return totals.groupBy("start_geo_hash").agg(
        F.sum("total_trips").alias("total_trips"),
        exact_sum("total_fare").alias("total_fare"),
        F.max_by("pickup_hour", F.struct("total_trips", -F.col("pickup_hour"))).alias(
            "peak_hour"
        ),
        F.max("total_trips").alias("peak_trips"),
    )

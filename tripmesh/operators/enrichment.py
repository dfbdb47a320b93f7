"""Enrich clean trips into Silver rows with a trip id, calendar fields, cells and haversine distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.functions import times
from tripmesh.functions.geo import trip_miles
from tripmesh.operators.cells import with_cell
from tripmesh.operators.cleaning import clean_trips
from tripmesh.schemas import COORDINATE_COLUMNS, TRIP_NATURAL_KEY

BUCKETS_PER_DAY = 16


def trip_id() -> Column:
    """Return the SHA-256 hash of the natural key. The fare comes last, so omitting a null fare is unambiguous."""
    key_parts = (
        (
            times.utc_text(F.col(name))
            if data_type == "timestamp"
            else F.col(name).cast("string")
        )
        for name, data_type in TRIP_NATURAL_KEY.items()
    )
    return F.sha2(F.concat_ws("||", *key_parts), 256)


def distinct_trips(trips: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate clean trips, keeping the lowest ``batch_id`` and excluding trips already in ``existing``.

    A single aggregation over the union replaces an aggregation plus a join, and combines duplicates before
    the shuffle. It groups by the natural key, which is half as wide as rows that include the trip id.
    """
    flagged = trips.select(
        "batch_id", *TRIP_NATURAL_KEY, F.lit(False).alias("is_known")
    ).unionByName(
        existing.select(*TRIP_NATURAL_KEY, F.lit(True).alias("is_known")),
        allowMissingColumns=True,
    )
    deduplicated = flagged.groupBy(*TRIP_NATURAL_KEY).agg(
        F.min("batch_id").alias("batch_id"),
        F.bool_or("is_known").alias("is_known"),
        # Grouping keys normalise a fare of -0.0 to 0.0, which would change the trip id.
        F.any_value("fare_amt").alias("fare_as_sent"),
    )
    new_trips = deduplicated.where(~F.col("is_known")).withColumn(
        "fare_amt", F.col("fare_as_sent")
    )
    return new_trips.select("batch_id", *TRIP_NATURAL_KEY)


def repartition_by_day(trips: DataFrame, time_col: str = "start_time") -> DataFrame:
    """Repartition trips by day for writing, salting each day into a few buckets.

    Late-arriving trips then produce a few small files per day instead of one per input task, and each file
    of a large load covers a narrow time range, which enables data skipping. Adaptive query execution splits
    buckets that are large in bytes. It misses skew from duplicates of one trip, which compress to almost
    nothing, so the salt also includes the input partition id.
    """
    keys = {
        "_day": times.epoch_day(F.col(time_col)),
        "_slice": F.pmod(F.hash(F.spark_partition_id(), "*"), F.lit(BUCKETS_PER_DAY)),
    }
    return trips.withColumns(keys).hint("rebalance", *keys).drop(*keys)


def with_haversine_distance(trips: DataFrame) -> DataFrame:
    """Add ``haversine_miles`` between pickup and drop-off."""
    return trips.withColumn(
        "haversine_miles", trip_miles(*map(F.col, COORDINATE_COLUMNS))
    )


def with_pickup_cell(trips: DataFrame, output_col: str = "start_geo_hash") -> DataFrame:
    """Add the cell of the pickup point."""
    return with_cell(trips, "start_lat", "start_lon", output_col)


def enrich(trips: DataFrame) -> DataFrame:
    """Enrich clean trips into Silver rows that are ready to be written.

    The shuffle comes first, so it moves less than half the bytes of a Silver row, and the expensive
    computation is evenly distributed regardless of input file sizes.
    """
    start = F.col("start_time")
    weekday = times.day_of_week(start)
    trips_with_cells = with_cell(
        with_pickup_cell(repartition_by_day(trips)),
        "end_lat",
        "end_lon",
        "end_geo_hash",
    )
    return with_haversine_distance(trips_with_cells).withColumns(
        {
            "trip_id": trip_id(),
            "trip_duration_sec": times.seconds_between(start, F.col("end_time")),
            "day_of_week": weekday,
            "is_weekend": times.weekend_flag(weekday),
            **times.year_and_month(start),
        }
    )


def silver_rows(raw: DataFrame) -> DataFrame:
    """Clean and enrich raw rows. The result has Silver's columns and ``batch_id``."""
    return enrich(clean_trips(raw).select("batch_id", *TRIP_NATURAL_KEY))

"""Operators for exploring raw trips: a deterministic sample, a wide trip table and a hotspot summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmesh.functions import times
from tripmesh.functions.numbers import rounded_mean
from tripmesh.operators.cleaning import filter_plausible_rows
from tripmesh.operators.columns import replicate_rows, with_computed_once
from tripmesh.operators.enrichment import with_pickup_cell, with_haversine_distance
from tripmesh.operators.gold import MEASURES, running_day_window
from tripmesh.schemas import REQUIRED_RAW

SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 42
_HASH_BUCKETS = 1 << 30


def deterministic_sample(
    raw: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample each raw row with probability ``fraction``, based on a hash of its content.

    Unlike ``DataFrame.sample``, this selects the same rows regardless of input order, file layout or
    task retries. Each group of duplicates is sampled at the given fraction, rounded up or down based
    on its hash, so that even heavily duplicated rows cannot distort the sample size.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the sample fraction must be above 0 and at most 1, not {fraction}"
        )
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "batch_id", *REQUIRED_RAW), F.lit(_HASH_BUCKETS)
    )
    sample_count = F.ceil(fraction * F.col("_copies") - bucket / _HASH_BUCKETS)
    row_counts = raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
    return replicate_rows(row_counts.withColumn("_copies", sample_count), "_copies")


def parse_plausible_rows(raw: DataFrame) -> DataFrame:
    """Return the plausible raw rows with a parsed ``pickup_datetime``, which is null if parsing fails."""
    return with_computed_once(
        filter_plausible_rows(raw),
        {"pickup_datetime": times.parse_time(F.col("trip_pickup_datetime"))},
    )


def build_wide_trips(parsed: DataFrame) -> DataFrame:
    """Add pickup cell, haversine distance and calendar fields (null if unknown) to :func:`parse_plausible_rows` output."""
    pickup_time = F.col("pickup_datetime")
    weekday = times.day_of_week(pickup_time)
    return with_haversine_distance(with_pickup_cell(parsed, "h3_index")).withColumns(
        {
            **times.year_and_month(pickup_time),
            "pickup_hour": times.utc_hour(pickup_time),
            "day_of_week": weekday,
            "is_weekend": times.weekend_flag(weekday),
        }
    )


def hotspots(trips: DataFrame) -> DataFrame:
    """Compute means of :func:`build_wide_trips` output per cell and hour, including groups with a null cell or hour.

    Unlike in Gold, these means exclude trips with a missing value from the denominator, and the running
    average fare weights every hour equally.
    """
    means = (
        rounded_mean(source).alias(f"avg_{measure}")
        for measure, source in MEASURES.items()
    )
    hourly_stats = trips.groupBy("h3_index", "pickup_hour").agg(
        F.count("*").alias("total_trips"), *means
    )
    return hourly_stats.withColumn(
        "running_avg_fare", rounded_mean("avg_fare", running_day_window("h3_index"))
    )

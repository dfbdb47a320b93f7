"""Queries that prepare model inputs: features, text extract validation and chronological splits."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.models.drift import compute_feature_drift
from tripmesh.models.extracts import get_accepted_trips, extract_verdicts
from tripmesh.models.features import (
    DURATION,
    FARE,
    FEATURES,
    TARGETS,
    USABLE,
    validate_per_target,
    count_validation_outcomes,
    usable_trips,
    with_features,
)
from tripmesh.models.holdout import Holdout
from tripmesh.models.split import (
    MIN_SPLIT_ROWS,
    estimate_split_boundaries,
    number_and_split,
)
from tripmesh.schemas import COORDINATE_COLUMNS
from tripmesh.session import run_concurrently
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.tables import read_table

_SPLIT_SUMMARY_SCHEMA = {
    "target_alias": "string",
    "split_name": "string",
    "n_rows": "bigint",
    "last_row_no": "bigint",
    "min_start": "timestamp",
    "max_start": "timestamp",
    "label_mean": "double",
    "enough_rows": "boolean",
}


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 features and the label for each trip that is valid for duration training."""
    valid_trips = usable_trips(read_table(spark, data_dir, "silver_trips"), DURATION)
    return with_features(valid_trips).select("trip_id", *FEATURES, DURATION.label)


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector for each valid trip request, with features in model input order."""
    valid_requests = usable_trips(read_table(spark, data_dir, "trip_requests"))
    return with_features(valid_requests).select(
        "trip_id", "start_time", F.array(*FEATURES).alias("features")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the fare training set and the trip requests."""
    holdout = Holdout.of(read_table(spark, data_dir, "silver_trips"), FARE, min_rows=1)
    return compute_feature_drift(holdout, read_table(spark, data_dir, "trip_requests"))


def usable_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows by target, month and validation outcome (usable, or the rejection reason)."""
    return count_validation_outcomes(read_table(spark, data_dir, "silver_trips"))


def extract_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid start times per text extract and report whether it passes validation."""
    return extract_verdicts(read_table(spark, data_dir, "trip_extracts"))


def extract_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from accepted text extracts that are valid for fare modelling, cast to numbers and timestamps."""
    trips = with_features(
        get_accepted_trips(read_table(spark, data_dir, "trip_extracts"), FARE)
    )
    return trips.select(
        "extract_id",
        "start_time",
        *COORDINATE_COLUMNS,
        "passenger_count",
        "haversine_miles",
        "pickup_month",
        FARE.label,
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number trips valid for duration modelling chronologically and assign each to train, validation or test."""
    valid_trips = usable_trips(read_table(spark, data_dir, "silver_trips"), DURATION)
    return _with_row_number_and_split(valid_trips.select("trip_id", "start_time"))


def split_without_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fare dataset chronologically without trip IDs, breaking ties by coordinates and passenger count."""
    valid_trips = usable_trips(read_table(spark, data_dir, "silver_trips"), FARE)
    return _with_row_number_and_split(
        valid_trips.select("start_time", *COORDINATE_COLUMNS, "passenger_count")
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, time range and mean label per target and split. Undersized splits are flagged, not rejected."""
    trips = read_table(spark, data_dir, "silver_trips")
    splits_by_target = run_concurrently(
        spark,
        lambda alias: Holdout.of(trips, TARGETS[alias], min_rows=1).parts,
        TARGETS,
    )
    rows = [
        (
            alias,
            split_name,
            n_rows,
            last_row_no,
            min_start,
            max_start,
            label_mean,
            n_rows >= MIN_SPLIT_ROWS,
        )
        for alias, splits in splits_by_target.items()
        for (
            split_name,
            (n_rows, min_start, max_start, label_mean),
        ), last_row_no in zip(
            splits.items(), accumulate(split.n_rows for split in splits.values())
        )
    ]
    return create_local_df(spark, _SPLIT_SUMMARY_SCHEMA, rows)


def approx_split_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the train and validation cutoff times per target without sorting the trips."""
    validated_trips = validate_per_target(read_table(spark, data_dir, "silver_trips"))
    return estimate_split_boundaries(
        validated_trips.where(F.col("outcome") == USABLE), by="target_alias"
    )


def _with_row_number_and_split(trips: DataFrame) -> DataFrame:
    return number_and_split(trips).select("row_no", *trips.columns, "split_name")

"""Model input validation and feature engineering for the 17 features available before a trip starts."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.functions import times
from tripmesh.functions.geo import AIRPORTS, airport_miles, is_valid_coordinate
from tripmesh.functions.numbers import is_at_least_zero, is_positive, parse_number
from tripmesh.operators.columns import (
    first_failed_rule,
    explode_cases,
    with_computed_once,
)
from tripmesh.schemas import COORDINATE_COLUMNS, MONTH_COLUMNS, ENDPOINT_PREFIXES
from tripmesh.validation import require_columns


@dataclass(frozen=True)
class Target:
    """A prediction target, with its label column and label validation rule."""

    alias: str
    label: str
    is_valid_label: Callable[[Column], Column]
    has_percentage_error: bool


DURATION = Target(
    "duration", "trip_duration_sec", is_positive, has_percentage_error=False
)
FARE = Target("fare", "fare_amt", is_at_least_zero, has_percentage_error=True)
TARGETS = {target.alias: target for target in (DURATION, FARE)}

# The order must match the models' feature vectors and saved coefficients.
FEATURES = (
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "haversine_miles",
    "passenger_count",
    "pickup_hour",
    "day_of_week",
    "is_weekend",
    "pickup_month",
    "is_rush_hour",
    "pickup_dist_jfk",
    "dropoff_dist_jfk",
    "pickup_dist_lga",
    "dropoff_dist_lga",
    "pickup_dist_ewr",
    "dropoff_dist_ewr",
)

# These columns are only known after a trip ends. Never use them as features, as that causes target leakage.
POST_TRIP_COLUMNS = (
    "end_time",
    "fare_amt",
    "mta_tax",
    "speed",
    "surcharge",
    "tip_amt",
    "tolls_amt",
    "total_amt",
    "trip_distance",
    "trip_duration_sec",
)

INPUT_FEATURES = (*COORDINATE_COLUMNS, "haversine_miles", "passenger_count")
REQUIRED_COLUMNS = ("start_time", "pickup_month", *INPUT_FEATURES)
LABELS = tuple(target.label for target in TARGETS.values())
USABLE = "usable"


def parse_start_time(trips: DataFrame) -> Column:
    """Return ``start_time`` as a timestamp, or null if unparseable. Raise unless it is a timestamp or string column."""
    data_type = {name.lower(): data_type for name, data_type in trips.dtypes}[
        "start_time"
    ]
    if data_type == "timestamp":
        return F.col("start_time")
    if data_type in ("string", "timestamp_ntz"):
        return times.parse_time(F.col("start_time").cast("string"))
    raise ValueError(f"start_time must be a timestamp or text, not {data_type}")


def validate_and_cast_trips(
    trips: DataFrame, labelled: bool, check_times: bool = True
) -> DataFrame:
    """Check required columns, lower-case column names, and cast model inputs to timestamps and doubles.

    Unparseable numbers become null. An unparseable timestamp fails the whole input, because the split depends
    on it. Callers that have already validated timestamps can skip that scan with ``check_times=False``.
    """
    labels = LABELS if labelled else ()
    require_columns(trips.columns, (*REQUIRED_COLUMNS, *labels))
    trips = trips.toDF(*(name.lower() for name in trips.columns))
    dtypes = dict(trips.dtypes)
    start_time = parse_start_time(trips)
    numeric_columns = (*INPUT_FEATURES, *labels)
    parsed = {
        name: parse_number(F.col(name))
        for name in numeric_columns
        if dtypes[name] == "string"
    }
    if dtypes["start_time"] != "timestamp":
        if (
            check_times
            and not trips.where(
                F.col("start_time").isNotNull() & start_time.isNull()
            ).isEmpty()
        ):
            raise ValueError("start_time holds text that is no valid ISO time")
        parsed["start_time"] = start_time
    if parsed:
        trips = with_computed_once(trips, parsed)
    return trips.withColumns(
        {
            name: F.col(name).cast("double")
            for name in numeric_columns
            if dtypes[name] != "double"
        }
    )


def get_validation_rules(target: Target | None) -> dict[str, Column]:
    """Return the conditions a typed row must meet, keyed by rejection reason, in order of precedence."""
    start_lat, start_lon, end_lat, end_lon = map(F.col, COORDINATE_COLUMNS)
    rules = {
        "bad_coordinate": is_valid_coordinate(start_lat, start_lon)
        & is_valid_coordinate(end_lat, end_lon),
        "bad_passengers": is_positive(F.col("passenger_count")),
        "bad_haversine": is_at_least_zero(F.col("haversine_miles")),
        "bad_time": F.col("start_time").isNotNull(),
    }
    return (
        rules
        if target is None
        else {**rules, "bad_label": target.is_valid_label(F.col(target.label))}
    )


def usable_trips(
    trips: DataFrame, target: Target | None = None, check_times: bool = True
) -> DataFrame:
    """Return typed trips that are valid for training and evaluation, or for scoring if no target is given."""
    typed_df = validate_and_cast_trips(
        trips, labelled=target is not None, check_times=check_times
    )
    return typed_df.where(reduce(operator.and_, get_validation_rules(target).values()))


def with_features(trips: DataFrame) -> DataFrame:
    """Add the derived :data:`FEATURES` and ``pickup_year`` to validated trips, overwriting columns of the same name.

    The ``day_of_week`` feature starts at Sunday = 0, whereas the Silver column starts at Sunday = 1.
    """
    start_time = F.col("start_time")
    hour = times.utc_hour(start_time)
    weekday = times.day_of_week(start_time)
    year_month = times.year_and_month(start_time)
    time_features = {
        "pickup_hour": hour,
        "day_of_week": weekday - 1,
        "is_weekend": times.weekend_flag(weekday),
        "pickup_month": year_month["pickup_month"],
        "is_rush_hour": times.rush_hour_flag(hour),
    }
    airport_features = {
        f"{endpoint}_dist_{airport}": airport_miles(
            F.col(f"{prefix}_lat"), F.col(f"{prefix}_lon"), airport
        )
        for airport in AIRPORTS
        for endpoint, prefix in ENDPOINT_PREFIXES.items()
    }
    cast_time_features = {
        name: value.cast("double") for name, value in time_features.items()
    }
    return trips.withColumns(
        {
            "pickup_year": year_month["pickup_year"],
            **cast_time_features,
            **airport_features,
        }
    )


def validate_per_target(trips: DataFrame) -> DataFrame:
    """Return one row per trip and ``target_alias``, with ``outcome`` set to ``usable`` or the rejection reason."""
    outcomes = [
        {
            "target_alias": F.lit(alias),
            "outcome": F.coalesce(
                first_failed_rule(get_validation_rules(target)), F.lit(USABLE)
            ),
        }
        for alias, target in TARGETS.items()
    ]
    return validate_and_cast_trips(trips, labelled=True).select(
        "*", explode_cases(outcomes)
    )


def count_validation_outcomes(trips: DataFrame) -> DataFrame:
    """Count rows by target, month partition and validation outcome."""
    return (
        validate_per_target(trips)
        .groupBy("target_alias", *MONTH_COLUMNS, "outcome")
        .agg(F.count("*").alias("n_rows"))
    )

"""Data quality rules that split raw rows into clean trips and rejected rows.

Out-of-range coordinates, negative durations and missing or negative fares are not rejected: Silver
retains these trips, and downstream consumers decide how to handle them.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.functions.numbers import is_positive
from tripmesh.functions.times import parse_time
from tripmesh.operators.columns import first_failed_rule, with_computed_once
from tripmesh.schemas import COORDINATE_COLUMNS


def with_parsed_times(raw: DataFrame) -> DataFrame:
    """Add ``start_time`` and ``end_time``, each null where its text is no valid ISO time."""
    source_columns = {
        "start_time": "trip_pickup_datetime",
        "end_time": "trip_dropoff_datetime",
    }
    return with_computed_once(
        raw,
        {name: parse_time(F.col(source)) for name, source in source_columns.items()},
    )


def clean_trips(raw: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, with parsed timestamps. Numeric filters are pushed down to the scan."""
    return with_parsed_times(raw).where(
        reduce(operator.and_, _get_cleaning_rules().values())
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean_trips` drops, unchanged, with the first failed rule as ``reason``."""
    validated = with_parsed_times(raw).select(
        *raw.columns, first_failed_rule(_get_cleaning_rules()).alias("reason")
    )
    return validated.where(F.col("reason").isNotNull())


def count_rule_violations(raw: DataFrame) -> DataFrame:
    """Count violations of each rule and clean rows per batch. A row counts towards every rule it violates."""
    rules = _get_cleaning_rules()
    violations = {
        reason: ~F.coalesce(condition, F.lit(False))
        for reason, condition in rules.items()
    }
    # Null coordinates have their own rule and must not be counted as zeros.
    violations["zero_coordinate"] = ~rules["zero_coordinate"]
    counts = (
        with_parsed_times(raw)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("raw_rows"),
            *(
                F.count_if(condition).alias(reason)
                for reason, condition in violations.items()
            ),
            F.count_if(reduce(operator.and_, rules.values())).alias("clean_rows"),
        )
    )
    return counts.withColumn("clean_share", F.col("clean_rows") / F.col("raw_rows"))


def filter_plausible_rows(raw: DataFrame) -> DataFrame:
    """Apply the relaxed rules for exploration, which allow invalid timestamps and zero drop-off coordinates."""
    rules = _get_cleaning_rules()
    return raw.where(
        rules["null_coordinate"]
        & (F.col("start_lat") != 0)
        & (F.col("start_lon") != 0)
        & rules["bad_passengers"]
        & rules["bad_distance"]
    )


def _get_cleaning_rules() -> dict[str, Column]:
    """Return the conditions a clean trip must satisfy, keyed by rejection reason, in order of precedence."""
    coordinates = [F.col(name) for name in COORDINATE_COLUMNS]
    return {
        "null_coordinate": reduce(
            operator.and_, (value.isNotNull() for value in coordinates)
        ),
        "zero_coordinate": reduce(operator.and_, (value != 0 for value in coordinates)),
        "bad_passengers": F.col("passenger_count") > 0,
        "bad_distance": is_positive(F.col("trip_distance")),
        "bad_time": F.col("start_time").isNotNull() & F.col("end_time").isNotNull(),
    }

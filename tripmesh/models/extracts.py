"""Validate text extracts of labeled trips, accepting or rejecting each extract as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.models.features import (
    LABELS,
    REQUIRED_COLUMNS,
    Target,
    parse_start_time,
    usable_trips,
)
from tripmesh.sources.scratch import materialise
from tripmesh.validation import require_columns


def extract_verdicts(extracts: DataFrame) -> DataFrame:
    """Count null and invalid start times per extract, and mark it as accepted only if none are invalid."""
    start_times_df = extracts.select(
        "extract_id", "start_time", _invalid_time(extracts).alias("invalid_text")
    )
    # Spark's hash aggregation does not support min over strings. Pre-aggregating leaves far fewer rows to sort.
    counts_df = start_times_df.groupBy("extract_id", "invalid_text").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("start_time").isNull()).alias("nulls"),
    )
    summary_df = counts_df.groupBy("extract_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("nulls").alias("null_times"),
        F.sum(
            F.when(F.col("invalid_text").isNotNull(), F.col("rows")).otherwise(0)
        ).alias("bad_times"),
        F.min("invalid_text").alias("first_bad_time"),
    )
    return summary_df.withColumn("accepted", F.col("bad_times") == 0)


def get_accepted_trips(extracts: DataFrame, target: Target) -> DataFrame:
    """Return the typed, usable rows of the extracts that :func:`extract_verdicts` accepts.

    The rejected ids are materialized first, so Spark knows their size and broadcasts them only if they are small.
    Otherwise it can split a huge extract with skew join optimization, which it skips when one side is an aggregation.
    """
    rejected_ids = materialise(
        extracts.where(_invalid_time(extracts).isNotNull())
        .select("extract_id")
        .distinct()
    )
    return usable_trips(extracts, target, check_times=False).join(
        rejected_ids, "extract_id", "left_anti"
    )


def _invalid_time(extracts: DataFrame) -> Column:
    """Return the raw start time if it cannot be parsed, otherwise null."""
    require_columns(extracts.columns, ("extract_id", *REQUIRED_COLUMNS, *LABELS))
    return F.when(
        parse_start_time(extracts).isNull(), F.col("start_time").cast("string")
    )

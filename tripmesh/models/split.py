"""Chronological train/validation/test splits, so that models are evaluated on trips later than their training data."""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.functions.times import epoch_day, start_of_day
from tripmesh.operators.columns import explode_cases
from tripmesh.operators.ordering import number_rows
from tripmesh.schemas import COORDINATE_COLUMNS

SPLIT_NAMES = ("train", "validation", "test")
MIN_SPLIT_ROWS = 100

# Approximate boundaries have a relative rank error of at most 1 / accuracy.
_BOUNDARY_ACCURACY = 10_000

_ROWS_PER_SORT_TASK = 20_000


class SplitBoundaries(NamedTuple):
    """The last row numbers of the train, validation and test splits."""

    train: int
    validation: int
    test: int


@dataclass(frozen=True)
class Fractions:
    """The fractions of rows assigned to the train and validation splits. The remainder goes to test."""

    train: float = 0.7
    validation: float = 0.15

    def __post_init__(self) -> None:
        if not (
            0 < self.train < 1
            and 0 < self.validation < 1
            and self.train + self.validation < 1
        ):
            raise ValueError(
                f"fractions must lie between 0 and 1 and sum to less than 1, not {self.train} and {self.validation}"
            )

    def cuts(self, n_rows: int) -> SplitBoundaries:
        """Return the split boundaries for ``n_rows`` rows, with at least one row in each split."""
        if n_rows < len(SPLIT_NAMES):
            raise ValueError(
                f"a split needs at least 3 usable rows, but there are {n_rows}"
            )
        train_end = max(1, min(math.floor(n_rows * self.train), n_rows - 2))
        validation_end = max(
            train_end + 1,
            min(math.floor(n_rows * (self.train + self.validation)), n_rows - 1),
        )
        return SplitBoundaries(train_end, validation_end, n_rows)


class SplitStats(NamedTuple):
    """Summary statistics for one split."""

    n_rows: int
    first_start: datetime
    last_start: datetime
    label_mean: float


def time_order(trips: DataFrame) -> list[Column]:
    """Return the sort keys: start time, then trip id, or coordinates and passenger count if there is no id column."""
    tiebreakers = (
        ["trip_id"]
        if "trip_id" in trips.columns
        else [*COORDINATE_COLUMNS, "passenger_count"]
    )
    return [F.col(name).asc_nulls_last() for name in ("start_time", *tiebreakers)]


def number_and_split(trips: DataFrame, fractions: Fractions = Fractions()) -> DataFrame:
    """Add ``row_no`` in :func:`time_order` and ``split_name``. Unlike :func:`split_by_time`, this sorts all rows."""
    numbered_df, n_rows = number_rows(
        trips, time_order(trips), _get_shuffle_partitions(trips)
    )
    boundaries = fractions.cuts(n_rows)
    return numbered_df.withColumn(
        "split_name",
        _split_name(F.col("row_no"), boundaries.train, boundaries.validation),
    )


def split_by_time(trips: DataFrame, fractions: Fractions = Fractions()) -> DataFrame:
    """Add the same ``split_name`` as :func:`number_and_split`, sorting only the days that contain a split boundary.

    Daily row counts locate the boundary days. Rows on all other days are assigned to a split by date
    alone and are never shuffled.
    """
    pickup_day = epoch_day(F.col("start_time"))
    daily_counts = dict(sorted(trips.groupBy(pickup_day).count().collect()))
    boundaries = fractions.cuts(sum(daily_counts.values()))
    days = list(daily_counts)
    cumulative_counts = list(accumulate(daily_counts.values()))
    train_day, validation_day = (
        days[bisect_left(cumulative_counts, row_no)]
        for row_no in (boundaries.train, boundaries.validation)
    )

    is_boundary_day = _starts_on_day(train_day) | _starts_on_day(validation_day)
    split_by_date = _split_name(
        F.col("start_time"), start_of_day(train_day), start_of_day(validation_day)
    )
    non_boundary_df = trips.where(~is_boundary_day).withColumn(
        "split_name", split_by_date
    )

    def rebase_row_no(row_no: int, boundary_day: int) -> int:
        return row_no - sum(
            count
            for day, count in daily_counts.items()
            if day < boundary_day and day != train_day
        )

    rows_to_sort = sum(
        daily_counts[boundary_day] for boundary_day in {train_day, validation_day}
    )
    n_partitions = min(
        math.ceil(rows_to_sort / _ROWS_PER_SORT_TASK), _get_shuffle_partitions(trips)
    )
    # A range sort reads its input twice. Repartition first so it rereads two days of shuffle output, not the whole table.
    boundary_df = number_rows(
        trips.where(is_boundary_day).repartition(n_partitions),
        time_order(trips),
        n_partitions,
    ).rows
    split_by_row_no = _split_name(
        F.col("row_no"),
        rebase_row_no(boundaries.train, train_day),
        rebase_row_no(boundaries.validation, validation_day),
    )
    return non_boundary_df.unionByName(
        boundary_df.withColumn("split_name", split_by_row_no).drop("row_no")
    )


def compute_split_stats(split_df: DataFrame, label: str) -> dict[str, SplitStats]:
    """Compute statistics for the three splits in one pass. Raise if they are not in chronological order."""
    start_micros = F.unix_micros("start_time")
    rows = (
        split_df.groupBy("split_name")
        .agg(F.count("*"), F.min(start_micros), F.max(start_micros), F.avg(label))
        .collect()
    )
    stats_by_name = {
        name: SplitStats(
            n_rows, _micros_to_datetime(first), _micros_to_datetime(last), mean
        )
        for name, n_rows, first, last, mean in rows
    }
    split_stats = {name: stats_by_name[name] for name in SPLIT_NAMES}
    for earlier, later in pairwise(SPLIT_NAMES):
        if split_stats[earlier].last_start > split_stats[later].first_start:
            raise ValueError(
                f"the splits are out of time order: {earlier} ends after {later} begins"
            )
    return split_stats


def estimate_split_boundaries(
    trips: DataFrame, by: str, fractions: Fractions = Fractions()
) -> DataFrame:
    """Estimate the train and validation end times per value of ``by``, in one scan using mergeable quantile sketches."""
    quantiles = {
        "train_end": fractions.train,
        "validation_end": fractions.train + fractions.validation,
    }
    quantiles_df = trips.groupBy(by).agg(
        F.count("*").alias("rows"),
        F.percentile_approx(
            "start_time", list(quantiles.values()), _BOUNDARY_ACCURACY
        ).alias("times"),
    )
    boundaries = [
        {
            "boundary": F.lit(name),
            "fraction": F.lit(quantile),
            "n_rows": F.col("rows"),
            "cut_time": F.col("times")[index],
        }
        for index, (name, quantile) in enumerate(quantiles.items())
    ]
    return quantiles_df.select(by, explode_cases(boundaries))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _micros_to_datetime(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Collecting timestamps directly would use the driver's time zone."""
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=epoch_micros)


def _starts_on_day(day: int) -> Column:
    return (F.col("start_time") >= start_of_day(day)) & (
        F.col("start_time") < start_of_day(day + 1)
    )


def _split_name(
    position: Column, train_end: Column | int, validation_end: Column | int
) -> Column:
    return (
        F.when(position <= train_end, "train")
        .when(position <= validation_end, "validation")
        .otherwise("test")
    )

"""Insert-only merge into Silver that stores each trip once, even with repeated or late-arriving duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.functions.times import epoch_day, start_of_day, year_and_month
from tripmesh.operators.cleaning import clean_trips
from tripmesh.operators.enrichment import distinct_trips, enrich
from tripmesh.schemas import MONTH_COLUMNS, TRIP_NATURAL_KEY
from tripmesh.sources.scratch import cached
from tripmesh.sources.silver import Month, SilverTable

# This many 64-bit hashes produce a broadcast table of about 60 MB.
MAX_BROADCAST_TRIPS = 1_000_000

_MAX_TIME_RANGES = 64


def insert_new_trips(silver: SilverTable, raw: DataFrame) -> None:
    """Idempotently append the clean trips that are not yet in Silver, without rewriting existing files."""
    with unseen_trips(silver, raw) as trips:
        silver.append(trips, gathered=True)


@contextmanager
def unseen_trips(
    silver: SilverTable, raw: DataFrame, max_broadcast_trips: int = MAX_BROADCAST_TRIPS
) -> Iterator[DataFrame]:
    """Yield deduplicated Silver rows for the clean trips not yet stored, keeping each trip's first batch id."""
    incoming = clean_trips(raw).select("batch_id", *TRIP_NATURAL_KEY)
    if silver.months():
        with cached(incoming):
            yield enrich(
                distinct_trips(
                    incoming,
                    _read_candidate_matches(silver, incoming, max_broadcast_trips),
                )
            )
    else:
        yield enrich(distinct_trips(incoming, silver.read_months([])))


def _read_candidate_matches(
    silver: SilverTable, incoming: DataFrame, max_broadcast_trips: int
) -> DataFrame:
    """Read a superset of the existing trips that match an incoming trip.

    Duplicates share a start time, so only the days in the load are read: months are selected by partition pruning,
    and days by file statistics. If the load has at most ``max_broadcast_trips`` rows, a broadcast semi join on its
    key hashes narrows the result further, so that the existing trips are not shuffled.
    """
    start_time = F.col("start_time")
    daily_counts = (
        incoming.withColumns(year_and_month(start_time))
        .groupBy(*MONTH_COLUMNS, epoch_day(start_time).alias("day"))
        .count()
        .collect()
    )
    months = {Month(row.pickup_year, row.pickup_month) for row in daily_counts}
    existing = silver.read_months(months).where(
        _build_start_day_filter(sorted(row.day for row in daily_counts))
    )
    if sum(row["count"] for row in daily_counts) > max_broadcast_trips:
        return existing
    key_hash = F.xxhash64(*TRIP_NATURAL_KEY).alias("short_hash")
    return existing.select("*", key_hash).join(
        F.broadcast(incoming.select(key_hash)), "short_hash", "left_semi"
    )


def _build_start_day_filter(days: list[int]) -> Column:
    """Build a pushdown predicate for the sorted ``days``. If there are too many ranges, the closest are merged."""
    if not days:
        return F.lit(False)
    gaps = [
        (day + 1, next_day) for day, next_day in pairwise(days) if next_day > day + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    ranges = zip(
        [days[0], *(end for _, end in widest_gaps)],
        [*(first for first, _ in widest_gaps), days[-1] + 1],
        strict=True,
    )
    start_time = F.col("start_time")
    return reduce(
        or_,
        (
            (start_time >= start_of_day(first)) & (start_time < start_of_day(end))
            for first, end in ranges
        ),
    )

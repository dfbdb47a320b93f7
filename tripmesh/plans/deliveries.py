"""Idempotent batch loading, with retries for transient failures and a quarantine for permanent ones."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.functions.numbers import exact_sum
from tripmesh.operators.enrichment import silver_rows
from tripmesh.operators.landing import transfer_status
from tripmesh.plans.lake import TripLake
from tripmesh.plans.retry import RetriesExhausted, RetryPolicy
from tripmesh.schemas import QUARANTINED_BATCHES
from tripmesh.sources.commits import CommittedTable
from tripmesh.sources.scratch import materialise

INCOMPLETE_TRANSFER_REASON = "no transfer arrived whole"

# Long enough to keep the error message while truncating the stack trace that follows it.
_MAX_ERROR_LENGTH = 500

_log = logging.getLogger(__name__)


class BatchRange(NamedTuple):
    """An inclusive range of batch ids."""

    first: int
    last: int

    def holds_row(self) -> Column:
        """Return a predicate matching rows whose ``batch_id`` is in the range."""
        return F.col("batch_id").between(self.first, self.last)


EMPTY_BATCH_RANGE = BatchRange(0, -1)


def compute_batch_ranges(df: DataFrame, max_ranges: int) -> list[BatchRange]:
    """Split the span of batch ids into at most ``max_ranges`` equal-width ranges, in ascending order."""
    min_id, max_id = df.agg(F.min("batch_id"), F.max("batch_id")).first()
    if min_id is None:
        return []
    width = (max_id - min_id) // max_ranges + 1
    return [
        BatchRange(start, min(start + width - 1, max_id))
        for start in range(min_id, max_id + 1, width)
    ]


def split_batches_in_two(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw rows into two DataFrames covering consecutive batch id ranges."""
    ranges = compute_batch_ranges(raw, 2)
    in_first_range = F.col("batch_id") <= ranges[0].last if ranges else F.lit(True)
    return raw.where(in_first_range), raw.where(
        ~in_first_range | F.col("batch_id").isNull()
    )


def load_delivered_batches(
    lake: TripLake, raw: DataFrame, delivered: DataFrame
) -> None:
    """Load the raw rows of the delivered batches, skipping batches that are already loaded."""
    lake.append_new_batches(raw, delivered)
    lake.merge_into_gold()


def summarise_loaded_batches(lake: TripLake) -> DataFrame:
    """Per loaded batch its ``silver_rows`` and ``total_fare``, for a lake that keeps batch ids."""
    batch_totals = (
        lake.silver.read()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("silver_rows"), exact_sum("fare_amt").alias("total_fare")
        )
    )
    return (
        lake.loaded_batches()
        .join(batch_totals, "batch_id", "left")
        .fillna({"silver_rows": 0})
    )


@dataclass(frozen=True)
class RetryingLoader:
    """Loads delivered batches in ascending id ranges, finishing each range before starting the next.

    ``fetch`` returns the raw rows of a batch range and is called again on every attempt. A range that fails permanently
    or exhausts its retries is bisected until the failing batches are isolated. If the source knows in advance which
    batches an attempt cannot reach, ``unreachable(batches, attempt)`` returns their ``batch_id`` and ``fault``;
    only those batches are then retried, and no bisection is needed.

    Failed batches and batches with no intact transfer are quarantined with their cause, with no limit on their number.
    Their raw rows stay in place, and each run retries them after the new batches. A failed batch is only quarantined if
    an empty load succeeds as a health check. Otherwise there is an outage: the job stops, and the next run catches up.
    """

    lake: TripLake
    fetch: Callable[[BatchRange], DataFrame]
    quarantine: CommittedTable
    policy: RetryPolicy = RetryPolicy()
    unreachable: Callable[[DataFrame, int], DataFrame] | None = None

    def load(self, files: DataFrame, intakes: int = 1) -> DataFrame:
        """Load the batches delivered by ``files`` and return each batch's transfers, load attempts and outcome."""
        previously_failed = (
            self.quarantine.read()
            .where(F.col("cause") != INCOMPLETE_TRANSFER_REASON)
            .select("batch_id")
            .distinct()
        )
        failure_flags = previously_failed.withColumn("failed_before", F.lit(True))
        status = materialise(
            transfer_status(files).join(failure_flags, "batch_id", "left").fillna(False)
        )
        has_intact_transfer = F.col("intact_transfers") > 0
        attempt_dfs = [_with_load_attempts(status.where(~has_intact_transfer), 0)]
        for priority_filter in (~F.col("failed_before"), F.col("failed_before")):
            batches = status.where(has_intact_transfer & priority_filter).select(
                "batch_id"
            )
            for batch_range in compute_batch_ranges(batches, intakes):
                attempt_dfs += self._settle(batches.where(batch_range.holds_row()))
        self._set_aside(
            status.where(~has_intact_transfer), F.lit(INCOMPLETE_TRANSFER_REASON)
        )

        loaded = self.lake.loaded_batches().withColumn("outcome", F.lit("loaded"))
        causes = (
            self.quarantine.read()
            .groupBy("batch_id")
            .agg(F.min("cause").alias("cause"))
        )
        return (
            status.drop("failed_before")
            .join(reduce(DataFrame.union, attempt_dfs), "batch_id")
            .join(loaded, "batch_id", "left")
            .join(causes, "batch_id", "left")
            .withColumn("cause", F.when(F.col("outcome").isNull(), F.col("cause")))
            .fillna({"outcome": "quarantined"})
        )

    def _settle(self, batches: DataFrame) -> Iterator[DataFrame]:
        """Load or quarantine the batches in one range, and yield their attempt counts."""
        if self.unreachable is None:
            yield from self._load_or_isolate(batches, 0)
            return
        for attempt in range(1, self.policy.attempts + 1):
            unreachable_batches = self.unreachable(batches, attempt)
            faults = materialise(
                unreachable_batches.groupBy("batch_id").agg(
                    F.min("fault").alias("fault")
                )
            )
            yield from self._load_or_isolate(
                batches.join(faults, "batch_id", "anti"), attempt - 1
            )
            batches = faults.select("batch_id")
            if batches.isEmpty():
                return
            if attempt < self.policy.attempts:
                self.policy.wait_after(attempt, "unreachable batches")
        self._load_nothing()
        self._set_aside(
            faults, F.concat("fault", F.lit(f" after {self.policy.attempts} attempts"))
        )
        yield _with_load_attempts(batches, self.policy.attempts)

    def _load_or_isolate(
        self, reachable_batches: DataFrame, prior_attempts: int
    ) -> Iterator[DataFrame]:
        queue = deque(compute_batch_ranges(reachable_batches, 1))
        while queue:
            batch_range = queue.popleft()
            batches = reachable_batches.where(batch_range.holds_row())
            try:
                attempts = self.policy.run(self._append, batch_range, batches)
            except Exception as exc:
                if batch_range.first < batch_range.last:
                    queue.extendleft(reversed(compute_batch_ranges(batches, 2)))
                    continue
                self._load_nothing()
                is_transient = isinstance(exc, RetriesExhausted)
                cause = (
                    str(exc)
                    if is_transient
                    else f"{type(exc).__name__}: {str(exc)[:_MAX_ERROR_LENGTH]}"
                )
                _log.error("quarantining batch %d: %s", batch_range.first, cause)
                self._set_aside(batches, F.lit(cause))
                attempts = self.policy.attempts if is_transient else 1
            self.policy.run(self.lake.merge_into_gold)
            yield _with_load_attempts(batches, prior_attempts + attempts)

    def _append(self, batch_range: BatchRange, batches: DataFrame) -> None:
        self.lake.append_new_batches(self.fetch(batch_range), batches)

    def _load_nothing(self) -> None:
        """Run an empty load as a health check. Fails if the source, the executors or Silver are down."""
        self.policy.run(
            lambda: self.lake.silver.append(
                silver_rows(self.fetch(EMPTY_BATCH_RANGE).limit(0)), gathered=True
            )
        )

    def _set_aside(self, batches: DataFrame, cause: Column) -> None:
        entries = batches.select("batch_id", cause.alias("cause"))
        self.quarantine.append(
            entries.join(self.quarantine.read(), list(QUARANTINED_BATCHES), "left_anti")
        )


def _with_load_attempts(batches: DataFrame, attempts: int) -> DataFrame:
    return batches.select("batch_id", F.lit(attempts).alias("load_attempts"))

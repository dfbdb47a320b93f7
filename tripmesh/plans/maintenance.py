"""Silver deduplication and compaction. Each month is one commit, so a failure cannot lose or duplicate trips."""

from __future__ import annotations

import math
from collections.abc import Iterable

from tripmesh.operators.enrichment import repartition_by_day
from tripmesh.plans.files import FILE_LEDGER
from tripmesh.session import run_concurrently
from tripmesh.sources.silver import Month, SilverTable

TARGET_FILE_BYTES = 128 << 20


def drop_replayed_rows(silver: SilverTable, month: Month) -> None:
    """Deduplicate one month partition by trip id, leaving other partitions untouched.

    This does not update Gold; use :meth:`tripmesh.plans.lake.TripLake.drop_replayed_rows` to correct both.
    """
    if files := silver.files(month):
        silver.replace(
            files,
            repartition_by_day(silver.read_files(files).dropDuplicates(["trip_id"])),
        )


def compact(
    silver: SilverTable,
    months: Iterable[Month] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact small files in the given months (all by default) into files of about ``target_bytes``.

    Each task reads several small files and writes one large file, without a shuffle. Files of at least half
    the target size are skipped, so cost scales with the data appended since the last run. The file ledger,
    which every load reads, is also compacted.
    """

    def compact_month(month: Month) -> None:
        small_files = {
            file: size
            for file, size in silver.files(month).items()
            if size < target_bytes / 2
        }
        if len(small_files) > 1:
            silver.rearrange(
                small_files,
                silver.read_files(small_files).coalesce(
                    math.ceil(sum(small_files.values()) / target_bytes)
                ),
            )

    run_concurrently(
        silver.spark, compact_month, silver.months() if months is None else months
    )
    silver.compact_ledger(FILE_LEDGER)

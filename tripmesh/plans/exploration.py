"""The exploration job: a full refresh of a wide trip table and a hotspot summary from raw files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tripmesh.operators.enrichment import repartition_by_day
from tripmesh.operators.exploration import (
    SAMPLE_FRACTION,
    SAMPLE_SEED,
    hotspots,
    deterministic_sample,
    parse_plausible_rows,
    build_wide_trips,
)
from tripmesh.schemas import GOLD, MONTH_COLUMNS
from tripmesh.sources.commits import has_commits
from tripmesh.sources.parquet import publish_parquet
from tripmesh.sources.paths import Location, StoragePath, escape_glob
from tripmesh.sources.raw import read_raw
from tripmesh.sources.silver import SilverTable
from tripmesh.sources.snapshots import SnapshotTable

PREVIEW_ROWS = 10

_log = logging.getLogger(__name__)


class ExplorationResult(NamedTuple):
    """Row counts and hotspot output of a refresh."""

    raw_rows: int
    sampled_rows: int
    hotspots: DataFrame
    preview: list[Row]


def refresh_sample(
    spark: SparkSession,
    raw_path: Location,
    trips_path: Location,
    hotspots_path: Location,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> ExplorationResult:
    """Overwrite both outputs from one deterministic sample. The summary is computed from the written sample."""
    _require_non_incremental_path(spark, hotspots_path)
    raw = read_raw(spark, raw_path)
    trips = refresh_wide_trips(deterministic_sample(raw, fraction, seed), trips_path)
    summary = publish_parquet(hotspots(trips), hotspots_path, overwrite=True)
    result = ExplorationResult(
        raw.count(), trips.count(), summary, summary.take(PREVIEW_ROWS)
    )
    _log.info(
        "sampled %d of %d raw rows; first hotspots: %s",
        result.sampled_rows,
        result.raw_rows,
        result.preview,
    )
    return result


def refresh_wide_trips(raw: DataFrame, path: Location) -> DataFrame:
    """Overwrite all partitions of the wide trip table with the plausible raw rows, and return the written table."""
    _require_non_incremental_path(raw.sparkSession, path)
    trips = build_wide_trips(
        repartition_by_day(parse_plausible_rows(raw), "pickup_datetime")
    )
    return publish_parquet(trips, path, overwrite=True, partition_by=MONTH_COLUMNS)


def refresh_hotspots(raw: DataFrame, path: Location) -> DataFrame:
    """Overwrite the hotspot summary directly from raw rows, without storing trips, and return the written table."""
    _require_non_incremental_path(raw.sparkSession, path)
    return publish_parquet(
        hotspots(build_wide_trips(parse_plausible_rows(raw))), path, overwrite=True
    )


def _require_non_incremental_path(spark: SparkSession, path: Location) -> None:
    """Raise if the path holds Silver or Gold, since exploration has a different schema and looser validation."""
    folder = StoragePath(spark, path)
    snapshot = SnapshotTable(spark, path, GOLD).current()
    has_data = snapshot.path is not None or SilverTable(spark, path).months()
    columns = (
        {name.lower() for name in spark.read.parquet(escape_glob(folder)).columns}
        if has_data
        else set()
    )
    if has_commits(folder) or snapshot.version > 0 or "start_geo_hash" in columns:
        raise ValueError(
            f"{path} belongs to the incremental load; give exploration a folder of its own"
        )

"""Factories for the scratch tables, catalogs and folders used by the queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmesh.plans.lake import TripLake
from tripmesh.schemas import Schema
from tripmesh.sources.catalog import TripCatalog
from tripmesh.sources.commits import CommittedTable
from tripmesh.sources.scratch import create_scratch_folder
from tripmesh.sources.silver import SilverTable
from tripmesh.streaming.intake import Watch


def create_lake(
    spark: SparkSession,
    totals_df: DataFrame | None = None,
    keep_batch: bool = False,
    catalog: TripCatalog | None = None,
) -> TripLake:
    """Create a lake with empty Silver and Gold tables, optionally seeding Gold from ``totals_df``."""
    folder = create_scratch_folder(spark, "lake")
    lake = TripLake(spark, folder / "silver", folder / "gold", keep_batch, catalog)
    if totals_df is not None:
        lake.adopt_totals(totals_df)
    return lake


def reopen_lake(lake: TripLake) -> TripLake:
    """Reopen the lake from its persisted state only, as a restarted job would."""
    return TripLake(
        lake.spark,
        lake.silver.path,
        lake.gold.path,
        "batch_id" in lake.silver.schema,
        lake.catalog,
    )


def create_silver_table(
    spark: SparkSession, trips_df: DataFrame | None = None, keep_batch: bool = False
) -> SilverTable:
    """Create a Silver table, optionally seeded with ``trips_df``."""
    silver = SilverTable(
        spark, create_scratch_folder(spark, "silver") / "trips", keep_batch
    )
    if trips_df is not None:
        silver.append(trips_df)
    return silver


def create_quarantine_table(spark: SparkSession, schema: Schema) -> CommittedTable:
    """Create an empty quarantine table for rejected records."""
    return CommittedTable(
        spark, create_scratch_folder(spark, "quarantine") / "rows", schema
    )


def create_catalog(spark: SparkSession) -> TripCatalog:
    """Create a catalog with a unique database name to avoid collisions between runs."""
    return TripCatalog(
        spark,
        f"trips_{uuid.uuid4().hex[:12]}",
        create_scratch_folder(spark, "database"),
    )


def create_watched_folder(spark: SparkSession) -> Watch:
    """Set up a streaming input folder with a new checkpoint location."""
    folder = create_scratch_folder(spark, "stream")
    return Watch(spark, folder / "incoming", folder / "checkpoint")

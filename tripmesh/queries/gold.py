"""Queries that build, merge and publish Gold, plus the dashboard views derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmesh.operators import dashboard
from tripmesh.operators.gold import (
    aggregate_by_cell_hour,
    merge_totals,
    compute_running_fares,
    build_gold,
    with_averages,
)
from tripmesh.queries.stores import create_catalog, create_lake
from tripmesh.sources.feed import read_feed, write_feed
from tripmesh.sources.scratch import create_scratch_folder
from tripmesh.sources.tables import read_table


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from all Silver trips and return the stored table."""
    lake = create_lake(spark)
    lake.rebuild_gold(read_table(spark, data_dir, "silver_trips"))
    return lake.gold.read()


def gold_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Silver trips into the existing Gold totals and label each row as inserted, updated or unchanged."""
    lake = create_lake(spark, read_table(spark, data_dir, "gold_state"))
    return lake.merge_backlog(read_table(spark, data_dir, "silver_trips"))


def gold_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold as an external table, merge in Silver trips, and read it back through the catalog."""
    catalog = create_catalog(spark)
    gold = create_lake(
        spark, read_table(spark, data_dir, "gold_state"), catalog=catalog
    ).gold
    incremental_totals = aggregate_by_cell_hour(
        read_table(spark, data_dir, "silver_trips")
    )
    gold.publish(
        with_averages(merge_totals(spark.table(catalog.gold_name), incremental_totals))
    )
    catalog.publish_gold(gold)
    return spark.table(catalog.gold_name)


def gold_replay_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the latest Silver month and return Gold, corrected without rescanning other months."""
    lake = create_lake(spark)
    lake.silver.append(read_table(spark, data_dir, "silver_trips"))
    lake.rebuild_gold()
    if months := lake.silver.months():
        lake.drop_replayed_rows(months[-1])
    return lake.gold.read()


def running_fare_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's trip-weighted and unweighted running average fare by hour of day."""
    return compute_running_fares(read_table(spark, data_dir, "silver_trips"))


def dashboard_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Gold with cell centres to the CSV feed and read it back."""
    feed_path = create_scratch_folder(spark, "dashboard") / "feed"
    write_feed(
        dashboard.build_dashboard_feed(_build_gold_view(spark, data_dir)), feed_path
    )
    return read_feed(spark, feed_path)


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs: total trips, total fare, the displayed sum of average fares, and the weighted average fare."""
    return dashboard.compute_kpi_totals(_build_gold_view(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by hour of day and flag the peak hour."""
    return dashboard.trips_by_hour(_build_gold_view(spark, data_dir))


def fare_vs_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average fare, trip count and distance per cell."""
    return dashboard.compute_cell_totals(_build_gold_view(spark, data_dir))


def geo_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pickup map marker per cell and hour within the fixed viewport."""
    return dashboard.map_marks(_build_gold_view(spark, data_dir))


def high_volume_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells in the top revenue decile whose average fare is below the overall average."""
    return dashboard.cheap_high_revenue_cells(_build_gold_view(spark, data_dir))


def densest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cells by pickup count, with their share of all trips."""
    return dashboard.busiest_cells(_build_gold_view(spark, data_dir))


def top_cells_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 cells by pickup count for each hour of day."""
    return dashboard.rank_cells_by_hour(_build_gold_view(spark, data_dir))


def _build_gold_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold as a view over Silver trips. Catalyst prunes aggregates and windows that a report does not use."""
    return build_gold(read_table(spark, data_dir, "silver_trips"))

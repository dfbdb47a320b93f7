"""Queries that publish, scan, repair and audit the Silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.functions.numbers import exact_sum
from tripmesh.operators import audits
from tripmesh.operators.demand import compute_daily_demand
from tripmesh.operators.enrichment import repartition_by_day, silver_rows
from tripmesh.plans.maintenance import compact, drop_replayed_rows
from tripmesh.queries.stores import create_catalog, create_silver_table
from tripmesh.schemas import MONTH_COLUMNS
from tripmesh.session import run_concurrently
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.parquet import read_back, write_parquet
from tripmesh.sources.scratch import create_scratch_folder
from tripmesh.sources.silver import Month, SilverTable, count_rows_per_month
from tripmesh.sources.tables import read_table

_APPENDS_BEFORE_COMPACTION = 10


def silver_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver as an external table and query it through the catalog for a monthly summary."""
    catalog = create_catalog(spark)
    catalog.publish_silver(
        create_silver_table(spark, read_table(spark, data_dir, "silver_trips"))
    )
    return (
        spark.table(catalog.silver_name)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            exact_sum("fare_amt").alias("total_fare"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.count("trip_pickup_datetime").alias("rows_with_pickup_text"),
        )
    )


def partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append trips bypassing the catalog, register the new partitions, and count rows per month before and after."""
    catalog = create_catalog(spark)
    silver = create_silver_table(spark, read_table(spark, data_dir, "silver_trips"))
    catalog.publish_silver(silver)
    before_df = _create_monthly_df(
        spark, count_rows_per_month(spark.table(catalog.silver_name)), "rows_before"
    )
    silver.append(silver_rows(read_table(spark, data_dir, "raw_trips")), gathered=True)
    catalog.register_new_months(silver)
    after_df = (
        spark.table(catalog.silver_name)
        .groupBy(*MONTH_COLUMNS)
        .agg(F.count("*").alias("rows_after"))
    )
    return after_df.join(before_df, list(MONTH_COLUMNS), "left").select(
        *MONTH_COLUMNS,
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        "rows_after",
        F.col("rows_before").isNull().alias("is_new"),
    )


def silver_month_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and fares for the latest three months, scanning only those partitions."""
    silver = create_silver_table(spark, read_table(spark, data_dir, "silver_trips"))
    return compute_daily_demand(silver.read_months(silver.months()[-3:]))


def silver_month_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the latest month's partition and count rows per month before and after."""
    silver = create_silver_table(spark, read_table(spark, data_dir, "silver_trips"))
    before_df = _create_monthly_df(
        spark, count_rows_per_month(silver.read()), "rows_before"
    )
    is_rewritten = F.lit(False)
    if latest_month := max(silver.months(), default=None):
        drop_replayed_rows(silver, latest_month)
        is_rewritten = (F.col("pickup_year") == latest_month.year) & (
            F.col("pickup_month") == latest_month.month
        )
    agg_exprs = (
        F.count("*").alias("rows_after"),
        exact_sum("fare_amt").alias("total_fare"),
    )
    after_df = silver.read().groupBy(*MONTH_COLUMNS).agg(*agg_exprs)
    return after_df.join(before_df, list(MONTH_COLUMNS)).select(
        *MONTH_COLUMNS,
        "rows_before",
        "rows_after",
        is_rewritten.alias("rewritten"),
        "total_fare",
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver in ten appends, compact it, and return monthly totals with file counts before and after."""
    trips_df = read_table(spark, data_dir, "silver_trips")
    silver = create_silver_table(spark)
    shard_id = F.pmod(F.hash("start_time"), F.lit(_APPENDS_BEFORE_COMPACTION))
    shards_path = create_scratch_folder(spark, "shares")
    write_parquet(
        repartition_by_day(trips_df).withColumn("share", shard_id),
        shards_path,
        ["share", *MONTH_COLUMNS],
    )
    shard_dfs = [
        read_back(trips_df, shards_path / entry.name)
        for entry in shards_path.entries()
        if entry.is_folder
    ]
    run_concurrently(
        spark, lambda shard_df: silver.append(shard_df, gathered=True), shard_dfs
    )
    files_before_df = _count_files_per_month(silver, "files_before")
    compact(silver)
    totals_df = (
        silver.read()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("trip_id").alias("distinct_trips"),
            exact_sum("fare_amt").alias("total_fare"),
        )
    )
    return totals_df.join(files_before_df, list(MONTH_COLUMNS)).join(
        _count_files_per_month(silver, "files_after"), list(MONTH_COLUMNS)
    )


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-hours with duplicates from replayed loads, along with their excess trips and fares."""
    return audits.summarise_duplicate_trips(read_table(spark, data_dir, "silver_trips"))


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts and approximate distinct counts of trips, pickup cells and routes."""
    return audits.estimate_monthly_distinct_counts(
        read_table(spark, data_dir, "silver_trips")
    )


def suspect_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver trips that fail each plausibility check, per month."""
    return audits.count_suspect_trips(read_table(spark, data_dir, "silver_trips"))


def _count_files_per_month(silver: SilverTable, output_col: str) -> DataFrame:
    return _create_monthly_df(
        silver.spark,
        {month: len(silver.files(month)) for month in silver.months()},
        output_col,
    )


def _create_monthly_df(
    spark: SparkSession, monthly_counts: dict[Month, int], output_col: str
) -> DataFrame:
    """Snapshot monthly counts as a DataFrame that is unaffected by later changes to the table."""
    schema = {**dict.fromkeys(MONTH_COLUMNS, "int"), output_col: "bigint"}
    return create_local_df(
        spark, schema, ((*month, count) for month, count in monthly_counts.items())
    )

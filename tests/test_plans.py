"""Test the physical plan properties that determine job performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.rows import column, get_physical_plan
from tripmesh.functions.times import parse_time
from tripmesh.models.extracts import get_accepted_trips
from tripmesh.models.features import FARE
from tripmesh.models.holdout import Holdout
from tripmesh.operators.enrichment import repartition_by_day, silver_rows
from tripmesh.operators.gold import merge_totals, with_averages
from tripmesh.queries import demand, gold, loads, model_inputs, scoring, silver, trips
from tripmesh.sources.tables import read_table


def get_plan_operators(df):
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scan_details(df, field_name):
    return re.findall(rf"^{field_name}: (.*)", get_physical_plan(df), re.MULTILINE)


def test_build_silver_pushes_down_filters_and_shuffles_once_without_python_udfs(
    spark, small_data
):
    silver_df = silver_rows(read_table(spark, small_data, "raw_trips"))
    assert set(get_plan_operators(silver_df)) == {
        "Scan",
        "Filter",
        "Project",
        "Generate",
        "Exchange",
        "AdaptiveSparkPlan",
    }
    assert get_plan_operators(silver_df).count("Exchange") == 1
    assert (
        "GreaterThan(passenger_count,0)"
        in get_scan_details(silver_df, "PushedFilters")[0]
    )
    assert "tip_amt" not in get_scan_details(silver_df, "ReadSchema")[0]


def test_gold_merge_shuffles_once(spark, small_data):
    gold_df = read_table(spark, small_data, "gold_state")
    operators = get_plan_operators(with_averages(merge_totals(gold_df, gold_df)))
    assert (operators.count("Exchange"), operators.count("Window")) == (1, 1)


@pytest.mark.parametrize(
    "query", [trips.trip_times, trips.trip_haversine, model_inputs.training_features]
)
def test_row_level_queries_do_not_shuffle(spark, small_data, query):
    assert "Exchange" not in get_plan_operators(query(spark, small_data))


@pytest.mark.parametrize(
    "query",
    [
        demand.airport_trips,
        demand.approx_cell_fare_quantiles,
        demand.cell_flows,
        demand.parent_cell_rollup,
        gold.geo_map,
        gold.running_fare_comparison,
        loads.batch_cell_hour_sums,
        model_inputs.approx_split_boundaries,
        model_inputs.extract_input_guard,
        scoring.median_absolute_error,
        silver.double_count_audit,
        trips.point_cells,
    ],
)
def test_reports_scan_once_and_aggregate_before_every_shuffle(spark, small_data, query):
    operators = [
        op for op in get_plan_operators(query(spark, small_data)) if op != "Project"
    ]
    assert operators.count("Scan") == 1
    assert all(
        operators[index - 1].endswith("Aggregate")
        for index, op in enumerate(operators)
        if op == "Exchange"
    )


def test_trip_sample_scans_once_and_aggregates_duplicates_before_shuffle(
    spark, small_data
):
    operators = get_plan_operators(trips.trip_sample(spark, small_data))
    assert (operators.count("Scan"), operators[operators.index("Exchange") - 1]) == (
        1,
        "HashAggregate",
    )


def test_busiest_hours_prunes_unused_columns(spark, small_data):
    chart_df = gold.busiest_hours(spark, small_data)
    assert get_scan_details(chart_df, "ReadSchema") == [
        "struct<start_time:timestamp,start_geo_hash:string>"
    ]
    assert "Window" not in get_plan_operators(chart_df)


def test_rankings_scan_once_and_apply_top_k_per_partition(spark, small_data):
    overall_ops, hourly_ops = (
        get_plan_operators(query(spark, small_data))
        for query in (gold.densest_cells, gold.top_cells_per_hour)
    )
    assert (overall_ops.count("Scan"), overall_ops.count("TakeOrderedAndProject")) == (
        1,
        1,
    )
    assert (hourly_ops.count("Scan"), hourly_ops.count("WindowGroupLimit")) == (1, 2)


def test_holdout_split_pushes_down_time_range_without_shuffle(spark, small_data):
    test_df = Holdout.of(read_table(spark, small_data, "silver_trips"), FARE).featured(
        "test"
    )
    assert not {"Exchange", "Sort", "Window"} & set(get_plan_operators(test_df))
    assert all(
        "LessThanOrEqual(start_time" in filters
        for filters in get_scan_details(test_df, "PushedFilters")
    )


@pytest.mark.parametrize(("input_partitions", "distinct_trips"), [(1, 64_000), (32, 1)])
def test_repartition_by_day_spreads_skewed_days_and_duplicate_trips(
    spark, set_conf, input_partitions, distinct_trips
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    start_time = F.timestamp_millis(F.col("id") % distinct_trips).alias("start_time")
    repartitioned_df = repartition_by_day(
        spark.range(0, 64_000, numPartitions=input_partitions).select(start_time)
    )
    assert (
        max(Counter(column(repartitioned_df, F.spark_partition_id())).values())
        < 64_000 * 0.4
    )


def test_uses_skew_join_when_rejected_extracts_cannot_be_broadcast(
    spark, set_conf, medium_data
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    is_invalid = (
        F.col("start_time").isNotNull() & parse_time(F.col("start_time")).isNull()
    )
    extracts_df = read_table(spark, medium_data, "trip_extracts").withColumn(
        "extract_id", is_invalid.cast("bigint")
    )
    accepted_df = get_accepted_trips(extracts_df.repartition(8), FARE)
    assert accepted_df.collect()
    assert "skew=true" in get_physical_plan(accepted_df)

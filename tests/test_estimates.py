"""Test that approximate aggregations and samples stay within their error bounds."""

import math
from collections import Counter

import pytest

from tests.comparison import assert_approx_quantile, assert_same_result, connect
from tests.rows import list_data_files, raw_row, make_raw_df, records, collect_tuples
from tripmesh.operators.cleaning import filter_plausible_rows
from tripmesh.operators.exploration import deterministic_sample
from tripmesh.plans.exploration import (
    refresh_hotspots,
    refresh_sample,
    refresh_wide_trips,
)
from tripmesh.queries import demand, model_inputs, scoring, silver, trips
from tripmesh.queries.common_sql import build_query
from tripmesh.queries.model_inputs_sql import LABELLED_CTES
from tripmesh.queries.trips_sql import HOTSPOTS
from tripmesh.schemas import MONTH_COLUMNS, RAW_TRIPS
from tripmesh.sources.tables import read_table, get_table_path


def test_fare_quantiles(spark, awkward_data, awkward_database):
    sql = "SELECT start_geo_hash, list(fare_amt) FROM silver_trips WHERE fare_amt >= 0 GROUP BY ALL"
    fares = {
        cell: amounts
        for cell, amounts in awkward_database.sql(sql).fetchall()
        if cell is not None
    }
    estimates = collect_tuples(demand.approx_cell_fare_quantiles(spark, awkward_data))
    assert [row[:2] for row in estimates] == sorted(
        (cell, len(amounts)) for cell, amounts in fares.items()
    )
    for cell, _, median, p90 in estimates:
        assert median <= p90
        assert_approx_quantile(median, fares[cell], 0.5, 0.01)
        assert_approx_quantile(p90, fares[cell], 0.9, 0.01)


def test_monthly_distinct_counts(spark, awkward_data, awkward_database):
    exact = awkward_database.sql("""
        SELECT pickup_year, pickup_month, count(*), count(DISTINCT trip_id), count(DISTINCT start_geo_hash),
               count(DISTINCT start_geo_hash || '>' || end_geo_hash)
        FROM silver_trips GROUP BY ALL ORDER BY ALL
        """).fetchall()
    for estimate, expected in zip(
        collect_tuples(silver.approx_monthly_distincts(spark, awkward_data)),
        exact,
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)


def test_split_boundaries(spark, awkward_data, awkward_database):
    sql = build_query(
        LABELLED_CTES,
        "SELECT target_alias, list(start_time) FROM labelled GROUP BY ALL",
    )
    start_times = dict(awkward_database.sql(sql).fetchall())
    estimates = collect_tuples(
        model_inputs.approx_split_boundaries(spark, awkward_data)
    )
    assert [row[:4] for row in estimates] == [
        (target, boundary, fraction, len(start_times[target]))
        for target in ("duration", "fare")
        for boundary, fraction in (("train_end", 0.7), ("validation_end", 0.85))
    ]
    for target, _, fraction, _, cut_time in estimates:
        assert_approx_quantile(
            cut_time.replace(tzinfo=None), start_times[target], fraction, 0.001
        )


def test_median_errors(spark, awkward_data, awkward_database):
    runs = awkward_database.sql("""
        SELECT run_id, target_alias, count(miss), list(miss) FILTER (miss IS NOT NULL)
        FROM (SELECT *, abs(prediction - label_value) AS miss FROM scored_trips) GROUP BY ALL ORDER BY 1, 2
        """).fetchall()
    for estimate, run in zip(
        collect_tuples(scoring.median_absolute_error(spark, awkward_data)),
        runs,
        strict=True,
    ):
        assert estimate[:3] == run[:3]
        if run[3]:
            assert_approx_quantile(estimate[3], run[3], 0.5, 0.01)
        else:
            assert estimate[3] is None


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_samples_about_five_percent_of_each_batch(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sample_df = trips.trip_sample(spark, data_dir)
    valid_counts = Counter(
        collect_tuples(
            filter_plausible_rows(read_table(spark, data_dir, "raw_trips")),
            *sample_df.columns
        )
    )
    sampled_counts = Counter(collect_tuples(sample_df))
    assert sampled_counts <= valid_counts
    assert sampled_counts.total() == pytest.approx(
        0.05 * valid_counts.total(), abs=math.sqrt(valid_counts.total()) + 2
    )
    sampled_per_batch = Counter(row[0] for row in sampled_counts.elements())
    for batch_id, size in Counter(row[0] for row in valid_counts.elements()).items():
        assert sampled_per_batch[batch_id] == pytest.approx(
            0.05 * size, abs=1.5 * math.sqrt(size) + 5
        )


def test_samples_five_percent_of_duplicate_rows(spark, tmp_path):
    duplicates_df = (
        make_raw_df(spark, raw_row())
        .selectExpr("*", "explode(sequence(1, 10000)) AS copy")
        .drop("copy")
    )
    duplicates_df.repartition(3).write.parquet(str(tmp_path / "raw"))
    report = refresh_sample(
        spark, tmp_path / "raw", tmp_path / "trips", tmp_path / "hotspots"
    )
    assert collect_tuples(report.hotspots, "total_trips") == [(500,)]


def test_sample_depends_on_seed_but_not_partitioning(spark, small_data):
    raw_df = read_table(spark, small_data, "raw_trips")
    assert collect_tuples(deterministic_sample(raw_df)) == collect_tuples(
        deterministic_sample(raw_df.repartition(5).checkpoint())
    )
    assert collect_tuples(deterministic_sample(raw_df)) != collect_tuples(
        deterministic_sample(raw_df, seed=43)
    )
    assert deterministic_sample(raw_df, fraction=1).count() == raw_df.count()
    with pytest.raises(ValueError, match="fraction"):
        deterministic_sample(raw_df, fraction=0)


def test_sampled_hotspots_aggregate_sampled_trips(spark, small_data, tmp_path):
    report = refresh_sample(
        spark,
        get_table_path(small_data, "raw_trips"),
        tmp_path / "trips",
        tmp_path / "hotspots",
    )
    stored_df = spark.read.parquet(str(tmp_path / "trips"))
    assert report.raw_rows == read_table(spark, small_data, "raw_trips").count()
    assert (report.sampled_rows, len(report.preview)) == (stored_df.count(), 10)

    stored_df.select(*RAW_TRIPS).write.parquet(str(tmp_path / "raw_trips.parquet"))
    with connect(tmp_path) as database:
        assert_same_result(report.hotspots, database, HOTSPOTS)
        assert_same_result(
            trips.sampled_hotspot_refresh(spark, small_data), database, HOTSPOTS
        )


def test_refresh_removes_stale_month_partitions(spark, tmp_path):
    refresh_wide_trips(make_raw_df(spark, raw_row()), tmp_path / "trips")
    (trip,) = records(
        refresh_wide_trips(
            make_raw_df(spark, raw_row(trip_pickup_datetime="")), tmp_path / "trips"
        )
    )
    assert (trip["pickup_month"], trip["is_weekend"]) == (None, 0)
    assert len(list_data_files(tmp_path / "trips")) == 1


def test_exploration_does_not_overwrite_incremental_tables(spark, lake):
    raw_df = make_raw_df(spark, raw_row())
    lake.load(raw_df, "first")
    with pytest.raises(ValueError, match="incremental load"):
        refresh_wide_trips(raw_df, lake.silver.path)
    with pytest.raises(ValueError, match="incremental load"):
        refresh_hotspots(raw_df, lake.gold.path)


def test_exploration_detects_externally_written_incremental_tables(
    spark, small_data, tmp_path
):
    read_table(spark, small_data, "gold_state").write.parquet(str(tmp_path / "gold"))
    read_table(spark, small_data, "silver_trips").write.partitionBy(
        *MONTH_COLUMNS
    ).parquet(str(tmp_path / "silver"))
    for layer in ("gold", "silver"):
        with pytest.raises(ValueError, match="incremental load"):
            refresh_hotspots(make_raw_df(spark, raw_row()), tmp_path / layer)

"""Test Gold aggregations and dashboard views on inputs small enough to verify by hand."""

from functools import reduce

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    AIRPORT,
    HARLEM,
    MIDTOWN,
    silver_row,
    make_silver_df,
    collect_tuples,
)
from tripmesh.operators import dashboard, gold
from tripmesh.schemas import GOLD_TOTALS
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.tables import read_table


def trips_with_fares(spark, fares_by_hour):
    rows = (
        silver_row(f"2023-03-03 {hour:02}:30", fare_amt=fare)
        for hour, fares in fares_by_hour
        for fare in fares
    )
    return make_silver_df(spark, *rows)


def summary(spark, *cell_hour_totals):
    return gold.with_averages(
        create_local_df(
            spark, GOLD_TOTALS, [(*row, 1.0, 1.0) for row in cell_hour_totals]
        )
    )


def test_null_fare_trips_count_in_average_denominators(spark):
    trips_df = trips_with_fares(spark, [(1, [None]), (2, [5.35, None]), (5, [None])])
    assert collect_tuples(
        gold.build_gold(trips_df),
        "pickup_hour",
        "total_fare",
        "avg_fare",
        "running_avg_fare",
    ) == [
        (1, None, None, None),
        (2, 5.35, 2.68, 1.78),
        (5, None, None, 1.34),
    ]


def test_weighted_and_unweighted_running_fares_differ(spark):
    fares_df = gold.compute_running_fares(
        trips_with_fares(spark, [(1, [10.0]), (2, [20.0] * 9)])
    )
    assert collect_tuples(
        fares_df, "weighted_running_fare", "unweighted_running_fare"
    ) == [(10.0, 10.0), (19.0, 15.0)]


def test_merged_partial_aggregates_equal_full_aggregate(spark, awkward_data):
    trips_df = read_table(spark, awkward_data, "silver_trips")
    partial_totals = [
        gold.aggregate_by_cell_hour(trips_df.where(F.quarter("start_time") == quarter))
        for quarter in (3, 1, 4, 2)
    ]
    assert collect_tuples(reduce(gold.merge_totals, partial_totals)) == collect_tuples(
        gold.aggregate_by_cell_hour(trips_df)
    )


def test_ties_break_by_earliest_hour_and_lowest_cell_id(spark):
    tied_df = summary(
        spark,
        (MIDTOWN, 9, 2, 1.0),
        (MIDTOWN, 4, 2, 1.0),
        (HARLEM, 9, 2, 1.0),
        (HARLEM, 4, 2, 1.0),
    )
    assert collect_tuples(dashboard.trips_by_hour(tied_df)) == [
        (4, 4, 0.5, True),
        (9, 4, 0.5, False),
    ]
    assert collect_tuples(gold.compute_cell_peaks(tied_df), "peak_hour") == [(4,), (4,)]
    assert collect_tuples(dashboard.busiest_cells(tied_df, top=1)) == [
        (1, HARLEM, 4, 0.5, 0.5)
    ]
    assert (
        collect_tuples(
            dashboard.rank_cells_by_hour(tied_df, top=1), "start_geo_hash", "hour_share"
        )
        == [(HARLEM, 0.5)] * 2
    )


def test_cheap_high_revenue_cells_excludes_high_fare_cells(spark):
    cells_df = summary(
        spark,
        (MIDTOWN, 1, 100, 500.0),
        (AIRPORT, 1, 10, 600.0),
        (HARLEM, 1, 9, 10.0),
        ("x", 1, 1, None),
    )
    assert collect_tuples(dashboard.cheap_high_revenue_cells(cells_df, 0.25)) == [
        (MIDTOWN, 100, 500.0, 5.0, 255.0, 9.25)
    ]


def test_map_shows_only_cells_within_viewport(spark):
    berlin = "881f1d4887fffff"
    marks_df = dashboard.map_marks(
        summary(
            spark, (MIDTOWN, 1, 1, 1.0), (berlin, 1, 1, 1.0), ("no cell", 1, 1, 1.0)
        )
    )
    assert collect_tuples(marks_df, "start_geo_hash") == [(MIDTOWN,)]


def test_empty_gold_returns_kpi_totals_row(spark):
    assert collect_tuples(dashboard.compute_kpi_totals(summary(spark))) == [
        (0, None, None, None)
    ]
    assert collect_tuples(
        dashboard.build_tiles(summary(spark)), "tile", "total_fare"
    ) == [("total", None)]


@pytest.mark.parametrize(
    "report",
    [
        dashboard.trips_by_hour,
        dashboard.busiest_cells,
        dashboard.cheap_high_revenue_cells,
        dashboard.map_marks,
    ],
)
def test_empty_gold_returns_no_chart_rows(spark, report):
    assert report(summary(spark)).count() == 0

"""Test cell outlines and hotspot zones against reference geometry for the stored cells, including a pentagon."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.rows import MIDTOWN, records, silver_row, make_silver_df, collect_tuples
from tripmesh.operators import zones
from tripmesh.operators.cells import with_cell, with_neighbour_cells
from tripmesh.queries import demand
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.tables import read_table

PENTAGON = "8808000001fffff"


def rings(outlines_df):
    vertices_by_cell = defaultdict(list)
    for cell, vertex_number, lat, lon in collect_tuples(outlines_df):
        vertices_by_cell[cell].append((lat, lon))
        assert vertex_number == len(vertices_by_cell[cell])
    return vertices_by_cell


@pytest.fixture(scope="module")
def trips(spark, awkward_data):
    neighbours_df = with_neighbour_cells(
        create_local_df(spark, {"cell": "string"}, [(PENTAGON,)]), "cell", "next"
    )
    cells = [PENTAGON, *(cell for (cell,) in collect_tuples(neighbours_df, "next"))]
    silver_df = read_table(spark, awkward_data, "silver_trips")
    extra_trips_df = make_silver_df(
        spark, *[silver_row(start_geo_hash=cell) for cell in cells] * 9
    )
    return silver_df.union(extra_trips_df.select(*silver_df.columns))


def test_outlines_run_counter_clockwise_from_north_and_match_cell_boundary(
    spark, trips
):
    outlines = rings(zones.compute_cell_outlines(trips))
    test_points = []
    assert (len(outlines[PENTAGON]), len(outlines[MIDTOWN])) == (5, 6)
    assert not {"", MIDTOWN.upper(), "8808000003fffff"} & outlines.keys()
    for cell, ring in outlines.items():
        centre = np.mean(ring, axis=0)
        lat, lon = offsets = (ring - centre).T
        assert (
            lat.argmax() == 0
            and (lon * np.roll(lat, -1) > lat * np.roll(lon, -1)).all()
        )
        test_points += [
            (cell, scale, *point)
            for scale in (0.99, 1.01)
            for point in centre + scale * offsets.T
        ]
    points_df = create_local_df(
        spark,
        {"cell": "string", "share": "double", "lat": "double", "lon": "double"},
        test_points,
    )
    assert all(
        (row["found"] == row["cell"]) == (row["share"] < 1)
        for row in records(with_cell(points_df, "lat", "lon", "found"))
    )


def test_zones_are_connected_components_of_hotspot_cells(trips):
    vertices = {
        cell: set(map(tuple, np.round(ring, 6)))
        for cell, ring in rings(zones.compute_cell_outlines(trips)).items()
    }
    pickups_by_hour, expected = defaultdict(list), []
    for start_time, cell, fare in collect_tuples(
        trips, "start_time", "start_geo_hash", "fare_amt"
    ):
        pickups_by_hour[start_time.hour] += [(cell, fare)] if cell in vertices else []
    for hour, pickups in pickups_by_hour.items():
        trip_counts = Counter(cell for cell, _ in pickups)
        hotspots = {
            cell
            for cell, n in trip_counts.items()
            if n * len(trip_counts) > len(pickups)
        }
        while hotspots:
            zone = {hotspots.pop()}
            while adjacent := {
                cell
                for cell in hotspots
                if any(vertices[cell] & vertices[other] for other in zone)
            }:
                zone, hotspots = zone | adjacent, hotspots - adjacent
            fares = [
                fare for cell, fare in pickups if cell in zone and fare is not None
            ]
            totals = (
                min(zone),
                len(zone),
                sum(map(trip_counts.get, zone)),
                pytest.approx(sum(fares)) if fares else None,
            )
            expected += [(hour, cell, trip_counts[cell], *totals) for cell in zone]
    assert collect_tuples(zones.find_hotspot_zones(trips)) == sorted(expected)
    assert (8, PENTAGON, 9, PENTAGON, 6, 54, 540.0) in expected


def test_long_chain_of_hotspot_cells_forms_one_zone(spark):
    line_df = spark.range(1500).selectExpr("40.0D + id / 1000 AS lat", "-75D AS lon")
    cells = [
        cell
        for (cell,) in collect_tuples(
            with_cell(line_df, "lat", "lon", "cell").select("cell").distinct()
        )
    ]
    trips_df = make_silver_df(
        spark, silver_row(), *[silver_row(start_geo_hash=cell) for cell in cells] * 2
    )
    assert len(cells) > 150
    assert set(
        collect_tuples(zones.find_hotspot_zones(trips_df), "zone_id", "zone_cells")
    ) == {(cells[0], len(cells))}


def test_empty_input_returns_no_rows_and_queries_have_expected_schema(
    spark, small_data
):
    assert (
        collect_tuples(zones.compute_cell_outlines(make_silver_df(spark)))
        == collect_tuples(zones.find_hotspot_zones(make_silver_df(spark)))
        == []
    )
    assert [dtype for _, dtype in demand.cell_outlines(spark, small_data).dtypes] == [
        "string",
        "int",
        "double",
        "double",
    ]
    first_columns = demand.hotspot_zones(spark, small_data).columns[:4]
    assert first_columns == ["pickup_hour", "start_geo_hash", "cell_trips", "zone_id"]

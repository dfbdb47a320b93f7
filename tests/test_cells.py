"""Tests for H3 indexing against IDs from the H3 documentation, previously stored IDs, and grid invariants."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import MIDTOWN, column, collect_tuples
from tripmesh.functions import cell_ids
from tripmesh.functions.cell_grid import PENTAGON_HOME_FACES, face_frames
from tripmesh.functions.geo import haversine_distance
from tripmesh.operators.cells import (
    with_cell,
    with_cell_centre,
    with_cell_corners,
    with_neighbour_cells,
)
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.tables import read_table

REFERENCE_CELLS = [
    (0.0, 0.0, "8075fffffffffff"),
    (45.0, 40.0, "822d57fffffffff"),
    (37.3615593, -122.0553238, "87283472bffffff"),
    (52.516262, 13.377704, "881f1d4887fffff"),
    (0.0, 0.0, "88754e6499fffff"),
    (90.0, 0.0, "880326233bfffff"),
    (-90.0, 0.0, "88f29380e1fffff"),
    (37.769377, -122.388903, "89283082e73ffff"),
    (40.689167, -74.044444, "8a2a1072b59ffff"),
    (37.8199, -122.4783, "8d283087022a93f"),
    (90.0, 0.0, "8f0326233ab0399"),
]


def make_points_df(spark, points):
    return create_local_df(spark, {"lat": "double", "lon": "double"}, points)


def make_cells_df(spark, ids):
    return create_local_df(spark, {"cell": "string"}, ([cell] for cell in ids))


def with_cell_of_centre(df, resolution):
    centres_df = with_cell_centre(df, "cell", "centre_lat", "centre_lon")
    return with_cell(centres_df, "centre_lat", "centre_lon", "again", resolution)


def assert_points_lie_in_their_cells(points_df):
    """Assert that each point is within 620 m of its resolution 8 cell centre, which maps back to the same cell."""
    indexed_df = with_cell_of_centre(with_cell(points_df, "lat", "lon", "cell"), 8)
    distance_m = haversine_distance(
        *map(F.col, ("lat", "lon", "centre_lat", "centre_lon")), 6_371_007
    )
    mismatch_count, max_distance_m = indexed_df.agg(
        F.count_if(~F.col("cell").eqNullSafe(F.col("again"))), F.max(distance_m)
    ).first()
    assert mismatch_count == 0
    assert max_distance_m < 620


@pytest.mark.parametrize(("lat", "lon", "cell"), REFERENCE_CELLS)
def test_cell_ids_match_h3_reference(spark, lat, lon, cell):
    assert column(
        with_cell(
            make_points_df(spark, [(lat, lon)]), "lat", "lon", "cell", int(cell[1], 16)
        ),
        "cell",
    ) == [cell]


def test_cell_centre_matches_h3_reference(spark):
    centre = with_cell_centre(
        make_cells_df(spark, ["85283473fffffff"]), "cell", "lat", "lon"
    ).first()
    assert (centre.lat, centre.lon) == pytest.approx(
        (37.34579337536848, -121.97637597255124), abs=1e-11
    )


@pytest.mark.parametrize("end", ["start", "end"])
def test_cell_ids_match_stored_silver_ids(spark, medium_data, end):
    trips_df = with_cell(
        read_table(spark, medium_data, "silver_trips"),
        f"{end}_lat",
        f"{end}_lon",
        "cell",
    )
    assert column(trips_df, "cell") == column(trips_df, f"{end}_geo_hash")


def test_indexes_random_points_worldwide(spark):
    rng = np.random.default_rng(3)
    lats = np.degrees(np.arcsin(rng.uniform(-1, 1, 50_000)))
    lons = rng.uniform(-180, 180, 50_000)
    assert_points_lie_in_their_cells(
        make_points_df(spark, zip(lats, lons, strict=True)).repartition(8)
    )


def test_indexes_points_near_pentagons(spark):
    pentagons = [
        f"{cell_ids.fixed_bits(0) | base << cell_ids.BASE_CELL_SHIFT:x}"
        for base in PENTAGON_HOME_FACES
    ]
    centres = collect_tuples(
        with_cell_centre(make_cells_df(spark, pentagons), "cell", "lat", "lon"),
        "lat",
        "lon",
    )
    points = np.repeat(centres, 1000, axis=0) + np.random.default_rng(4).normal(
        0, 0.02, (12_000, 2)
    )
    assert_points_lie_in_their_cells(
        make_points_df(spark, points.tolist()).repartition(8)
    )


def test_indexes_points_on_both_sides_of_icosahedron_edges(spark):
    normals = face_frames()[0]
    rng = np.random.default_rng(5)
    normals_a, normals_b = (
        np.repeat(normals[faces], 500, axis=0)
        for faces in np.nonzero(np.triu(normals @ normals.T > 0.7, 1))
    )
    assert len(normals_a) == 30 * 500
    along_edge = rng.uniform(-1.73, 1.73, (len(normals_a), 1))
    across_edge = rng.normal(0, 3e-4, (len(normals_a), 1))
    x, y, z = (
        normals_a
        + normals_b
        + along_edge * np.cross(normals_a, normals_b)
        + across_edge * (normals_a - normals_b)
    ).T
    points = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]).T
    assert_points_lie_in_their_cells(
        make_points_df(spark, points.tolist()).repartition(8)
    )


def all_cells(spark, resolution):
    index_bits = F.shiftleft("id", 3 * (cell_ids.MAX_RESOLUTION - resolution))
    hex_id = F.lower(F.hex(index_bits.bitwiseOR(cell_ids.fixed_bits(resolution))))
    return (
        spark.range(128 * 8**resolution)
        .select(hex_id.alias("cell"))
        .where(cell_ids.is_valid_cell(F.col("cell")))
    )


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_three_cells_share_each_corner_and_neighbours_share_an_edge(spark, resolution):
    cells_df = all_cells(spark, resolution)
    corners_by_cell = {}
    for cell, _, lat, lon in collect_tuples(
        with_cell_corners(cells_df, "cell", "side", "lat", "lon")
    ):
        corners_by_cell.setdefault(cell, []).append((round(lat, 5), round(lon, 5)))
    assert Counter(map(len, corners_by_cell.values())) == {
        6: 120 * 7**resolution - 10,
        5: 12,
    }
    assert set(
        Counter(corner for ring in corners_by_cell.values() for corner in ring).values()
    ) == {3}
    # With a consistent winding order, every edge is traversed once in each direction.
    cell_by_edge = {
        (ring[side - 1], ring[side]): cell
        for cell, ring in corners_by_cell.items()
        for side in range(len(ring))
    }
    expected_neighbours = sorted(
        (cell, cell_by_edge[edge[::-1]]) for edge, cell in cell_by_edge.items()
    )
    assert (
        collect_tuples(with_neighbour_cells(cells_df, "cell", "neighbour", resolution))
        == expected_neighbours
    )


@pytest.mark.parametrize("resolution", [0, 1, 2, 3])
def test_every_cell_contains_its_centre(spark, resolution):
    cells_df = all_cells(spark, resolution)
    counts_df = with_cell_of_centre(cells_df, resolution).agg(
        F.count("*"), F.count_if(F.col("cell") == F.col("again"))
    )
    assert set(counts_df.first()) == {2 + 120 * 7**resolution}


def test_invalid_coordinates_return_null_cell(spark):
    invalid_df = make_points_df(
        spark,
        [(90.001, 0.0), (0.0, -180.001), (math.nan, 0.0), (0.0, math.inf), (None, 0.0)],
    )
    assert set(column(with_cell(invalid_df, "lat", "lon", "cell"), "cell")) == {None}


def test_antimeridian_longitudes_map_to_same_cell(spark):
    east, west = column(
        with_cell(
            make_points_df(spark, [(10.0, 180.0), (10.0, -180.0)]), "lat", "lon", "cell"
        ),
        "cell",
    )
    assert east == west is not None


def test_invalid_cell_ids_return_null_centre(spark):
    malformed_ids = [
        None,
        "",
        MIDTOWN.upper(),
        f" {MIDTOWN}",
        f"{MIDTOWN}\n",
        MIDTOWN[:-1],
        f"0{MIDTOWN}",
    ]
    invalid_bit_ids = [
        "88fe100d67fffff",
        "882a100d67ffffe",
        "882a100d6ffffff",
        "8808000003fffff",
    ]
    centres_df = with_cell_centre(
        make_cells_df(spark, malformed_ids + invalid_bit_ids), "cell", "lat", "lon"
    )
    assert set(collect_tuples(centres_df, "lat", "lon")) == {(None, None)}


def test_derives_ancestors_from_cell_id(spark):
    ancestors = F.array(
        *(
            cell_ids.ancestor_cell(F.col("cell"), resolution)
            for resolution in (0, 5, 7, 8)
        )
    )
    assert column(make_cells_df(spark, ["87283472bffffff"]), ancestors) == [
        ["8029fffffffffff", "85283473fffffff", "87283472bffffff", None]
    ]


def test_invalid_resolution_raises(spark):
    with pytest.raises(ValueError, match="resolution"):
        with_cell(make_points_df(spark, []), "lat", "lon", "cell", 16)

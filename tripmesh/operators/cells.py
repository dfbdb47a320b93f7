"""H3 point indexing and cell centres, corners and neighbours, computed using only Spark's built-in functions.

Conversions between points and cells are short chains of projections over constant lookup tables. They need
no shuffle, Python worker or native library, and they support streaming. The expressions are SQL strings
because building them from ``Column`` objects would cost hundreds of JVM calls per use.
"""

from __future__ import annotations

import cmath
import math
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmesh.functions import cell_grid as grid
from tripmesh.functions import cell_ids
from tripmesh.functions.numbers import lookup_table_sql
from tripmesh.operators.columns import with_computed_once

SqlExpressions = dict[str, str]

# A base cell's table entry packs a 3-bit rotation count for each of seven leading digits, followed by its number.
_ROTATION_BITS = 21


def with_cell(
    points: DataFrame,
    lat_col: str,
    lon_col: str,
    output_col: str,
    resolution: int = cell_ids.TRIP_RESOLUTION,
) -> DataFrame:
    """Add each point's H3 cell id; null unless latitude is in [-90, 90] and longitude is in [-180, 180]."""
    id_steps = _lattice_to_id(resolution)
    lattice_df = _apply_steps(points, _point_to_lattice(lat_col, lon_col, resolution))
    return _select_outputs(
        _apply_steps(lattice_df, id_steps), points, {output_col: "_cell"}
    )


def with_cell_centre(
    cells: DataFrame, cell_col: str, lat_output: str, lon_output: str
) -> DataFrame:
    """Add each cell's centre in degrees, or null for an invalid cell id. Any resolution is supported."""
    centres_df = _apply_steps(
        _apply_steps(_with_cell_id_parts(cells, cell_col), _digits_to_face_plane()),
        _face_plane_to_degrees(),
    )
    return _select_outputs(centres_df, cells, {lat_output: "_lat", lon_output: "_lon"})


def with_cell_corners(
    cells: DataFrame, cell_col: str, side_output: str, lat_output: str, lon_output: str
) -> DataFrame:
    """Return one row per corner of each valid cell (six, or five for a pentagon), with sides numbered counter-clockwise."""
    corners_df = _with_points_around_centre(
        cells, cell_col, distance=1 / math.sqrt(3), sixths=0.5
    )
    return _select_outputs(
        corners_df,
        cells,
        {side_output: "_side", lat_output: "_lat", lon_output: "_lon"},
    )


def with_neighbour_cells(
    cells: DataFrame,
    cell_col: str,
    output_col: str,
    resolution: int = cell_ids.TRIP_RESOLUTION,
) -> DataFrame:
    """Return one row per neighbour of each valid cell at this resolution, by indexing a point beyond each edge."""
    neighbour_points_df = _select_outputs(
        _with_points_around_centre(cells, cell_col, distance=0.75, sixths=0),
        cells,
        {"_at_lat": "_lat", "_at_lon": "_lon"},
    )
    return with_cell(
        neighbour_points_df, "_at_lat", "_at_lon", output_col, resolution
    ).drop("_at_lat", "_at_lon")


def _with_cell_id_parts(cells: DataFrame, cell_col: str) -> DataFrame:
    cell_id = F.col(cell_col)
    base_cell = F.when(cell_ids.is_valid_cell(cell_id), cell_ids.base_cell(cell_id))
    digits = F.translate(cell_ids.child_digits(cell_id), "7", "0")
    return with_computed_once(
        cells,
        {
            "_base": base_cell,
            "_digits": digits,
            "_level": cell_ids.cell_resolution(cell_id),
        },
    )


def _with_points_around_centre(
    cells: DataFrame, cell_col: str, distance: float, sixths: float
) -> DataFrame:
    """Return one point per ``_side`` of each valid cell, at ``distance`` from its centre in units of cell spacing.

    The point's bearing is offset by ``sixths`` * 60 degrees from the neighbour on that side. A pentagon is centred
    on a vertex shared by five faces, so each of its sides is computed on a different face.
    """
    parsed_df = _with_cell_id_parts(cells, cell_col).where("_base IS NOT NULL")
    is_pentagon = F.col("_base").isin(*grid.PENTAGON_HOME_FACES) & F.col(
        "_digits"
    ).rlike("^0+$")
    side_index = F.expr("explode(sequence(0, if(_pentagon, 4, 5)))")
    sides_df = parsed_df.withColumn("_pentagon", is_pentagon).withColumn(
        "_side", side_index
    )
    sides_by_base_cell = (
        grid.pentagon_sides().get(base_cell, ()) for base_cell in range(grid.BASE_CELLS)
    )
    entries = (
        [[anchor.face, anchor.i, anchor.j, direction] for anchor, direction in sides]
        for sides in sides_by_base_cell
    )
    pentagon_lookup = lookup_table_sql(entries, "array<array<int>>")
    bearing = f"(if(_pentagon, _anchor[3], _side) + {sixths}D) * pi() / 3"
    bearing += f" - _level % 2 * {cmath.phase(grid.TO_ODD_RESOLUTION)}D"
    radius = f"{distance}D * pow(7, -_level / 2)"
    anchor_step, frame_step, plane_step, vector_step = _digits_to_face_plane()
    steps = [
        anchor_step
        | {
            "_anchor": f"if(_pentagon, {pentagon_lookup}[_base][_side], {anchor_step['_anchor']})"
        },
        frame_step,
        {
            "_u": f"{plane_step['_u']} + {radius} * cos({bearing})",
            "_v": f"{plane_step['_v']} + {radius} * sin({bearing})",
        },
        vector_step,
    ]
    return _apply_steps(_apply_steps(sides_df, steps), _face_plane_to_degrees())


def _apply_steps(df: DataFrame, steps: list[SqlExpressions]) -> DataFrame:
    """Add each step's columns in order.

    The last step blocks predicate pushdown into the chain. It also ends the generated Java method, which
    keeps every method under the JVM's 8,000-byte JIT compilation limit.
    """
    for step in steps[:-1]:
        df = df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in step.items()))
    return with_computed_once(
        df, {name: F.expr(expr) for name, expr in steps[-1].items()}
    )


def _select_outputs(
    computed_df: DataFrame, original_df: DataFrame, outputs: SqlExpressions
) -> DataFrame:
    passthrough_columns = [
        _quote_identifier(name) for name in original_df.columns if name not in outputs
    ]
    return computed_df.selectExpr(
        *passthrough_columns,
        *(f"{source} AS {_quote_identifier(name)}" for name, source in outputs.items()),
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _face_lookup_sql(values: np.ndarray, face: str) -> str:
    return f"{lookup_table_sql(values.tolist(), 'array<double>')}[{face}]"


def _nearest_face(output_col: str) -> list[SqlExpressions]:
    """Find the icosahedron face that the vector ``_x, _y, _z`` points through, and its height along that face's normal."""
    normals, _ = grid.face_frames()
    dot_products = ", ".join(
        f"{x}D * _x + {y}D * _y + {z}D * _z" for x, y, z in normals.tolist()
    )
    return [
        {"_heights": f"array({dot_products})"},
        {
            "_height": "array_max(_heights)",
            output_col: "int(array_position(_heights, array_max(_heights))) - 1",
        },
    ]


def _point_to_lattice(
    lat_col: str, lon_col: str, resolution: int
) -> list[SqlExpressions]:
    """Project a point onto its face and round it to the nearest point of that face's lattice."""
    lat_col = _quote_identifier(lat_col)
    lon_col = _quote_identifier(lon_col)
    _, axes = grid.face_frames()
    scaled_axes = axes * grid.resolution_scale_factor(resolution) / grid.BASE_SPACING
    is_valid = f"abs({lat_col}) <= 90 AND abs({lon_col}) <= 180"
    # Invalid coordinates pass through as (0, 0), because non-nullable values need far less generated code.
    return [
        {
            "_on_earth": is_valid,
            "_phi": f"if({is_valid}, radians({lat_col}), 0D)",
            "_lambda": f"if({is_valid}, radians({lon_col}), 0D)",
        },
        {
            "_x": "coalesce(cos(_phi) * cos(_lambda), 0D)",
            "_y": "coalesce(cos(_phi) * sin(_lambda), 0D)",
            "_z": "coalesce(sin(_phi), 0D)",
        },
        *_nearest_face("_face"),
        # Apply the gnomonic projection, in units of the two lattice axes, which are 120 degrees apart.
        {
            "_axes": _face_lookup_sql(
                np.hstack(grid.lattice_coordinates(scaled_axes)), "_face"
            )
        },
        {
            "_u": "(_axes[0] * _x + _axes[1] * _y + _axes[2] * _z) / _height",
            "_v": "(_axes[3] * _x + _axes[4] * _y + _axes[5] * _z) / _height",
        },
        # Three families of parallel lines divide the plane into triangles, each contained in one hexagon.
        {
            f"_i{resolution}": "floor((floor(2 * _u - _v) + floor(_u + _v) + 2) / 3)",
            f"_j{resolution}": "floor((floor(2 * _v - _u) + floor(_u + _v) + 2) / 3)",
        },
    ]


@cache
def _lattice_to_id(resolution: int) -> list[SqlExpressions]:
    """Traverse up to the base cell two resolutions at a time, then encode the child digits in the base cell's axes."""
    fixed_bits = cell_ids.fixed_bits(resolution)
    steps = []
    if resolution % 2:
        # For an odd resolution, start from the cell's centre child.
        i, j = f"_i{resolution}", f"_j{resolution}"
        steps.append(
            {
                f"_i{resolution + 1}": f"3 * {i} - {j}",
                f"_j{resolution + 1}": f"{i} + 2 * {j}",
            }
        )

    # Two resolutions up, the lattice is exactly seven times as coarse, so the coordinates modulo 7 determine both digits.
    levels = range(2, resolution + 2, 2)
    i_offsets, j_offsets, first_digits, second_digits = zip(*grid.grandchildren())
    for level in reversed(levels):
        child_index = f"int(pmod(_i{level}, 7) * 7 + pmod(_j{level}, 7))"
        steps.append(
            {
                f"_child{level}": child_index,
                f"_i{level - 2}": f"(_i{level} - {lookup_table_sql(i_offsets, 'int')}[{child_index}]) div 7",
                f"_j{level - 2}": f"(_j{level} - {lookup_table_sql(j_offsets, 'int')}[{child_index}]) div 7",
            }
        )

    digit_pairs = list(zip(first_digits, second_digits))
    leading_digit_lookup = lookup_table_sql(
        (first or second for first, second in digit_pairs), "int"
    )
    rotated_digits_lookup = lookup_table_sql(
        (
            [
                8 * grid.rotate_digit(a, rotations) + grid.rotate_digit(b, rotations)
                for a, b in digit_pairs
            ]
            for rotations in range(6)
        ),
        "array<bigint>",
    )
    first_nonzero_child = "0"
    for level in reversed(levels):
        first_nonzero_child = (
            f"if(_child{level} > 0, _child{level}, {first_nonzero_child})"
        )
    # The bit layout has room for 16 digits because the finest resolution is odd. The extra digit is shifted out.
    bit_fields = [
        f"shiftleft(shiftright(_base, {_ROTATION_BITS}), 48)",
        *(f"shiftleft(_spelling[_child{level}], {48 - 3 * level})" for level in levels),
    ]
    return [
        *steps,
        {"_base": f"{_base_cell_table()}[int(25 * _face + 5 * (_i0 + 2) + _j0 + 2)]"},
        # In a pentagon, the rotation from the face's axes to the base cell's depends on the first non-zero digit.
        {
            "_spelling": f"{rotated_digits_lookup}[int(shiftright(_base, 3 * {leading_digit_lookup}[{first_nonzero_child}]) & 7)]"
        },
        {
            "_cell": f"if(_on_earth, lower(hex({fixed_bits}L | shiftright({' | '.join(bit_fields)}, 3))), NULL)"
        },
    ]


def _base_cell_table() -> str:
    """Build the SQL lookup table of base cells, with one entry per face and per ``i`` and ``j`` from -2 to 2."""
    entries = np.zeros((len(grid.FACES), 5, 5), dtype=np.int64)
    for placement in grid.placements():
        entries[placement.face, placement.i + 2, placement.j + 2] |= (
            placement.base_cell << _ROTATION_BITS
            | placement.turns << 3 * placement.lead
        )
    return lookup_table_sql(entries.ravel().tolist(), "bigint")


@cache
def _digits_to_face_plane() -> list[SqlExpressions]:
    """Add the child digits' offsets to the base cell's centre, in the plane of a face that the base cell overlaps."""
    normals, axes = grid.face_frames()
    anchors = (
        grid.anchors().get(key) for key in product(range(grid.BASE_CELLS), range(7))
    )
    anchor_lookup = lookup_table_sql(
        (
            anchor and [anchor.face, anchor.i, anchor.j, anchor.turns]
            for anchor in anchors
        ),
        "array<int>",
    )
    levels = range(1, cell_ids.MAX_RESOLUTION + 1)
    offsets = np.array(
        [
            [
                grid.digit_step(digit) / grid.resolution_scale_factor(level)
                for digit in range(7)
            ]
            for level in levels
        ]
    )

    def sum_offsets_sql(axis_offsets: np.ndarray) -> str:
        offset_lookup = lookup_table_sql(axis_offsets.tolist(), "array<double>")
        level_offsets = f"transform({offset_lookup}, (by_digit, level) -> by_digit[int(substr(_digits, level + 1, 1))])"
        return f"aggregate({level_offsets}, 0D, (so_far, move) -> so_far + move)"

    frames = np.hstack(
        [normals, axes.real * grid.BASE_SPACING, axes.imag * grid.BASE_SPACING]
    )
    return [
        {
            "_anchor": f"{anchor_lookup}[7 * _base + int(coalesce(regexp_substr(_digits, '[1-6]'), '0'))]",
            "_along": sum_offsets_sql(offsets.real),
            "_across": sum_offsets_sql(offsets.imag),
        },
        {
            "_angle": "_anchor[3] * pi() / 3",
            "_frame": _face_lookup_sql(frames, "_anchor[0]"),
        },
        {
            "_u": "_anchor[1] - _anchor[2] / 2 + _along * cos(_angle) + _across * sin(_angle)",
            "_v": "_anchor[2] * sqrt(3) / 2 - _along * sin(_angle) + _across * cos(_angle)",
        },
        {
            name: f"coalesce(_frame[{axis}] + _u * _frame[{axis + 3}] + _v * _frame[{axis + 6}], 0D)"
            for axis, name in enumerate(("_x", "_y", "_z"))
        },
    ]


def _face_plane_to_degrees() -> list[SqlExpressions]:
    """Convert a point to latitude and longitude, first folding it onto the adjacent face if it lies beyond a face edge."""
    normals, _ = grid.face_frames()
    return [
        *_nearest_face("_next_face"),
        {"_next": _face_lookup_sql(normals, "_next_face")},
        {
            "_excess": "(_height - 1) / (1 + _frame[0] * _next[0] + _frame[1] * _next[1] + _frame[2] * _next[2])"
        },
        {
            f"_folded{name}": f"{name} - _excess * (_frame[{axis}] + _next[{axis}])"
            for axis, name in enumerate(("_x", "_y", "_z"))
        },
        {
            "_lat": "degrees(atan2(_folded_z, hypot(_folded_x, _folded_y)))",
            "_lon": "degrees(atan2(_folded_y, _folded_x))",
        },
    ]

"""Constant lookup tables for the H3 grid, derived from its published geometry.

H3 lays a hexagonal lattice over each face of an icosahedron. A lattice point ``(i, j)`` is the
complex number ``i + j * OMEGA`` in the plane of its face. A cell id encodes one of 122 base cells
and then, per resolution, one of seven children. This module reads no trip data: the tables become
array literals in the Spark expressions of :mod:`tripmesh.operators.cells`.
"""

from __future__ import annotations

import cmath
import math
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np

# Icosahedron faces 0 to 19 from the H3 specification, in radians: latitude and longitude of the
# face's centre, and the azimuth of its i axis.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# Base cells shared by several faces, mapped to the home face whose axes orient their children in the
# H3 specification: twelve pentagons at the vertices and thirty hexagons at the edge midpoints.
PENTAGON_HOME_FACES = {
    4: 0,
    14: 11,
    24: 10,
    38: 12,
    49: 14,
    58: 13,
    63: 6,
    72: 7,
    83: 5,
    97: 8,
    107: 9,
    117: 19,
}
EDGE_HOME_FACES = {
    1: 2,
    5: 1,
    11: 1,
    13: 3,
    19: 2,
    22: 0,
    28: 4,
    30: 0,
    35: 11,
    39: 6,
    40: 7,
    43: 3,
    52: 10,
    53: 4,
    54: 12,
    67: 5,
    68: 16,
    69: 8,
    78: 15,
    81: 14,
    82: 13,
    86: 9,
    91: 17,
    93: 16,
    99: 17,
    102: 19,
    108: 15,
    110: 18,
    116: 18,
    120: 19,
}

BASE_CELLS = 122
OMEGA = cmath.rect(1, 2 * math.pi / 3)
BASE_SPACING = (3 - math.sqrt(5)) / 2

# Each step to a finer resolution multiplies lattice points by these factors alternately. Their product is 7.
TO_ODD_RESOLUTION = 2 - OMEGA
TO_EVEN_RESOLUTION = 3 + OMEGA

# Child digits in counter-clockwise order, starting from a hexagon's i axis or a pentagon's home face.
HEXAGON_RING = (4, 6, 2, 3, 1, 5)
PENTAGON_RING = (3, 5, 4, 6, 2)


class BranchPlacement(NamedTuple):
    """Position and orientation of a base cell's branch in the lattice of one face.

    A branch is all cells that share their first non-zero digit. ``lead`` is that digit along the
    face's own axes, and ``turns`` is the number of 60 degree rotations that give the cell id's digits.
    """

    face: int
    i: int
    j: int
    lead: int
    base_cell: int
    turns: int


def lattice_coordinates(point: complex) -> tuple[float, float]:
    """Return ``(i, j)`` such that ``point == i + j * OMEGA``."""
    j = point.imag / OMEGA.imag
    return point.real + j / 2, j


def rotation_factor(rotations: int) -> complex:
    """Return the factor that rotates a point counter-clockwise by ``rotations * 60`` degrees."""
    return cmath.rect(1, rotations * math.pi / 3)


def digit_step(digit: int) -> complex:
    """Return the lattice offset from a cell's centre child to the child with this digit."""
    return rotation_factor(HEXAGON_RING.index(digit)) if digit in HEXAGON_RING else 0j


def rotate_digit(digit: int, rotations: int) -> int:
    """Rotate a child digit counter-clockwise by ``rotations * 60`` degrees."""
    return HEXAGON_RING[(HEXAGON_RING.index(digit) + rotations) % 6] if digit else 0


def resolution_scale_factor(resolution: int) -> complex:
    """Return the factor that maps the base cell lattice to the lattice at the given resolution."""
    return 7 ** (resolution // 2) * TO_ODD_RESOLUTION ** (resolution % 2)


@cache
def face_frames() -> tuple[np.ndarray, np.ndarray]:
    """Return each face's unit normal, and its two in-plane unit axes as one complex vector."""
    lat, lon, azimuth = np.array(FACES).T
    normal = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    east = np.stack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)], axis=1)
    i_axis = (
        np.cos(azimuth)[:, None] * np.cross(normal, east)
        + np.sin(azimuth)[:, None] * east
    )
    return normal, i_axis + 1j * np.cross(normal, i_axis)


@cache
def grandchildren() -> list[tuple[int, int, int, int]]:
    """Return a cell's 49 grandchildren as ``(i, j, first digit, second digit)``, indexed by ``i % 7 * 7 + j % 7``."""
    entries = []
    for first_digit, second_digit in product(range(7), repeat=2):
        i, j = lattice_coordinates(
            digit_step(first_digit) * TO_EVEN_RESOLUTION + digit_step(second_digit)
        )
        entries.append((round(i), round(j), first_digit, second_digit))
    return sorted(entries, key=lambda entry: (entry[0] % 7, entry[1] % 7))


@cache
def placements() -> list[BranchPlacement]:
    """Return a placement for every branch of every base cell on each face that it may overlap."""
    lattice_points = [
        (i, j)
        for i, j in product(range(-2, 3), repeat=2)
        if _overlaps_face(i + j * OMEGA)
    ]
    z_by_position = {
        (face, i, j): round(_to_unit_vector(face, i + j * OMEGA)[2], 9)
        for face in range(len(FACES))
        for i, j in lattice_points
    }
    z_north_to_south = sorted(set(z_by_position.values()), reverse=True)
    base_cells = {
        position: z_north_to_south.index(z) for position, z in z_by_position.items()
    }

    home_faces = {
        cell: face
        for (face, i, j), cell in base_cells.items()
        if abs(i + j * OMEGA) < 1.5
    }
    home_faces |= EDGE_HOME_FACES | PENTAGON_HOME_FACES

    branch_placements = []
    for (face, i, j), cell in base_cells.items():
        if cell in PENTAGON_HOME_FACES:
            rotations_by_digit = _pentagon_rotations(
                face, home_faces[cell], i + j * OMEGA
            )
        else:
            rotations_by_digit = dict.fromkeys(
                range(7), _hexagon_rotations(face, home_faces[cell])
            )
        branch_placements += [
            BranchPlacement(face, i, j, digit, cell, rotations)
            for digit, rotations in rotations_by_digit.items()
        ]
    return branch_placements


@cache
def anchors() -> dict[tuple[int, int], BranchPlacement]:
    """Map each base cell and leading cell id digit to the placement nearest a face centre."""

    def distance_to_centre(placement: BranchPlacement) -> float:
        return abs(
            placement.i
            + placement.j * OMEGA
            + digit_step(placement.lead) / TO_ODD_RESOLUTION
        )

    farthest_first = sorted(placements(), key=distance_to_centre, reverse=True)
    return {
        (placement.base_cell, rotate_digit(placement.lead, placement.turns)): placement
        for placement in farthest_first
    }


@cache
def pentagon_sides() -> dict[int, list[tuple[BranchPlacement, int]]]:
    """Map each pentagon to its placements on five faces, in counter-clockwise order.

    Each placement is paired with the direction towards that face's centre, in 60 degree steps.
    """
    normals, _ = face_frames()
    sides = {}
    for cell, home_face in PENTAGON_HOME_FACES.items():
        cell_placements = [
            placement
            for placement in placements()
            if placement.base_cell == cell and placement.lead == 0
        ]
        vertex_normal = _to_unit_vector(
            cell_placements[0].face, cell_placements[0].i + cell_placements[0].j * OMEGA
        )
        tangents = np.cross(vertex_normal, normals)
        home_tangent = np.cross(vertex_normal, normals[home_face])
        angles = np.arctan2(
            np.cross(home_tangent, tangents) @ vertex_normal, tangents @ home_tangent
        )
        sorted_placements = (
            cell_placements[index]
            for index in np.argsort(
                [angles[placement.face] for placement in cell_placements]
            )
        )
        sides[cell] = [
            (placement, _angle_in_sixths(-(placement.i + placement.j * OMEGA)))
            for placement in sorted_placements
        ]
    return sides


def _angle_in_sixths(direction: complex) -> int:
    return round(cmath.phase(direction) * 3 / math.pi)


def _overlaps_face(centre: complex) -> bool:
    """Check whether the base cell at this lattice point overlaps the face, whose vertices lie at radius 2."""
    return abs(centre) < 1.9 or (
        abs(centre) < 2.1 and _angle_in_sixths(centre) % 2 == 0
    )


def _to_unit_vector(face: int, point: complex) -> np.ndarray:
    """Convert a lattice point to a unit vector, folding it onto the adjacent face if it lies beyond an edge."""
    normals, axes = face_frames()
    planar_point = normals[face] + BASE_SPACING * (point.conjugate() * axes[face]).real
    nearest_normal = normals[np.argmax(normals @ planar_point)]
    folded = planar_point - (planar_point @ nearest_normal - 1) / (
        1 + normals[face] @ nearest_normal
    ) * (normals[face] + nearest_normal)
    return folded / np.linalg.norm(folded)


def _hexagon_rotations(face: int, home_face: int) -> int:
    """Count the 60 degree rotations from a face's axes to the home face's, unfolded along their shared edge."""
    if face == home_face:
        return 0
    normals, axes = face_frames()
    return (
        _angle_in_sixths(
            -(axes[home_face] @ normals[face]) / (axes[face] @ normals[home_face])
        )
        % 6
    )


def _pentagon_rotations(face: int, home_face: int, vertex: complex) -> dict[int, int]:
    """Count the 60 degree rotations per leading digit at a vertex, where five faces share a pentagon's five digits."""
    normals, _ = face_frames()
    vertex_normal = _to_unit_vector(face, vertex)
    home_tangent, face_tangent = (
        np.cross(vertex_normal, normals[index]) for index in (home_face, face)
    )
    face_offset = round(
        math.atan2(
            np.cross(home_tangent, face_tangent) @ vertex_normal,
            home_tangent @ face_tangent,
        )
        * 5
        / math.tau
    )
    rotations_by_digit = {0: 0}
    for direction_offset in (-1, 0, 1):
        direction = _angle_in_sixths(-vertex) + direction_offset
        digit = PENTAGON_RING[(face_offset + direction_offset) % 5]
        rotations_by_digit[HEXAGON_RING[direction % 6]] = (
            HEXAGON_RING.index(digit) - direction
        ) % 6
    return rotations_by_digit

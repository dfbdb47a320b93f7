"""Resolution 8 H3 indexing in DuckDB SQL, as a reference implementation for :mod:`tripmesh.operators.cells`.

Only the grid constants are shared. Where the operator uses closed forms and lookups, this uses brute-force search
to find the nearest face, the nearest lattice point, and the unique child digit that leads to a parent.
"""

from __future__ import annotations

from itertools import groupby

from tripmesh.functions import cell_grid as grid


def _values_clause(rows: list[tuple]) -> str:
    return "VALUES " + ", ".join(map(str, rows)).replace("None", "NULL")


def _build_base_cell_rows() -> list[tuple]:
    rows = []
    for position, placements in groupby(
        grid.placements(), key=lambda p: (p.face, p.i, p.j, p.base_cell)
    ):
        rotations = {placement.lead: placement.turns for placement in placements}
        rows.append(
            (*position, [rotations.get(leading_digit) for leading_digit in range(7)])
        )
    return rows


_FACES = [(face, *angles) for face, angles in enumerate(grid.FACES)]
_DIGIT_STEPS = [
    (digit, *map(round, grid.lattice_coordinates(grid.digit_step(digit))))
    for digit in range(7)
]
_DIGIT_ROTATIONS = [
    "".join(str(grid.rotate_digit(digit, rotations)) for digit in range(7))
    for rotations in range(6)
]
_CELLS_PER_RADIUS = 7**4 / grid.BASE_SPACING

GRID_CTES = f"""
faces(face, face_lat, face_lon, azimuth) AS ({_values_clause(_FACES)}),
steps(digit, step_i, step_j) AS ({_values_clause(_DIGIT_STEPS)}),
base_cells(face, i, j, base_cell, turns_by_lead) AS ({_values_clause(_build_base_cell_rows())})
"""

# Requires GRID_CTES and points(lat, lon). Defines cells(lat, lon, cell) for distinct points with valid coordinates.
POINT_TO_CELL_CTES = f"""
on_face AS (
    SELECT lat, lon, face, azimuth, radians(lat) AS phi, radians(lon) - face_lon AS apart,
           sin(face_lat) * sin(phi) + cos(face_lat) * cos(phi) * cos(apart) AS up,
           cos(face_lat) * sin(phi) - sin(face_lat) * cos(phi) * cos(apart) AS north,
           cos(phi) * sin(apart) AS east
    FROM (SELECT DISTINCT lat, lon FROM points WHERE abs(lat) <= 90 AND abs(lon) <= 180), faces
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY up DESC, face) = 1
),
in_plane AS (
    SELECT lat, lon, face, {_CELLS_PER_RADIUS} / up AS zoom,
           (north * sin(azimuth) - east * cos(azimuth)) * zoom * 2 / sqrt(3) AS v,
           (north * cos(azimuth) + east * sin(azimuth)) * zoom + v / 2 AS u
    FROM on_face
),
on_lattice AS (
    SELECT lat, lon, face, floor(u)::BIGINT + corner % 2 AS i, floor(v)::BIGINT + corner // 2 AS j
    FROM in_plane, range(4) corners(corner)
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY (u - i) ** 2 - (u - i) * (v - j) + (v - j) ** 2) = 1
),
climb(lat, lon, face, i, j, digits) AS (
    SELECT *, '' FROM on_lattice
    UNION ALL
    SELECT lat, lon, face, sevenfold_i // 7, sevenfold_j // 7, digit || digits
    FROM (
        SELECT *, i - step_i AS a, j - step_j AS b,
               if(length(digits) % 2 = 0, 2 * a + b, 3 * a - b) AS sevenfold_i,
               if(length(digits) % 2 = 0, 3 * b - a, a + 2 * b) AS sevenfold_j
        FROM climb, steps WHERE length(digits) < 8
    ) WHERE sevenfold_i % 7 = 0
),
spelt AS (
    SELECT lat, lon, base_cell, turns_by_lead[(ltrim(digits, '0') || '0')[1]::INT + 1] AS turns,
           translate(digits, '0123456', {_DIGIT_ROTATIONS}[turns + 1]) || '7777777' AS octal
    FROM climb JOIN base_cells USING (face, i, j) WHERE length(digits) = 8
),
cells AS (
    SELECT lat, lon,
           printf('88%013x', (base_cell::BIGINT << 45) + sum(octal[n]::BIGINT << (45 - 3 * n))::BIGINT) AS cell
    FROM spelt, range(1, 16) places(n) GROUP BY lat, lon, base_cell
)
"""

# Requires GRID_CTES and ids(cell). Defines centres(cell, lat, lon, map_x, map_y) for valid resolution 8 ids.
CELL_CENTRE_CTES = f"""
decoded AS (
    SELECT DISTINCT cell, TRY_CAST('0x' || cell AS BIGINT) AS bits, (bits >> 45) & 127 AS base_cell,
           right(printf('%o', bits), 15) AS octal
    FROM ids WHERE regexp_full_match(cell, '88[0-9a-f]{{13}}')
),
along_face AS (
    SELECT cell, face, i, j, translate(octal, {_DIGIT_ROTATIONS}[turns + 1], '0123456') AS digits
    FROM decoded JOIN base_cells USING (base_cell), range(6) sixths(turns)
    WHERE regexp_full_match(octal, '[0-6]{{8}}7{{7}}') AND turns_by_lead[ltrim(digits, '0')[1]::INT % 7 + 1] = turns
),
descent(cell, face, i, j, digits, depth) AS (
    SELECT *, 0 FROM along_face
    UNION ALL
    SELECT cell, face, if(depth % 2 = 0, 2 * i + j, 3 * i - j) + step_i,
           if(depth % 2 = 0, 3 * j - i, i + 2 * j) + step_j, digits, depth + 1
    FROM descent JOIN steps ON digit = digits[depth + 1]::INT
),
on_own_face AS (
    SELECT cell, face_lat, face_lon, i - j / 2 AS x, j * sqrt(3) / 2 AS y,
           atan(sqrt(x * x + y * y) / {_CELLS_PER_RADIUS}) AS arc, azimuth - atan2(y, x) AS bearing,
           asin(sin(face_lat) * cos(arc) + cos(face_lat) * sin(arc) * cos(bearing)) AS phi,
           face_lon + atan2(sin(bearing) * sin(arc) * cos(face_lat), cos(arc) - sin(face_lat) * sin(phi)) AS turned
    FROM descent JOIN faces USING (face) WHERE depth = 8
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY arc) = 1
),
centres AS (
    SELECT cell, degrees(phi) AS lat, degrees(atan2(sin(turned), cos(turned))) AS lon,
           6378137 * radians(lon) AS map_x, 6378137 * asinh(tan(phi)) AS map_y
    FROM on_own_face
)
"""

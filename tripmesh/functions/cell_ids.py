"""Column functions that derive validity, resolution and ancestors from an H3 cell ID, without geometry.

An ID is 15 hex digits. Its bits encode the mode, the resolution, the base cell, and then 15 child
digits of three bits each. Digits beyond the cell's resolution are set to 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmesh.functions.cell_grid import BASE_CELLS, PENTAGON_HOME_FACES

TRIP_RESOLUTION = 8
MAX_RESOLUTION = 15
BASE_CELL_SHIFT = 3 * MAX_RESOLUTION
_RESOLUTION_SHIFT = BASE_CELL_SHIFT + 7
_CELL_MODE = 1 << 59


def fixed_bits(resolution: int) -> int:
    """Return the bits shared by all cell IDs at a resolution: mode, resolution and unused digits."""
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"resolution must be from 0 to {MAX_RESOLUTION}, not {resolution}"
        )
    return (
        _CELL_MODE
        | resolution << _RESOLUTION_SHIFT
        | 8 ** (MAX_RESOLUTION - resolution) - 1
    )


def cell_resolution(cell: Column) -> Column:
    """Extract the resolution encoded in the cell ID."""
    return (
        F.shiftright(_cell_to_long(cell), _RESOLUTION_SHIFT).bitwiseAND(15).cast("int")
    )


def base_cell(cell: Column) -> Column:
    """Extract the base cell number, which identifies the resolution 0 ancestor."""
    return (
        F.shiftright(_cell_to_long(cell), BASE_CELL_SHIFT).bitwiseAND(127).cast("int")
    )


def child_digits(cell: Column) -> Column:
    """Extract the 15 child digits as a string, coarsest first."""
    return F.right(F.conv(_well_formed_or_null(cell), 16, 8), F.lit(MAX_RESOLUTION))


def is_valid_cell(cell: Column) -> Column:
    """Check whether the string is a valid cell ID in canonical lowercase form. Never returns null."""
    base, digits = base_cell(cell), child_digits(cell)
    padded_digits = F.regexp_substr(digits, F.lit("^[0-6]*7+$"))
    depth = F.when(digits.contains("7"), F.instr(padded_digits, "7") - 1).otherwise(
        MAX_RESOLUTION
    )
    in_deleted_subsequence = base.isin(*PENTAGON_HOME_FACES) & digits.rlike("^0*1")
    return F.coalesce(
        (base < BASE_CELLS)
        & (depth == cell_resolution(cell))
        & ~in_deleted_subsequence,
        F.lit(False),
    )


def ancestor_cell(cell: Column, resolution: int) -> Column:
    """Return a valid cell's ancestor at ``resolution``, or null if the cell is coarser than that."""
    path_bits = _cell_to_long(cell).bitwiseAND((1 << _RESOLUTION_SHIFT) - 1)
    return F.when(
        cell_resolution(cell) >= resolution,
        F.lower(F.hex(path_bits.bitwiseOR(fixed_bits(resolution)))),
    )


def _well_formed_or_null(cell: Column) -> Column:
    return F.when(cell.rlike(r"^8[0-9a-f]{14}\z"), cell)


def _cell_to_long(cell: Column) -> Column:
    return F.conv(_well_formed_or_null(cell), 16, 10).cast("bigint")

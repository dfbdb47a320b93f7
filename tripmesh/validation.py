"""Validate arguments and input so that jobs fail before writing any output."""

from __future__ import annotations

import math
from collections.abc import Iterable


def find_missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Return the missing required columns, sorted. The case of ``columns`` is ignored, as in Spark."""
    return sorted(set(required) - {name.lower() for name in columns})


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``ValueError`` if any required columns are missing, listing all of them."""
    missing = find_missing_columns(columns, required)
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def require_non_blank(**arguments: object) -> None:
    """Raise ``ValueError`` if any argument is None or blank."""
    missing = [
        name
        for name, value in arguments.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise ValueError(f"{' and '.join(missing)} must be given")


def require_finite(name: str, value: float | None) -> None:
    """Raise ``ValueError`` if the value is None, infinite or NaN."""
    if value is None or not math.isfinite(value):
        raise ValueError(f"{name} is {value}, not a finite number")

"""Exact sums and quotients for dollar amounts and distances, and strict numeric parsing."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check ``value > 0``, excluding NaN, which Spark orders above every number."""
    return (value > 0) & ~F.isnan(value)


def is_at_least_zero(value: Column) -> Column:
    """Check ``value >= 0``, excluding NaN."""
    return (value >= 0) & ~F.isnan(value)


def parse_number(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation. Returns null for anything else, such as ``NaN`` or ``1d``."""
    return F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")


def exact_sum(
    amount: Column | str, window: WindowSpec | None = None, times: Column | None = None
) -> Column:
    """Sum amounts independently of row order and partitioning. Returns null if there are no amounts.

    Whole hundredths are summed as integers, which doubles represent exactly up to 9e13 dollars. This matches
    a decimal sum without allocating an object per row. Any remainder is summed separately.
    NaN and infinite amounts are skipped like nulls, so a single bad value cannot corrupt a stored total.
    If ``times`` is given, each amount is weighted by it.
    """
    value = _finite_or_null(amount)
    hundredths = F.rint(value * 100)
    parts = [hundredths, value - hundredths / 100]
    sums = [F.sum(part if times is None else part * times) for part in parts]
    hundredths_sum, remainder_sum = (
        total if window is None else total.over(window) for total in sums
    )
    return hundredths_sum / 100 + remainder_sum


def rounded_quotient(total: Column, count: Column) -> Column:
    """Compute ``total / count`` in decimal arithmetic, rounding half away from zero to two decimal places."""
    return F.round(F.try_divide(total.try_cast("decimal(28,8)"), count), 2).cast(
        "double"
    )


def rounded_mean(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Average the finite amounts, summing with :func:`exact_sum` and rounding with :func:`rounded_quotient`."""
    count = F.count(_finite_or_null(amount))
    return rounded_quotient(
        exact_sum(amount, window), count if window is None else count.over(window)
    )


def lookup_table_sql(values: Iterable, element_type: str) -> str:
    """Build SQL for a constant array that Catalyst folds to one literal; ``array(...)`` needs a node per element."""
    return f"from_json('{json.dumps(list(values), separators=(',', ':'))}', 'array<{element_type}>')"


def _finite_or_null(amount: Column | str) -> Column:
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.when(is_finite(value), value)

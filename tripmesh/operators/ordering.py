"""Global row numbers and running maxima, without moving the table into a single partition.

A window without ``partitionBy`` sorts everything in a single task. Instead, the table is range-partitioned
into sorted blocks and materialised once, which fixes the sampled block boundaries. Prefix aggregates are
then computed from one value per block, so the driver collects only one row per shuffle partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmesh.functions.numbers import lookup_table_sql
from tripmesh.sources.scratch import materialise

# monotonically_increasing_id() holds the position within a partition in its lower 33 bits.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows and their total count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], tasks: int | None = None
) -> NumberedRows:
    """Add a gapless ``row_no`` starting at 1. Tied rows get consecutive numbers.

    Set ``tasks`` if the input may have many duplicates. Otherwise adaptive query execution chooses the
    partition count from the compressed size, which is very small for duplicate rows.
    """
    blocks = _sort_into_blocks(df, order_by, tasks)
    *offsets, total = _compute_prefix_aggregates(
        blocks, F.count("*"), lambda acc, size: acc + (size or 0), initial=0
    )
    position = F.col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    return NumberedRows(
        blocks.withColumn("row_no", _lookup_by_block(offsets) + position + 1).drop(
            "_block", "_place"
        ),
        total,
    )


def with_max_before(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum integer ``value_col`` over rows with a smaller ``key_col``; null if none. Keys must be unique."""

    def null_safe_max(*candidates: int | None) -> int | None:
        return max(
            (number for number in candidates if number is not None), default=None
        )

    blocks = _sort_into_blocks(df, [key_col])
    prefix_maxima = _compute_prefix_aggregates(
        blocks, F.max(value_col), null_safe_max, initial=None
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks.withColumn(
        output_col,
        F.greatest(_lookup_by_block(prefix_maxima), F.max(value_col).over(window)),
    ).drop("_block", "_place")


def exact_percentile(df: DataFrame, value_col: str, fraction: float) -> float | None:
    """Return the linearly interpolated percentile of the non-null values, or None if there are none.

    Spark's ``percentile`` would hold all distinct values in the memory of one task.
    """
    ranked, total = number_rows(
        df.select(value_col).where(F.col(value_col).isNotNull()), [value_col]
    )
    if total == 0:
        return None
    position = fraction * (total - 1)
    is_bounding_row = F.col("row_no").between(
        math.floor(position) + 1, math.ceil(position) + 1
    )
    low, high = (
        ranked.where(is_bounding_row).agg(F.min(value_col), F.max(value_col)).first()
    )
    return low + (high - low) * (position - math.floor(position))


def _sort_into_blocks(
    df: DataFrame, order_by: Sequence[Column | str], tasks: int | None = None
) -> DataFrame:
    """Range-partition into sorted blocks. The input partition id breaks ties to spread duplicates across blocks."""
    tagged = df.withColumn("_origin", F.spark_partition_id())
    keys = (*order_by, "_origin")
    partitioned = (
        tagged.repartitionByRange(tasks, *keys)
        if tasks
        else tagged.repartitionByRange(*keys)
    )
    positions = {
        "_block": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialise(
        partitioned.drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(positions)
    )


def _compute_prefix_aggregates(
    blocks: DataFrame, agg_expr: Column, combine: Callable, initial: int | None
) -> list[int | None]:
    """Return the aggregate of all preceding blocks for each block, followed by the overall aggregate."""
    block_values = dict(blocks.groupBy("_block").agg(agg_expr).collect())
    ordered_values = (
        block_values.get(block) for block in range(max(block_values, default=0) + 1)
    )
    return list(accumulate([initial, *ordered_values], combine))


def _lookup_by_block(values: list[int | None]) -> Column:
    return F.expr(f"{lookup_table_sql(values, 'bigint')}[_block]")

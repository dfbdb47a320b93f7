"""General helpers for deriving columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 256


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append columns, replacing any of the same name, and evaluate each once per row regardless of later use.

    Catalyst pushes a filter through ``withColumn`` by inlining the column's expression into the filter,
    which repeats expensive work. It cannot do so through a generator, so this uses a single-row
    generator. Predicate pushdown on the other columns and column pruning still apply.
    """
    computed = df.select("*", explode_cases([columns]))
    replaced = [df[name] for name in df.columns if name in columns]
    return computed.drop(*replaced) if replaced else computed


def explode_cases(cases: list[Mapping[str, Column]]) -> Column:
    """Return a generator that explodes each row into one row per case, so that several reports share one scan."""
    return F.inline(F.array(*(F.struct(*alias_columns(case)) for case in cases)))


def replicate_rows(
    df: DataFrame, count_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Repeat each distinct row the number of times given in ``count_col``, and drop that column.

    Copies are split into chunks and hash-partitioned by content, so even copies of a single row spread across all
    tasks, and the assignment does not depend on the input partitioning.
    """
    remaining_counts = F.sequence(count_col, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    chunks = df.where(F.col(count_col) > 0).withColumn(
        count_col, F.explode(remaining_counts)
    )
    partitioned = (
        chunks.repartition(num_partitions, *df.columns)
        if num_partitions
        else chunks.repartition(*df.columns)
    )
    chunk_size = F.least(F.col(count_col), F.lit(_COPIES_PER_CHUNK)).cast("int")
    return partitioned.withColumn(
        count_col, F.explode(F.array_repeat(F.lit(0), chunk_size))
    ).drop(count_col)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [value.alias(name) for name, value in columns.items()]


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the key of the first rule that evaluates to false or null, or null if all rules pass."""
    return F.coalesce(
        *(
            F.when(condition, None).otherwise(reason)
            for reason, condition in rules.items()
        )
    )

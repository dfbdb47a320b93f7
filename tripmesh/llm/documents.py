"""Helpers for keying the rows of a documents table and joining operator findings back to them.

A documents table has an integer ``doc_id``, a string ``text`` and any other columns. IDs may be null or duplicated, so
rows use a composite key of ID and text hash. Rows with the same key always get the same findings.
An operator's output columns replace input columns of the same name; all others pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.operators.columns import with_computed_once

DOC_KEY = ["id", "text_hash"]

# Replaces a null doc_id. Using the maximum long makes null IDs sort last.
NULL_ID_SENTINEL = 2**63 - 1

OutputBuilder = Callable[[Column], Mapping[str, Column]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the two ``DOC_KEY`` columns of a document. Neither is ever null."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's ``DOC_KEY`` columns and its ``text`` as UTF-8 bytes."""
    return docs.select(*key_columns(), text_or_empty().cast("binary").alias("text"))


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 if it has no non-null values."""
    return df.agg(F.sum(column)).first()[0] or 0


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_derived_columns(
    df: DataFrame, value: Column, build_outputs: OutputBuilder
) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns that ``build_outputs`` derives from it."""
    temp_col = unique_column_name(df, "derived")
    return (
        with_computed_once(df, {temp_col: value})
        .withColumns(dict(build_outputs(F.col(temp_col))))
        .drop(temp_col)
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, build_outputs: OutputBuilder
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the columns that ``build_outputs`` derives from the matched row.

    ``findings`` must have at most one row per ``DOC_KEY``. ``build_outputs`` receives that row as a struct, which is
    null for unmatched documents.
    """
    temp_col = unique_column_name(docs, "found")
    finding = F.col(temp_col)
    join_condition = [
        key == finding[name] for key, name in zip(key_columns(), DOC_KEY, strict=True)
    ]
    joined = docs.join(
        findings.select(F.struct("*").alias(temp_col)), join_condition, "left"
    )
    return joined.withColumns(dict(build_outputs(finding))).drop(temp_col)

"""Helpers for comparing Spark and DuckDB results over the same tables."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_same_result(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floating-point values are compared with a tolerance."""
    actual = _normalise_table(actual_df.toArrow())
    expected = _normalise_table(connection.sql(sql).to_arrow_table())
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-11, atol=1e-8, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_approx_quantile(
    estimate: float, values: Sequence[float], probability: float, tolerance: float
) -> None:
    """Assert that a quantile estimate occurs in ``values`` and that its rank error is within tolerance."""
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= probability * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def _normalise_table(table: pa.Table) -> pa.Table:
    """Expand lists into one column per element, normalise timestamps to UTC and sort the rows."""
    columns = {}
    for name, values in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_list(values.type):
            max_length = pc.max(pc.list_value_length(values)).as_py() or 0
            columns |= {
                f"{name}_{index}": pc.list_element(values, index)
                for index in range(max_length)
            }
        else:
            columns[name] = (
                values.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(values.type)
                else values
            )
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])

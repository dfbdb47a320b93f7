"""Test global row numbering, running maxima and percentiles against plain Python results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import collect_tuples
from tripmesh.operators.ordering import exact_percentile, number_rows, with_max_before
from tripmesh.sources.literals import create_local_df


@pytest.fixture(autouse=True)
def many_blocks(set_conf):
    """Disable AQE coalescing, which would merge these small tables into a single partition."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_number_rows_assigns_consecutive_numbers_in_sort_order(spark, size):
    values = random.Random(5).choices(range(500), k=size)
    numbered = number_rows(
        create_local_df(spark, {"value": "int"}, zip(values)), ["value"]
    )
    assert numbered.total == size
    assert collect_tuples(numbered.rows, "row_no", "value") == list(
        enumerate(sorted(values), start=1)
    )


def test_number_rows_spreads_duplicate_keys_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "true")
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(
        F.least("id", F.lit(0)).alias("value")
    )
    numbered_df = number_rows(duplicates_df, ["value"], tasks=8).rows
    assert collect_tuples(numbered_df, "row_no") == list(zip(range(1, 8001)))
    assert max(
        collect_tuples(
            numbered_df.withColumn("file", F.input_file_name()).groupBy("file").count(),
            "count",
        )
    ) <= (2000,)


def test_with_max_before_returns_max_over_preceding_rows(spark):
    rng = random.Random(6)
    values = [None] * 200 + [
        rng.choice([None, rng.randint(-500, key)]) for key in range(800)
    ]
    df = create_local_df(spark, {"key": "int", "value": "bigint"}, enumerate(values))
    expected = [
        (key, max(set(values[:key]) - {None}, default=None))
        for key in range(len(values))
    ]
    assert (
        collect_tuples(with_max_before(df, "key", "value", "before"), "key", "before")
        == expected
    )


@pytest.mark.parametrize(
    ("size", "fraction"), [(1, 0.9), (11, 0.9), (400, 0.9), (400, 0.0), (400, 1.0)]
)
def test_exact_percentile_interpolates_linearly(spark, size, fraction):
    values = np.random.default_rng(7).normal(size=size).tolist()
    df = create_local_df(spark, {"value": "double"}, zip([None, *values]))
    assert exact_percentile(df, "value", fraction) == pytest.approx(
        np.quantile(values, fraction), rel=1e-12
    )

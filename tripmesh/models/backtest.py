"""Backtest monthly retraining of the linear model in two scans, regardless of the number of months.

Least squares needs only the Gram matrix of its variables, and Gram matrices are additive across months. The
first scan computes one matrix per month, from which every monthly model is solved. The second scores each
trip with its month's model. Fitting each month separately would rescan the full history every time.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmesh.models.algorithms import LinearFormula
from tripmesh.models.features import FEATURES, Target, usable_trips, with_features
from tripmesh.models.split import MIN_SPLIT_ROWS
from tripmesh.schemas import MONTH_COLUMNS
from tripmesh.sources.literals import create_local_df

_MONTHLY_MODEL_SCHEMA = {
    "pickup_year": "int",
    "pickup_month": "double",
    "train_rows": "bigint",
    "train_mean": "double",
    "intercept": "double",
    "weights": "array<double>",
}

# Below these relative tolerances, variance is rounding noise and a feature is treated as constant or collinear.
_CONSTANT_FEATURE_TOLERANCE = 1e-10
_COLLINEARITY_TOLERANCE = 1e-12


def backtest_by_month(
    trips: DataFrame, target: Target, min_rows: int = MIN_SPLIT_ROWS
) -> DataFrame:
    """Return expanding-window error metrics for the model and a mean baseline, per month with enough earlier rows."""
    features_df = with_features(usable_trips(trips, target))
    # Safe to broadcast: at most one row per calendar month.
    models_df = create_local_df(
        trips.sparkSession,
        _MONTHLY_MODEL_SCHEMA,
        _fit_monthly_models(features_df, target.label, min_rows),
    )
    terms = " + ".join(
        f"weights[{index}] * {name}" for index, name in enumerate(FEATURES)
    )
    return (
        features_df.join(F.broadcast(models_df), list(MONTH_COLUMNS))
        .withColumn("error", F.expr(f"intercept + {terms} - {target.label}"))
        .groupBy(
            "pickup_year",
            F.col("pickup_month").cast("int").alias("pickup_month"),
            "train_rows",
        )
        .agg(
            F.count("*").alias("test_rows"),
            F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
            F.avg(F.abs("error")).alias("mae"),
            F.avg(F.abs(F.col("train_mean") - F.col(target.label))).alias(
                "baseline_mae"
            ),
        )
    )


def _fit_monthly_models(
    features_df: DataFrame, label: str, min_rows: int
) -> list[tuple]:
    """Fit each month's model on all earlier months and return rows matching ``_MONTHLY_MODEL_SCHEMA``.

    All variables are shifted by the values of an arbitrary reference trip for numerical stability. A city's
    coordinates vary so little that products of the raw values would lose most of their precision.
    """
    reference_trip = features_df.select(*FEATURES, label).first()
    if reference_trip is None:
        return []
    gram_by_month = _compute_gram_matrices(features_df, reference_trip.asDict())
    months = sorted(gram_by_month)
    models = []
    for month, cumulative_gram in zip(
        months[1:], accumulate(gram_by_month[month] for month in months), strict=False
    ):
        n_rows = round(cumulative_gram[0, 0])
        if n_rows >= min_rows:
            shifted_means = cumulative_gram[0, 1:] / n_rows
            second_moments = cumulative_gram[1:, 1:] / n_rows
            means = np.array(reference_trip) + shifted_means
            models.append(
                (
                    *month,
                    n_rows,
                    means[-1],
                    *_solve_least_squares(means, second_moments, shifted_means),
                )
            )
    return models


def _compute_gram_matrices(
    features_df: DataFrame, origin: dict[str, float]
) -> dict[tuple[int, float], np.ndarray]:
    """Compute each month's Gram matrix over a constant 1 followed by the variables shifted by ``origin``.

    Each matrix row is a separate group to keep the aggregation narrow. By symmetry, only the half of each row
    starting at the diagonal (wrapping around) is summed.
    """
    expressions = {
        "_one": "1D",
        **{f"_{name}": f"{name} - double('{value}')" for name, value in origin.items()},
    }
    shifted_df = features_df.selectExpr(
        *MONTH_COLUMNS, *(f"{expr} AS {name}" for name, expr in expressions.items())
    )
    size = len(expressions)
    diagonal_offsets = np.arange(len(expressions) // 2 + 1)
    matrix_rows = (
        shifted_df.select(
            *MONTH_COLUMNS, F.array(*expressions, *expressions).alias("twice")
        )
        .select("*", F.explode(F.lit(list(range(size)))).alias("position"))
        .groupBy(*MONTH_COLUMNS, "position")
        .agg(
            F.array(
                *(
                    F.expr(f"sum(twice[position] * twice[position + {offset}])")
                    for offset in diagonal_offsets
                )
            )
        )
    )
    gram_by_month = defaultdict(lambda: np.zeros((size, size)))
    for year, month, row_index, sums in matrix_rows.collect():
        matrix = gram_by_month[year, month]
        column_indices = (row_index + diagonal_offsets) % size
        matrix[row_index, column_indices] = matrix[column_indices, row_index] = sums
    return gram_by_month


def _solve_least_squares(
    means: np.ndarray, second_moments: np.ndarray, shifted_means: np.ndarray
) -> LinearFormula:
    """Solve the standardized normal equations, with the label as the last variable. Constant features get weight 0.

    ``shifted_means`` and ``second_moments`` are the means of the shifted variables and of their pairwise products.
    """
    covariance = second_moments - np.outer(shifted_means, shifted_means)
    non_constant = np.flatnonzero(
        (
            covariance.diagonal()
            > _CONSTANT_FEATURE_TOLERANCE * second_moments.diagonal()
        )[:-1]
    )
    stddev = np.sqrt(covariance.diagonal()[non_constant])
    correlation = covariance[np.ix_(non_constant, non_constant)] / np.outer(
        stddev, stddev
    )
    weights = np.zeros(len(FEATURES))
    weights[non_constant] = (
        np.linalg.lstsq(
            correlation, covariance[non_constant, -1] / stddev, _COLLINEARITY_TOLERANCE
        )[0]
        / stddev
    )
    return LinearFormula(float(means[-1] - weights @ means[:-1]), weights.tolist())

"""NumPy reference implementations of model fitting and metrics, using features and splits computed by DuckDB."""

from typing import NamedTuple

import numpy as np
import pytest

from tests.comparison import assert_approx_quantile
from tripmesh.queries.common_sql import build_query
from tripmesh.queries.model_inputs_sql import SPLIT_CTES


class LabelledTrips(NamedTuple):
    """Valid trips for a prediction target, in chronological order."""

    features: np.ndarray
    labels: np.ndarray
    splits: np.ndarray
    months: np.ndarray
    ids: np.ndarray

    def where(self, mask):
        return LabelledTrips(*(values[mask] for values in self))

    def part(self, split_name):
        return self.where(self.splits == split_name)


def load_labelled_trips(connection, target_alias):
    columns = (
        "features, label_value, split_name, pickup_year * 100 + pickup_month, trip_id"
    )
    sql = build_query(
        SPLIT_CTES,
        f"SELECT {columns} FROM split WHERE target_alias = '{target_alias}' ORDER BY row_no",
    )
    return LabelledTrips(
        *map(np.array, zip(*connection.sql(sql).fetchall(), strict=True))
    )


def fit_least_squares(train):
    """Fit ordinary least squares with an intercept and return a predict function. Constant features get weight 0."""
    means = train.features.mean(axis=0)
    non_constant = np.ptp(train.features, axis=0) > 0
    weights = np.linalg.lstsq(
        (train.features - means)[:, non_constant],
        train.labels - train.labels.mean(),
        rcond=None,
    )[0]
    return (
        lambda features: train.labels.mean()
        + (features - means)[:, non_constant] @ weights
    )


def min_lasso_objective(train, penalty):
    """Return the minimum lasso objective (MSE / 2 plus L1 penalty on standardised weights) by coordinate descent."""
    scaled_features = (
        train.features - train.features.mean(axis=0)
    ) / train.features.std(axis=0)
    centred_labels = train.labels - train.labels.mean()
    gram = scaled_features.T @ scaled_features / len(centred_labels)
    covariances = scaled_features.T @ centred_labels / len(centred_labels)
    weights = np.zeros(len(covariances))
    for index in list(range(len(covariances))) * 3000:
        unpenalised_weight = covariances[index] - gram[index] @ weights + weights[index]
        weights[index] = np.sign(unpenalised_weight) * max(
            abs(unpenalised_weight) - penalty, 0
        )
    return (
        np.mean((centred_labels - scaled_features @ weights) ** 2) / 2
        + penalty * np.abs(weights).sum()
    )


def assert_metrics(actual, labels, predictions):
    abs_errors = np.abs(predictions - labels)
    assert actual["n_rows"] == len(labels)
    assert actual["rmse"] == pytest.approx(np.sqrt(np.mean(abs_errors**2)), rel=1e-8)
    assert actual["mae"] == pytest.approx(abs_errors.mean(), rel=1e-8)
    assert actual["r2"] == pytest.approx(
        1 - np.mean(abs_errors**2) / labels.var(), rel=1e-8, abs=1e-6
    )
    nearest_error = abs_errors[
        np.argmin(np.abs(abs_errors - actual["median_absolute_error"]))
    ]
    assert actual["median_absolute_error"] == pytest.approx(nearest_error, rel=1e-7)
    assert_approx_quantile(nearest_error, abs_errors, 0.5, 0.01)
    if "mape_percent" in actual:
        assert actual["mape_percent"] == pytest.approx(
            100 * np.mean(abs_errors[labels > 1] / labels[labels > 1]), rel=1e-8
        )

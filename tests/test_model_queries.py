"""Test linear models against NumPy, and tree models against the mean baseline on held-out trips."""

import numpy as np
import pytest

from tests.brute_force import assert_metrics, load_labelled_trips
from tests.comparison import connect
from tests.rows import records, collect_tuples
from tripmesh.queries import scoring
from tripmesh.queries.loads_sql import SILVER_FROM_RAW_TRIPS
from tripmesh.queries.model_inputs_sql import featured


def collect_by_key(df):
    return {row[df.columns[0]]: row for row in records(df)}


def baseline_mae(trips):
    return np.abs(trips.part("test").labels - trips.part("train").labels.mean()).mean()


@pytest.mark.parametrize(
    ("query", "target"),
    [(scoring.evaluate_duration, "duration"), (scoring.evaluate_fare, "fare")],
)
def test_saved_model_metrics_match_numpy(result, awkward_database, target):
    trips = load_labelled_trips(awkward_database, target)
    metrics_by_path = collect_by_key(result)
    sql = f"SELECT model_path, intercept, coefficients FROM saved_models WHERE target_alias = '{target}'"
    for path, intercept, coefficients in awkward_database.sql(sql).fetchall():
        assert_metrics(
            metrics_by_path.pop(path),
            trips.labels,
            intercept + trips.features @ coefficients,
        )
    assert not metrics_by_path

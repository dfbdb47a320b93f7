"""Test model training and evaluation: reproducibility, partitioning and MLlib compatibility."""

import json
import math
from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.rows import column, records, silver_row, make_silver_df, collect_tuples
from tripmesh.models.algorithms import (
    BoostedTrees,
    Linear,
    RandomForest,
    TrainingSet,
    compute_feature_statistics,
)
from tripmesh.models.features import FARE, FEATURES, usable_trips, with_features
from tripmesh.models.holdout import Holdout
from tripmesh.models.scoring import evaluate, predict
from tripmesh.sources.tables import read_table, get_table_path

FAST_ALGORITHMS = [
    BoostedTrees(rounds=2, max_depth=3),
    Linear(),
    RandomForest(trees=3, max_depth=3),
]


@pytest.fixture(scope="module")
def trips_path(small_data):
    return get_table_path(small_data, "silver_trips")


@pytest.fixture
def labels_by_task(spark, trips_path, monkeypatch):
    """Return a function that collects the labels passed to MLlib per partition, for a simulated training set size."""
    monkeypatch.setattr(Estimator, "fit", lambda _, vectors_df: vectors_df)
    training_set = Holdout.of(spark.read.parquet(trips_path), FARE).training_set()

    def collect_partition_labels(algorithm, n_rows):
        vectors_df = algorithm.fit(training_set._replace(n_rows=n_rows)).stages[-1]
        partition_labels = [
            [row.fare_amt for row in partition]
            for partition in vectors_df.select("fare_amt").rdd.glom().collect()
        ]
        assert sorted(
            label for labels in partition_labels for label in labels
        ) == sorted(column(training_set.rows, "fare_amt"))
        return partition_labels

    return collect_partition_labels


def test_random_forest_is_deterministic_per_seed(spark, medium_data):
    holdout = Holdout.of(read_table(spark, medium_data, "silver_trips"), FARE)
    models = [
        RandomForest(trees=3, max_depth=3).fit(holdout.training_set(), seed)
        for seed in (1, 1, 2)
    ]
    test_df = holdout.featured("test")
    first_run, same_seed_run, other_seed_run = (
        collect_tuples(model.transform(test_df), F.round("prediction", 9))
        for model in models
    )
    assert first_run == same_seed_run != other_seed_run


def test_random_forest_is_independent_of_parallelism_and_partitioning(
    spark, medium_data, monkeypatch
):
    training_set = Holdout.of(
        read_table(spark, medium_data, "silver_trips"), FARE
    ).training_set()
    predictions = []
    for cores in (1, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = RandomForest(trees=3, max_depth=3).fit(
            training_set._replace(rows=training_set.rows.repartition(cores))
        )
        predictions.append(
            collect_tuples(model.transform(training_set.rows), F.round("prediction", 9))
        )
    assert predictions[0] == predictions[1]


@pytest.mark.parametrize(
    ("n_rows", "tasks"), [(600_000, 8), (6_000_000, 36), (9_600_000, 48)]
)
def test_random_forest_limits_rows_per_partition(labels_by_task, n_rows, tasks):
    assert len(labels_by_task(RandomForest(), n_rows)) == tasks


def test_boosting_uses_full_task_waves_and_label_sorted_partitions_for_large_input(
    labels_by_task,
):
    partition_labels = labels_by_task(BoostedTrees(), 5_000_000)
    assert len(partition_labels) == 24
    assert partition_labels == [sorted(labels) for labels in partition_labels]


@pytest.mark.parametrize(
    ("n_rows", "tasks"), [(3_200_000, 8), (3_200_001, 12), (14_400_000, 36)]
)
def test_boosting_limits_rows_per_partition(labels_by_task, n_rows, tasks):
    assert len(labels_by_task(BoostedTrees(), n_rows)) == tasks


def test_constant_features_get_zero_weight(spark):
    trips = [
        silver_row(haversine_miles=miles / 7, fare_amt=3 + 2.5 * miles / 7)
        for miles in range(50)
    ]
    features_df = with_features(usable_trips(make_silver_df(spark, *trips), FARE))
    formula = Linear().solve(
        TrainingSet(features_df, "fare_amt", len(trips)),
        compute_feature_statistics(features_df),
    )
    weights = dict(zip(FEATURES, formula.weights, strict=True))
    assert (formula.intercept, weights.pop("haversine_miles")) == pytest.approx(
        (3, 2.5)
    )
    assert set(weights.values()) == {0}


def test_evaluate_accepts_native_mllib_pipeline(spark, trips_path, tmp_path):
    trips_df = usable_trips(spark.read.parquet(trips_path), FARE).withColumnRenamed(
        "start_lat", "Start_Lat"
    )
    stages = [
        VectorAssembler(inputCols=["Start_Lat"], outputCol="features"),
        LinearRegression(labelCol="fare_amt"),
    ]
    model = Pipeline(stages=stages).fit(trips_df)
    model.save(str(tmp_path / "model"))
    (metrics,) = records(evaluate(spark, FARE, tmp_path / "model", trips_path))
    summary = model.stages[-1].summary
    assert (metrics["rmse"], metrics["r2"]) == pytest.approx(
        (summary.rootMeanSquaredError, summary.r2)
    )

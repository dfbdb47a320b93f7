"""Queries that score trips with saved models and report error metrics for previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmesh.models import metrics
from tripmesh.models.features import DURATION, FARE, Target
from tripmesh.models.scoring import compute_errors_by_cell, evaluate_models, predict
from tripmesh.models.store import (
    load_latest_model,
    get_latest_model_path,
    load_registered_models,
)
from tripmesh.sources.scratch import create_scratch_folder
from tripmesh.sources.tables import read_table, get_table_path


def evaluate_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved duration model on all valid Silver trips."""
    return _evaluate(spark, data_dir, DURATION)


def evaluate_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved fare model on all valid Silver trips."""
    return _evaluate(spark, data_dir, FARE)


def predict_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trip requests with the latest duration model, then write and return the predictions."""
    return _predict(spark, data_dir, DURATION, "trip_requests", by_month=False)


def predict_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest fare model's predictions with actual Silver fares, partitioned by month."""
    return _predict(spark, data_dir, FARE, "silver_trips", by_month=True)


def fare_error_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest fare model's bias and error magnitude per pickup cell on Silver trips."""
    model = load_latest_model(read_table(spark, data_dir, "saved_models"), FARE)
    return compute_errors_by_cell(
        read_table(spark, data_dir, "silver_trips"), FARE, model
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, R-squared and, for fares, percentage error for each scoring run."""
    return metrics.compute_run_metrics(read_table(spark, data_dir, "scored_trips"))


def median_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median absolute error for each scoring run."""
    scored_trips = read_table(spark, data_dir, "scored_trips")
    return metrics.aggregate_metrics(
        scored_trips, metrics.RUN_KEY, ["n_rows", "median_absolute_error"]
    )


def error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring run's errors by month and rush-hour flag to detect model degradation."""
    return metrics.compute_errors_over_time(read_table(spark, data_dir, "scored_trips"))


def _evaluate(spark: SparkSession, data_dir: str, target: Target) -> DataFrame:
    models = load_registered_models(read_table(spark, data_dir, "saved_models"), target)
    return evaluate_models(read_table(spark, data_dir, "silver_trips"), target, models)


def _predict(
    spark: SparkSession, data_dir: str, target: Target, table: str, by_month: bool
) -> DataFrame:
    registry = read_table(spark, data_dir, "saved_models")
    model_path = get_latest_model_path(registry, target)
    output_path = create_scratch_folder(spark, "predictions") / target.alias
    return predict(
        spark,
        target,
        model_path,
        get_table_path(data_dir, table),
        output_path,
        registry,
        by_month,
    )

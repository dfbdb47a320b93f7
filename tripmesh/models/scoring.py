"""Jobs that use saved models: evaluation on labelled trips, and prediction on labelled or unlabelled trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.models.features import FEATURES, Target, usable_trips, with_features
from tripmesh.models.holdout import score_models
from tripmesh.models.metrics import (
    aggregate_metrics,
    collect_metrics,
    metric_schema,
    require_r2,
)
from tripmesh.models.store import load_model
from tripmesh.operators.enrichment import repartition_by_day
from tripmesh.schemas import COORDINATE_COLUMNS, MONTH_COLUMNS
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.parquet import publish_parquet
from tripmesh.sources.paths import Location
from tripmesh.validation import require_non_blank

MIN_EVALUATION_ROWS = 100

_TRIP_COLUMNS = (
    "trip_id",
    "start_time",
    "end_time",
    "passenger_count",
    *COORDINATE_COLUMNS,
    "haversine_miles",
)
_CALENDAR_COLUMNS = (
    *MONTH_COLUMNS,
    "pickup_hour",
    "day_of_week",
    "is_weekend",
    "is_rush_hour",
)


def evaluate(
    spark: SparkSession,
    target: Target,
    model_path: Location,
    input_path: Location,
    registry: DataFrame | None = None,
    min_rows: int = MIN_EVALUATION_ROWS,
) -> DataFrame:
    """Evaluate a saved model on all valid trips at ``input_path``."""
    require_non_blank(model_path=model_path, input_path=input_path)
    models = {str(model_path): load_model(spark, target, model_path, registry)}
    return evaluate_models(
        spark.read.parquet(str(input_path)), target, models, min_rows
    )


def evaluate_models(
    trips: DataFrame,
    target: Target,
    models: Mapping[str, PipelineModel],
    min_rows: int = MIN_EVALUATION_ROWS,
) -> DataFrame:
    """Return one row of metrics per ``model_path``, computed in a single scan of the trips."""
    if not models:
        raise ValueError(f"there is no {target.alias} model to evaluate")
    if min_rows < 1:
        raise ValueError(f"the row minimum must be at least 1, not {min_rows}")
    features_df = with_features(usable_trips(trips, target)).select(
        *FEATURES, target.label
    )
    metrics_by_model = collect_metrics(
        score_models(features_df, target, models, {}), ["model"], target, min_rows
    )
    require_r2(metrics_by_model)
    rows = ((path, *metrics_by_model[path,].values()) for path in models)
    return create_local_df(
        trips.sparkSession, {"model_path": "string", **metric_schema(target)}, rows
    )


def compute_errors_by_cell(
    trips: DataFrame, target: Target, model: PipelineModel
) -> DataFrame:
    """Compute mean error, MAE and RMSE per pickup cell, to show where a model overpredicts or underpredicts."""
    valid_df = usable_trips(trips, target).where(F.col("start_geo_hash").isNotNull())
    features_df = with_features(valid_df).select(
        "start_geo_hash", *FEATURES, F.col(target.label).alias("label_value")
    )
    return aggregate_metrics(
        model.transform(features_df),
        ["start_geo_hash"],
        ["n_rows", "mean_error", "mae", "rmse"],
    )


def score_trips(trips: DataFrame, target: Target, model: PipelineModel) -> DataFrame:
    """Score the valid trips in a batch or streaming DataFrame. Trip id, end time and label pass through if present."""
    features_df = with_features(usable_trips(trips))
    output_columns = [
        name
        for name in (*_TRIP_COLUMNS, target.label, *_CALENDAR_COLUMNS)
        if name in features_df.columns
    ]
    return model.transform(
        features_df.select(*dict.fromkeys([*output_columns, *FEATURES]))
    ).select(*output_columns, "prediction")


def predict(
    spark: SparkSession,
    target: Target,
    model_path: Location,
    input_path: Location,
    output_path: Location,
    registry: DataFrame | None = None,
    by_month: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Score the trips at ``input_path`` with a saved model, write the predictions as Parquet and read them back."""
    require_non_blank(
        model_path=model_path, input_path=input_path, output_path=output_path
    )
    model = load_model(spark, target, model_path, registry)
    scored_df = score_trips(spark.read.parquet(str(input_path)), target, model)
    if scored_df.isEmpty():
        raise ValueError(f"{input_path} holds no usable trip")
    if by_month:
        return publish_parquet(
            repartition_by_day(scored_df), output_path, overwrite, MONTH_COLUMNS
        )
    return publish_parquet(scored_df, output_path, overwrite)

"""Model persistence: trained pipelines with their run records, and linear models stored in a registry table."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.models.algorithms import LinearFormula
from tripmesh.models.features import Target
from tripmesh.sources.parquet import recover_interrupted_swap, publishing
from tripmesh.sources.paths import Location, StoragePath, escape_glob
from tripmesh.validation import require_non_blank

RUN_RECORD_PATH = "run_metadata/record.json"


def save_model(
    model: PipelineModel,
    model_dir: StoragePath,
    run_record: Mapping,
    overwrite: bool = False,
) -> None:
    """Publish a model and its JSON run record together. An existing run is replaced only if ``overwrite`` is set."""
    with publishing(model_dir, overwrite) as staging_dir:
        model.write().session(model_dir.spark).save(str(staging_dir))
        (staging_dir / RUN_RECORD_PATH).write_text(
            json.dumps(run_record, sort_keys=True, indent=2, allow_nan=False) + "\n"
        )


def read_run_record(spark: SparkSession, model_path: Location) -> DataFrame:
    """Read a model's run record as a single row with nested columns."""
    recover_interrupted_swap(StoragePath(spark, model_path))
    return spark.read.json(
        escape_glob(f"{model_path}/{RUN_RECORD_PATH}"), multiLine=True
    )


def load_model(
    spark: SparkSession,
    target: Target,
    model_path: Location,
    registry: DataFrame | None = None,
) -> PipelineModel:
    """Load a fitted model from the registry if ``model_path`` is registered, otherwise from the path itself.

    Raise if the model's metadata specifies a different target.
    """
    require_non_blank(model_path=model_path)
    registry_entry = (
        None
        if registry is None
        else registry.where(F.col("model_path") == str(model_path)).first()
    )
    if registry_entry is not None:
        _require_target(registry_entry.target_alias, target, model_path)
        return LinearFormula(
            registry_entry.intercept, registry_entry.coefficients
        ).as_model()
    model_dir = StoragePath(spark, model_path)
    recover_interrupted_swap(model_dir)
    if not model_dir.exists():
        raise FileNotFoundError(f"there is no model at {model_path}")
    if (model_dir / RUN_RECORD_PATH).exists():
        _require_target(
            json.loads((model_dir / RUN_RECORD_PATH).read_text())["target_alias"],
            target,
            model_path,
        )
    return PipelineModel.read().session(spark).load(escape_glob(model_dir))


def load_registered_models(
    registry: DataFrame, target: Target
) -> dict[str, PipelineModel]:
    """Load a target's registered models, keyed by path. The registry has one row per training run, so it is safe to collect."""
    rows = registry.where(F.col("target_alias") == target.alias).collect()
    return {
        row.model_path: LinearFormula(row.intercept, row.coefficients).as_model()
        for row in rows
    }


def get_latest_model_path(registry: DataFrame, target: Target) -> str:
    """Return the path of the latest registered model for a target, breaking ties by descending path."""
    candidates_df = registry.where(F.col("target_alias") == target.alias)
    latest_entry = (
        candidates_df.orderBy(F.desc("created_at_utc"), F.desc("model_path"))
        .select("model_path")
        .first()
    )
    if latest_entry is None:
        raise ValueError(f"the registry holds no {target.alias} model")
    return latest_entry.model_path


def load_latest_model(registry: DataFrame, target: Target) -> PipelineModel:
    """Load the model at the path returned by :func:`get_latest_model_path`."""
    return load_model(
        registry.sparkSession, target, get_latest_model_path(registry, target), registry
    )


def _require_target(recorded_alias: str, target: Target, model_path: Location) -> None:
    if recorded_alias != target.alias:
        raise ValueError(f"{model_path} predicts {recorded_alias}, not {target.alias}")

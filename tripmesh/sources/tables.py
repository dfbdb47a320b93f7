"""Read input tables from a data folder containing one ``NAME.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmesh import schemas
from tripmesh.sources.parquet import read_parquet

_TABLE_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "landing_files": schemas.LANDING_FILES,
    "load_faults": schemas.LOAD_FAULTS,
    "gold_state": schemas.GOLD_TOTALS,
    "saved_models": schemas.SAVED_MODELS,
    "scored_trips": schemas.SCORED_TRIPS,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Model input schemas are inferred from the files so that missing columns can be detected."""
    path = get_table_path(data_dir, name)
    return (
        read_parquet(spark, _TABLE_SCHEMAS[name], path)
        if name in _TABLE_SCHEMAS
        else spark.read.parquet(path)
    )

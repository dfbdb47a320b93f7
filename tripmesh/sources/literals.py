"""Create small DataFrames from values on the driver, such as aggregated results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmesh.schemas import Schema, to_ddl


def create_local_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame of known size. The data is sent to the JVM via Arrow, so reads need no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

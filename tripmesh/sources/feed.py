"""Read and write the dashboard's CSV feed of Gold rows and their H3 cell centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmesh.schemas import DASHBOARD_FEED, to_ddl
from tripmesh.sources.parquet import recover_interrupted_swap, publishing
from tripmesh.sources.paths import Location, StoragePath, escape_glob

# Use RFC 4180 quoting, which BI tools expect, and preserve whitespace in strings.
_CSV_OPTIONS = {
    "header": True,
    "sep": ",",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_feed(feed_df: DataFrame, folder: Location) -> None:
    """Overwrite the feed with ``feed_df``. The dashboard sees the old feed until the new one is complete."""
    with publishing(
        StoragePath(feed_df.sparkSession, folder), overwrite=True
    ) as staging_path:
        feed_df.select(*DASHBOARD_FEED).write.options(**_CSV_OPTIONS).csv(
            str(staging_path)
        )


def read_feed(spark: SparkSession, path: Location) -> DataFrame:
    """Read the feed with an explicit schema, failing on a mismatched header or malformed value."""
    recover_interrupted_swap(StoragePath(spark, path))
    reader = spark.read.schema(to_ddl(DASHBOARD_FEED)).options(**_CSV_OPTIONS)
    feed_df = reader.csv(
        escape_glob(path), multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # Spark reads empty strings as null, but start_geo_hash is never null in Gold.
    return feed_df.fillna({"start_geo_hash": ""})

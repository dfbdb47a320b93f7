"""External tables over the Silver and Gold folders, so that analysts can query them by name.

The catalog only stores metadata: dropping a table does not delete its data files.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tripmesh.schemas import GOLD, MONTH_COLUMNS, Schema, to_ddl
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.paths import Location, StoragePath
from tripmesh.sources.silver import Month, SilverTable
from tripmesh.sources.snapshots import SnapshotTable

# The raw datetime strings are declared for files that contain them, and read as null from all other files.
_RAW_DATETIME_COLUMNS = {
    "trip_pickup_datetime": "string",
    "trip_dropoff_datetime": "string",
}


class TripCatalog:
    """A database with the tables ``silver_rides`` and ``gold_rides_summary``. Every method can be repeated."""

    def __init__(
        self, spark: SparkSession, database: str, location: Location | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"{database!r} is no database name: take letters, digits and underscores"
            )
        self.spark = spark
        self.database = database
        self.location = location
        self.silver_name = f"`{database}`.silver_rides"
        self.gold_name = f"`{database}`.gold_rides_summary"

    def publish_silver(self, silver: SilverTable) -> None:
        """Create the Silver table if it does not exist and register all partitions found in storage."""
        self._declare_silver(silver)
        self.spark.catalog.recoverPartitions(self.silver_name)

    def registered_months(self) -> set[Month]:
        """Return the month partitions registered for the Silver table."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.silver_name}").collect()
        return {
            Month(*map(int, re.findall(r"=(-?\d+)", row.partition)))
            for row in partitions
        }

    def register_new_months(self, silver: SilverTable) -> list[Month]:
        """Register and return newly loaded month partitions.

        Compares partition folder names with the catalog, since a full repair would also list every data file.
        """
        self._declare_silver(silver)
        new_months = silver.months(besides=self.registered_months())
        if new_months:
            partition_specs = " ".join(
                f"PARTITION (pickup_year = {year}, pickup_month = {month})"
                for year, month in new_months
            )
            self.spark.sql(
                f"ALTER TABLE {self.silver_name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.silver_name)
        return new_months

    def publish_gold(self, gold: SnapshotTable) -> None:
        """Create the Gold table if it does not exist and refresh it so this session sees the current version."""
        if gold.current().path is None:
            gold.publish(create_local_df(self.spark, GOLD))
        self._declare(self.gold_name, GOLD, gold.path)
        self.spark.catalog.refreshTable(self.gold_name)

    def _declare_silver(self, silver: SilverTable) -> None:
        silver.recover()
        silver.path.make_folder()
        self._declare(
            self.silver_name,
            {**silver.schema, **_RAW_DATETIME_COLUMNS},
            silver.path,
            MONTH_COLUMNS,
        )

    def _declare(
        self,
        table_name: str,
        schema: Schema,
        folder: StoragePath,
        partition_by: tuple[str, ...] = (),
    ) -> None:
        location_clause = (
            f"LOCATION {_path_literal(StoragePath(self.spark, self.location))}"
            if self.location
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` {location_clause}"
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {table_name} ({to_ddl(schema)}) "
            f"USING parquet {partition_clause} LOCATION {_path_literal(folder)}"
        )


def _path_literal(path: StoragePath) -> str:
    """Return the absolute path as a SQL literal, since the catalog resolves relative paths against its warehouse."""
    return "'" + str(path.absolute()).replace("\\", "\\\\").replace("'", "\\'") + "'"

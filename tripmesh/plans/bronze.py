"""Ingest incoming files into Bronze and quarantine those that cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.plans.files import (
    FILE_LEDGER,
    FILES_PER_COMMIT,
    Quarantine,
    iter_new_file_batches,
)
from tripmesh.schemas import BRONZE
from tripmesh.sources.commits import CommittedTable, get_ledger_folder
from tripmesh.sources.inspection import LISTING_SCHEMA
from tripmesh.sources.parquet import read_parquet, write_parquet
from tripmesh.sources.paths import Location, generate_unique_name

INGESTION_REPORT_SCHEMA = {
    **LISTING_SCHEMA,
    "outcome": "string",
    "rows_loaded": "bigint",
    "fault": "string",
}


def ingest_to_bronze(
    spark: SparkSession,
    incoming_path: Location,
    bronze_path: Location,
    quarantine_path: Location,
    files_per_commit: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Ingest files not processed by an earlier run, and return one :data:`INGESTION_REPORT_SCHEMA` row per file.

    Every page of a file is decoded before any of its rows are written, so each file is loaded atomically and with
    no loss of values. Invalid files are reported as ``quarantined``, and files that were touched but not modified
    as ``unchanged``. The incoming folder is never modified.
    """
    bronze = CommittedTable(spark, bronze_path, BRONZE)
    quarantine = Quarantine(spark, quarantine_path)
    run_ledger = f"{FILE_LEDGER}/{generate_unique_name()}"
    outcome = (
        F.when(~F.col("is_new"), "unchanged")
        .when(F.col("fault").isNull(), "loaded")
        .otherwise("quarantined")
    )
    batches = iter_new_file_batches(
        bronze,
        incoming_path,
        decode_rows=True,
        allow_empty=True,
        files_per_commit=files_per_commit,
    )
    for batch in batches:
        quarantine.set_aside(batch)
        with bronze.commit(generate_unique_name()) as staging:
            write_parquet(batch.rows(), staging)
            row_counts = (
                read_parquet(spark, BRONZE, staging)
                .groupBy("source_file")
                .agg(F.count("*").alias("rows_loaded"))
            )
            report = (
                batch.records()
                .join(row_counts, "source_file", "left")
                .fillna({"rows_loaded": 0})
            )
            write_parquet(
                report.withColumn("outcome", outcome),
                get_ledger_folder(staging, run_ledger),
            )
    return bronze.read_ledger(run_ledger, INGESTION_REPORT_SCHEMA)

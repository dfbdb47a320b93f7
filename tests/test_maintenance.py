"""Test compaction, month partition deduplication and catalog registration."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_result
from tests.rows import (
    list_data_files,
    raw_row,
    make_raw_df,
    write_raw_file,
    silver_row,
    make_silver_df,
    collect_tuples,
)
from tripmesh.models.features import FARE
from tripmesh.models.scoring import predict
from tripmesh.plans.files import read_file_ledger
from tripmesh.plans.lake import TripLake
from tripmesh.plans.maintenance import compact, drop_replayed_rows
from tripmesh.queries.silver import silver_compaction
from tripmesh.queries.silver_sql import MONTHLY_TOTALS
from tripmesh.queries.stores import create_catalog
from tripmesh.sources.catalog import TripCatalog
from tripmesh.sources.silver import Month, SilverTable, count_rows_per_month
from tripmesh.sources.tables import read_table

MARCH, OCTOBER = Month(2023, 3), Month(2023, 10)


@pytest.fixture
def silver(spark, tmp_path):
    """Create two month partitions, each with one trip duplicated across four files and an undeclared column."""
    trips_df = make_silver_df(
        spark, *[silver_row("2023-03-03"), silver_row("2023-10-03")] * 4
    )
    writer = trips_df.withColumn("note", F.lit("x")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.partitionBy("pickup_year", "pickup_month").parquet(str(tmp_path / "trips"))
    return SilverTable(spark, tmp_path / "trips")


def read_all_rows(silver):
    return collect_tuples(
        silver.spark.read.option("mergeSchema", True).parquet(str(silver.path))
    )


def test_partition_discovery_ignores_empty_directories(silver, tmp_path):
    (tmp_path / "trips" / Month(2024, 1).folder).mkdir(parents=True)
    assert silver.months() == [MARCH, OCTOBER]
    october_df = silver.read_months([OCTOBER, Month(1999, 1)])
    assert count_rows_per_month(october_df) == {OCTOBER: 4}
    assert all(OCTOBER.folder in file for file in october_df.inputFiles())


def test_compaction_preserves_all_rows_and_columns(silver):
    rows_before = read_all_rows(silver)
    compact(silver)
    compacted_files = list_data_files(silver.path)
    assert (len(compacted_files), read_all_rows(silver)) == (2, rows_before)
    compact(silver)
    assert list_data_files(silver.path) == compacted_files


def test_compaction_respects_target_size_and_skips_large_files(silver):
    max_file_bytes = max(silver.files(MARCH).values())
    compact(silver, target_bytes=max_file_bytes)
    assert len(silver.files(MARCH)) == 4
    compact(silver, [MARCH], target_bytes=2 * max_file_bytes + 1)
    assert (len(silver.files(MARCH)), len(silver.files(OCTOBER))) == (2, 4)


@pytest.mark.parametrize(
    "failing_step", ["/pending/", "/retired/", "/trips/pickup_year", "/applied/"]
)
def test_failed_compaction_does_not_lose_or_duplicate_rows(
    silver, fail_rename, failing_step
):
    fail_rename(lambda source, target: failing_step in target)
    with pytest.raises(ConnectionError):
        compact(silver)
    assert count_rows_per_month(silver.read()) == {MARCH: 4, OCTOBER: 4}


def test_ten_appends_are_compacted_to_one_file_per_month(
    spark, awkward_data, awkward_database
):
    monthly_df = silver_compaction(spark, awkward_data)
    assert_same_result(
        monthly_df.drop("files_before", "files_after"), awkward_database, MONTHLY_TOTALS
    )
    assert monthly_df.agg(
        F.max("files_before"), F.min("files_after"), F.max("files_after")
    ).first() == (10, 1, 1)


def test_files_are_not_reloaded_after_ledger_compaction(lake, tmp_path):
    for number in range(2):
        lake.load_files(write_raw_file(tmp_path / f"raw/{number}.parquet", raw_row()))
    compact(lake.silver)
    lake.load_files(tmp_path / "raw")
    assert (
        lake.silver.read().count(),
        len(read_file_ledger(lake.silver).inputFiles()),
    ) == (2, 1)


def test_unsorted_input_does_not_create_many_small_files(spark, small_data, tmp_path):
    read_table(spark, small_data, "silver_trips").repartition(32).write.parquet(
        str(tmp_path / "unordered")
    )
    SilverTable(spark, tmp_path / "silver").append(
        spark.read.parquet(str(tmp_path / "unordered"))
    )
    registry_df = read_table(spark, small_data, "saved_models")
    model_path = registry_df.where("target_alias = 'fare'").first().model_path
    predict(
        spark,
        FARE,
        model_path,
        tmp_path / "unordered",
        tmp_path / "quotes",
        registry_df,
        by_month=True,
    )
    assert (
        len(list_data_files(tmp_path / "silver"))
        == len(list_data_files(tmp_path / "quotes"))
        == 12
    )


def test_deduplication_rewrites_only_target_month(silver):
    march_files = silver.files(MARCH)
    for month in (OCTOBER, OCTOBER, Month(1999, 1)):
        drop_replayed_rows(silver, month)
        assert count_rows_per_month(silver.read()) == {MARCH: 4, OCTOBER: 1}
    assert silver.files(MARCH) == march_files


def test_new_partitions_are_visible_after_registration(spark, silver):
    catalog = create_catalog(spark)
    catalog.publish_silver(silver)
    catalog.publish_silver(silver)
    silver.append(
        make_silver_df(spark, silver_row("2001-01-01"), silver_row("2023-03-04"))
    )
    assert Month(2001, 1) not in count_rows_per_month(spark.table(catalog.silver_name))
    assert catalog.register_new_months(silver) == [Month(2001, 1)]
    assert catalog.register_new_months(silver) == []
    assert count_rows_per_month(spark.table(catalog.silver_name)) == {
        Month(2001, 1): 1,
        MARCH: 5,
        OCTOBER: 4,
    }


def test_catalog_tables_reflect_each_load_and_keep_files_when_dropped(spark, tmp_path):
    catalog = create_catalog(spark)
    lake = TripLake(
        spark, tmp_path / "it's silver", tmp_path / "it's gold", catalog=catalog
    )
    for n_loads in (1, 2):
        lake.load(make_raw_df(spark, raw_row()), f"load-{n_loads}")
        assert spark.table(catalog.silver_name).count() == n_loads
        assert collect_tuples(spark.table(catalog.gold_name), "total_trips") == [
            (n_loads,)
        ]
    files_before = list_data_files(tmp_path)
    for name in (catalog.silver_name, catalog.gold_name):
        spark.sql(f"DROP TABLE {name}")
    assert list_data_files(tmp_path) == files_before


def test_catalog_rejects_invalid_database_name(spark):
    with pytest.raises(ValueError, match="no database name"):
        TripCatalog(spark, "trips`.other")

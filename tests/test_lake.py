"""Test that Silver and Gold stay consistent across repeated and interrupted loads."""

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    MIDTOWN,
    utc_timestamp,
    list_data_files,
    get_physical_plan,
    raw_row,
    make_raw_df,
    write_raw_file,
    collect_tuples,
)
from tripmesh.operators.enrichment import silver_rows
from tripmesh.operators.gold import build_gold
from tripmesh.plans.files import Quarantine
from tripmesh.plans.lake import TripLake
from tripmesh.plans.upsert import insert_new_trips, unseen_trips
from tripmesh.schemas import GOLD, GOLD_TOTALS, SILVER
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.silver import Month, SilverTable

LATE_ARRIVING_ROW = raw_row(trip_pickup_datetime="2023-11-05 08:00:00", fare_amt=5.0)


def collect_gold_totals(lake):
    return collect_tuples(
        lake.gold.read(), "start_geo_hash", "pickup_hour", "total_trips", "total_fare"
    )


def corrupt_data_files(directory):
    """Overwrite a directory's data files with invalid bytes so that any job reading them fails."""
    for file in list_data_files(directory):
        (directory / file).write_bytes(b"no longer Parquet")


def test_silver_is_snappy_parquet_partitioned_by_month(spark, lake, tmp_path):
    lake.load(make_raw_df(spark, raw_row(), LATE_ARRIVING_ROW), "first")
    files = sorted(list_data_files(lake.silver.path))
    assert [file.rpartition("/")[0] for file in files] == [
        Month(2023, 11).folder,
        Month(2024, 1).folder,
    ]
    assert (
        pq.read_metadata(tmp_path / "silver" / files[0])
        .row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )
    assert spark.read.parquet(str(lake.silver.path)).dtypes == list(SILVER.items())


def test_load_files_is_idempotent_and_reads_only_new_files(spark, lake, tmp_path):
    for name in ("monday", "tuesday"):
        make_raw_df(spark, raw_row()).write.parquet(str(tmp_path / name))
    lake.load_files(tmp_path / "monday")
    lake.load_files(tmp_path / "monday")
    assert collect_gold_totals(lake) == [(MIDTOWN, 8, 1, 10.0)]

    corrupt_data_files(tmp_path / "monday")
    corrupt_data_files(tmp_path / "silver")
    lake.load_files(tmp_path / "tuesday")
    assert collect_gold_totals(lake) == [(MIDTOWN, 8, 2, 20.0)]


def test_load_accepts_mixed_case_names_and_missing_optional_columns(
    spark, lake, tmp_path
):
    raw_df = make_raw_df(spark, raw_row()).select(*raw_row()).drop("batch_id")
    raw_df.toDF(*(name.title() for name in raw_df.columns)).write.parquet(
        str(tmp_path / "load")
    )
    lake.load_files(tmp_path / "load/*.parquet")
    assert collect_gold_totals(lake) == [(MIDTOWN, 8, 1, 10.0)]


def test_load_raises_without_valid_trip_files(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="path must be given"):
        lake.load_files(" ")
    with pytest.raises(FileNotFoundError):
        lake.load_files(tmp_path)
    make_raw_df(spark, raw_row()).drop("start_lat", "fare_amt").write.parquet(
        str(tmp_path / "load")
    )
    with pytest.raises(ValueError, match="fare_amt, start_lat"):
        lake.load_files(tmp_path / "load")
    assert not lake.silver.path.exists()


def test_loading_only_invalid_trips_leaves_tables_empty(spark, lake, tmp_path):
    (tmp_path / "gold").mkdir()
    (tmp_path / "gold/_SUCCESS").touch()
    (tmp_path / "gold/notes.txt").write_text("no data here")
    lake.load(make_raw_df(spark, raw_row(passenger_count=0)), "dirty")
    assert (lake.silver.read().count(), collect_gold_totals(lake)) == (0, [])


def test_load_merges_into_existing_plain_parquet_gold(spark, lake):
    existing_df = create_local_df(
        spark, GOLD_TOTALS, [(MIDTOWN, 8, 3, None, 6.0, None)]
    )
    existing_df.write.parquet(str(lake.gold.path))
    with pytest.raises(FileExistsError):
        lake.adopt_totals(existing_df)
    lake.load(make_raw_df(spark, raw_row()), "first")
    assert collect_gold_totals(lake) == [(MIDTOWN, 8, 4, 10.0)]


def test_load_resumes_from_latest_gold_version_directory(spark, lake):
    lake.append_to_silver(make_raw_df(spark, raw_row()), "counted")
    for version, n_trips in (("v00000001", 2), ("v00000002", 3)):
        existing_df = create_local_df(
            spark, GOLD_TOTALS, [(MIDTOWN, 8, n_trips, 10.0 * n_trips, 6.0, 6.0)]
        )
        existing_df.write.parquet(str(lake.gold.path / version))
    (lake.gold.path / "v00000002/_loads.txt").write_text("counted")
    lake.load(make_raw_df(spark, raw_row()), "next")
    assert collect_gold_totals(lake) == [(MIDTOWN, 8, 4, 40.0)]
    assert collect_tuples(spark.read.parquet(str(lake.gold.path))) == collect_tuples(
        lake.gold.read()
    )


@pytest.mark.parametrize(
    "failing_step",
    [
        "/pending/",
        "/silver/pickup_year=2024",
        "/_ready/gold",
        "/_replaced/gold",
        "/merged/",
    ],
)
def test_load_interrupted_at_any_step_completes_on_retry(
    spark, lake, fail_rename, failing_step
):
    lake.adopt_totals(
        create_local_df(spark, GOLD_TOTALS, [(MIDTOWN, 8, 1, 1.0, 1.0, 1.0)])
    )
    raw_df = make_raw_df(spark, raw_row(), LATE_ARRIVING_ROW)
    fail_rename(lambda source, target: failing_step in target)
    with pytest.raises(ConnectionError):
        lake.load(raw_df, "first")
    assert collect_gold_totals(lake) in (
        [(MIDTOWN, 8, 1, 1.0)],
        [(MIDTOWN, 8, 3, 16.0)],
    )

    lake.load(raw_df, "first")
    assert (lake.silver.read().count(), collect_gold_totals(lake)) == (
        2,
        [(MIDTOWN, 8, 3, 16.0)],
    )


def test_next_load_completes_pending_loads(spark, lake, fail_rename):
    raw_df = make_raw_df(spark, raw_row())
    fail_rename(lambda source, target: "/merged/" in target)
    with pytest.raises(ConnectionError):
        lake.load(raw_df, "in-gold-but-not-ticked-off")
    lake.append_to_silver(raw_df, "in-silver-only")
    lake.load(raw_df, "undisturbed")
    assert collect_gold_totals(lake) == [(MIDTOWN, 8, 3, 30.0)]


def test_rebuild_restores_corrupt_gold_and_counts_pending_loads_once(
    spark, lake, tmp_path
):
    lake.load(make_raw_df(spark, raw_row()), "first")
    lake.append_to_silver(make_raw_df(spark, LATE_ARRIVING_ROW), "second")
    corrupt_data_files(tmp_path / "gold")
    lake.rebuild_gold()
    lake.merge_into_gold()
    assert collect_gold_totals(lake) == [(MIDTOWN, 8, 2, 15.0)]


def test_month_deduplication_interrupted_before_gold_completes_on_retry(
    spark, lake, fail_rename
):
    lake.load(make_raw_df(spark, *[raw_row(), LATE_ARRIVING_ROW] * 3), "replayed")
    fail_rename(lambda source, target: "/_ready/gold" in target)
    with pytest.raises(ConnectionError):
        lake.drop_replayed_rows(Month(2024, 1))
    lake.drop_replayed_rows(Month(2024, 1))
    assert collect_gold_totals(lake) == [(MIDTOWN, 8, 4, 25.0)]
    assert collect_tuples(lake.gold.read()) == collect_tuples(
        build_gold(lake.silver.read())
    )


def test_skip_known_trips_excludes_duplicates_from_silver_and_gold(spark, lake):
    lake.load(make_raw_df(spark, raw_row(), raw_row()), "first", skip_known_trips=True)
    lake.load(
        make_raw_df(spark, raw_row(), LATE_ARRIVING_ROW),
        "second",
        skip_known_trips=True,
    )
    assert (lake.silver.read().count(), collect_gold_totals(lake)) == (
        2,
        [(MIDTOWN, 8, 2, 15.0)],
    )


def test_insert_preserves_ids_and_is_idempotent_for_edge_case_trips(spark, tmp_path):
    silver = SilverTable(spark, tmp_path / "silver")
    raw_df = make_raw_df(
        spark,
        raw_row(),
        raw_row(fare_amt=None),
        raw_row(fare_amt=-0.0),
        raw_row(end_lat=math.nan),
    )
    insert_new_trips(silver, raw_df)
    assert collect_tuples(silver.read(), "trip_id") == collect_tuples(
        silver_rows(raw_df), "trip_id"
    )
    files_before = list_data_files(silver.path)
    insert_new_trips(silver, raw_df)
    assert list_data_files(silver.path) == files_before


@pytest.mark.parametrize("max_broadcast_trips", [0, 100])
def test_unseen_trips_prunes_unrelated_month_partitions(
    spark, tmp_path, max_broadcast_trips
):
    silver = SilverTable(spark, tmp_path / "silver")
    insert_new_trips(silver, make_raw_df(spark, raw_row(), LATE_ARRIVING_ROW))
    corrupt_data_files(tmp_path / "silver" / Month(2023, 11).folder)
    incoming_df = make_raw_df(
        spark,
        raw_row(),
        raw_row(batch_id=3, fare_amt=7.0),
        raw_row(batch_id=2, fare_amt=7.0),
    )
    with unseen_trips(silver, incoming_df, max_broadcast_trips) as unseen_df:
        assert collect_tuples(unseen_df, "batch_id", "fare_amt") == [(2, 7.0)]


@pytest.mark.parametrize("max_broadcast_trips", [0, 100])
def test_unseen_trips_pushes_down_filters_for_incoming_dates(
    spark, tmp_path, max_broadcast_trips
):
    silver = SilverTable(spark, tmp_path / "silver")
    daily_rows = [
        raw_row(trip_pickup_datetime=f"2024-01-{day:02d} 23:59:59")
        for day in range(1, 32)
    ]
    insert_new_trips(silver, make_raw_df(spark, *daily_rows))
    with unseen_trips(
        silver,
        make_raw_df(spark, daily_rows[4], daily_rows[19], raw_row()),
        max_broadcast_trips,
    ) as unseen_df:
        (pushed_filters,) = re.findall(
            r"^PushedFilters: (.*)", get_physical_plan(unseen_df), re.MULTILINE
        )
        assert (
            len(
                re.findall(
                    r"GreaterThanOrEqual\(start_time.*?LessThan\(start_time",
                    pushed_filters,
                )
            )
            == 2
        )
        assert collect_tuples(unseen_df, "start_time") == [
            (utc_timestamp("2024-01-05 08:00"),)
        ]


def test_rerun_loads_only_late_and_rewritten_files(lake, tmp_path):
    first_file = write_raw_file(tmp_path / "raw/first.parquet", raw_row(), raw_row())
    lake.load_files(tmp_path / "raw")
    os.utime(first_file, (1e9, 1e9))
    late_file = write_raw_file(
        tmp_path / "raw/deep/late.parquet", raw_row(fare_amt=1.0)
    )
    for path in (
        tmp_path / "raw",
        tmp_path / "raw/deep",
        late_file,
        tmp_path / "r?w/*.parquet",
    ):
        lake.load_files(path)
        assert collect_gold_totals(lake) == [(MIDTOWN, 8, 3, 21.0)]
    files_before = list_data_files(tmp_path)
    lake.load_files(tmp_path / "raw")
    assert list_data_files(tmp_path) == files_before

    write_raw_file(late_file, raw_row(fare_amt=2.0))
    lake.load_files(tmp_path / "raw")
    assert (lake.silver.read().count(), collect_gold_totals(lake)) == (
        4,
        [(MIDTOWN, 8, 4, 23.0)],
    )


def test_invalid_file_is_rejected_or_quarantined_by_name(spark, lake, tmp_path):
    write_raw_file(tmp_path / "raw/a.parquet", raw_row())
    write_raw_file(
        tmp_path / "raw/b/c.parquet",
        {name: value for name, value in raw_row().items() if name != "trip_distance"},
    )
    with pytest.raises(
        ValueError, match="b/c.parquet: lacks required columns: trip_distance"
    ):
        lake.load_files(tmp_path / "raw")
    quarantine = Quarantine(spark, tmp_path / "quarantine")
    lake.load_files(tmp_path / "raw", quarantine=quarantine)
    assert collect_gold_totals(lake) == [(MIDTOWN, 8, 1, 10.0)]
    assert collect_tuples(quarantine.faults.read(), "source_file") == [("b/c.parquet",)]


def test_trip_id_is_stable_across_source_column_types(lake, tmp_path, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Chatham")
    string_times = {
        "trip_pickup_datetime": "2024-01-05 08:00:00.25",
        "trip_dropoff_datetime": "2024-01-05 08:10:00",
    }
    utc_times = {name: utc_timestamp(text) for name, text in string_times.items()}
    write_raw_file(tmp_path / "raw/text.parquet", raw_row(**string_times))
    write_raw_file(tmp_path / "raw/zoned.parquet", raw_row(**utc_times))
    write_raw_file(
        tmp_path / "raw/old.parquet",
        raw_row(**utc_times),
        use_deprecated_int96_timestamps=True,
    )
    naive_times = {
        name: timestamp.replace(tzinfo=None) for name, timestamp in utc_times.items()
    }
    write_raw_file(
        tmp_path / "raw/zoneless.parquet", raw_row(**naive_times, passenger_count=1.0)
    )
    lake.load_files(tmp_path / "raw")
    assert collect_tuples(lake.silver.read().groupBy("trip_id").count(), "count") == [
        (4,)
    ]


def test_direct_parquet_read_returns_current_gold(spark, lake):
    def assert_published_gold(expected_trips):
        parquet_df = spark.read.parquet(str(lake.gold.path))
        assert parquet_df.dtypes == list(GOLD.items())
        assert (
            collect_tuples(parquet_df),
            collect_tuples(parquet_df, "total_trips"),
        ) == (collect_tuples(lake.gold.read()), [(expected_trips,)])

    lake.load(make_raw_df(spark, raw_row()), "first")
    assert_published_gold(1)
    create_local_df(
        spark, GOLD_TOTALS, [(MIDTOWN, 8, 5, None, 6.0, None)]
    ).write.parquet(str(lake.gold.path), "overwrite")
    lake.load(make_raw_df(spark, raw_row()), "after-take-over")
    assert_published_gold(6)
    lake.rebuild_gold()
    assert_published_gold(2)


@pytest.mark.parametrize("failing_step", ["/pending/", "/retired/", "/_ready/gold"])
def test_interrupted_retraction_fully_removes_batches_on_retry(
    spark, tmp_path, fail_rename, failing_step
):
    pickup_9am, pickup_10am = (
        {"trip_pickup_datetime": f"2024-01-05 {hour}:00:00"} for hour in ("09", "10")
    )
    retained_rows = [
        LATE_ARRIVING_ROW,
        raw_row(),
        raw_row(**pickup_9am, fare_amt=None),
        raw_row(**pickup_10am, fare_amt=0.0),
    ]
    retracted_overrides = [
        {},
        pickup_9am,
        pickup_10am,
        {"start_lat": 400.0},
        {"trip_pickup_datetime": "2024-02-01 11:00:00"},
    ]
    lake = TripLake(spark, tmp_path / "silver", tmp_path / "gold", keep_batch=True)
    lake.load(
        make_raw_df(
            spark,
            *retained_rows,
            *(raw_row(batch_id=2, **overrides) for overrides in retracted_overrides),
        ),
        "together",
    )
    november_files = list_data_files(lake.silver.path / Month(2023, 11).folder)

    retractions_df = create_local_df(
        spark, {"batch_id": "bigint"}, [(2,), (2,), (None,), (77,)]
    )
    fail_rename(lambda source, target: failing_step in target)
    with pytest.raises(ConnectionError):
        lake.retract_batches(retractions_df)
    for _ in range(2):
        lake.retract_batches(retractions_df)
    expected_df = silver_rows(make_raw_df(spark, *retained_rows))
    assert collect_tuples(lake.silver.read()) == collect_tuples(
        expected_df, *lake.silver.schema
    )
    assert collect_tuples(lake.gold.read()) == collect_tuples(build_gold(expected_df))
    assert list_data_files(lake.silver.path / Month(2023, 11).folder) == november_files


def test_retraction_requires_batch_ids(spark, lake):
    with pytest.raises(ValueError, match="keeps batch ids"):
        lake.retract_batches(make_raw_df(spark))

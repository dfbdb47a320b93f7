"""Tests for validating, deduplicating and enriching raw trips for the Silver layer."""

from hashlib import sha256

from tests.rows import (
    MIDTOWN,
    utc_timestamp,
    column,
    raw_row,
    make_raw_df,
    records,
    collect_tuples,
)
from tripmesh.operators.cleaning import (
    clean_trips,
    filter_plausible_rows,
    count_rule_violations,
    get_rejected_rows,
)
from tripmesh.operators.enrichment import distinct_trips, silver_rows, trip_id
from tripmesh.schemas import RAW_TRIPS, SILVER
from tripmesh.sources.tables import read_table


def test_rejection_reason_is_first_failed_rule(spark):
    violations = {
        "null_coordinate": {"end_lon": None},
        "zero_coordinate": {"start_lat": 0.0},
        "bad_passengers": {"passenger_count": None},
        "bad_distance": {"trip_distance": 0.0},
        "bad_time": {"trip_dropoff_datetime": "soon"},
    }
    rows, overrides = [], {}
    for violation in reversed(violations.values()):
        overrides |= violation
        rows.insert(0, raw_row(**overrides))
    assert column(
        get_rejected_rows(make_raw_df(spark, *rows, raw_row())), "reason"
    ) == list(violations)


def test_cleaning_keeps_out_of_range_coordinates_negative_durations_and_invalid_fares(
    spark,
):
    edge_cases = [
        {"start_lat": 407.5},
        {"trip_dropoff_datetime": "2001-01-01"},
        {"fare_amt": None},
        {"fare_amt": -5.0},
    ]
    assert clean_trips(
        make_raw_df(spark, *(raw_row(**overrides) for overrides in edge_cases))
    ).count() == len(edge_cases)


def test_union_of_clean_and_rejected_rows_equals_input(spark, awkward_data):
    raw_df = read_table(spark, awkward_data, "raw_trips")
    union_df = (
        clean_trips(raw_df)
        .select(*RAW_TRIPS)
        .union(get_rejected_rows(raw_df).select(*RAW_TRIPS))
    )
    assert union_df.count() == raw_df.count()
    assert raw_df.exceptAll(union_df).count() == 0


def test_violation_counts_include_every_rule_a_row_fails(spark):
    raw_df = make_raw_df(
        spark,
        raw_row(),
        {"batch_id": 1},
        raw_row(start_lat=None, end_lat=0.0),
        raw_row(passenger_count=0),
    )
    assert collect_tuples(count_rule_violations(raw_df)) == [
        (1, 4, 2, 1, 2, 1, 1, 1, 0.25)
    ]


def test_plausibility_filter_keeps_invalid_timestamps_and_zero_dropoff_coordinates(
    spark,
):
    plausible_rows = [
        raw_row(trip_pickup_datetime=None),
        raw_row(end_lat=0.0, end_lon=0.0),
    ]
    implausible_rows = [
        raw_row(batch_id=2, start_lon=0.0),
        raw_row(batch_id=2, end_lat=None),
    ]
    assert column(
        filter_plausible_rows(make_raw_df(spark, *plausible_rows, *implausible_rows)),
        "batch_id",
    ) == [1, 1]


def test_build_silver_adds_derived_columns(spark):
    raw_trip = raw_row(
        trip_pickup_datetime="2023-12-31T23:55:00",
        trip_dropoff_datetime="2024-01-01 00:05:30",
    )
    (trip,) = records(silver_rows(make_raw_df(spark, raw_trip)))
    assert set(trip) == {*SILVER, "batch_id"}
    expected = {
        "start_time": utc_timestamp("2023-12-31 23:55"),
        "trip_duration_sec": 630,
        "day_of_week": 1,
        "is_weekend": 1,
        "start_geo_hash": MIDTOWN,
        "haversine_miles": 0.66,
        "pickup_year": 2023,
        "pickup_month": 12,
    }
    assert {name: trip[name] for name in expected} == expected


def test_trip_id_hashes_canonical_string(spark):
    raw_df = make_raw_df(
        spark,
        raw_row(),
        raw_row(fare_amt=None),
        raw_row(trip_distance=0.0001, fare_amt=1e7),
    )
    prefix = "2024-01-05 08:00:00||2024-01-05 08:10:00||40.758||-73.9855||40.7484||-73.9857||1||"
    expected = [
        sha256((prefix + suffix).encode()).hexdigest()
        for suffix in ("2.0||10.0", "2.0", "1.0E-4||1.0E7")
    ]
    assert column(clean_trips(raw_df), trip_id()) == expected


def test_deduplication_ignores_batch_id_timestamp_format_and_tip(spark):
    duplicate_row = raw_row(
        batch_id=3, trip_pickup_datetime=" 2024-01-05T09:00:00+01:00", tip_amt=2.0
    )
    raw_df = make_raw_df(
        spark,
        duplicate_row,
        raw_row(batch_id=2),
        raw_row(batch_id=4, fare_amt=10.5),
        raw_row(fare_amt=None),
    )
    existing_df = clean_trips(
        make_raw_df(spark, raw_row(batch_id=9, fare_amt=None), raw_row(fare_amt=1.0))
    )
    assert collect_tuples(
        distinct_trips(clean_trips(raw_df), existing_df), "batch_id", "fare_amt"
    ) == [(2, 10.0), (4, 10.5)]

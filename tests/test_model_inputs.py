"""Test feature engineering, model input validation and time-based splits."""

import random
from bisect import bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    utc_timestamp,
    records,
    silver_row,
    make_silver_df,
    collect_tuples,
)
from tripmesh.models.extracts import extract_verdicts
from tripmesh.models.features import (
    DURATION,
    FARE,
    FEATURES,
    POST_TRIP_COLUMNS,
    usable_trips,
    with_features,
)
from tripmesh.models.holdout import Holdout
from tripmesh.models.split import (
    SPLIT_NAMES,
    Fractions,
    compute_split_stats,
    number_and_split,
    split_by_time,
)
from tripmesh.sources.literals import create_local_df

TIME_AND_ID_SCHEMA = {"start_time": "timestamp", "trip_id": "string"}


def test_features_for_sunday_evening_airport_pickup(spark):
    trip = silver_row(
        "2023-03-05 19:59",
        start_lat=40.6413,
        start_lon=-73.7781,
        pickup_month=11,
        day_of_week=1,
    )
    (features,) = records(
        with_features(usable_trips(make_silver_df(spark, trip))).select(*FEATURES)
    )
    assert list(features.values())[:12] == [
        40.6413,
        -73.7781,
        40.7484,
        -73.9857,
        0.66,
        1,
        19,
        0,
        1,
        3,
        1,
        0,
    ]
    assert features["pickup_dist_lga"] == pytest.approx(10.63, abs=0.01)


def test_training_set_excludes_post_trip_columns_except_label(spark):
    trips_df = make_silver_df(
        spark, *(silver_row(f"2023-03-0{day}") for day in (1, 2, 3))
    )
    training_set = Holdout.of(trips_df, FARE, min_rows=1).training_set()
    assert set(training_set.rows.columns) & set(POST_TRIP_COLUMNS) == {"fare_amt"}


def test_reports_sorted_missing_columns_and_requires_labels_only_for_training(spark):
    unlabelled_df = make_silver_df(spark, silver_row()).drop("fare_amt")
    with pytest.raises(ValueError, match="end_lat, fare_amt, pickup_month$"):
        usable_trips(unlabelled_df.drop("pickup_month", "end_lat"), DURATION)
    assert (
        usable_trips(
            unlabelled_df.toDF(*(name.upper() for name in unlabelled_df.columns))
        ).count()
        == 1
    )


@pytest.mark.parametrize("data_type", ["string", "timestamp_ntz"])
def test_naive_start_times_are_treated_as_utc(spark, set_conf, data_type):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    trips_df = make_silver_df(spark, silver_row()).withColumn(
        "start_time", F.lit("2023-03-03 08:00:00").cast(data_type)
    )
    assert collect_tuples(usable_trips(trips_df), "start_time") == [
        (utc_timestamp("2023-03-03 08:00"),)
    ]


def test_rejects_unparseable_start_times(spark):
    trips_df = make_silver_df(spark, silver_row()).withColumn("extract_id", F.lit(1))
    with pytest.raises(ValueError, match="no valid ISO time"):
        usable_trips(trips_df.withColumn("start_time", F.lit("03/03/2023")))
    for validate in (usable_trips, extract_verdicts):
        with pytest.raises(ValueError, match="timestamp or text, not int"):
            validate(trips_df.withColumn("start_time", F.lit(20230303)))


@pytest.mark.parametrize(
    "shares", [(0, 0.1), (1, 0.1), (0.5, 0), (0.5, 0.5), (float("nan"), 0.1)]
)
def test_rejects_invalid_split_fractions(shares):
    with pytest.raises(ValueError, match="fractions"):
        Fractions(*shares)


def test_every_split_gets_at_least_one_row():
    assert Fractions().cuts(3) == (1, 2, 3)
    assert Fractions().cuts(100) == (70, 85, 100)
    assert Fractions(0.001, 0.001).cuts(10) == (1, 2, 10)
    assert Fractions(0.98, 0.019).cuts(10) == (8, 9, 10)


@pytest.mark.parametrize("split", [number_and_split, split_by_time])
def test_split_rejects_fewer_than_three_rows(spark, split):
    with pytest.raises(ValueError, match="at least 3"):
        split(
            create_local_df(
                spark, TIME_AND_ID_SCHEMA, [(utc_timestamp("2023-03-03"), "a")] * 2
            )
        )


@pytest.mark.parametrize(
    ("size", "half_days"), [(3, 9), (40, 1), (41, 4), (500, 12), (500, 400)]
)
def test_both_split_implementations_match_sorted_reference(spark, size, half_days):
    rng = random.Random(size + half_days)
    start_times = (
        utc_timestamp("1969-12-29") + timedelta(hours=12 * rng.randrange(half_days))
        for _ in range(size)
    )
    rows = [
        (start_time, rng.choice([None, "a", "B", "é", "😀", "￿"]))
        for start_time in start_times
    ]
    boundaries = Fractions().cuts(size)
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] is None, row[1]))
    expected_rows = [
        (*row, SPLIT_NAMES[bisect_right(boundaries, index)])
        for index, row in enumerate(sorted_rows)
    ]
    expected_df = create_local_df(
        spark, {**TIME_AND_ID_SCHEMA, "split_name": "string"}, expected_rows
    )
    for split in (number_and_split, split_by_time):
        assert collect_tuples(
            split(create_local_df(spark, TIME_AND_ID_SCHEMA, rows)),
            *expected_df.columns,
        ) == collect_tuples(expected_df)


def test_rejects_non_chronological_splits(spark):
    rows = [
        (utc_timestamp("2023-03-02"), "train", 1.0),
        (utc_timestamp("2023-03-01"), "validation", 1.0),
        (utc_timestamp("2023-03-03"), "test", 1.0),
    ]
    split_df = create_local_df(
        spark,
        {"start_time": "timestamp", "split_name": "string", "label": "double"},
        rows,
    )
    with pytest.raises(ValueError, match="train ends after validation begins"):
        compute_split_stats(split_df, "label")

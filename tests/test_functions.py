"""Unit tests for the timestamp, numeric and geospatial column functions."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import utc_timestamp, column
from tripmesh.functions import geo, numbers, times
from tripmesh.schemas import COORDINATE_COLUMNS
from tripmesh.sources.literals import create_local_df


def apply_to_values(spark, function, data_type, values):
    df = create_local_df(spark, {"value": data_type}, ([value] for value in values))
    return dict(zip(values, column(df, function(F.col("value"))), strict=True))


def compute_trip_miles(spark, *point_pairs):
    df = create_local_df(
        spark, dict.fromkeys(COORDINATE_COLUMNS, "double"), point_pairs
    )
    return column(df, geo.trip_miles(*map(F.col, COORDINATE_COLUMNS)))


def test_parse_time_converts_iso_formats_to_utc(spark):
    expected = {
        "2024-01-05 08:09:10": utc_timestamp("2024-01-05 08:09:10"),
        "2024-01-05T08:09:10": utc_timestamp("2024-01-05 08:09:10"),
        " \t2024-01-05 08:09:10\n": utc_timestamp("2024-01-05 08:09:10"),
        "2024-02-29": utc_timestamp("2024-02-29"),
        "2024-01-05 08:09": utc_timestamp("2024-01-05 08:09"),
        "2024-01-05 08:09:10.1234567": utc_timestamp("2024-01-05 08:09:10.123456"),
        "2024-01-05T08:09:10Z": utc_timestamp("2024-01-05 08:09:10"),
        "2024-01-05T08:09+05:30": utc_timestamp("2024-01-05 02:39"),
        "2024-01-05 23:00:00-0500": utc_timestamp("2024-01-06 04:00"),
        "2024-01-05 00:00:00.5+01": utc_timestamp("2024-01-04 23:00:00.5"),
    }
    assert apply_to_values(spark, times.parse_time, "string", expected) == expected


def test_parse_time_returns_null_for_invalid_input(spark):
    # Synthetic invalid inputs, including formats that Spark's own cast would accept.
    invalid_inputs = [
        *(
            None,
            "",
            "  ",
            "now",
            "epoch",
            "2024",
            "2024-01",
            "2024-1-5",
            "08:09:10",
            "01/05/2024 08:09",
        ),
        *(
            "2023-02-29 08:00:00",
            "2024-13-01",
            "2024-01-05 24:00:00",
            "2024-01-05 08:60:00",
            "0000-00-00 00:00:00",
        ),
        *(
            "2024-01-05 08:09:10 EST",
            "2024-01-05 08:09:10+25:00",
            "2024-01-05  08:09:10",
            "２０２４-01-05",
        ),
        "2024-01-05 08:09:10" + " " * 50_000 + "x",
    ]
    assert apply_to_values(
        spark, times.parse_time, "string", invalid_inputs
    ) == dict.fromkeys(invalid_inputs)


def test_utc_text_includes_fractional_seconds_only_when_nonzero(spark):
    expected = {
        utc_timestamp(text): text
        for text in (
            "2024-01-05 08:00:00",
            "2024-01-05 08:00:00.25",
            "1969-12-31 23:59:59.5",
        )
    }
    assert apply_to_values(spark, times.utc_text, "timestamp", expected) == expected


def test_calendar_fields_handle_pre_epoch_times_and_ignore_session_timezone(
    spark, set_conf
):
    set_conf("spark.sql.session.timeZone", "America/New_York")

    def extract_calendar_fields(timestamp):
        return F.array(
            *times.year_and_month(timestamp).values(),
            times.day_of_week(timestamp),
            times.utc_hour(timestamp),
        )

    expected = {
        utc_timestamp("1969-12-31 23:59:59.5"): [1969, 12, 4, 23],
        utc_timestamp("2024-09-01 00:00"): [2024, 9, 1, 0],
    }
    assert (
        apply_to_values(spark, extract_calendar_fields, "timestamp", expected)
        == expected
    )


def test_rush_hour_and_weekend_flags_are_zero_for_null(spark):
    rush_flags = apply_to_values(spark, times.rush_hour_flag, "int", [None, *range(24)])
    assert rush_flags == {
        hour: int(hour in (7, 8, 9, 10, 16, 17, 18, 19)) for hour in rush_flags
    }
    assert apply_to_values(spark, times.weekend_flag, "int", [None, 1, 2, 6, 7]) == {
        None: 0,
        1: 1,
        2: 0,
        6: 0,
        7: 1,
    }


def test_number_parsing_is_strict(spark):
    valid = {" 12 ": 12.0, "-1.5": -1.5, "+.5": 0.5, "7.": 7.0, "4.07E+1": 40.7}
    invalid = dict.fromkeys(
        [None, "", ".", "NaN", "Infinity", "n/a", "1,5", "≈1", "1d", "0x10", "1e", "١"]
    )
    assert (
        apply_to_values(spark, numbers.parse_number, "string", valid | invalid)
        == valid | invalid
    )


def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark):
    rng = random.Random(1)
    cents = [rng.randint(-(10**9), 10**11) for _ in range(5000)]
    amounts_df = create_local_df(
        spark,
        {"amount": "double"},
        [[None], [math.nan], *([value / 100] for value in cents)],
    )
    sums = {
        amounts_df.repartition(n_partitions).agg(numbers.exact_sum("amount")).first()[0]
        for n_partitions in (1, 7)
    }
    assert sums == {sum(cents) / 100}


def test_exact_sum_preserves_sub_cent_precision(spark):
    amounts_df = create_local_df(spark, {"amount": "double"}, [[0.004]] * 1000)
    assert amounts_df.agg(numbers.exact_sum("amount")).first()[0] == pytest.approx(4.0)


def test_quotients_round_half_away_from_zero(spark):
    pairs = [
        (Decimal(cents) / 100, count)
        for cents in range(-600, 600, 7)
        for count in (1, 2, 3, 8, 14)
    ]
    df = create_local_df(
        spark,
        {"total": "double", "n": "bigint"},
        [(float(total), n) for total, n in pairs],
    )
    expected = [
        float((total / count).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total, count in pairs
    ]
    assert column(df, numbers.rounded_quotient(F.col("total"), F.col("n"))) == expected


def test_distance_matches_unit_vector_great_circle_formula(spark):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    rng = random.Random(2)
    pairs = [[rng.uniform(-700, 700) for _ in COORDINATE_COLUMNS] for _ in range(500)]
    chords = (
        math.dist(to_unit_vector(*pair[:2]), to_unit_vector(*pair[2:]))
        for pair in pairs
    )
    expected = [round(2 * 3958.8 * math.asin(chord / 2), 2) for chord in chords]
    assert compute_trip_miles(spark, *pairs) == expected
    assert (
        compute_trip_miles(spark, *(pair[2:] + pair[:2] for pair in pairs)) == expected
    )


def test_distance_edge_cases(spark):
    expected = {
        (40.7, -74.0, 40.7, -74.0): 0.0,
        (40.7, -74.0, -40.7, 106.0): 12436.94,
        (math.nan, 1.0, 2.0, 3.0): 0.0,
        (math.nan, 1.0, -math.inf, 3.0): None,
        (math.nan, 1.0, 2.0, None): None,
    }
    assert compute_trip_miles(spark, *expected) == list(expected.values())


def test_web_mercator_extent_is_square(spark):
    corner = (
        spark.range(1)
        .withColumns(geo.web_mercator_columns(F.lit(85.0511287798066), F.lit(180.0)))
        .first()
    )
    assert (corner.map_x, corner.map_y) == pytest.approx(
        (20037508.342789, 20037508.342789), abs=1e-3
    )

"""DuckDB SQL equivalents of the queries in :mod:`tripmesh.queries.model_inputs`."""

from __future__ import annotations

from tripmesh.functions.geo import AIRPORTS
from tripmesh.queries.common_sql import (
    is_rush_hour,
    parse_iso_time,
    haversine_miles,
    build_query,
    to_utc,
)

_HAS_VALID_COORDINATES = "abs(start_lat) <= 90 AND abs(start_lon) <= 180 AND abs(end_lat) <= 90 AND abs(end_lon) <= 180"
_HAS_DISTANCE = "haversine_miles >= 0 AND NOT isnan(haversine_miles)"
_IS_SCORABLE = f"start_time IS NOT NULL AND {_HAS_VALID_COORDINATES} AND passenger_count > 0 AND {_HAS_DISTANCE}"
_HAS_FARE = "fare_amt >= 0 AND NOT isnan(fare_amt)"

_FEATURES = """
    start_lat, start_lon, end_lat, end_lon, haversine_miles, passenger_count,
    pickup_hour, day_of_week, is_weekend, pickup_month, is_rush_hour,
    pickup_dist_jfk, dropoff_dist_jfk, pickup_dist_lga, dropoff_dist_lga, pickup_dist_ewr, dropoff_dist_ewr
"""
_AIRPORT_DISTANCES = ", ".join(
    f"{haversine_miles('start_lat', 'start_lon', *coords, 3958.7613)} AS pickup_dist_{airport}, "
    f"{haversine_miles('end_lat', 'end_lon', *coords, 3958.7613)} AS dropoff_dist_{airport}"
    for airport, coords in AIRPORTS.items()
)
_SPLIT_NAME = """
    CASE WHEN row_no <= greatest(1, least(floor(0.7::DOUBLE * n), n - 2)) THEN 'train'
         WHEN row_no <= greatest(least(floor(0.7::DOUBLE * n), n - 2) + 1, floor(0.85::DOUBLE * n)) THEN 'validation'
         ELSE 'test' END AS split_name
"""


def featured(table: str) -> str:
    """Build the CTEs defining ``featured``: the table's scorable rows with feature columns and a feature vector."""
    return f"""
    timed AS (
        SELECT COLUMNS(lambda name: name NOT IN ('start_time', 'passenger_count', 'pickup_year', 'pickup_month')),
               {to_utc("start_time")} AS start_time, passenger_count::DOUBLE AS passenger_count
        FROM {table} WHERE {_IS_SCORABLE}
    ),
    featured AS (
        SELECT *, year(start_time)::INT AS pickup_year, month(start_time)::DOUBLE AS pickup_month,
               hour(start_time)::DOUBLE AS pickup_hour, dayofweek(start_time)::DOUBLE AS day_of_week,
               (isodow(start_time) >= 6)::DOUBLE AS is_weekend, {is_rush_hour("start_time")}::DOUBLE AS is_rush_hour,
               {_AIRPORT_DISTANCES}, [{_FEATURES}] AS features
        FROM timed
    )
    """


# Defines the `labelled` CTE: one row per valid (Silver trip, target) pair.
LABELLED_CTES = f"""
{featured("silver_trips")},
labelled AS (
    SELECT *, 'duration' AS target_alias, trip_duration_sec::DOUBLE AS label_value
    FROM featured WHERE trip_duration_sec > 0
    UNION ALL SELECT *, 'fare', fare_amt FROM featured WHERE {_HAS_FARE}
)
"""

# Defines the `split` CTE: labelled trips with row_no and split_name.
SPLIT_CTES = f"""
{LABELLED_CTES},
split AS (
    SELECT *, row_number() OVER (PARTITION BY target_alias ORDER BY start_time, trip_id) AS row_no,
           count(*) OVER (PARTITION BY target_alias) AS n, {_SPLIT_NAME}
    FROM labelled
)
"""

DURATION_FEATURES = build_query(
    LABELLED_CTES,
    f"SELECT trip_id, {_FEATURES}, label_value AS trip_duration_sec FROM labelled WHERE target_alias = 'duration'",
)

REQUEST_FEATURES = build_query(
    featured("trip_requests"), "SELECT trip_id, start_time, features FROM featured"
)

ROW_OUTCOMES = f"""
SELECT target_alias, pickup_year, pickup_month,
       CASE WHEN ({_HAS_VALID_COORDINATES}) IS NOT TRUE THEN 'bad_coordinate'
            WHEN (passenger_count > 0) IS NOT TRUE THEN 'bad_passengers'
            WHEN ({_HAS_DISTANCE}) IS NOT TRUE THEN 'bad_haversine'
            WHEN if(target_alias = 'fare', {_HAS_FARE}, trip_duration_sec > 0) THEN 'usable'
            ELSE 'bad_label' END AS outcome,
       count(*) AS n_rows
FROM silver_trips, (VALUES ('duration'), ('fare')) targets(target_alias) GROUP BY ALL
"""

EXTRACT_VALIDATION_RESULTS = f"""
SELECT extract_id, count(*) AS n_rows, count(*) - count(start_time) AS null_times,
       count(start_time) - count(parsed) AS bad_times, min(start_time) FILTER (parsed IS NULL) AS first_bad_time,
       bad_times = 0 AS accepted
FROM (SELECT *, {parse_iso_time("start_time")} AS parsed FROM trip_extracts) GROUP BY extract_id
"""

_NUMERIC_CASTS = ", ".join(
    rf"TRY_CAST(regexp_extract({column}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS {column}"
    for column in (
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
        "passenger_count",
        "haversine_miles",
        "fare_amt",
    )
)

TYPED_EXTRACT_ROWS = build_query(
    f"""
    verdicts AS ({EXTRACT_VALIDATION_RESULTS}),
    typed AS (SELECT extract_id, {parse_iso_time("start_time")} AS start_time, {_NUMERIC_CASTS} FROM trip_extracts)
    """,
    f"""
    SELECT typed.* EXCLUDE (fare_amt), month(start_time)::DOUBLE AS pickup_month, fare_amt
    FROM typed JOIN verdicts USING (extract_id) WHERE accepted AND {_IS_SCORABLE} AND {_HAS_FARE}
    """,
)

SPLIT_BY_TIME_AND_ID = build_query(
    SPLIT_CTES,
    "SELECT row_no, trip_id, start_time, split_name FROM split WHERE target_alias = 'duration'",
)

SPLIT_BY_TIME_AND_LOCATION = build_query(
    LABELLED_CTES,
    f"""
    SELECT row_no, start_time, start_lat, start_lon, end_lat, end_lon, passenger_count, {_SPLIT_NAME}
    FROM (
        SELECT *, count(*) OVER () AS n,
               row_number() OVER in_order AS row_no
        FROM labelled WHERE target_alias = 'fare'
        WINDOW in_order AS (ORDER BY start_time, start_lat, start_lon, end_lat, end_lon, passenger_count)
    )
    """,
)

SPLIT_STATS = build_query(
    SPLIT_CTES,
    """
    SELECT target_alias, split_name, count(*) AS n_rows, max(row_no) AS last_row_no, min(start_time) AS min_start,
           max(start_time) AS max_start, avg(label_value) AS label_mean, count(*) >= 100 AS enough_rows
    FROM split GROUP BY ALL
    """,
)

_TRAIN_FEATURES = build_query(
    SPLIT_CTES,
    f"SELECT {_FEATURES} FROM split WHERE target_alias = 'fare' AND split_name = 'train'",
)
_REQUEST_DRIFT_FEATURES = build_query(
    featured("trip_requests"), f"SELECT {_FEATURES} FROM featured"
)

FEATURE_DRIFT = f"""
SELECT feature, train_mean, train_std, request_mean, request_std,
       if(varies, (request_mean - train_mean) / train_std, NULL) AS mean_shift
FROM (
    SELECT name AS feature, favg(value) AS train_mean, stddev_pop(value) AS train_std, min(value) < max(value) AS varies
    FROM (UNPIVOT ({_TRAIN_FEATURES}) ON COLUMNS(*)) GROUP BY name
) LEFT JOIN (
    SELECT name AS feature, favg(value) AS request_mean, stddev_pop(value) AS request_std
    FROM (UNPIVOT ({_REQUEST_DRIFT_FEATURES}) ON COLUMNS(*)) GROUP BY name
) USING (feature)
"""

"""DuckDB SQL for the final output of the queries in :mod:`tripmesh.queries.streams`, after all input is processed."""

from tripmesh.queries.common_sql import (
    CLEAN_TRIPS_CTES,
    VALIDATION_CTE,
    SILVER_PICKUPS_CTE,
    TOTAL_FARE,
    build_query,
)

RAW_ROWS_PER_BATCH = f"""
SELECT batch_id, count(*) AS n_rows, {TOTAL_FARE},
       coalesce(sum(length(trip_pickup_datetime)), 0)::BIGINT AS pickup_text_chars
FROM raw_trips GROUP BY batch_id
"""

OUTCOMES_PER_BATCH = build_query(
    VALIDATION_CTE,
    "SELECT batch_id, coalesce(reason, 'clean') AS outcome, count(*) AS n_rows FROM judged GROUP BY ALL",
)

DISTINCT_TRIPS_PER_DAY = build_query(
    CLEAN_TRIPS_CTES,
    f"""
    SELECT start_time::DATE AS pickup_date, count(*) AS total_trips, {TOTAL_FARE}
    FROM (
        SELECT DISTINCT start_time, end_time, start_lat, start_lon, end_lat, end_lon,
                        passenger_count, trip_distance, fare_amt
        FROM clean
    ) GROUP BY ALL
    """,
)

CELL_PEAKS = build_query(
    SILVER_PICKUPS_CTE,
    f"""
    SELECT start_geo_hash, count(*) AS total_trips, {TOTAL_FARE},
           first(pickup_hour ORDER BY in_hour DESC, pickup_hour) AS peak_hour, max(in_hour) AS peak_trips
    FROM (SELECT *, count(*) OVER (PARTITION BY start_geo_hash, pickup_hour) AS in_hour FROM pickups)
    GROUP BY start_geo_hash
    """,
)

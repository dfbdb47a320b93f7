"""DuckDB SQL equivalents of the queries in :mod:`tripmesh.queries.demand`."""

from tripmesh.queries.cells_sql import CELL_CENTRE_CTES, GRID_CTES
from tripmesh.queries.common_sql import (
    TOTAL_FARE,
    is_rush_hour,
    haversine_miles,
    build_query,
    to_utc,
)

_CELL_IDS_CTE = "ids(cell) AS (SELECT DISTINCT unnest([start_geo_hash, end_geo_hash]) FROM silver_trips)"

CELL_CENTRES = build_query(
    GRID_CTES,
    _CELL_IDS_CTE,
    CELL_CENTRE_CTES,
    """
    SELECT cell AS geo_hash, lat AS centre_lat, lon AS centre_lon, map_x, map_y
    FROM ids LEFT JOIN centres USING (cell) WHERE cell IS NOT NULL
    """,
)

ANCESTOR_TOTALS = build_query(
    GRID_CTES,
    _CELL_IDS_CTE,
    CELL_CENTRE_CTES,
    f"""
    SELECT resolution::INT AS resolution,
           '8' || resolution || printf('%x', bits | ((1::BIGINT << (45 - 3 * resolution)) - 1))[3:] AS parent_cell,
           count(DISTINCT cell) AS child_cells, count(*) AS total_trips, {TOTAL_FARE}
    FROM centres JOIN decoded USING (cell) JOIN silver_trips ON cell = start_geo_hash, range(5, 8) levels(resolution)
    GROUP BY ALL
    """,
)

FLOWS_BETWEEN_CELLS = f"""
SELECT start_geo_hash, end_geo_hash, count(*) AS total_trips, {TOTAL_FARE},
       avg(trip_duration_sec) FILTER (trip_duration_sec > 0) AS avg_duration_sec,
       sum(trip_distance) FILTER (moved) / sum(haversine_miles) FILTER (moved) AS detour_ratio
FROM (SELECT *, haversine_miles > 0 AND NOT isnan(haversine_miles) AS moved FROM silver_trips)
WHERE start_geo_hash IS NOT NULL AND end_geo_hash IS NOT NULL GROUP BY ALL
"""

PICKUPS_AND_DROPOFFS = f"""
SELECT geo_hash, hour_of_day::INT AS hour_of_day, coalesce(gone, 0) AS pickups, coalesce(come, 0) AS dropoffs,
       dropoffs - pickups AS net_arrivals
FROM (
    SELECT start_geo_hash AS geo_hash, hour({to_utc("start_time")}) AS hour_of_day, count(*) AS gone
    FROM silver_trips GROUP BY ALL
) FULL JOIN (
    SELECT end_geo_hash AS geo_hash, hour({to_utc("end_time")}) AS hour_of_day, count(*) AS come
    FROM silver_trips GROUP BY ALL
) USING (geo_hash, hour_of_day)
WHERE geo_hash IS NOT NULL
"""

WEEKLY_PROFILE = f"""
SELECT (dayofweek(began) + 1)::INT AS day_of_week, hour(began)::INT AS pickup_hour,
       if(isodow(began) >= 6, 1, 0) AS is_weekend, {is_rush_hour("began")} AS is_rush_hour, count(*) AS total_trips,
       avg(fare_amt) FILTER (fare_amt >= 0 AND NOT isnan(fare_amt)) AS avg_fare,
       avg(trip_duration_sec) FILTER (trip_duration_sec > 0) AS avg_duration_sec
FROM (SELECT *, {to_utc("start_time")} AS began FROM silver_trips) GROUP BY ALL
"""

AIRPORT_TRAFFIC = build_query(
    """
    airports(airport, airport_lat, airport_lon) AS (
        VALUES ('jfk', 40.6413, -73.7781), ('lga', 40.7769, -73.8740), ('ewr', 40.6895, -74.1745)
    ),
    stops(direction, lat, lon, fare_amt) AS (
        SELECT 'pickup', start_lat, start_lon, fare_amt FROM silver_trips
        UNION ALL SELECT 'dropoff', end_lat, end_lon, fare_amt FROM silver_trips
    )
    """,
    f"""
    SELECT airport, direction, count(*) AS total_trips,
           count(*) / (SELECT count(*) FROM silver_trips) AS trip_share, {TOTAL_FARE}
    FROM stops, airports
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND {haversine_miles("lat", "lon", "airport_lat", "airport_lon", 3958.7613)} <= 1
    GROUP BY airport, direction
    """,
)

"""DuckDB SQL for the queries in :mod:`tripmesh.queries.trips`."""

from tripmesh.queries.common_sql import (
    VALIDATION_CTE,
    RAW_CELLS_CTES,
    is_rush_hour,
    rounded_divide,
    build_query,
    total,
)

_CALENDAR_COLUMNS = """
    year(start_time)::INT AS pickup_year, month(start_time)::INT AS pickup_month, hour(start_time)::INT AS pickup_hour,
    (dayofweek(start_time) + 1)::INT AS day_of_week, if(isodow(start_time) >= 6, 1, 0) AS is_weekend
"""

_WIDE = f"""
wide AS (
    SELECT judged.* EXCLUDE (start_time, end_time, haversine_miles, reason),
           start_time AS pickup_datetime, cell AS h3_index, haversine_miles, {_CALENDAR_COLUMNS}
    FROM judged LEFT JOIN cells ON lat = start_lat AND lon = start_lon
    WHERE start_lat <> 0 AND start_lon <> 0 AND end_lat IS NOT NULL AND end_lon IS NOT NULL
      AND passenger_count > 0 AND trip_distance > 0 AND NOT isnan(trip_distance)
)
"""

PARSED_TIMES = build_query(
    VALIDATION_CTE,
    f"""
    SELECT batch_id, trip_pickup_datetime, trip_dropoff_datetime, start_time, end_time,
           (floor(epoch(end_time)) - floor(epoch(start_time)))::BIGINT AS trip_duration_sec,
           {_CALENDAR_COLUMNS}, {is_rush_hour("start_time")} AS is_rush_hour
    FROM judged
    """,
)

HAVERSINE_DISTANCES = build_query(
    VALIDATION_CTE,
    "SELECT batch_id, start_lat, start_lon, end_lat, end_lon, haversine_miles FROM judged",
)

INDEXED_POINTS = build_query(
    RAW_CELLS_CTES,
    """
    SELECT lat AS point_lat, lon AS point_lon, cell AS geo_hash, count(*) AS n_points
    FROM points LEFT JOIN cells USING (lat, lon) WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
    """,
)

RULE_VIOLATIONS_PER_BATCH = build_query(
    VALIDATION_CTE,
    """
    SELECT batch_id, count(*) AS raw_rows,
           count(*) FILTER (reason = 'null_coordinate') AS null_coordinate,
           count(*) FILTER (0 IN (start_lat, start_lon, end_lat, end_lon)) AS zero_coordinate,
           count(*) FILTER (coalesce(passenger_count, 0) <= 0) AS bad_passengers,
           count(*) FILTER (coalesce(trip_distance, 0) <= 0 OR isnan(trip_distance)) AS bad_distance,
           count(*) FILTER (start_time IS NULL OR end_time IS NULL) AS bad_time,
           count(*) FILTER (reason IS NULL) AS clean_rows, clean_rows / raw_rows AS clean_share
    FROM judged GROUP BY batch_id
    """,
)

REJECTED_ROWS = build_query(
    VALIDATION_CTE,
    "SELECT * EXCLUDE (start_time, end_time, haversine_miles) FROM judged WHERE reason IS NOT NULL",
)

WIDE_TRIPS = build_query(VALIDATION_CTE, RAW_CELLS_CTES, _WIDE, "SELECT * FROM wide")

HOTSPOTS = build_query(
    VALIDATION_CTE,
    RAW_CELLS_CTES,
    _WIDE,
    f"""
    means AS (
        SELECT h3_index, pickup_hour, count(*) AS total_trips,
               {rounded_divide(total("fare_amt"), "count(fare_amt)")} AS fare,
               {rounded_divide(total("trip_distance"), "count(trip_distance)")} AS recorded,
               {rounded_divide(total("haversine_miles"), "count(haversine_miles)")} AS straight
        FROM wide GROUP BY h3_index, pickup_hour
    )
    """,
    f"""
    SELECT h3_index, pickup_hour, total_trips, fare::DOUBLE AS avg_fare,
           recorded::DOUBLE AS avg_recorded_distance, straight::DOUBLE AS avg_haversine_distance,
           ({rounded_divide("sum(fare) OVER so_far", "count(fare) OVER so_far")})::DOUBLE AS running_avg_fare
    FROM means WINDOW so_far AS (PARTITION BY h3_index ORDER BY pickup_hour NULLS FIRST)
    """,
)

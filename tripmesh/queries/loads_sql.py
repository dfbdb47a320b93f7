"""DuckDB SQL equivalents of the queries in :mod:`tripmesh.queries.loads`. Each processes all batches at once."""

from tripmesh.queries.common_sql import (
    CLEAN_TRIPS_CTES,
    GOLD_CTES,
    GOLD_WITH_STATE_CTES,
    RAW_CELLS_CTES,
    RAW_PICKUPS_CTES,
    TOTAL_FARE,
    build_query,
    total,
    to_utc,
)

_IS_TRIP_FILE = "ends_with(file_name, '.parquet') AND file_name[1] NOT IN ('.', '_')"

# Defines the `transfers` CTE: complete and failed transfer counts per delivered batch.
TRANSFERS_CTE = f"""
transfers AS (
    SELECT batch_id, count(*) FILTER (bytes_received = bytes_expected) AS intact, count(*) - intact AS failed
    FROM landing_files WHERE batch_id IS NOT NULL AND {_IS_TRIP_FILE} GROUP BY batch_id
)
"""

_TILE_AGGREGATES = f"""
    coalesce(sum(total_trips), 0)::BIGINT AS total_trips, {total("total_fare")}::DOUBLE AS total_fare,
    {total("total_recorded_distance")}::DOUBLE AS total_recorded_distance, {total("avg_fare")}::DOUBLE AS sum_avg_fare
"""

GOLD_FROM_RAW_TRIPS = build_query(RAW_PICKUPS_CTES, GOLD_CTES, "SELECT * FROM gold")

GOLD_FROM_STATE_AND_RAW_TRIPS = build_query(
    RAW_PICKUPS_CTES, GOLD_WITH_STATE_CTES, "SELECT * FROM gold"
)

SILVER_FROM_RAW_TRIPS = build_query(
    CLEAN_TRIPS_CTES,
    RAW_CELLS_CTES,
    """
    SELECT trip_id, start_time, end_time, start_lat, start_lon, end_lat, end_lon, passenger_count, trip_distance,
           fare_amt, (floor(epoch(end_time)) - floor(epoch(start_time)))::BIGINT AS trip_duration_sec,
           (dayofweek(start_time) + 1)::INT AS day_of_week, if(isodow(start_time) >= 6, 1, 0) AS is_weekend,
           pickup.cell AS start_geo_hash, dropoff.cell AS end_geo_hash, haversine_miles, pickup_year, pickup_month
    FROM clean
    LEFT JOIN cells pickup ON pickup.lat = start_lat AND pickup.lon = start_lon
    LEFT JOIN cells dropoff ON dropoff.lat = end_lat AND dropoff.lon = end_lon
    """,
)

DISTINCT_TRIPS = build_query(
    CLEAN_TRIPS_CTES,
    "SELECT trip_id, min(batch_id) AS first_batch_id, start_time, fare_amt FROM clean GROUP BY ALL",
)

DELIVERED_BATCHES = build_query(
    CLEAN_TRIPS_CTES,
    TRANSFERS_CTE,
    f"""
    SELECT batch_id, intact AS deliveries, count(trip_id) AS silver_rows, {TOTAL_FARE}
    FROM transfers LEFT JOIN clean USING (batch_id) WHERE intact > 0 GROUP BY ALL
    """,
)

TRIPS_BY_DELAY = build_query(
    CLEAN_TRIPS_CTES,
    f"""
    arrivals AS (
        SELECT batch_id, {to_utc("min(listed_at)")}::DATE AS arrived_on
        FROM landing_files WHERE bytes_received = bytes_expected AND {_IS_TRIP_FILE} GROUP BY batch_id
    )
    """,
    f"""
    SELECT (arrived_on - start_time::DATE)::INT AS delay_days, count(DISTINCT batch_id) AS batches,
           count(*) AS total_trips, {TOTAL_FARE}
    FROM clean LEFT JOIN arrivals USING (batch_id) GROUP BY ALL
    """,
)

FILE_INGESTION_STATUSES = build_query(
    f"""
    listed AS (
        SELECT *, {_IS_TRIP_FILE} AS matches, max(modified_at) FILTER ({_IS_TRIP_FILE}) OVER earlier AS newest
        FROM landing_files
        WINDOW earlier AS (ORDER BY epoch_us(listed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ),
    verdicts AS (
        SELECT *, CASE WHEN NOT matches THEN 'filtered' WHEN modified_at <= newest THEN 'stale' ELSE 'taken' END verdict
        FROM listed
    )
    """,
    f"""
    SELECT file_id, verdict, {to_utc("newest")} AS seen_until,
           if(verdict = 'taken', (row_number() OVER queue + 199) // 200, NULL) AS intake_round
    FROM verdicts WINDOW queue AS (PARTITION BY verdict ORDER BY listed_at, modified_at, file_id)
    """,
)

CELL_HOUR_SUMS_PER_BATCH = build_query(
    RAW_PICKUPS_CTES,
    f"""
    SELECT batch_id, start_geo_hash, pickup_hour, count(*) AS batch_trip_count,
           {total("fare_amt")}::DOUBLE AS batch_total_fare,
           {total("trip_distance")}::DOUBLE AS batch_total_recorded_distance,
           {total("haversine_miles")}::DOUBLE AS batch_total_haversine_distance
    FROM pickups GROUP BY ALL
    """,
)

DASHBOARD_TILES = build_query(
    RAW_PICKUPS_CTES,
    GOLD_CTES,
    f"""
    SELECT 'total' AS tile, NULL::VARCHAR AS start_geo_hash, NULL::INT AS pickup_hour, {_TILE_AGGREGATES} FROM gold
    UNION ALL SELECT 'hour', NULL, pickup_hour, {_TILE_AGGREGATES} FROM gold GROUP BY pickup_hour
    UNION ALL SELECT 'cell', start_geo_hash, NULL, {_TILE_AGGREGATES} FROM gold GROUP BY start_geo_hash
    """,
)

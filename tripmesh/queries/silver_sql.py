"""DuckDB SQL for the queries in :mod:`tripmesh.queries.silver`."""

from tripmesh.queries.common_sql import (
    CLEAN_TRIPS_CTES,
    SILVER_PICKUPS_CTE,
    TOTAL_FARE,
    build_query,
    total,
    to_utc,
)

_RANKED_BY_MONTH = "aged AS (SELECT *, dense_rank() OVER (ORDER BY pickup_year DESC, pickup_month DESC) AS age FROM silver_trips)"

MONTH_SUMMARIES = f"""
SELECT pickup_year, pickup_month, count(*) AS n_rows, {TOTAL_FARE},
       {to_utc("min(start_time)")} AS first_start, {to_utc("max(start_time)")} AS last_start,
       0::BIGINT AS rows_with_pickup_text
FROM silver_trips GROUP BY pickup_year, pickup_month
"""

MONTHLY_COUNTS_BEFORE_AFTER_APPEND = build_query(
    CLEAN_TRIPS_CTES,
    """
    SELECT pickup_year, pickup_month, count(*) FILTER (is_old) AS rows_before, count(*) AS rows_after,
           rows_before = 0 AS is_new
    FROM (
        SELECT pickup_year, pickup_month, true AS is_old FROM silver_trips
        UNION ALL SELECT pickup_year, pickup_month, false FROM clean
    ) GROUP BY pickup_year, pickup_month
    """,
)

LATEST_MONTHS_DAILY_TOTALS = build_query(
    _RANKED_BY_MONTH,
    f"""
    SELECT pickup_year, pickup_month, {to_utc("start_time")}::DATE AS pickup_date, count(*) AS total_trips, {TOTAL_FARE}
    FROM aged WHERE age <= 3 GROUP BY ALL
    """,
)

MONTHLY_COUNTS_BEFORE_AFTER_REPAIR = build_query(
    _RANKED_BY_MONTH,
    f"""
    SELECT pickup_year, pickup_month, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
           age = 1 AS rewritten, {total("if(stays, fare_amt, NULL)")}::DOUBLE AS total_fare
    FROM (SELECT *, age > 1 OR row_number() OVER (PARTITION BY trip_id) = 1 AS stays FROM aged) GROUP BY ALL
    """,
)

# Totals that compaction must preserve. File counts are omitted because they depend on the cluster.
MONTHLY_TOTALS = f"""
SELECT pickup_year, pickup_month, count(*) AS n_rows, count(DISTINCT trip_id) AS distinct_trips, {TOTAL_FARE}
FROM silver_trips GROUP BY pickup_year, pickup_month
"""

REPLAYED_TRIPS = build_query(
    SILVER_PICKUPS_CTE,
    f"""
    SELECT start_geo_hash, pickup_hour, count(*) AS stored_trips, count(DISTINCT trip_id) AS distinct_trips,
           stored_trips - distinct_trips AS extra_trips,
           {total("if(copy_no > 1, fare_amt, 0)")}::DOUBLE AS extra_fare, max(copy_no) AS max_copies
    FROM (SELECT *, row_number() OVER (PARTITION BY trip_id) AS copy_no FROM pickups)
    GROUP BY start_geo_hash, pickup_hour HAVING max(copy_no) > 1
    """,
)

SUSPECT_TRIPS_PER_MONTH = build_query(
    """
    doubted AS (
        SELECT pickup_year, pickup_month, [
            greatest(abs(start_lat), abs(end_lat)) > 90 OR greatest(abs(start_lon), abs(end_lon)) > 180,
            trip_duration_sec <= 0,
            trip_duration_sec > 10800,
            trip_duration_sec > 0 AND trip_distance * 3600 > trip_duration_sec * 80,
            trip_distance < haversine_miles * 0.9,
            fare_amt IS NULL OR fare_amt < 0 OR isnan(fare_amt)
        ] AS doubts
        FROM silver_trips
    )
    """,
    """
    SELECT pickup_year, pickup_month, count(*) AS n_rows,
           count(*) FILTER (doubts[1]) AS off_earth, count(*) FILTER (doubts[2]) AS no_duration,
           count(*) FILTER (doubts[3]) AS too_long, count(*) FILTER (doubts[4]) AS too_fast,
           count(*) FILTER (doubts[5]) AS shorter_than_straight, count(*) FILTER (doubts[6]) AS no_fare,
           count(*) FILTER (list_contains(doubts, true)) AS suspect_rows, suspect_rows / n_rows AS suspect_share
    FROM doubted GROUP BY pickup_year, pickup_month
    """,
)

"""DuckDB SQL equivalents of the queries in :mod:`tripmesh.queries.gold`."""

from tripmesh.queries.cells_sql import CELL_CENTRE_CTES, GRID_CTES
from tripmesh.queries.common_sql import (
    GOLD_CTES,
    GOLD_WITH_STATE_CTES,
    SILVER_PICKUPS_CTE,
    TOTAL_FARE,
    rounded_divide,
    build_query,
    total,
    to_utc,
)

_PICKUP_CENTRE_CTES = f"{GRID_CTES}, ids(cell) AS (SELECT start_geo_hash FROM silver_trips), {CELL_CENTRE_CTES}"
_FARE_AVERAGES = f"""
    {total("avg_fare")}::DOUBLE AS sum_avg_fare, sum(gold.total_fare) / sum(gold.total_trips) AS weighted_avg_fare
"""

GOLD_FROM_SILVER = build_query(SILVER_PICKUPS_CTE, GOLD_CTES, "SELECT * FROM gold")

GOLD_FROM_STATE_AND_SILVER = build_query(
    SILVER_PICKUPS_CTE, GOLD_WITH_STATE_CTES, "SELECT * FROM gold"
)

GOLD_LATEST_MONTH_DEDUPLICATED = build_query(
    f"""
    pickups AS (
        SELECT *, hour({to_utc("start_time")})::INT AS pickup_hour FROM silver_trips
        QUALIFY start_geo_hash IS NOT NULL AND (
            rank() OVER (ORDER BY pickup_year DESC, pickup_month DESC) > 1
            OR row_number() OVER (PARTITION BY trip_id) = 1
        )
    )
    """,
    GOLD_CTES,
    "SELECT * FROM gold",
)

MERGED_TOTALS = build_query(
    SILVER_PICKUPS_CTE,
    GOLD_WITH_STATE_CTES,
    """
    SELECT start_geo_hash, pickup_hour, total_trips, total_fare, total_recorded_distance, total_haversine_distance,
           coalesce(added, 0) AS added_trips,
           CASE added_trips WHEN 0 THEN 'unchanged' WHEN total_trips THEN 'inserted' ELSE 'updated' END AS change_kind
    FROM gold LEFT JOIN (SELECT start_geo_hash, pickup_hour, count(*) AS added FROM pickups GROUP BY ALL)
    USING (start_geo_hash, pickup_hour)
    """,
)

RUNNING_FARES = build_query(
    SILVER_PICKUPS_CTE,
    f"""
    hours AS (
        SELECT start_geo_hash, pickup_hour, count(*) AS trips, {total("fare_amt")} AS fare,
               {rounded_divide("fare", "count(fare_amt)")} AS mean
        FROM pickups GROUP BY start_geo_hash, pickup_hour
    )
    """,
    f"""
    SELECT start_geo_hash, pickup_hour, (sum(trips) OVER so_far)::BIGINT AS cumulative_trips,
           (sum(fare) OVER so_far)::DOUBLE AS cumulative_fare,
           ({rounded_divide("sum(fare) OVER so_far", "cumulative_trips")})::DOUBLE AS weighted_running_fare,
           mean::DOUBLE AS hour_mean_fare,
           ({rounded_divide("sum(mean) OVER so_far", "count(mean) OVER so_far")})::DOUBLE AS unweighted_running_fare
    FROM hours WINDOW so_far AS (PARTITION BY start_geo_hash ORDER BY pickup_hour)
    """,
)

DASHBOARD_FEED = build_query(
    SILVER_PICKUPS_CTE,
    GOLD_CTES,
    _PICKUP_CENTRE_CTES,
    "SELECT gold.*, lat AS start_lat, lon AS start_lon FROM gold LEFT JOIN centres ON cell = start_geo_hash",
)

HEADLINE_TOTALS = build_query(
    SILVER_PICKUPS_CTE,
    GOLD_CTES,
    f"""
    SELECT coalesce(sum(total_trips), 0)::BIGINT AS total_trips, {total("total_fare")}::DOUBLE AS total_fare,
           {_FARE_AVERAGES}
    FROM gold
    """,
)

TRIPS_BY_HOUR = build_query(
    SILVER_PICKUPS_CTE,
    """
    SELECT pickup_hour, count(*) AS total_trips, count(*) / sum(count(*)) OVER () AS trip_share,
           row_number() OVER (ORDER BY count(*) DESC, pickup_hour) = 1 AS is_peak
    FROM pickups GROUP BY pickup_hour
    """,
)

CELL_TOTALS = build_query(
    SILVER_PICKUPS_CTE,
    GOLD_CTES,
    f"""
    SELECT start_geo_hash, sum(total_trips)::BIGINT AS total_trips, {total("total_fare")}::DOUBLE AS total_fare,
           {total("total_recorded_distance")}::DOUBLE AS total_recorded_distance, {_FARE_AVERAGES}
    FROM gold GROUP BY start_geo_hash
    """,
)

MAP_MARKS = build_query(
    SILVER_PICKUPS_CTE,
    GOLD_CTES,
    _PICKUP_CENTRE_CTES,
    """
    SELECT start_geo_hash, pickup_hour, lat AS start_lat, lon AS start_lon, map_x, map_y,
           total_trips, total_fare, avg_fare
    FROM gold JOIN centres ON cell = start_geo_hash
    WHERE map_x BETWEEN -8262016.4325652542 AND -8208118.293362678
      AND map_y BETWEEN 4957537.7744370596 AND 4996619.0217949534
    """,
)

CHEAP_HIGH_REVENUE_CELLS = build_query(
    SILVER_PICKUPS_CTE,
    f"""
    SELECT *, total_fare / total_trips AS avg_fare, quantile_cont(total_fare, 0.9) OVER () AS fare_threshold,
           sum(total_fare) OVER () / sum(total_trips) OVER () AS overall_avg_fare
    FROM (SELECT start_geo_hash, count(*) AS total_trips, {TOTAL_FARE} FROM pickups GROUP BY ALL)
    QUALIFY total_fare > fare_threshold AND avg_fare < overall_avg_fare
    """,
)

BUSIEST_CELLS = build_query(
    SILVER_PICKUPS_CTE,
    """
    SELECT (row_number() OVER ranking)::INT AS density_rank, start_geo_hash, count(*) AS total_trips,
           count(*) / sum(count(*)) OVER () AS trip_share,
           sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
    FROM pickups GROUP BY start_geo_hash
    WINDOW ranking AS (ORDER BY count(*) DESC, start_geo_hash) QUALIFY density_rank <= 20
    """,
)

BUSIEST_CELLS_BY_HOUR = build_query(
    SILVER_PICKUPS_CTE,
    f"""
    SELECT pickup_hour, (row_number() OVER ranking)::INT AS density_rank, start_geo_hash, count(*) AS total_trips,
           {TOTAL_FARE}, count(*) / sum(count(*)) OVER (PARTITION BY pickup_hour) AS hour_share
    FROM pickups GROUP BY pickup_hour, start_geo_hash
    WINDOW ranking AS (PARTITION BY pickup_hour ORDER BY count(*) DESC, start_geo_hash) QUALIFY density_rank <= 5
    """,
)

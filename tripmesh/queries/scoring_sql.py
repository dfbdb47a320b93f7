"""DuckDB SQL for the queries in :mod:`tripmesh.queries.scoring` and for the streaming fare quotes."""

from __future__ import annotations

from tripmesh.queries.common_sql import is_rush_hour, build_query, to_utc
from tripmesh.queries.model_inputs_sql import featured

# Aggregate expressions that require the columns target_alias, label_value and error.
ERROR_METRICS_SQL = """
    count(error) AS n_rows, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
    if(min(label_value) < max(label_value), 1 - avg(error * error) / var_pop(label_value), NULL) AS r2,
    avg(100 * abs(error) / label_value) FILTER (label_value > 1 AND target_alias = 'fare') AS mape_percent
"""

_INPUT_COLUMNS = (
    "passenger_count, start_lat, start_lon, end_lat, end_lon, haversine_miles"
)
_CALENDAR_COLUMNS = (
    "pickup_year, pickup_month, pickup_hour, day_of_week, is_weekend, is_rush_hour"
)


def _build_prediction_sql(table: str, target: str, columns: str) -> str:
    return build_query(
        featured(table),
        f"""
        newest AS (
            SELECT intercept, coefficients FROM saved_models WHERE target_alias = '{target}'
            ORDER BY created_at_utc DESC, model_path DESC LIMIT 1
        )
        """,
        f"SELECT {columns}, intercept + list_dot_product(coefficients, features) AS prediction FROM featured, newest",
    )


PREDICTED_DURATIONS = _build_prediction_sql(
    "trip_requests",
    "duration",
    f"trip_id, start_time, {_INPUT_COLUMNS}, {_CALENDAR_COLUMNS}",
)

PREDICTED_FARES = _build_prediction_sql(
    "silver_trips",
    "fare",
    f"trip_id, start_time, end_time, {_INPUT_COLUMNS}, fare_amt, {_CALENDAR_COLUMNS}",
)

FARE_QUOTES = _build_prediction_sql("trip_requests", "fare", "trip_id, start_time")

FARE_ERRORS_PER_CELL = f"""
SELECT start_geo_hash, count(*) AS n_rows, avg(prediction - fare_amt) AS mean_error,
       avg(abs(prediction - fare_amt)) AS mae, sqrt(avg((prediction - fare_amt) ** 2)) AS rmse
FROM ({_build_prediction_sql("silver_trips", "fare", "start_geo_hash, fare_amt")})
WHERE start_geo_hash IS NOT NULL AND fare_amt >= 0 AND NOT isnan(fare_amt) GROUP BY start_geo_hash
"""

RUN_METRICS = f"""
SELECT run_id, target_alias, {ERROR_METRICS_SQL}
FROM (
    SELECT run_id, target_alias, prediction - label_value AS error, if(error IS NULL, NULL, label_value) AS label_value
    FROM scored_trips
) GROUP BY run_id, target_alias
"""

ERRORS_PER_MONTH = f"""
SELECT run_id, target_alias, year(began)::INT AS pickup_year, month(began)::INT AS pickup_month,
       {is_rush_hour("began")} AS is_rush_hour,
       count(*) AS n_rows, avg(error) AS mean_error, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (SELECT *, {to_utc("start_time")} AS began, prediction - label_value AS error FROM scored_trips)
WHERE error IS NOT NULL GROUP BY ALL
"""

"""DuckDB SQL for the queries in :mod:`tripmesh.queries.training` whose results do not require a fitted model."""

from tripmesh.queries.common_sql import build_query
from tripmesh.queries.model_inputs_sql import SPLIT_CTES
from tripmesh.queries.scoring_sql import ERROR_METRICS_SQL

MEAN_BASELINE = build_query(
    SPLIT_CTES,
    f"""
    guessed AS (
        SELECT *, avg(label_value) FILTER (split_name = 'train') OVER (PARTITION BY target_alias) AS train_mean,
               train_mean - label_value AS error
        FROM split
    ),
    measured AS (SELECT target_alias, train_mean, {ERROR_METRICS_SQL} FROM guessed WHERE split_name = 'test' GROUP BY 1, 2)
    """,
    "SELECT * REPLACE (round(r2, 6) AS r2) FROM measured",
)

AUDIT_RUN_FACTS = build_query(
    SPLIT_CTES,
    """
    SELECT 'audit' AS run_id, 'fare' AS target_alias, 'fare_amt' AS label_column, 'lr' AS algorithm,
           'chronological_row_fraction' AS strategy, 42::BIGINT AS seed, count(*) AS total_valid_rows,
           count(*) FILTER (split_name = 'train') AS train_boundary_row,
           count(*) FILTER (split_name <> 'test') AS validation_boundary_row,
           avg(label_value) FILTER (split_name = 'train') AS train_mean,
           ['start_lat', 'start_lon', 'end_lat', 'end_lon', 'haversine_miles', 'passenger_count', 'pickup_hour',
            'day_of_week', 'is_weekend', 'pickup_month', 'is_rush_hour', 'pickup_dist_jfk', 'dropoff_dist_jfk',
            'pickup_dist_lga', 'dropoff_dist_lga', 'pickup_dist_ewr', 'dropoff_dist_ewr'] AS feature_columns,
           ['end_time', 'fare_amt', 'mta_tax', 'speed', 'surcharge', 'tip_amt', 'tolls_amt', 'total_amt',
            'trip_distance', 'trip_duration_sec'] AS excluded_post_trip_columns
    FROM split WHERE split.target_alias = 'fare'
    """,
)

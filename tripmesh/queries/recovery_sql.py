"""DuckDB SQL equivalents of the queries in :mod:`tripmesh.queries.recovery`: expected results of uninterrupted loads."""

from tripmesh.queries.common_sql import (
    CLEAN_TRIPS_CTES,
    GOLD_WITH_STATE_CTES,
    RAW_PICKUPS_CTES,
    build_query,
    total,
)
from tripmesh.queries.loads_sql import TRANSFERS_CTE

RECONCILIATION_BY_HOUR = build_query(
    RAW_PICKUPS_CTES,
    GOLD_WITH_STATE_CTES,
    f"""
    SELECT pickup_hour, coalesce(stored, 0) AS silver_rows, coalesce(trips, 0)::BIGINT AS gold_trips, gold_fare
    FROM (SELECT pickup_hour, count(*) AS stored FROM clean GROUP BY ALL)
    FULL JOIN (
        SELECT pickup_hour, sum(total_trips) AS trips, {total("total_fare")}::DOUBLE AS gold_fare FROM gold GROUP BY ALL
    ) USING (pickup_hour)
    """,
)

RECONCILIATION_BY_CELL = build_query(
    RAW_PICKUPS_CTES,
    f"""
    SELECT start_geo_hash, count(*) AS silver_rows, count(*) AS gold_trips, {total("fare_amt")}::DOUBLE AS gold_fare
    FROM pickups GROUP BY ALL
    """,
)

BATCH_OUTCOMES = build_query(
    CLEAN_TRIPS_CTES,
    TRANSFERS_CTE,
    """
    hits AS (
        SELECT batch_id, list(attempt) AS hit, min(fault) FILTER (attempt = 3) AS last_fault
        FROM load_faults GROUP BY ALL
    ),
    tried AS (
        SELECT *, if(intact > 0, [n FOR n IN [1, 2, 3] IF NOT list_contains(coalesce(hit, []), n)][1], NULL) AS success
        FROM transfers LEFT JOIN hits USING (batch_id)
    )
    """,
    """
    SELECT batch_id, intact AS intact_transfers, failed AS failed_transfers,
           if(intact = 0, 0, coalesce(success, 3)) AS load_attempts,
           if(success IS NULL, 'quarantined', 'loaded') AS outcome,
           CASE WHEN intact = 0 THEN 'no transfer arrived whole'
                WHEN success IS NULL THEN last_fault || ' after 3 attempts' END AS cause,
           if(success IS NULL, 0, coalesce(n_rows, 0)) AS silver_rows
    FROM tried LEFT JOIN (SELECT batch_id, count(*) AS n_rows FROM clean GROUP BY ALL) USING (batch_id)
    """,
)

GOLD_WITHOUT_RECALLED_BATCHES = build_query(
    "raw_trips AS (SELECT * FROM main.raw_trips ANTI JOIN batch_recalls USING (batch_id))",
    RAW_PICKUPS_CTES,
    GOLD_WITH_STATE_CTES,
    """
    SELECT start_geo_hash, pickup_hour, coalesce(stored, 0) AS silver_rows, gold.* EXCLUDE (start_geo_hash, pickup_hour)
    FROM gold LEFT JOIN (SELECT start_geo_hash, pickup_hour, count(*) AS stored FROM pickups GROUP BY ALL)
    USING (start_geo_hash, pickup_hour)
    """,
)

GOLD_AT_EACH_STAGE = build_query(
    RAW_PICKUPS_CTES,
    GOLD_WITH_STATE_CTES,
    f"""
    SELECT unnest(['loaded', 'failed']) AS stage, start_geo_hash, pickup_hour, total_trips, total_fare FROM gold
    UNION ALL
    SELECT 'rebuilt', start_geo_hash, pickup_hour, count(*), {total("fare_amt")}::DOUBLE FROM pickups GROUP BY ALL
    """,
)

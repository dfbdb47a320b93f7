"""SQL expressions and CTEs shared by the DuckDB reference queries.

Amounts are summed as decimals with scale 2, and quotients are rounded using integer arithmetic.
"""

from __future__ import annotations

from tripmesh.queries.cells_sql import POINT_TO_CELL_CTES, GRID_CTES


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + select


def to_utc(timestamp: str) -> str:
    """Convert a stored instant to a UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_time(text: str) -> str:
    """Parse an ISO date with optional time and offset as a UTC timestamp; any other input becomes null."""
    pattern = r"^\s*(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-]\d\d:\d\d))?)?\s*$"
    date, time_of_day, offset = (
        f"nullif(regexp_extract({text}, '{pattern}', {group}), '')"
        for group in (1, 2, 3)
    )
    local_timestamp = (
        f"TRY_CAST({date} || ' ' || coalesce({time_of_day}, '00:00:00') AS TIMESTAMP)"
    )
    return f"({local_timestamp} - coalesce({offset} || ':00', '00:00:00')::INTERVAL)"


def haversine_miles(
    lat1: object, lon1: object, lat2: object, lon2: object, radius: float
) -> str:
    """Compute the haversine distance between two points."""
    half_chord_squared = (
        f"sin(radians({lat2} - ({lat1})) / 2) ** 2"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - ({lon1})) / 2) ** 2"
    )
    return f"2 * {radius} * asin(sqrt(least(1, greatest(0, {half_chord_squared}))))"


def double_text(value: str) -> str:
    """Format a double for trip id hashing, e.g. ``5.0``, ``1.0E-4``, ``NaN`` or ``-Infinity``."""
    scientific = (
        rf"regexp_replace(printf('%.14e', {value}), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')"
    )
    return f"""
        CASE WHEN isnan({value}) THEN 'NaN' WHEN isinf({value}) THEN if({value} < 0, '-Infinity', 'Infinity')
             WHEN {value} = 0 OR (abs({value}) >= 1e-3 AND abs({value}) < 1e7) THEN {value}::VARCHAR
             ELSE {scientific} END
    """


def total(amount: str) -> str:
    """Sum an amount exactly, as a decimal."""
    return f"sum(TRY_CAST({amount} AS DECIMAL(18, 2)))"


def rounded_divide(amount: str, count: str) -> str:
    """Divide a decimal by a count, rounding half away from zero to two decimal places."""
    return f"(sign({amount}) * (((200 * abs({amount}))::BIGINT + {count}) // (2 * {count})))::BIGINT * 0.01"


def is_rush_hour(timestamp: str) -> str:
    """Flag hours 7 to 10 and 16 to 19 (inclusive) as 1, and all others as 0."""
    return f"if(hour({timestamp}) BETWEEN 7 AND 10 OR hour({timestamp}) BETWEEN 16 AND 19, 1, 0)"


TOTAL_FARE = f"{total('fare_amt')}::DOUBLE AS total_fare"

# Defines judged: every raw row with its parsed timestamps, haversine distance and rejection reason, if any.
VALIDATION_CTE = f"""
judged AS (
    SELECT *, {parse_iso_time("trip_pickup_datetime")} AS start_time, {parse_iso_time("trip_dropoff_datetime")} AS end_time,
           CASE WHEN isinf(start_lat) OR isinf(start_lon) OR isinf(end_lat) OR isinf(end_lon) THEN NULL
                WHEN isnan(start_lat + start_lon + end_lat + end_lon) THEN 0
                WHEN start_lat + start_lon + end_lat + end_lon IS NOT NULL
                THEN round({haversine_miles("start_lat", "start_lon", "end_lat", "end_lon", 3958.8)}, 2)
           END AS haversine_miles,
           CASE WHEN start_lat + start_lon + end_lat + end_lon IS NULL THEN 'null_coordinate'
                WHEN 0 IN (start_lat, start_lon, end_lat, end_lon) THEN 'zero_coordinate'
                WHEN coalesce(passenger_count, 0) <= 0 THEN 'bad_passengers'
                WHEN coalesce(trip_distance, 0) <= 0 OR isnan(trip_distance) THEN 'bad_distance'
                WHEN start_time IS NULL OR end_time IS NULL THEN 'bad_time'
           END AS reason
    FROM raw_trips
)
"""

_POINT_TEXTS = ", ".join(
    map(double_text, ("start_lat", "start_lon", "end_lat", "end_lon"))
)

# Defines clean: the trips that pass validation, with their trip ids.
CLEAN_TRIPS_CTES = f"""
{VALIDATION_CTE},
clean AS (
    SELECT *, year(start_time)::INT AS pickup_year, month(start_time)::INT AS pickup_month,
           hour(start_time)::INT AS pickup_hour,
           sha256(concat_ws('||', start_time, end_time, {_POINT_TEXTS},
                            passenger_count, {double_text("trip_distance")}, {double_text("fare_amt")})) AS trip_id
    FROM judged WHERE reason IS NULL
)
"""

# Defines points and cells for the pickup and dropoff of every raw row.
RAW_CELLS_CTES = f"""
{GRID_CTES},
points(lat, lon) AS (SELECT start_lat, start_lon FROM raw_trips UNION ALL SELECT end_lat, end_lon FROM raw_trips),
{POINT_TO_CELL_CTES}
"""

# Both define pickups: the trips that have a start_geo_hash, with their pickup_hour.
RAW_PICKUPS_CTES = f"""
{CLEAN_TRIPS_CTES}, {RAW_CELLS_CTES},
pickups AS (SELECT clean.*, cell AS start_geo_hash FROM clean JOIN cells ON lat = start_lat AND lon = start_lon)
"""
SILVER_PICKUPS_CTE = f"""
pickups AS (
    SELECT *, hour({to_utc("start_time")})::INT AS pickup_hour FROM silver_trips WHERE start_geo_hash IS NOT NULL
)
"""

_PICKUP_ENTRIES = "SELECT start_geo_hash, pickup_hour, 1, fare_amt, trip_distance, haversine_miles FROM pickups"
_STATE_ENTRIES = """
    SELECT start_geo_hash, pickup_hour, total_trips, total_fare, total_recorded_distance, total_haversine_distance
    FROM gold_state
"""
_GOLD_AGGREGATION_CTES = f"""
sums AS (
    SELECT start_geo_hash, pickup_hour, sum(trips)::BIGINT AS trips, {total("fare")} AS fare,
           {total("recorded")} AS recorded, {total("straight")} AS straight
    FROM entries named(start_geo_hash, pickup_hour, trips, fare, recorded, straight) GROUP BY ALL
),
gold AS (
    SELECT start_geo_hash, pickup_hour, trips AS total_trips, fare::DOUBLE AS total_fare,
           recorded::DOUBLE AS total_recorded_distance, straight::DOUBLE AS total_haversine_distance,
           ({rounded_divide("fare", "trips")})::DOUBLE AS avg_fare,
           ({rounded_divide("recorded", "trips")})::DOUBLE AS avg_recorded_distance,
           ({rounded_divide("straight", "trips")})::DOUBLE AS avg_haversine_distance,
           ({rounded_divide("sum(fare) OVER so_far", "sum(trips) OVER so_far")})::DOUBLE AS running_avg_fare
    FROM sums WINDOW so_far AS (PARTITION BY start_geo_hash ORDER BY pickup_hour)
)
"""

# Both require pickups and define gold; the second also includes the existing totals from gold_state.
GOLD_CTES = f"entries AS ({_PICKUP_ENTRIES}), {_GOLD_AGGREGATION_CTES}"
GOLD_WITH_STATE_CTES = f"entries AS ({_PICKUP_ENTRIES} UNION ALL {_STATE_ENTRIES}), {_GOLD_AGGREGATION_CTES}"

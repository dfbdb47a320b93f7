"""Column names and Spark types of every table that the library reads or writes."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

COORDINATE_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")
MONTH_COLUMNS = ("pickup_year", "pickup_month")
CELL_HOUR_COLUMNS = ("start_geo_hash", "pickup_hour")

# Maps each trip endpoint to its column prefix.
ENDPOINT_PREFIXES = {"pickup": "start", "dropoff": "end"}

REQUIRED_RAW = {
    "trip_pickup_datetime": "string",
    "trip_dropoff_datetime": "string",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "start_lon": "double",
    "start_lat": "double",
    "end_lon": "double",
    "end_lat": "double",
    "fare_amt": "double",
}
OTHER_CHARGES = dict.fromkeys(
    ("surcharge", "mta_tax", "tip_amt", "tolls_amt", "total_amt"), "double"
)
RAW_TRIPS = {"batch_id": "bigint", **REQUIRED_RAW, **OTHER_CHARGES}
BRONZE = {**RAW_TRIPS, "other_columns": "string", "source_file": "string"}
REJECTED_ROWS = {**RAW_TRIPS, "reason": "string"}
QUARANTINED_BATCHES = {"batch_id": "bigint", "cause": "string"}

# Columns that uniquely identify a trip, in the order they are hashed into trip_id.
TRIP_NATURAL_KEY = {
    "start_time": "timestamp",
    "end_time": "timestamp",
    **dict.fromkeys(COORDINATE_COLUMNS, "double"),
    "passenger_count": "bigint",
    "trip_distance": "double",
    "fare_amt": "double",
}
SILVER = {
    "trip_id": "string",
    **TRIP_NATURAL_KEY,
    "trip_duration_sec": "bigint",
    "day_of_week": "int",
    "is_weekend": "int",
    "start_geo_hash": "string",
    "end_geo_hash": "string",
    "haversine_miles": "double",
    **dict.fromkeys(MONTH_COLUMNS, "int"),
}

GOLD_TOTALS = {
    "start_geo_hash": "string",
    "pickup_hour": "int",
    "total_trips": "bigint",
    "total_fare": "double",
    "total_recorded_distance": "double",
    "total_haversine_distance": "double",
}
# Number of values in each sum, used to distinguish an empty sum from zero when trips are retracted.
VALUE_COUNTS = dict.fromkeys(
    ("n_fare", "n_recorded_distance", "n_haversine_distance"), "bigint"
)
COUNTED_TOTALS = {**GOLD_TOTALS, **VALUE_COUNTS}
AVERAGES = dict.fromkeys(
    ("avg_fare", "avg_recorded_distance", "avg_haversine_distance", "running_avg_fare"),
    "double",
)
GOLD = {**GOLD_TOTALS, **AVERAGES}
DASHBOARD_FEED = {**GOLD, "start_lat": "double", "start_lon": "double"}
CELL_PEAKS = {
    "start_geo_hash": "string",
    "total_trips": "bigint",
    "total_fare": "double",
    "peak_hour": "int",
    "peak_trips": "bigint",
}

LANDING_FILES = {
    "file_id": "bigint",
    "batch_id": "bigint",
    "file_name": "string",
    "bytes_expected": "bigint",
    "bytes_received": "bigint",
    "modified_at": "timestamp",
    "listed_at": "timestamp",
}
LOAD_FAULTS = {"batch_id": "bigint", "attempt": "int", "fault": "string"}
TRIP_REQUESTS = {
    "trip_id": "string",
    "start_time": "timestamp",
    **dict.fromkeys(COORDINATE_COLUMNS, "double"),
    "passenger_count": "bigint",
    "haversine_miles": "double",
    "pickup_month": "int",
}
FARE_QUOTES = {"trip_id": "string", "start_time": "timestamp", "prediction": "double"}
SAVED_MODELS = {
    "model_path": "string",
    "target_alias": "string",
    "run_id": "string",
    "created_at_utc": "timestamp",
    "intercept": "double",
    "coefficients": "array<double>",
}
SCORED_TRIPS = {
    "run_id": "string",
    "target_alias": "string",
    "start_time": "timestamp",
    "label_value": "double",
    "prediction": "double",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())

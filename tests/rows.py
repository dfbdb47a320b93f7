"""Helpers for building small test inputs and inspecting results. All rows are synthetic."""

import io
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripmesh.schemas import LANDING_FILES, RAW_TRIPS, SILVER
from tripmesh.sources.literals import create_local_df

# H3 cell IDs for the default pickup point and two other locations.
MIDTOWN = "882a100d67fffff"
HARLEM = "882a1008c7fffff"
AIRPORT = "882a103b03fffff"


def utc_timestamp(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw_row(**overrides):
    """Build a valid raw trip on Friday 2024-01-05, with optional field overrides."""
    defaults = {
        "batch_id": 1,
        "trip_pickup_datetime": "2024-01-05 08:00:00",
        "trip_dropoff_datetime": "2024-01-05 08:10:00",
        "passenger_count": 1,
        "trip_distance": 2.0,
        "start_lat": 40.758,
        "start_lon": -73.9855,
        "end_lat": 40.7484,
        "end_lon": -73.9857,
        "fare_amt": 10.0,
    }
    return defaults | overrides


def silver_row(start="2023-03-03 08:00:00", **overrides):
    """Build a valid Silver trip, with optional field overrides. Distinct rows get distinct default trip IDs."""
    start_ts = utc_timestamp(start)
    defaults = {
        "trip_id": f"{start} {sorted(overrides.items())}",
        "start_time": start_ts,
        "end_time": start_ts + timedelta(minutes=10),
        "start_lat": 40.758,
        "start_lon": -73.9855,
        "end_lat": 40.7484,
        "end_lon": -73.9857,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amt": 10.0,
        "trip_duration_sec": 600,
        "start_geo_hash": MIDTOWN,
        "end_geo_hash": HARLEM,
        "haversine_miles": 0.66,
        "pickup_year": start_ts.year,
        "pickup_month": start_ts.month,
    }
    return defaults | overrides


def file_row(
    file_id, modified="2024-01-05 09:00", listed="2024-01-05 10:00", **overrides
):
    """Build a record for a fully received landing file in batch 1, with optional field overrides."""
    defaults = {
        "file_id": file_id,
        "batch_id": 1,
        "file_name": "trips.parquet",
        "bytes_expected": 100,
        "bytes_received": 100,
        "modified_at": utc_timestamp(modified),
        "listed_at": utc_timestamp(listed),
    }
    return defaults | overrides


def table(spark, schema, rows):
    """Create a DataFrame from dictionaries, filling missing keys with null."""
    return create_local_df(
        spark, schema, ([row.get(name) for name in schema] for row in rows)
    )


def make_raw_df(spark, *rows):
    return table(spark, RAW_TRIPS, rows)


def make_silver_df(spark, *rows):
    return table(spark, SILVER, rows)


def make_landing_files_df(spark, *rows):
    return table(spark, LANDING_FILES, rows)


def write_raw_file(path, *rows, **options):
    """Write raw rows to a single Parquet file, inferring the schema from their values."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows or [raw_row()]).slice(0, len(rows)), path, **options
    )
    return path


def records(df):
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def column(df, expression):
    """Collect the values of one column or expression, preserving row order."""
    return df.select(expression).toArrow().column(0).to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (tuple(row.values()) for row in records(df.select(*(columns or df.columns))))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(directory):
    """Map the relative path of each Parquet file visible to external readers to its modification time."""
    root = Path(str(directory))
    mtimes = {
        file.relative_to(root): file.stat().st_mtime_ns
        for file in root.rglob("*.parquet")
    }
    return {
        str(path): mtime
        for path, mtime in mtimes.items()
        if all(part[0] not in "._" for part in path.parts)
    }


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()

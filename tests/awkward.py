"""Edge-case rows to append to the sample tables. All values are synthetic, including the malformed strings."""

from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import AIRPORT, MIDTOWN, utc_timestamp, file_row, raw_row, silver_row
from tripmesh.schemas import SCORED_TRIPS

_PICKUP_TEXTS = [
    "2024-02-29T23:59:59.25",
    "\t2024-01-31 23:30:00-05:00 ",
    "2024-01-07",
    "1969-12-31 23:59:59",
    "2023-02-29 10:00:00",
    "2024-01-05 24:00:00",
    "01/05/2024 08:00",
    "2024",
    "",
    "⌛" * 3000,
]
_POINTS = [
    (90.0, 180.0),
    (-90.0, -180.0),
    (-33.87, 151.21),
    (64.7, 10.536),
    (90.01, 5.0),
    (nan, 5.0),
    (5.0, inf),
]
_CELL_TEXTS = [
    "",
    MIDTOWN.upper(),
    f" {MIDTOWN}",
    'a,"b"\r\nc\\',
    "#é😀",
    "88fffffffffffff",
    "8808000003fffff",
]
_NUMBER_TEXTS = [
    " 1.5e1 ",
    "+.5",
    "7.",
    "1d",
    "0x10",
    "Infinity",
    "NaN",
    "1,5",
    "١٢",
    "-1",
    "",
    None,
]


def _make_extract_row(extract_id, **overrides):
    defaults = {name: str(value) for name, value in silver_row().items()}
    return (
        defaults
        | {"extract_id": extract_id, "start_time": "2024-03-31T23:30:00-01:00"}
        | overrides
    )


EDGE_CASE_ROWS = {
    "raw_trips": [
        {"batch_id": -7},
        *(raw_row(trip_pickup_datetime=text) for text in _PICKUP_TEXTS),
        *(raw_row(batch_id=2, start_lat=lat, start_lon=lon) for lat, lon in _POINTS),
        *(raw_row(batch_id=3, end_lat=lat, end_lon=lon) for lat, lon in _POINTS),
        raw_row(start_lat=None, end_lon=0.0),
        raw_row(end_lat=0.0),
        raw_row(trip_distance=nan),
        raw_row(end_lat=-0.000125, fare_amt=2e7),
        raw_row(start_lat=48.85, start_lon=2.35, fare_amt=None),
        raw_row(start_lat=35.68, start_lon=139.69, fare_amt=-2.67),
        raw_row(start_lat=35.68, start_lon=139.69, fare_amt=-2.68),
        raw_row(
            batch_id=9_000_000_000,
            trip_pickup_datetime=" 2024-01-05T08:00:00",
            tip_amt=1.0,
        ),
        *[raw_row(batch_id=4)] * 1250,
    ],
    "silver_trips": [
        *(silver_row(start_geo_hash=text, end_geo_hash=None) for text in _CELL_TEXTS),
        silver_row(start_geo_hash=None, start_lat=nan, haversine_miles=0.0),
        silver_row(end_lon=-739.8, haversine_miles=None),
        silver_row(haversine_miles=nan),
        silver_row(passenger_count=0),
        silver_row(trip_duration_sec=0, fare_amt=0.0),
        silver_row("2023-10-31 23:59:59.999999", pickup_year=2021, pickup_month=12),
        silver_row(
            "2023-05-01 03:00:00",
            start_geo_hash=AIRPORT,
            start_lat=40.6413,
            start_lon=-73.7781,
            fare_amt=None,
        ),
        silver_row(
            "2023-05-01 04:00:00", start_geo_hash="881f1d4887fffff", fare_amt=None
        ),
        # These duplicates straddle the train/validation split boundary.
        *[silver_row("2023-06-25 19:00:00")] * 420,
        *[silver_row("2023-10-02 19:00:00", fare_amt=None)] * 3,
    ],
    "landing_files": [
        file_row(1, batch_id=-7),
        file_row(2, batch_id=4),
        file_row(3, batch_id=4, file_name="é ü.parquet"),
        file_row(4, batch_id=2, bytes_expected=None),
        file_row(5, batch_id=3, file_name="trips.parquet "),
        file_row(6, batch_id=3, file_name=".parquet"),
        file_row(7, batch_id=5),
        file_row(
            8, "2030-01-01", "2020-01-01", batch_id=None, file_name="_trips.parquet"
        ),
        *(
            file_row(100 + i, "2025-01-01", "2025-01-02", batch_id=None)
            for i in range(450)
        ),
        file_row(9, "2025-01-01", "2025-01-03"),
    ],
    "trip_requests": [
        {},
        silver_row(trip_id=None, pickup_month=None),
        silver_row(haversine_miles=nan),
        silver_row(start_lat=-90.0, end_lon=180.0),
        *[silver_row("2024-04-01 00:00:00")] * 70,
    ],
    "trip_extracts": [
        *(
            _make_extract_row(1, fare_amt=text, pickup_month="n/a")
            for text in _NUMBER_TEXTS
        ),
        _make_extract_row(1, start_time=None),
        *(
            _make_extract_row(2, start_time=text)
            for text in ("2024-03-01 10:00:00", "😀", "￿")
        ),
        _make_extract_row(3, start_time="  "),
        {"extract_id": 4},
    ],
    "scored_trips": [
        dict(
            zip(
                SCORED_TRIPS,
                (run, "fare", utc_timestamp("2022-05-01"), label, prediction),
                strict=True,
            )
        )
        for run, label, prediction in [
            ("Flat", 0.1, 1.0),
            ("Flat", 0.1, 2.0),
            ("Flat", 9.0, None),
            ("flat", None, 1.0),
        ]
    ],
    "gold_state": [
        {
            "start_geo_hash": "no cell",
            "pickup_hour": 3,
            "total_trips": 2,
            "total_recorded_distance": 0.25,
        }
    ],
    "saved_models": [],
    "load_faults": [
        {"batch_id": 4, "attempt": attempt, "fault": "délai dépassé"}
        for attempt in (1, 2, 2, 3)
    ],
    "batch_recalls": [
        {"batch_id": batch_id, "recalled_at": utc_timestamp("2024-03-01")}
        for batch_id in (2, 2, None, 77)
    ],
}


def write_edge_case_tables(source_dir, target_dir):
    """Copy each table from ``source_dir`` to ``target_dir``, appending its edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(source_dir / f"{name}.parquet")
        extended = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(extended, target_dir / f"{name}.parquet")

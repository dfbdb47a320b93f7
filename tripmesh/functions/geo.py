"""Distance calculations and map projection for coordinates in degrees."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radii: miles for stored trip distances, miles for distances to airports, metres for EPSG:3857.
TRIP_RADIUS_MILES = 3958.8
AIRPORT_RADIUS_MILES = 3958.7613
MERCATOR_RADIUS_METRES = 6378137.0

# Latitude and longitude of the New York City area airports.
AIRPORTS = {
    "jfk": (40.6413, -73.7781),
    "lga": (40.7769, -73.8740),
    "ewr": (40.6895, -74.1745),
}


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]. NaN is invalid."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def haversine_distance(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float
) -> Column:
    """Compute the haversine distance between two points with finite coordinates, in the unit of ``radius``."""
    lat_term = F.sin(F.radians(lat2 - lat1) * 0.5) ** 2
    lon_term = F.sin(F.radians(lon2 - lon1) * 0.5) ** 2
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return F.asin(F.sqrt(F.greatest(F.least(haversine, F.lit(1.0)), F.lit(0.0)))) * (
        2 * radius
    )


def trip_miles(
    start_lat: Column, start_lon: Column, end_lat: Column, end_lon: Column
) -> Column:
    """Compute a trip's great-circle distance in miles, rounded to two decimal places.

    Out-of-range coordinates are treated as ordinary angles. Returns null if any coordinate is null or
    infinite; otherwise returns 0 if any is NaN.
    """
    coords = (start_lat, start_lon, end_lat, end_lon)
    has_coords = reduce(operator.and_, (F.abs(value) != math.inf for value in coords))
    miles = F.rint(haversine_distance(*coords, TRIP_RADIUS_MILES) * 100) / 100
    return F.when(
        has_coords, F.when(F.isnan(reduce(operator.add, coords)), 0.0).otherwise(miles)
    )


def airport_miles(lat: Column, lon: Column, airport: str) -> Column:
    """Compute the unrounded distance in miles from a valid coordinate to one of :data:`AIRPORTS`."""
    airport_lat, airport_lon = AIRPORTS[airport]
    return haversine_distance(
        lat, lon, F.lit(airport_lat), F.lit(airport_lon), AIRPORT_RADIUS_MILES
    )


def web_mercator_columns(lat: Column, lon: Column) -> dict[str, Column]:
    """Return ``map_x`` and ``map_y`` in spherical Web Mercator metres, for use with ``withColumns``."""
    return {
        "map_x": F.radians(lon) * MERCATOR_RADIUS_METRES,
        "map_y": F.log(F.tan(F.radians(lat) / 2 + math.pi / 4))
        * MERCATOR_RADIUS_METRES,
    }

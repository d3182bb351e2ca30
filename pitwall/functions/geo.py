"""Geospatial expressions using a spherical Earth model. Latitudes and longitudes are in degrees."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_position() -> Column:
    """Check that latitude and longitude are both in range. Never true for null or NaN."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def unit_vector() -> dict[str, Column]:
    """Convert latitude and longitude to a Cartesian unit vector, keyed by axis.

    Euclidean distance between unit vectors is monotonic in great-circle distance and, unlike distance in degrees,
    has no discontinuity at the poles or the antimeridian.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def squared_length(components: Iterable[Column]) -> Column:
    return reduce(add, (component * component for component in components))


def great_circle_km(start_col: str, end_col: str) -> Column:
    """Return the haversine distance between two (latitude, longitude) structs; exactly 0 for identical points."""
    start_lat = F.radians(f"{start_col}.latitude")
    end_lat = F.radians(f"{end_col}.latitude")
    half_delta_lon = (
        F.radians(f"{end_col}.longitude") - F.radians(f"{start_col}.longitude")
    ) / 2
    cos_product = F.cos(start_lat) * F.cos(end_lat)
    # Use the haversines to both the end point and its antipode for numerical stability at any distance.
    haversine = F.pow(F.sin((end_lat - start_lat) / 2), 2) + cos_product * F.pow(
        F.sin(half_delta_lon), 2
    )
    antipode_haversine = F.pow(
        F.sin((end_lat + start_lat) / 2), 2
    ) + cos_product * F.pow(F.cos(half_delta_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(antipode_haversine))

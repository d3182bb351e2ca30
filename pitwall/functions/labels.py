"""Category labels for the silver table. The Spanish values are part of the published tables."""

from bisect import bisect_right

from pyspark.sql import Column
from pyspark.sql import functions as F

# Altitude bands in ascending order, and the lower bounds in metres of the second and third bands.
ALTITUDE_BANDS = ("Baja", "Media", "Alta")
ALTITUDE_LIMITS = (100, 200)

# Race types, and the circuits whose races count as international.
INTERNATIONAL, LOCAL = "Internacional", "Local"
INTERNATIONAL_REFS = ("albert_park", "sepang", "bahrain")

# Equator proximity labels, and the absolute latitude in degrees below which a circuit counts as near.
NEAR_EQUATOR = "Cerca del ecuador"
FAR_FROM_EQUATOR = "Lejos del ecuador"
EQUATOR_DEGREES = 10.0


def altitude_category(
    altitude: Column, limits: tuple[int, int] = ALTITUDE_LIMITS
) -> Column:
    """Return the altitude band, or null if the altitude is null."""
    low, medium, high = ALTITUDE_BANDS
    return (
        F.when(altitude < limits[0], low)
        .when(altitude < limits[1], medium)
        .when(altitude.isNotNull(), high)
    )


def band_of_altitude(altitude: int) -> str:
    """Return the default altitude band in plain Python. Serves as a template for custom rules."""
    return ALTITUDE_BANDS[bisect_right(ALTITUDE_LIMITS, altitude)]


def race_type(
    circuit_ref: Column, international_refs: tuple[str, ...] = INTERNATIONAL_REFS
) -> Column:
    return F.when(circuit_ref.isin(*international_refs), INTERNATIONAL).otherwise(LOCAL)


def near_equator(latitude: Column, degrees: float = EQUATOR_DEGREES) -> Column:
    """Label latitudes strictly within `degrees` of the equator as near; all others, including null and NaN, as far."""
    return F.when(F.abs(latitude) < degrees, NEAR_EQUATOR).otherwise(FAR_FROM_EQUATOR)

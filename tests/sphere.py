"""NumPy reference implementations of spherical geometry, used to verify the Spark jobs."""

import numpy as np
from numpy.typing import ArrayLike

EARTH_RADIUS_KM = 6371


def to_unit_vectors(coordinates: ArrayLike) -> np.ndarray:
    """Convert rows of (latitude, longitude) in degrees to 3D unit vectors."""
    latitude, longitude = np.radians(np.asarray(coordinates)).T
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        1,
    )


def pairwise_distances_km(origins: np.ndarray, destinations: np.ndarray) -> np.ndarray:
    """Return the great-circle distance matrix between the unit vectors in `origins` and `destinations`."""
    sines = np.linalg.norm(np.cross(origins[:, None], destinations[None, :]), axis=2)
    return EARTH_RADIUS_KM * np.arctan2(sines, origins @ destinations.T)

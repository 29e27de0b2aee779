"""Earth-centred Cartesian coordinates, which avoid special cases at the poles and the date line."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def position(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert latitude and longitude to an (x, y, z) struct in metres from the Earth's centre."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_METRES).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_METRES).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_METRES).alias("z"),
    )


def chord_length(surface_metres: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in metres."""
    return (
        2 * EARTH_RADIUS_METRES * math.sin(surface_metres / (2 * EARTH_RADIUS_METRES))
    )

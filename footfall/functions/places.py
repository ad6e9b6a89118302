"""Column expressions for location names and geographic distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_LOCATION = "NONE"
EARTH_RADIUS_KM = 6371.0


def has_location_name(name: Column) -> Column:
    """Check whether a location name is neither null nor empty."""
    return name.isNotNull() & (name != "")


def name_or_unknown(name: Column) -> Column:
    """Return the location name, or ``NONE`` if it is null or empty."""
    return F.when(has_location_name(name), name).otherwise(UNKNOWN_LOCATION)


def is_known_city(country: Column, city: Column) -> Column:
    """Check whether country and city are both present and the city is not ``NONE``."""
    return (
        has_location_name(country)
        & has_location_name(city)
        & (city != UNKNOWN_LOCATION)
    )


def unit_vector(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert coordinates in degrees to a 3D unit vector.

    This representation needs no special handling at the poles or the antimeridian.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance in kilometres between two points given in degrees."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))

"""Geospatial and solar geometry. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def sin_degrees(angle: Column | str) -> Column:
    return F.sin(F.radians(angle))


def cos_degrees(angle: Column | str) -> Column:
    return F.cos(F.radians(angle))


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance, which stays accurate for nearby points."""
    lat_term = sin_degrees((lat_b - lat_a) / 2) ** 2
    lon_term = (
        cos_degrees(lat_a) * cos_degrees(lat_b) * sin_degrees((lon_b - lon_a) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))
    )


def to_cartesian_km(
    latitude: Column | str, longitude: Column | str
) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y`, `z`, avoiding edge cases at the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos_degrees(latitude)
    return {
        "x": axis_distance * cos_degrees(longitude),
        "y": axis_distance * sin_degrees(longitude),
        "z": EARTH_RADIUS_KM * sin_degrees(latitude),
    }


def panel_incidence_cosine(
    elevation: Column, azimuth: Column, tilt: Column, panel_azimuth: Column
) -> Column:
    """Compute the cosine of the angle of incidence between the sun and a panel's normal.

    Returns 0 when the sun is behind the panel or at or below the horizon, and null
    if any angle is null.
    """
    vertical_term = sin_degrees(elevation) * cos_degrees(tilt)
    horizontal_term = (
        cos_degrees(elevation)
        * sin_degrees(tilt)
        * cos_degrees(azimuth - panel_azimuth)
    )
    cosine = vertical_term + horizontal_term
    return F.when((elevation > 0) & (cosine > 0), cosine).when(cosine.isNotNull(), 0.0)

"""Compute sun position from site coordinates and time, independently of the weather service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import hours_between
from sunledger.functions.geometry import cos_degrees, sin_degrees
from sunledger.operators.history import HOUR_KEY, current_history
from sunledger.operators.skew import salted_join
from sunledger.operators.timezones import (
    ZONE_HOUR_KEY,
    build_utc_lookup,
    filter_valid_timezones,
)
from sunledger.sources.workspace import materialize


def compute_sun_position(history_hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the true sun position for each history hour and the reported elevation's error.

    Hours with no reported position are included. Errors of several degrees at one
    site mean that its time zone or coordinates are wrong. Hours without coordinates
    or a valid UTC time are dropped.
    """
    valid_sites = filter_valid_timezones(sites).dropna(subset=["latitude", "longitude"])
    hours = materialize(
        salted_join(
            current_history(history_hours, ["sunelevation"]),
            valid_sites.select("location", "latitude", "longitude", "timezone"),
            ["location"],
            spread_by=["ts"],
            counts=history_hours.groupBy(F.col("name").alias("location")).count(),
        )
    )
    utc_lookup = build_utc_lookup(hours)
    subsolar_points = utc_lookup.dropna(subset="earlier").withColumns(
        _subsolar_point(F.col("earlier"))
    )

    hour_angle = F.col("longitude") - F.col("sun_longitude")
    sin_declination = sin_degrees("sun_latitude")
    cos_declination = cos_degrees("sun_latitude")
    meridian_component = cos_declination * cos_degrees(hour_angle)
    sun_vector = {
        "up": sin_degrees("latitude") * sin_declination
        + cos_degrees("latitude") * meridian_component,
        "north": cos_degrees("latitude") * sin_declination
        - sin_degrees("latitude") * meridian_component,
        "east": -cos_declination * sin_degrees(hour_angle),
    }
    elevation = F.degrees(F.atan2("up", F.hypot("north", "east")))
    azimuth = F.pmod(F.degrees(F.atan2("east", "north")), F.lit(360))
    return (
        hours.join(subsolar_points, ZONE_HOUR_KEY)
        .withColumns(sun_vector)
        .select(
            *HOUR_KEY,
            elevation.alias("elevation"),
            azimuth.alias("azimuth"),
            (F.col("sunelevation") - elevation).alias("elevation_error"),
        )
    )


def _subsolar_point(utc_ts: Column) -> dict[str, Column]:
    """Apply the Astronomical Almanac's low-precision formulas, accurate to about 0.01 degrees."""
    j2000_days = (
        hours_between(F.expr("TIMESTAMP_NTZ '2000-01-01 12:00:00'"), utc_ts) / 24
    )
    mean_anomaly = 357.528 + 0.9856003 * j2000_days
    equation_of_center = 1.915 * sin_degrees(mean_anomaly) + 0.02 * sin_degrees(
        2 * mean_anomaly
    )
    ecliptic_lon = 280.46 + 0.9856474 * j2000_days + equation_of_center
    obliquity = 23.439 - 4e-7 * j2000_days
    right_ascension = F.degrees(
        F.atan2(
            cos_degrees(obliquity) * sin_degrees(ecliptic_lon),
            cos_degrees(ecliptic_lon),
        )
    )
    sidereal_time = 280.46061837 + 360.98564736629 * j2000_days
    return {
        "sun_latitude": F.degrees(
            F.asin(sin_degrees(obliquity) * sin_degrees(ecliptic_lon))
        ),
        "sun_longitude": right_ascension - sidereal_time % 360,
    }

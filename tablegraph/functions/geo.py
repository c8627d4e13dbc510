"""Geospatial expressions on a spherical Earth, with latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_geocoded(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are in range and not (0, 0), which indicates failed geocoding."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ~((latitude == 0) & (longitude == 0))


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres, which stays accurate for nearby points."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def cartesian_m(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates (x, y, z) in metres."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(lat_rad)
    return (
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    )

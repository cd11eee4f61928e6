"""Geospatial column expressions. Coordinates are always (longitude, latitude) in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(lng: Column, lat: Column) -> Column:
    return lng.between(-180, 180) & lat.between(-90, 90)


def has_gps_fix() -> Column:
    """Check whether `lng` and `lat` are a valid GPS fix. Devices without a fix report (0, 0)."""
    return F.expr(
        "lng IS NOT NULL AND lat IS NOT NULL AND (lng != 0 OR lat != 0) "
        "AND lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"
    )


def distance_m(lng_a: Column, lat_a: Column, lng_b: Column, lat_b: Column) -> Column:
    """Return the haversine great-circle distance in meters, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlng = F.sin(F.radians(lng_b - lng_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlng
        * sin_half_dlng
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def distance_from(point_column: str) -> Column:
    """Return the distance in meters from a (lng, lat) struct to the row's `lng` and `lat`."""
    return distance_m(
        F.col(f"{point_column}.lng"),
        F.col(f"{point_column}.lat"),
        F.col("lng"),
        F.col("lat"),
    )


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the `cell_x` and `cell_y` columns of the square grid cell containing `lng` and `lat`."""
    return {
        "cell_x": F.floor(F.col("lng") * cells_per_degree),
        "cell_y": F.floor(F.col("lat") * cells_per_degree),
    }

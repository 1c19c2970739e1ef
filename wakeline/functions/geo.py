"""Geometry on a spherical Earth. A position is a struct with ``latitude`` and ``longitude``."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def position() -> Column:
    """Return the current row's position struct."""
    return F.struct("latitude", "longitude")


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine great-circle distance in metres, which stays precise at short range."""
    sin_half_dlat = F.sin(F.radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(end.longitude - start.longitude) / 2)
    cos_lat_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    half_chord = F.sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    # For antipodal points, rounding can push the asin argument just above 1, yielding NaN.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(half_chord), F.lit(math.pi / 2))


def offset_m(start: Column, end: Column) -> tuple[Column, Column]:
    """Return the (north, east) offset in metres from ``start`` to ``end``. Short distances only."""
    east_degrees = wrap_degrees(end.longitude - start.longitude) * F.cos(
        F.radians(start.latitude)
    )
    return (
        end.latitude - start.latitude
    ) * METRES_PER_DEGREE, east_degrees * METRES_PER_DEGREE


def apply_offset(start: Column, north: Column, east: Column) -> Column:
    """Shift ``start`` by ``north`` and ``east`` metres. This is the inverse of ``offset_m``."""
    latitude = start.latitude + north / METRES_PER_DEGREE
    longitude = start.longitude + east / METRES_PER_DEGREE / F.cos(
        F.radians(start.latitude)
    )
    return F.struct(
        F.greatest(F.lit(-90.0), F.least(latitude, F.lit(90.0))).alias("latitude"),
        (F.pmod(longitude + 180, 360) - 180).alias("longitude"),
    )


def cross_track_m(start: Column, end: Column, point: Column) -> Column:
    """Return the cross-track distance in metres, positive right of the ``start``-``end`` great circle."""
    bearing_delta = _bearing(start, point) - _bearing(start, end)
    angular_distance = distance_m(start, point) / EARTH_RADIUS_M
    return EARTH_RADIUS_M * F.asin(F.sin(angular_distance) * F.sin(bearing_delta))


def _bearing(start: Column, end: Column) -> Column:
    start_lat = F.radians(start.latitude)
    end_lat = F.radians(end.latitude)
    dlon = F.radians(end.longitude - start.longitude)
    return F.atan2(
        F.sin(dlon) * F.cos(end_lat),
        F.cos(start_lat) * F.sin(end_lat)
        - F.sin(start_lat) * F.cos(end_lat) * F.cos(dlon),
    )


def to_ecef(point: Column) -> list[Column]:
    """Convert to ECEF coordinates in metres, which are continuous at the poles and antimeridian."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    return [
        EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude),
        EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    ]


def to_ecef_velocity(point: Column, speed: Column, course: Column) -> list[Column]:
    """Return the velocity along the ``to_ecef`` axes for level flight on a ``course`` in degrees."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    v_north = speed * F.cos(F.radians(course))
    v_east = speed * F.sin(F.radians(course))
    v_radial_xy = -v_north * F.sin(latitude)
    return [
        v_radial_xy * F.cos(longitude) - v_east * F.sin(longitude),
        v_radial_xy * F.sin(longitude) + v_east * F.cos(longitude),
        v_north * F.cos(latitude),
    ]


def length(vector: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(sum(F.pow(component, 2) for component in vector))


def wrap_degrees(angle: Column) -> Column:
    """Wrap an angle to [-180, 180). Angles already in range keep their exact value."""
    return angle - 360 * F.floor((angle + 180) / 360)


def grid_cell(cells_per_degree: int) -> Column:
    """Return the current row's grid cell as a struct of ``cell_y`` (latitude) and ``cell_x``."""
    return F.struct(
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    )


def cell_centre(cell: Column, cells_per_degree: int) -> Column:
    """Return the centre position of a ``grid_cell``."""
    return F.struct(
        ((cell.cell_y + 0.5) / cells_per_degree).alias("latitude"),
        ((cell.cell_x + 0.5) / cells_per_degree).alias("longitude"),
    )

"""Geospatial expressions for latitude and longitude in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName, as_column
from tallywell.functions.numeric import clamp

EARTH_RADIUS_KM = 6371.0088


class Point(NamedTuple):
    """A fixed location, such as a city centre."""

    lat: float
    lon: float


def is_valid_location(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that coordinates are in range and are not (0, 0), the sentinel for "unknown"."""
    lat, lon = as_column(lat), as_column(lon)
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def haversine_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance between two points, in kilometres."""
    lat_term = F.sin(F.radians(lat - other_lat) / 2)
    lon_term = F.sin(F.radians(lon - other_lon) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))


def distance_to_point_km(lat: ColumnOrName, lon: ColumnOrName, point: Point) -> Column:
    """Return the distance to a fixed point, in kilometres."""
    return haversine_km(
        as_column(lat), as_column(lon), F.lit(point.lat), F.lit(point.lon)
    )


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z coordinates, in kilometres."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return {
        axis: EARTH_RADIUS_KM * component for axis, component in zip("xyz", unit_vector)
    }


def z_order(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return the Z-order (Morton) index, which mostly preserves spatial locality."""

    def spread_bits(degrees: ColumnOrName) -> Column:
        # Parsing the binary digits as base 4 leaves every other bit free for interleaving.
        return F.conv(F.bin(F.floor((as_column(degrees) + 180) * 2**21)), 4, 10).cast(
            "bigint"
        )

    return 2 * spread_bits(lat) + spread_bits(lon)


def grid_cell(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid cell index of a latitude or longitude."""
    return F.floor(as_column(degrees) * cells_per_degree).cast("int")

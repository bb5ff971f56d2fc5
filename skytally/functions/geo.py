"""Geometry on a spherical Earth.

A position is a struct with `latitude` and `longitude` in degrees. A vector is a struct with
Earth-centred `x`, `y` and `z`. Vectors have no discontinuity at the antimeridian or the poles, so
they are used for averaging, interpolation and bucketing.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    atan2,
    col,
    cos,
    floor,
    hypot,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6_371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return true for rows whose latitude and longitude are both in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def current_position() -> Column:
    """Return the current row's latitude and longitude as a position struct."""
    return struct("latitude", "longitude")


def cell_index(degrees: Column, size: Column | float = 1) -> Column:
    """Return the grid cell index along one axis. Cells start at 0 degrees and do not wrap."""
    return floor(degrees / size).cast("int")


def distance_km(origin: Column, target: Column) -> Column:
    """Compute the great-circle distance between two positions with the haversine formula."""
    sin_half_dlat = sin(radians(target["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = sin(radians(target["longitude"] - origin["longitude"]) / 2)
    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(target["latitude"])
    )
    return chord_to_km(
        2
        * sqrt(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon
        )
    )


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometres."""
    return 2 * EARTH_RADIUS_KM * asin(when(chord > 2, 1.0).otherwise(chord / 2))


def course_degrees(origin: Column, target: Column) -> Column:
    """Compute the initial bearing from `origin` to `target`, in degrees clockwise from north."""
    origin_lat = radians(origin["latitude"])
    target_lat = radians(target["latitude"])
    dlon = radians(target["longitude"] - origin["longitude"])
    east = sin(dlon) * cos(target_lat)
    north = cos(origin_lat) * sin(target_lat) - sin(origin_lat) * cos(target_lat) * cos(
        dlon
    )
    return (F.degrees(atan2(east, north)) + 360) % 360


def make_vector(x: Column, y: Column, z: Column) -> Column:
    """Build a vector struct from its three components."""
    return struct(x.alias("x"), y.alias("y"), z.alias("z"))


def to_unit_vector(position: Column) -> Column:
    """Convert a position to an Earth-centred unit vector."""
    latitude = radians(position["latitude"])
    longitude = radians(position["longitude"])
    return make_vector(
        cos(latitude) * cos(longitude), cos(latitude) * sin(longitude), sin(latitude)
    )


def place_of(vector: Column) -> Column:
    """Convert a vector to a position. The vector does not need to be normalized."""
    x, y, z = (vector[axis] for axis in AXES)
    return struct(
        F.degrees(atan2(z, hypot(x, y))).alias("latitude"),
        F.degrees(atan2(y, x)).alias("longitude"),
    )


def squared_chord(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two vectors, avoiding trigonometry."""
    dx, dy, dz = (left[axis] - right[axis] for axis in AXES)
    return dx * dx + dy * dy + dz * dz


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(km / EARTH_RADIUS_KM / 2)


def grid_cube_id(vector: Column, edge_length: float) -> Column:
    """Return the id of the cube that contains a unit vector in a uniform 3D grid."""
    return _encode_cube_id(
        [floor(vector[axis] / edge_length) for axis in AXES], edge_length
    )


def nearby_cube_ids(vector: Column, reach: float, edge_length: float) -> Column:
    """Return the 1 to 8 cube ids within `reach` of a vector. Needs `edge_length` > 2 * `reach`."""
    bounds = [
        [floor((vector[axis] + offset) / edge_length) for offset in (-reach, reach)]
        for axis in AXES
    ]
    return array_distinct(
        array(*(_encode_cube_id(corner, edge_length) for corner in product(*bounds)))
    )


def _encode_cube_id(indices: Sequence[Column], edge_length: float) -> Column:
    x, y, z = indices
    cubes_per_axis = math.ceil(2 / edge_length) + 4
    return (x * cubes_per_axis + y) * cubes_per_axis + z

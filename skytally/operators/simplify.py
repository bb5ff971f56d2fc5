"""Track simplification with the Douglas-Peucker algorithm.

Each segment keeps both endpoints and is split recursively at its farthest point while that point's
distance exceeds the tolerance. Typical tracks are simplified in batches within tasks. Longer tracks
are first split by the same rule using Spark aggregations, until each segment fits in one task.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from skytally.functions.geo import has_valid_coordinates
from skytally.operators.tracks import (
    collect_run_paths,
    deduplicate_track_points,
    with_neighbours,
)
from skytally.sources.scratch import materialize_lookup_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE_DEGREES = 0.05

# Maximum number of points collected into a single row.
MAX_SEGMENT_POINTS = 500_000

_TRACK_KEYS = ["icao24", "track_start"]
_SIMPLIFIED_POINTS_SCHEMA = (
    "icao24 string, timestamp long, track_start long, latitude double, longitude double"
)


def simplify_tracks(
    flights: DataFrame,
    tolerance: float = TOLERANCE_DEGREES,
    stretch_limit: int = MAX_SEGMENT_POINTS,
) -> DataFrame:
    """Return the points of the simplified tracks, each with its track's start timestamp.

    Tracks are split at time gaps and at antimeridian crossings, which a flat map cannot draw.
    """

    def is_track_boundary(neighbour: str) -> Column:
        longitude_delta = F.abs(col(neighbour)["longitude"] - col("longitude"))
        return coalesce(longitude_delta > 180, lit(True))

    linked_points = with_neighbours(
        deduplicate_track_points(
            flights.filter(has_valid_coordinates()), "latitude", "longitude"
        )
    )
    daily_paths = collect_run_paths(
        linked_points, is_track_boundary("previous"), is_track_boundary("next")
    )
    daily_paths = daily_paths.withColumnRenamed("run_start", "track_start")
    within_limit = col("run_points") <= stretch_limit
    is_complete = col("run_points") == size("path")
    multi_day_tracks = (
        daily_paths.filter(within_limit & ~is_complete)
        .groupBy(*_TRACK_KEYS)
        .agg(sort_array(flatten(collect_list("path"))).alias("path"))
    )
    segments = (
        daily_paths.filter(within_limit & is_complete)
        .select(*_TRACK_KEYS, "path")
        .unionByName(multi_day_tracks)
    )

    long_tracks = daily_paths.filter(~within_limit)
    if not long_tracks.isEmpty():
        points = long_tracks.select(*_TRACK_KEYS, explode("path").alias("point"))
        segments = segments.unionByName(
            _split_long_tracks(points, tolerance, stretch_limit)
        )
    return segments.mapInArrow(
        partial(_simplify_segments, tolerance=tolerance), _SIMPLIFIED_POINTS_SCHEMA
    )


def _split_long_tracks(
    points: DataFrame, tolerance: float, stretch_limit: int
) -> DataFrame:
    """Split long tracks at their farthest points. Adjacent segments share the split point."""
    point = col("point")
    start = col("start")
    end = col("end")
    in_segment = point["timestamp"].between(start["timestamp"], end["timestamp"])
    distance = sqrt(
        _squared_distance_to_segment(point, start, end, _clamped_column_ratio)
    )
    within_limit = col("points") <= stretch_limit
    is_final = within_limit | (col("offset") <= tolerance)

    endpoints = points.groupBy(*_TRACK_KEYS).agg(
        F.min(point).alias("start"), F.max(point).alias("end")
    )
    pending = materialize_lookup_table(endpoints, "stretches")
    finalized = []
    while not pending.isEmpty():
        segment_stats = materialize_lookup_table(
            points.join(pending, _TRACK_KEYS)
            .filter(in_segment)
            .groupBy(*_TRACK_KEYS, start, end)
            .agg(
                count("*").alias("points"),
                F.max(distance).alias("offset"),
                min_by(point, struct(-distance, point)).alias("farthest"),
            ),
            "stretches",
        )
        finalized.append(segment_stats.filter(is_final))
        subsegments = inline(
            arrays_zip(array(start, "farthest"), array("farthest", end))
        )
        pending = segment_stats.filter(~is_final).select(
            *_TRACK_KEYS, subsegments.alias("start", "end")
        )

    # A final segment over the point limit is straight within tolerance, so keep only its endpoints.
    return (
        points.join(
            materialize_lookup_table(
                reduce(DataFrame.unionByName, finalized), "stretches"
            ),
            _TRACK_KEYS,
        )
        .filter(in_segment & (within_limit | (point == start) | (point == end)))
        .groupBy(*_TRACK_KEYS, start)
        .agg(sort_array(collect_list(point)).alias("path"))
        .drop("start")
    )


def _simplify_segments(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path = batch["path"].flatten()
        points = {field.name: path.field(field.name).to_numpy() for field in path.type}
        lengths = batch["path"].value_lengths().to_numpy()
        last = np.cumsum(lengths) - 1
        first = last - lengths + 1

        keep = _douglas_peucker_mask(points, first, last, tolerance)
        keep[last] = True
        # Within a track, a segment's first point is already kept as the previous segment's last.
        keep[first] = points["timestamp"][first] == batch["track_start"].to_numpy()

        segment_ids = np.repeat(np.arange(len(lengths)), lengths)[keep]
        yield pa.record_batch(
            {
                "icao24": batch["icao24"].take(segment_ids),
                "timestamp": points["timestamp"][keep],
                "track_start": batch["track_start"].take(segment_ids),
                "latitude": points["latitude"][keep],
                "longitude": points["longitude"][keep],
            }
        )


def _douglas_peucker_mask(
    points: dict[str, np.ndarray], first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep between each `first` and `last`, splitting breadth-first."""

    def get_coordinates(indexes: np.ndarray) -> dict[str, np.ndarray]:
        return {axis: points[axis][indexes] for axis in ("longitude", "latitude")}

    keep = np.zeros(len(points["timestamp"]), dtype=bool)
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        interior = np.arange(len(segment_ids)) + (first + 1 - offsets)[segment_ids]

        start = get_coordinates(first[segment_ids])
        end = get_coordinates(last[segment_ids])
        distance = np.sqrt(
            _squared_distance_to_segment(
                get_coordinates(interior), start, end, _clamped_ratio
            )
        )
        max_distance = np.maximum.reduceat(distance, offsets)
        tied_for_farthest = np.where(
            distance == max_distance[segment_ids], interior, len(keep)
        )
        farthest = np.minimum.reduceat(tied_for_farthest, offsets)

        should_split = max_distance > tolerance
        keep[farthest[should_split]] = True
        first = np.concatenate([first[should_split], farthest[should_split]])
        last = np.concatenate([farthest[should_split], last[should_split]])
    return keep


def _squared_distance_to_segment(point, start, end, clamped_ratio: Callable):
    """Return the squared planar distance from a point to a segment, with coordinates in degrees.

    Accepts Spark structs or mappings of arrays, so the Spark and NumPy code paths agree exactly.
    """
    dx = end["longitude"] - start["longitude"]
    dy = end["latitude"] - start["latitude"]
    x = point["longitude"] - start["longitude"]
    y = point["latitude"] - start["latitude"]
    projection = clamped_ratio(x * dx + y * dy, dx * dx + dy * dy)
    offset_x = x - projection * dx
    offset_y = y - projection * dy
    return offset_x * offset_x + offset_y * offset_y


def _clamped_ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros_like(part), where=whole > 0).clip(0, 1)


def _clamped_column_ratio(part: Column, whole: Column) -> Column:
    return least(greatest(try_divide(part, whole), lit(0.0)), lit(1.0))

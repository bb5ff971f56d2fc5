"""Fixed-radius neighbour search between airborne aircraft in the same poll.

Points are partitioned on a 3D grid of cubes, which has no discontinuity at the antimeridian or the
poles. Each point belongs to one home cube (flagged by `resides`) and is replicated to the other
cubes within its search radius, so each cube holds every candidate neighbour of its own points.
Distances are compared within bounded-size arrays, without ever creating a row per aircraft pair.

In column names, `host` refers to the query side of a search and `guest` to the candidate side.
"""

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from skytally.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    km_to_chord,
    grid_cube_id,
    nearby_cube_ids,
    current_position,
    has_valid_coordinates,
    squared_chord,
    to_unit_vector,
    make_vector,
)
from skytally.operators.tracks import deduplicate_track_points
from skytally.sources.scratch import materialize_lookup_table, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEARBY_KM = 10.0

# A cube with more points than this in one poll is split into blocks of about this size.
BLOCK_SIZE = 256

# Larger cubes mean fewer replicated points to shuffle, but more distances to compute.
_CUBE_EDGE_IN_RADII = 6

# Points in dense cubes are sorted by this many nested grid levels, each doubling the cube edge.
_NUM_CUBE_LEVELS = 14
_MIN_CUBE_EDGE = km_to_chord(0.01)

# Each node in the bounding-box hierarchy has up to 2 ** _NESTING_BITS children.
_NESTING_BITS = 3

# Compare distances at micrometre precision so that floating-point error does not break ties.
_KM_DECIMALS = 9
_DISTANCE_TOLERANCE = km_to_chord(10**-_KM_DECIMALS)
_SAFETY_MARGIN = 10 * _DISTANCE_TOLERANCE
_MAX_CHORD = 2.0

# Small enough to fit in the CPU cache.
_DISTANCE_BATCH_SIZE = 32_768

_CUBE_KEYS = ["timestamp", "cube"]
_BLOCK_KEYS = [*_CUBE_KEYS, "block"]
_COORDINATES = [f"spot.{axis}" for axis in AXES]
_NEARBY_SCHEMA = "timestamp long, icao24 string, in_reach long, nearest_icao24 string, nearest_km double"


def nearby_aircraft(
    flights: DataFrame, radius_km: float = NEARBY_KM, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the neighbour count and nearest neighbour of each airborne point with others in range."""
    reach = km_to_chord(radius_km)
    cube_edge = _CUBE_EDGE_IN_RADII * reach
    airborne = flights.filter(~col("on_ground") & has_valid_coordinates())
    points = (
        materialize(
            deduplicate_track_points(airborne, "latitude", "longitude"),
            "airborne-points",
        )
        .select("timestamp", "icao24", to_unit_vector(current_position()).alias("spot"))
        .withColumn("cube", explode(nearby_cube_ids(col("spot"), reach, cube_edge)))
        .withColumn("resides", col("cube") == grid_cube_id(col("spot"), cube_edge))
    )
    cube_counts = points.groupBy(*_CUBE_KEYS).count()
    dense_cubes = materialize_lookup_table(
        cube_counts.filter(col("count") > block_size).drop("count"), "crowded-cubes"
    )

    results = _search_sparse_cells(
        points.join(dense_cubes, _CUBE_KEYS, "left_anti"), reach
    )
    if not dense_cubes.isEmpty():
        dense_points = points.join(dense_cubes, _CUBE_KEYS, "left_semi")
        results = results.unionByName(
            _search_dense_cells(dense_points, reach, block_size)
        )
    neighbour_count = (col("in_reach") - 1).alias("neighbours")
    return results.filter(col("in_reach") > 1).select(
        "timestamp", "icao24", neighbour_count, "nearest_icao24", "nearest_km"
    )


def _collect_sorted_points() -> Column:
    """Collect points into an array sorted by `icao24`. Each point represents `weight` aircraft."""
    return sort_array(collect_list(struct("icao24", "spot.*", "resides", "weight")))


def _search_sparse_cells(points: DataFrame, reach: float) -> DataFrame:
    return (
        points.withColumn("weight", lit(1))
        .groupBy(xxhash64(*_CUBE_KEYS), *_CUBE_KEYS)
        .agg(_collect_sorted_points().alias("hosts"))
        .filter(size("hosts") > 1)
        .select("timestamp", "hosts")
        .mapInArrow(
            partial(_find_nearest_neighbours, among="hosts", reach=reach),
            _NEARBY_SCHEMA,
        )
    )


def _search_dense_cells(points: DataFrame, reach: float, block_size: int) -> DataFrame:
    """Run an exact neighbour search on dense cubes, distributed across many tasks.

    Dense cubes are mostly caused by a default position, so co-located aircraft are collapsed into
    two representatives: the smallest `icao24`, and the next smallest, weighted to represent the
    rest. These are sorted by successively finer grid cubes and split into spatially compact blocks.
    """
    position_keys = [*_CUBE_KEYS, "spot", "resides"]
    min_addresses = materialize_lookup_table(
        points.groupBy(*position_keys).agg(F.min("icao24").alias("leader")), "leaders"
    )
    flagged_points = points.join(min_addresses, position_keys).withColumn(
        "leads", col("icao24") == col("leader")
    )
    cube_edges = (
        _MIN_CUBE_EDGE * 2**level for level in reversed(range(_NUM_CUBE_LEVELS))
    )
    representatives = materialize(
        flagged_points.groupBy(*position_keys, "leads")
        .agg(F.min("icao24").alias("icao24"), count("*").alias("weight"))
        .orderBy(
            *_CUBE_KEYS,
            array(*(grid_cube_id(col("spot"), edge) for edge in cube_edges)),
            "spot",
            "leads",
        )
        .withColumn("block", floor(monotonically_increasing_id() / block_size)),
        "delegates",
    )
    results = materialize_lookup_table(
        _search_blocks(representatives, reach).drop("icao24"), "crowd-answers"
    )
    return flagged_points.join(results, [*position_keys, "leads"]).select(
        "timestamp", "icao24", "in_reach", "nearest.*"
    )


def _search_blocks(representatives: DataFrame, reach: float) -> DataFrame:
    """Return home-cube representatives with their weighted `in_reach` count and `nearest` neighbour."""
    blocks = representatives.groupBy(*_BLOCK_KEYS).agg(_collect_sorted_points())
    block_pairs = _find_candidate_block_pairs(representatives, reach)
    pairwise_results = (
        block_pairs.filter(~col("counts_whole"))
        .join(blocks.toDF(*_BLOCK_KEYS, "hosts"), _BLOCK_KEYS)
        # Force a sort-merge join: unlike a broadcast, its shuffle spreads the comparisons over tasks.
        .join(
            blocks.toDF(*_CUBE_KEYS, "guest_block", "guests").hint("merge"),
            [*_CUBE_KEYS, "guest_block"],
        )
        .mapInArrow(
            partial(_find_nearest_neighbours, among="guests", reach=reach),
            _NEARBY_SCHEMA,
        )
        .groupBy("timestamp", "icao24")
        .agg(
            F.sum("in_reach").alias("counted_singly"),
            F.min(struct("nearest_km", "nearest_icao24")).alias("nearest"),
        )
    )
    bulk_weight = when(col("counts_whole"), col("weight")).otherwise(0)
    bulk_counts = block_pairs.groupBy(*_BLOCK_KEYS).agg(
        F.sum(bulk_weight).alias("counted_whole")
    )
    return (
        representatives.filter("resides")
        .join(pairwise_results, ["timestamp", "icao24"])
        .join(bulk_counts, _BLOCK_KEYS)
        .withColumn("in_reach", col("counted_singly") + col("counted_whole"))
    )


def _find_candidate_block_pairs(representatives: DataFrame, reach: float) -> DataFrame:
    """Pair each block with every `guest_block` whose bounding box is within `reach` of its own.

    Candidates are counted in bulk, by `weight` alone, if all are in range of every query point and
    every query point has a closer neighbour in its own block. Neighbouring blocks are grouped into
    a bounding-box hierarchy. Each block traverses its cube's hierarchy from the root, expanding only
    the boxes that are adjacent to it or straddle the boundary of its search radius.
    """
    bounding_box = struct(
        make_vector(*map(F.min, _COORDINATES)).alias("low"),
        make_vector(*map(F.max, _COORDINATES)).alias("high"),
        count("*").alias("delegates"),
        F.sum("weight").alias("weight"),
        bool_or("resides").alias("has_residents"),
    )
    block_index = (
        row_number().over(Window.partitionBy(*_CUBE_KEYS).orderBy("block")) - 1
    )
    boxes = (
        representatives.groupBy(*_BLOCK_KEYS)
        .agg(bounding_box.alias("host"))
        .withColumn("place", block_index)
    )
    boxes = materialize(boxes, "boxes")
    query_box = col("host")
    candidate_box = col("guest")
    enclosing_box = struct(
        make_vector(*(F.min(query_box["low"][axis]) for axis in AXES)).alias("low"),
        make_vector(*(F.max(query_box["high"][axis]) for axis in AXES)).alias("high"),
        F.sum(query_box["weight"]).alias("weight"),
        F.min("block").alias("guest_block"),
    ).alias("guest")

    def box_distance(to_corner: str, from_corner: str) -> Column:
        corner_pairs = [
            (candidate_box[to_corner], query_box[from_corner]),
            (query_box[to_corner], candidate_box[from_corner]),
        ]
        deltas = (
            greatest(*(a[axis] - b[axis] for a, b in corner_pairs), lit(0.0))
            for axis in AXES
        )
        return sqrt(sum(delta * delta for delta in deltas))

    min_dist = box_distance("low", "high") - _SAFETY_MARGIN
    max_dist = box_distance("high", "low") + _SAFETY_MARGIN
    diameter = sqrt(squared_chord(query_box["low"], query_box["high"]))
    can_bulk_count = (
        (max_dist <= reach) & (min_dist > diameter) & (query_box["delegates"] > 1)
    )
    output_cols = [
        *_BLOCK_KEYS,
        "guest.guest_block",
        "guest.weight",
        can_bulk_count.alias("counts_whole"),
    ]

    frontier = boxes.filter(query_box["has_residents"]).select(
        *_BLOCK_KEYS, query_box, lit(0).alias("outer")
    )
    frontier = frontier.repartition(
        representatives.sparkSession.sparkContext.defaultParallelism, *_BLOCK_KEYS
    )
    pairs_by_level = []
    max_block_index = boxes.agg(F.max("place")).first()[0] or 1
    for shift in reversed(range(0, max_block_index.bit_length(), _NESTING_BITS)):
        node_id = shiftright("place", shift).alias("inner")
        parent_id = shiftright("place", shift + _NESTING_BITS).alias("outer")
        level_boxes = materialize_lookup_table(
            boxes.groupBy(*_CUBE_KEYS, parent_id, node_id).agg(enclosing_box),
            "nested-boxes",
        )
        in_range = frontier.join(level_boxes, [*_CUBE_KEYS, "outer"]).filter(
            min_dist <= reach
        )
        pairs_by_level.append(
            (in_range.filter(can_bulk_count) if shift else in_range).select(
                *output_cols
            )
        )
        frontier = in_range.filter(~can_bulk_count).select(
            *_BLOCK_KEYS, query_box, col("inner").alias("outer")
        )
    return reduce(DataFrame.union, pairs_by_level)


def _find_nearest_neighbours(
    batches: Iterator[pa.RecordBatch], among: str, reach: float
) -> Iterator[pa.RecordBatch]:
    """Compute the in-range weight and nearest other aircraft for each home-cube point in `hosts`.

    Candidates are read from the column named by `among`. They are sorted by `icao24`, so ties go to
    the smallest address. Rows with the same query and candidate counts are vectorized together.
    """
    for batch in batches:
        queries, candidates = batch["hosts"].flatten(), batch[among].flatten()
        row_idx = (
            batch["hosts"]
            .value_parent_indices()
            .filter(queries.field("resides"))
            .to_numpy()
        )
        queries = queries.filter(queries.field("resides"))
        coords = [
            (queries.field(axis).to_numpy(), candidates.field(axis).to_numpy())
            for axis in AXES
        ]
        addresses = pa.concat_arrays(
            [queries.field("icao24"), candidates.field("icao24")]
        )
        query_ids, candidate_ids = np.split(
            addresses.dictionary_encode().indices.to_numpy(), [len(row_idx)]
        )
        weights = candidates.field("weight").to_numpy()
        shapes = np.c_[
            np.bincount(row_idx, minlength=len(batch)), batch[among].value_lengths()
        ]

        in_reach = np.zeros_like(row_idx)
        nearest_idx = np.zeros_like(row_idx)
        min_chords = np.zeros(len(row_idx))
        for query_idx, candidate_idx in _batch_indices_by_shape(shapes):
            query_grid, candidate_grid = (
                query_idx[:, :, None],
                candidate_idx[:, None, :],
            )
            chords = np.sqrt(
                sum((q[query_grid] - c[candidate_grid]) ** 2 for q, c in coords)
            )
            in_reach[query_idx] = np.einsum(
                "rhg,rg->rh", chords <= reach, weights[candidate_idx]
            )
            chords[query_ids[query_grid] == candidate_ids[candidate_grid]] = _MAX_CHORD
            min_chords[query_idx] = chords.min(axis=2)
            nearest_offset = (
                chords <= min_chords[query_grid] + _DISTANCE_TOLERANCE
            ).argmax(axis=2)
            nearest_idx[query_idx] = np.take_along_axis(
                candidate_idx, nearest_offset, axis=1
            )

        yield pa.record_batch(
            {
                "timestamp": batch["timestamp"].take(row_idx),
                "icao24": queries.field("icao24"),
                "in_reach": in_reach,
                "nearest_icao24": candidates.field("icao24").take(nearest_idx),
                "nearest_km": (2 * EARTH_RADIUS_KM * np.arcsin(min_chords / 2)).round(
                    _KM_DECIMALS
                ),
            }
        )


def _batch_indices_by_shape(
    shapes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and candidate index arrays for small batches of rows with the same shape."""
    starts = shapes.cumsum(axis=0) - shapes
    sort_order = np.lexsort(shapes.T)
    shape_changes = np.diff(shapes[sort_order], axis=0).any(axis=1)
    for rows in np.split(sort_order, np.flatnonzero(shape_changes) + 1):
        query_count, candidate_count = shapes[rows[0]]
        batch_size = _DISTANCE_BATCH_SIZE // max(query_count * candidate_count, 1) + 1
        for offset in range(0, len(rows), batch_size):
            query_starts, candidate_starts = np.hsplit(
                starts[rows[offset : offset + batch_size]], 2
            )
            yield query_starts + np.arange(query_count), candidate_starts + np.arange(
                candidate_count
            )

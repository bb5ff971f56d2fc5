"""Traffic regions for the overview map, computed with spherical k-means.

Each iteration costs one scan and a small shuffle, but poor initialization can require dozens of
iterations. Spark therefore first aggregates all positions into one-degree grid cells (at most
65,341), and the initial centres are fitted on those. The iterations over the full dataset then
usually converge immediately.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    sqrt,
)

from skytally.functions.geo import (
    AXES,
    chord_to_km,
    cell_index,
    km_to_chord,
    current_position,
    has_valid_coordinates,
    to_unit_vector,
)

REGION_COUNT = 20

# Stop once an update would reduce the sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 0.005

_NUM_RESTARTS = 4
_BLOCK_DEGREES = 10

# Round centres to about a centimetre to remove floating-point noise from the summation order.
_DECIMALS = 7
_POSITION_TOLERANCE_KM = 0.000_02


def fit_regions(flights: DataFrame, k: int = REGION_COUNT, seed: int = 0) -> np.ndarray:
    """Cluster the positions and return the centres as (longitude, latitude) rows.

    Returns fewer than `k` centres only if there are fewer than `k` distinct positions.
    """
    points = _extract_points(flights)
    centres = _initialize_centres(points, k, np.random.default_rng(seed))
    if not len(centres):
        return centres

    # The loop terminates: each iteration reduces the cost by a minimum fraction or adds a centre.
    while True:
        assigned = _assign_regions(points, centres)
        totals = (
            assigned.groupBy("region")
            .agg(*map(F.sum, AXES), F.sum("squared_chord"))
            .collect()
        )
        region_ids, sums, cost = np.split(np.array(sorted(totals)), [1, 4], axis=1)
        non_empty = centres[region_ids.ravel().astype(int)]

        means = _normalize_vectors(sums)
        gain = np.linalg.norm(sums, axis=1) @ (
            (means - _to_unit_vectors(non_empty)) ** 2
        ).sum(axis=1)
        updated = _to_distinct_positions(means)
        converged = gain <= CONVERGENCE_TOLERANCE * cost.sum() or np.array_equal(
            updated, non_empty
        )

        outliers = _find_farthest_positions(assigned, k - len(non_empty))
        if converged and not len(outliers):
            return non_empty
        centres = np.unique(np.vstack([updated, outliers]), axis=0)


def describe_regions(flights: DataFrame, centres: np.ndarray) -> DataFrame:
    """Return each region's centre, observation count and RMS distance to the centre."""
    longitudes, latitudes = (
        lit(axis.tolist()).cast("array<double>") for axis in centres.T
    )
    distance_km = chord_to_km(sqrt("squared_chord"))
    return (
        _assign_regions(_extract_points(flights), centres)
        .groupBy("region")
        .agg(
            get(latitudes, "region").alias("latitude"),
            get(longitudes, "region").alias("longitude"),
            count("*").alias("observations"),
            sqrt(avg(distance_km * distance_km)).alias("rms_km"),
        )
    )


def _extract_points(flights: DataFrame) -> DataFrame:
    unit_vector = to_unit_vector(current_position())
    return flights.filter(has_valid_coordinates()).select(
        "longitude", "latitude", *(unit_vector[axis].alias(axis) for axis in AXES)
    )


def _assign_regions(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's index as `region` (lowest on ties) and the `squared_chord` to it."""
    # A single SQL expression needs one JVM call, whereas Column operators would need hundreds.
    distance_exprs = [
        " + ".join(
            f"({axis} - {val!r}D) * ({axis} - {val!r}D)"
            for axis, val in zip(AXES, centre)
        )
        for centre in _to_unit_vectors(centres).tolist()
    ]
    squared_chords = expr(f"array({', '.join(distance_exprs)})").cast("array<double>")
    return (
        points.withColumn("chords", squared_chords)
        .withColumn("squared_chord", array_min("chords"))
        .withColumn(
            "region", (array_position("chords", col("squared_chord")) - 1).cast("int")
        )
    )


def _find_farthest_positions(assigned: DataFrame, limit: int) -> np.ndarray:
    """Return up to `limit` distinct positions farthest from their centres, to seed new clusters."""
    if limit == 0:
        return np.empty((0, 2))
    farthest = (
        assigned.filter(col("squared_chord") > km_to_chord(_POSITION_TOLERANCE_KM) ** 2)
        .select("longitude", "latitude", "squared_chord")
        .distinct()
        .orderBy(desc("squared_chord"), "longitude", "latitude")
        .take(limit)
    )
    return np.array(farthest).reshape(-1, 3)[:, :2].round(_DECIMALS)


def _initialize_centres(
    points: DataFrame, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means on the grid cells several times and return the lowest-cost centres.

    One run is initialized from the densest blocks, and the others from a random cell.
    """
    cell_keys = (cell_index(col(axis)) for axis in ("longitude", "latitude"))
    cell_rows = points.groupBy(*cell_keys).agg(count("*"), *map(F.sum, AXES)).collect()
    corners, weights, sums = np.split(
        np.array(sorted(cell_rows)).reshape(-1, 6), [2, 3], axis=1
    )
    cells, weights = _normalize_vectors(sums).round(9), weights.ravel()
    if len(cells) <= k:
        return _to_distinct_positions(cells)

    blocks, block_ids = np.unique(
        corners // _BLOCK_DEGREES, axis=0, return_inverse=True
    )
    densest = np.argsort(-np.bincount(block_ids.ravel(), weights), kind="stable")[:k]
    inits = [_to_unit_vectors((blocks[densest] + 0.5) * _BLOCK_DEGREES)]
    inits += [
        rng.choice(cells, 1, p=weights / weights.sum())
        for _ in range(_NUM_RESTARTS - 1)
    ]
    candidates = [_cluster_cells(cells, weights, init, k, rng) for init in inits]
    return _to_distinct_positions(
        min(
            candidates,
            key=lambda centres: weights @ _min_squared_chords(cells, centres),
        )
    )


def _cluster_cells(
    cells: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Extend `centres` to `k` with k-means++ seeding, then run Lloyd's algorithm to convergence."""
    while len(centres) < k:
        sampling_weights = (
            weights * _min_squared_chords(cells, centres) + np.finfo(float).tiny
        )
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
    cost = np.inf
    while (new_cost := weights @ _min_squared_chords(cells, centres)) < cost:
        cost, labels = new_cost, (cells @ centres.T).argmax(axis=1)
        sums = np.stack(
            [np.bincount(labels, weights * axis, k) for axis in cells.T], axis=1
        )
        centres = np.where(
            sums.any(axis=1, keepdims=True), _normalize_vectors(sums), centres
        )
    return centres


def _min_squared_chords(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (2 - 2 * (cells @ centres.T).max(axis=1)).clip(min=0)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )


def _to_unit_vectors(positions: np.ndarray) -> np.ndarray:
    longitude, latitude = np.radians(positions).T
    cos_lat = np.cos(latitude)
    return np.stack(
        [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)],
        axis=1,
    )


def _to_distinct_positions(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to distinct positions, sorted by longitude and then latitude."""
    x, y, z = vectors.T
    angles = np.stack([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))], axis=1)
    return np.unique(np.degrees(angles).round(_DECIMALS), axis=0)

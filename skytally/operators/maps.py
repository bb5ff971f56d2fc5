"""Aggregate, resample and downsample the position history for map rendering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    min_by,
    percentile,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from skytally.functions.clock import MAX_GAP_SECONDS, POLL_INTERVAL
from skytally.functions.geo import cell_index, has_valid_coordinates
from skytally.functions.numbers import finite_or_null, floor_to_multiple
from skytally.operators.cleaning import filter_has_timestamp
from skytally.operators.tracks import deduplicate_track_points, with_neighbours

# Cell size in degrees for zoom levels 0, 1 and 2.
ZOOM_CELL_SIZES = (8.0, 1.0, 0.125)

# Maximum number of positions sampled from each one-degree cell.
SAMPLES_PER_CELL = 20


def density_grid(flights: DataFrame) -> DataFrame:
    """Compute observation count, distinct aircraft and mean speed per grid cell and zoom level."""
    zoom_levels = posexplode(lit(list(ZOOM_CELL_SIZES))).alias("zoom", "size")
    return (
        flights.filter(has_valid_coordinates())
        .select("*", zoom_levels)
        .groupBy(
            "zoom",
            cell_index(col("longitude"), col("size")).alias("cell_x"),
            cell_index(col("latitude"), col("size")).alias("cell_y"),
        )
        .agg(
            count("*").alias("observations"),
            count_distinct("icao24").alias("aircraft"),
            avg(finite_or_null("velocity")).alias("avg_speed"),
        )
    )


def get_latest_positions(flights: DataFrame) -> DataFrame:
    """Return each aircraft's latest row with a valid position, breaking ties by smallest id."""
    positions = filter_has_timestamp(flights).filter(
        col("icao24").isNotNull() & has_valid_coordinates()
    )
    sort_key = struct(bitwise_not("timestamp"), "id")
    latest_row = min_by(struct(*flights.columns), sort_key)
    return (
        positions.groupBy("icao24").agg(latest_row.alias("marker")).select("marker.*")
    )


def build_replay_frames(flights: DataFrame, interval: int = POLL_INTERVAL) -> DataFrame:
    """Return each aircraft's last known position at every multiple of `interval` seconds.

    Each point is forward-filled with `explode` until the next point or until it becomes stale,
    which avoids a join.
    """
    points = deduplicate_track_points(
        flights.filter(has_valid_coordinates()), "callsign", "latitude", "longitude"
    )
    timestamp = col("timestamp")
    first_frame = floor_to_multiple(timestamp + (interval - 1), interval)
    valid_until = coalesce("next.timestamp", timestamp + MAX_GAP_SECONDS) - 1
    return (
        with_neighbours(points)
        .filter(first_frame <= valid_until)
        .withColumn(
            "frame_time", explode(sequence(first_frame, valid_until, lit(interval)))
        )
        .select(
            "frame_time",
            "icao24",
            "callsign",
            "latitude",
            "longitude",
            (col("frame_time") - timestamp).alias("age_seconds"),
        )
    )


def sample_positions(
    flights: DataFrame, per_cell: int = SAMPLES_PER_CELL, seed: int = 0
) -> DataFrame:
    """Sample up to `per_cell` rows per one-degree cell, weighted to represent the whole cell.

    Samples from a dense cell have large weights, so a simple random sample could distort the whole
    map. Each cell's sample is therefore stratified by ground state and early/late timestamp, with
    proportional allocation. A random allocation offset gives its rows equal inclusion probability.
    """
    cell_keys = ["cell_x", "cell_y"]
    positions = flights.filter(has_valid_coordinates())
    stratified = positions.select(
        cell_index(col("longitude")).alias("cell_x"),
        cell_index(col("latitude")).alias("cell_y"),
        _stratum(positions).alias("stratum"),
        "id",
        "latitude",
        "longitude",
    )

    cell_window = Window.partitionBy(*cell_keys)
    cell_rows = F.sum("count").over(cell_window)
    cumulative_rows = F.sum("count").over(cell_window.orderBy("stratum"))
    preceding_rows = cumulative_rows - col("count")
    sample_size = least(cell_rows, lit(per_cell))
    offset = pmod(xxhash64(lit(seed), *cell_keys), cell_rows)
    quotas = (
        stratified.groupBy(*cell_keys, "stratum")
        .count()
        .withColumns(
            {
                "draws_before": floor(
                    (preceding_rows * sample_size + offset) / cell_rows
                ),
                "last_draw": floor(
                    (cumulative_rows * sample_size + offset) / cell_rows
                ),
                "weight": cell_rows / sample_size,
            }
        )
    )

    # Filtering on a constant limit lets each task keep only its local top rows before the shuffle.
    sample_window = Window.partitionBy(*cell_keys, "stratum").orderBy(
        xxhash64(lit(seed), "id"), "id"
    )
    return (
        stratified.withColumn("turn", row_number().over(sample_window))
        .filter(col("turn") <= per_cell)
        .join(quotas, [*cell_keys, "stratum"])
        .withColumn("draw", (col("draws_before") + col("turn")).cast("int"))
        .filter(col("draw") <= col("last_draw"))
        .select(*cell_keys, "draw", "id", "latitude", "longitude", "weight")
    )


def _stratum(flights: DataFrame) -> Column:
    """Assign one of four strata, ordered so on-ground rows and early rows are each contiguous."""
    minute_counts = (
        filter_has_timestamp(flights)
        .groupBy(floor_to_multiple("timestamp", 60))
        .agg(F.min("timestamp").alias("timestamp"), count("*").alias("rows"))
    )
    median_time = minute_counts.agg(percentile("timestamp", 0.5, col("rows"))).first()[
        0
    ]
    is_early = col("timestamp") < lit(median_time)
    is_on_ground = col("on_ground")
    return (
        when(is_on_ground & is_early, 1)
        .when(is_on_ground, 0)
        .when(is_early, 2)
        .otherwise(3)
    )

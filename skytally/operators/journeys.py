"""Derive flight legs, takeoffs and landings, distances and routes from observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    min_by,
    struct,
    when,
)

from skytally.functions.clock import utc_day
from skytally.functions.geo import cell_index, distance_km, has_valid_coordinates
from skytally.functions.numbers import finite_or_null
from skytally.functions.speeds import (
    merge_speed_total_aggs,
    avg_speed,
    speed_total_aggs,
)
from skytally.operators.tracks import (
    MAX_SPEED,
    RUN_KEYS,
    aggregate_airborne_segments,
    current_point,
    deduplicate_track_points,
    with_neighbours,
    daily_track_window,
)


def _points_with_ground_state(flights: DataFrame, *columns: str) -> DataFrame:
    with_ground_state = flights.filter(col("on_ground").isNotNull())
    return with_neighbours(
        deduplicate_track_points(with_ground_state, "on_ground", *columns)
    )


def flight_legs(flights: DataFrame) -> DataFrame:
    """Return one row per continuous airborne run, `complete` if takeoff and landing were observed."""
    segments = aggregate_airborne_segments(
        _points_with_ground_state(flights, "callsign", "origin_country", "velocity"),
        min_by(struct("callsign", "origin_country"), "timestamp").alias("identity"),
        bool_or("previous.on_ground").alias("took_off"),
        bool_or("next.on_ground").alias("landed"),
        *speed_total_aggs(),
    )
    legs = segments.groupBy(*RUN_KEYS).agg(
        F.max("last_seen").alias("last_seen"),
        min_by("identity", "first_seen").alias("identity"),
        (bool_or("took_off") & bool_or("landed")).eqNullSafe(True).alias("complete"),
        *merge_speed_total_aggs(),
    )
    return legs.select(
        "icao24",
        col("run_start").alias("first_seen"),
        "last_seen",
        col("observations").alias("points"),
        "identity.*",
        avg_speed(),
        "complete",
    )


def detect_takeoffs_and_landings(flights: DataFrame) -> DataFrame:
    """Return takeoffs and landings with their ground position, plus turnaround time for takeoffs."""
    timestamp = col("timestamp")
    is_landing = col("on_ground")
    landed_at = when(is_landing, timestamp)
    is_first_of_day = lag(timestamp).over(daily_track_window()).isNull()
    is_last_of_day = lead(timestamp).over(daily_track_window()).isNull()
    movements = (
        _points_with_ground_state(flights, "latitude", "longitude")
        .filter(col("previous.on_ground") != col("on_ground"))
        .withColumns(
            {
                "is_days_first": is_first_of_day,
                "landed_that_day": lag(landed_at).over(daily_track_window()),
                # Only each day's first and last movements share a window partition across days.
                "lane": when(~is_first_of_day & ~is_last_of_day, timestamp),
            }
        )
    )
    cross_day_window = Window.partitionBy("icao24", "lane").orderBy(timestamp)
    last_landed_at = when(
        col("is_days_first"), lag(landed_at).over(cross_day_window)
    ).otherwise(col("landed_that_day"))

    def ground_coordinate(name: str) -> Column:
        value = when(is_landing, col(name)).otherwise(col("previous")[name])
        return finite_or_null(value).alias(name)

    return movements.select(
        "icao24",
        timestamp,
        when(is_landing, "landing").otherwise("takeoff").alias("movement"),
        ground_coordinate("latitude"),
        ground_coordinate("longitude"),
        when(~is_landing, timestamp - last_landed_at).alias("turnaround_seconds"),
    )


def daily_distance(flights: DataFrame) -> DataFrame:
    """Compute tracked distance and duration per aircraft and UTC day, excluding position jumps."""
    steps = (
        with_neighbours(
            deduplicate_track_points(
                flights.filter(has_valid_coordinates()), "latitude", "longitude"
            )
        )
        .filter(col("previous").isNotNull())
        .withColumns(
            {
                "km": distance_km(col("previous"), current_point()),
                "seconds": col("timestamp") - col("previous.timestamp"),
            }
        )
    )
    is_jump = col("km") * 1_000 > MAX_SPEED * col("seconds")
    return (
        steps.groupBy("icao24", "day")
        .agg(
            count_if(~is_jump).alias("good_steps"),
            count_if(is_jump).alias("jumps"),
            F.sum(when(is_jump, 0).otherwise(col("km"))).alias("distance_km"),
            F.sum(when(is_jump, 0).otherwise(col("seconds"))).alias("tracked_seconds"),
        )
        .withColumn("day", utc_day("day"))
    )


def trips(flights: DataFrame) -> DataFrame:
    """Return complete flights with the one-degree cell and timestamp of origin and destination."""
    endpoint_cols = {}
    for prefix, point in (("from", col("previous")), ("to", col("next"))):
        endpoint_cols[f"{prefix}_x"] = when(
            point["on_ground"], cell_index(point["longitude"])
        )
        endpoint_cols[f"{prefix}_y"] = when(
            point["on_ground"], cell_index(point["latitude"])
        )
        endpoint_cols[f"{prefix}_time"] = when(point["on_ground"], point["timestamp"])
    # Only a run's first and last points can have an on-ground neighbour, so `max` selects it.
    segments = aggregate_airborne_segments(
        _points_with_ground_state(
            flights.filter(has_valid_coordinates()), "latitude", "longitude"
        ),
        *(F.max(value).alias(name) for name, value in endpoint_cols.items()),
    )
    return (
        segments.groupBy(*RUN_KEYS)
        .agg(*(F.max(name).alias(name) for name in endpoint_cols))
        .select("icao24", *endpoint_cols)
        .dropna()
    )


def route_flows(flights: DataFrame) -> DataFrame:
    """Compute trip count, distinct aircraft and mean duration per origin-destination cell pair."""
    return (
        trips(flights)
        .groupBy("from_x", "from_y", "to_x", "to_y")
        .agg(
            count("*").alias("trips"),
            count_distinct("icao24").alias("aircraft"),
            avg(col("to_time") - col("from_time")).alias("avg_seconds"),
        )
    )

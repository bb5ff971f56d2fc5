"""Anomaly scores for flights, relative to other traffic in the same area.

Each step has five features (`traits`): course, turn, track-derived speed, reported speed and
location. Each is binned and compared with the steps of all *other* flights in the same area
(leave-one-out), so a flight never contributes to its own baseline. Sparse areas back off to the
enclosing region and then to the global distribution. Histograms are used instead of means because
airways carry traffic in both directions and mix slow and fast aircraft. A step's surprisal is the
rarity of its bin relative to a normal one, in bits: 3 means eight times rarer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    rint,
    sqrt,
    try_divide,
    when,
)

from skytally.functions.geo import cell_index, course_degrees, has_valid_coordinates
from skytally.functions.numbers import clamp
from skytally.operators.tracks import (
    MAX_SPEED,
    aggregate_airborne_segments,
    step_speed,
    current_point,
    deduplicate_track_points,
    with_neighbours,
)
from skytally.sources.scratch import materialize_lookup_table, materialize

AREA_DEGREES = 2
AREAS_ACROSS_REGION = 8

COURSE_SECTORS = 12

# Speeds in the same or adjacent bands count as similar, which avoids bin boundary effects.
# Each band is 10% wider than the one below, and the lowest covers all speeds up to LOWEST_BAND m/s.
BAND_GROWTH = 1.1
LOWEST_BAND = 20

# The minimum share of steps for a bin to count as normal, and the cap on a step's surprisal.
NORMAL_SHARE = 0.2
MAX_SURPRISAL_BITS = 6

# Smoothing weight, in steps, of the prior from the next coarser spatial level.
REGION_PRIOR_STEPS = 4

# Scores are smoothed with this many normal steps so that a single outlier step cannot rank first.
PRIOR_STEPS = 2

_FLIGHT_KEYS = ["icao24", "run_start"]


def score_flight_anomalies(flights: DataFrame) -> DataFrame:
    """Return one row per airborne segment with its course, speed, turn and location surprisal.

    Each component is the mean over the steps, except for turns, which use the maximum: a single
    U-turn makes a flight anomalous, however long it flies straight before and after.

    `score` is the L2 norm of the components, so one large deviation outweighs several small ones.
    It is discounted for flights with few steps, and null if there is no valid step. The speed
    component is the greater of the track-derived and reported speed surprisals. Impossible position
    jumps are data errors, so they are counted but not scored.
    """
    steps = materialize(_steps(flights), "flight-steps")

    def mean_surprisal(feature: str) -> Column:
        weight = when(F.col("trait") == feature, F.col("steps"))
        return coalesce(
            try_divide(F.sum(weight * F.col("bits")), F.sum(weight)), lit(0.0)
        )

    max_turn_surprisal = F.max(
        when(F.col("trait") == "turn", F.col("bits")).otherwise(0.0)
    )
    components = {
        "course_surprise": mean_surprisal("course"),
        "speed_surprise": greatest(mean_surprisal("flown"), mean_surprisal("reported")),
        "turn_surprise": max_turn_surprisal,
        "place_surprise": mean_surprisal("place"),
    }
    surprisals = (
        _compute_surprisal(steps)
        .groupBy(*_FLIGHT_KEYS)
        .agg(*(col.alias(name) for name, col in components.items()))
    )
    confidence = F.col("steps") / (F.col("steps") + PRIOR_STEPS)
    return (
        steps.groupBy(*_FLIGHT_KEYS)
        .agg(
            F.max("timestamp").alias("last_seen"),
            count_if("is_usable").alias("steps"),
            count_if(~F.col("is_usable")).alias("jumps"),
        )
        .join(surprisals, _FLIGHT_KEYS, "left")
        .withColumn(
            "score", sqrt(sum(F.col(name) ** 2 for name in components)) * confidence
        )
        .withColumnRenamed("run_start", "first_seen")
    )


def _steps(flights: DataFrame) -> DataFrame:
    """Return each airborne point with its flight key, area, region and step features (`traits`)."""
    valid_flights = flights.filter(
        has_valid_coordinates() & F.col("on_ground").isNotNull()
    )
    points = deduplicate_track_points(
        valid_flights, "on_ground", "latitude", "longitude", "velocity"
    )
    linked_points = materialize(with_neighbours(points), "linked-points")
    prev_point = F.col("previous")
    next_point = F.col("next")
    speed = step_speed(prev_point, current_point())
    course = course_degrees(prev_point, current_point())
    course_to_prev, course_to_next = (
        course_degrees(current_point(), point) for point in (prev_point, next_point)
    )
    turn_angle = F.abs(F.abs(course_to_next - course_to_prev) - 180)
    has_valid_next = ~next_point["on_ground"] & (
        step_speed(current_point(), next_point) <= MAX_SPEED
    )

    def speed_band(value: Column) -> Column:
        band_index = floor(log(BAND_GROWTH, greatest(value, lit(LOWEST_BAND))))
        return when(value.between(0, MAX_SPEED), band_index)

    def cell_id(degrees: int) -> Column:
        x, y = (cell_index(F.col(axis), degrees) for axis in ("longitude", "latitude"))
        return 1_000 * x + y

    # Bin ids that differ by one count as similar, so features that must match exactly use even ids.
    features = {
        # Sectors are centred on multiples of their width so that due east is not on a boundary.
        "course": 2 * (rint(course * COURSE_SECTORS / 360) % COURSE_SECTORS),
        "flown": speed_band(speed),
        "reported": speed_band(F.col("velocity")),
        "turn": when(has_valid_next, 2 * floor(log2(1 + turn_angle / 15))),
        "place": 2 * cell_id(AREA_DEGREES),
    }
    map_args = [
        col
        for name, bin_id in features.items()
        for col in (lit(name), bin_id.cast("int"))
    ]
    segment_starts = aggregate_airborne_segments(linked_points).selectExpr(
        "icao24", "first_seen AS timestamp", "run_start"
    )
    aircraft_day_window = Window.partitionBy("icao24", "day").orderBy("timestamp")
    return (
        linked_points.filter(~F.col("on_ground"))
        .join(segment_starts, ["icao24", "timestamp"], "left")
        .select(
            "icao24",
            F.max("run_start").over(aircraft_day_window).alias("run_start"),
            "timestamp",
            (speed <= MAX_SPEED).alias("is_usable"),
            cell_id(AREA_DEGREES).alias("area"),
            cell_id(AREA_DEGREES * AREAS_ACROSS_REGION).alias("region"),
            create_map(*map_args).alias("traits"),
        )
    )


def _compute_surprisal(steps: DataFrame) -> DataFrame:
    """Count `steps` per flight, area, `trait` and `kind`, and add the per-step surprisal `bits`."""
    flight_bins = materialize(
        steps.filter("is_usable")
        .select(
            *_FLIGHT_KEYS, "region", "area", explode("traits").alias("trait", "kind")
        )
        .dropna(subset="kind")
        .groupBy(*_FLIGHT_KEYS, "region", "area", "trait", "kind")
        .agg(count("*").alias("steps")),
        "step-kinds",
    )
    area_bins = flight_bins.groupBy("region", "area", "trait", "kind").agg(
        F.sum("steps").alias("steps")
    )
    area_bins = materialize(area_bins, "area-kinds")
    is_location = F.col("trait") == "place"
    # Location is scored only at the region level, against a uniform distribution over its areas.
    normal_share = when(is_location, AREAS_ACROSS_REGION**-2).otherwise(NORMAL_SHARE)
    flight_bins = flight_bins.withColumn("share", normal_share)
    for level_keys in ([], ["region"], ["area"]):
        baseline = area_bins.groupBy(*level_keys, "trait", "kind").agg(
            F.sum("steps").alias("steps")
        )
        baseline = baseline.withColumns(_trait_step_counts(*level_keys)).drop("steps")
        own_counts = _trait_step_counts(*_FLIGHT_KEYS, *level_keys)
        other_similar = F.col("alike") - own_counts["alike"]
        other_total = F.col("all") - own_counts["all"]
        smoothed_share = (other_similar + REGION_PRIOR_STEPS * F.col("share")) / (
            other_total + REGION_PRIOR_STEPS
        )
        level_applies = ~is_location | lit(level_keys == ["region"])
        flight_bins = (
            flight_bins.join(
                materialize_lookup_table(baseline, "usual-steps"),
                [*level_keys, "trait", "kind"],
            )
            .withColumn(
                "share", when(level_applies, smoothed_share).otherwise(F.col("share"))
            )
            .drop("alike", "all")
        )
    return flight_bins.withColumn(
        "bits", clamp(log2(normal_share / F.col("share")), 0, MAX_SURPRISAL_BITS)
    )


def _trait_step_counts(*partition_cols: str) -> dict[str, Column]:
    """Count steps per partition and trait, in the same or adjacent bins (`alike`) and in `all`."""
    trait_window = Window.partitionBy(*partition_cols, "trait")
    similar_steps = F.sum("steps").over(
        trait_window.orderBy("kind").rangeBetween(-1, 1)
    )
    return {"alike": similar_steps, "all": F.sum("steps").over(trait_window)}

"""Predict the time to landing of airborne aircraft.

Historical flights give the candidate destinations for each area of the map. The model scores them
by traffic and by deviation from the last step's course, then divides the distance to the best one
by that step's speed. This estimate is often wrong, so it is only used to assign the case to a
category. The prediction is the median time to landing of the training cases in that category.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    degrees,
    desc,
    explode_outer,
    floor,
    lit,
    log2,
    percentile,
    sort_array,
    struct,
    try_divide,
    when,
)

from skytally.functions.clock import WEEK
from skytally.functions.geo import (
    cell_index,
    course_degrees,
    distance_km,
    current_position,
    has_valid_coordinates,
)
from skytally.operators.tracks import (
    MAX_SPEED,
    step_speed,
    current_point,
    deduplicate_track_points,
    with_neighbours,
)
from skytally.sources.scratch import materialize_lookup_table, materialize

# The map is divided into 37 * 19 areas of this size, each of which stores all its destinations.
AREA_DEGREES = 10

# Categories with fewer training examples than this fall back to the baseline.
MIN_EXAMPLES = 20

# In metres per second. Slower steps do not give a reliable course or speed.
_MIN_GROUND_SPEED = 20

# How many of an area's busiest destinations are scored in the first pass. Does not affect results.
_INITIAL_CANDIDATES = 16

# Floating-point tolerance: a recomputed score is at least this fraction of its original value.
_ROUNDING_FACTOR = 1 - 1e-9

_CASE_COLUMNS = ["timestamp", "icao24", "actual"]


def predict_time_to_landing(flights: DataFrame) -> DataFrame:
    """Return the last week's `landing_cases` with a `prediction` and a `baseline` for each.

    Both are trained only on cases that landed before that week. The baseline is their median time
    to landing, or 0 if there are none. Features use only the current and previous point, so no
    later data leaks into a prediction.
    """
    valid_points = flights.filter(
        has_valid_coordinates() & col("on_ground").isNotNull()
    ).dropna(subset="icao24")
    cutoff = lit(valid_points.agg(F.max("timestamp") - WEEK).first()[0]).cast("long")
    area = struct(
        *(cell_index(col(axis), AREA_DEGREES) for axis in ("longitude", "latitude"))
    )
    cases = materialize(
        landing_cases(valid_points).withColumn("area", area), "landing-cases"
    )
    is_training = col("timestamp") + col("actual") <= cutoff

    categorized = materialize(
        _with_category(cases, _aggregate_destinations(cases.filter(is_training))),
        "landing-kinds",
    )
    training_counts = categorized.filter(is_training).groupBy("kind", "actual").count()
    median = percentile("actual", 0.5, col("count"))
    baseline = lit(training_counts.agg(median).first()[0] or 0.0)
    category_median = when(F.sum("count") >= MIN_EXAMPLES, median).alias("learned")
    medians = materialize_lookup_table(
        training_counts.groupBy("kind").agg(category_median), "landing-medians"
    )
    return (
        categorized.filter(col("timestamp") > cutoff)
        .join(medians, "kind", "left")
        .withColumns(
            {"prediction": coalesce("learned", baseline), "baseline": baseline}
        )
        .drop("kind", "learned")
    )


def landing_cases(flights: DataFrame) -> DataFrame:
    """Label airborne points with their `landing` point and the `actual` seconds until it.

    Only points that reach the ground without a gap in the track are kept. The end of each flight is
    first searched for within the same day. Only each day's earliest end is then compared across
    days, so no task sorts an aircraft's full history.
    """
    points = with_neighbours(
        deduplicate_track_points(flights, "on_ground", "latitude", "longitude")
    )
    is_flight_end = coalesce("next.on_ground", lit(True))
    intraday_window = Window.partitionBy("icao24", "day").orderBy(desc("timestamp"))
    flight_end = F.min(when(is_flight_end, struct("timestamp", "next"))).over(
        intraday_window
    )
    airborne = points.filter(~col("on_ground")).withColumn("end", flight_end)

    cross_day_window = Window.partitionBy("icao24").orderBy(desc("day"))
    later_end = F.min("end").over(
        cross_day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_ends = airborne.groupBy("icao24", "day").agg(F.min("end").alias("end"))
    return (
        airborne.join(
            daily_ends.select("icao24", "day", later_end.alias("later")),
            ["icao24", "day"],
        )
        .withColumn("landing", coalesce("end", "later")["next"])
        .filter(col("landing").isNotNull())
        .withColumn("actual", col("landing.timestamp") - col("timestamp"))
        .select(
            "icao24",
            "timestamp",
            "actual",
            "latitude",
            "longitude",
            "previous",
            "landing",
        )
    )


def _aggregate_destinations(training_cases: DataFrame) -> DataFrame:
    """Return each area's destinations, busiest first, grouping landings by one-degree cell.

    Mean coordinates are rounded to remove floating-point noise caused by summation order.
    """
    coordinates = {axis: col("landing")[axis] for axis in ("latitude", "longitude")}
    means = (F.round(avg(value), 3).alias(axis) for axis, value in coordinates.items())
    destination = struct(count("*").alias("cases"), *means).alias("place")
    destinations = training_cases.groupBy(
        "area", *map(cell_index, coordinates.values())
    ).agg(destination)
    busiest_first = sort_array(collect_list("place"), asc=False).alias("places")
    return materialize_lookup_table(
        destinations.groupBy("area").agg(busiest_first), "landing-destinations"
    )


def _with_category(cases: DataFrame, destinations: DataFrame) -> DataFrame:
    """Assign each case a category (`kind`), or -1 if its time to landing cannot be estimated.

    A category combines a log-scale bucket of the estimated time (four per doubling) with whether
    the aircraft is on course for the best-scoring destination.

    The busiest destinations set an initial score threshold (`bar`), and a second pass raises it to
    the best score. A score never exceeds the destination's traffic, so those with less traffic than
    the threshold are pruned. Only the threshold is kept per case between passes, and only the
    destinations that reach its final value are sorted.
    """
    destination, km, angle, speed, threshold = map(
        col, ("place", "km", "angle", "speed", "bar")
    )
    # Tolerate a course error of one degree, plus ten kilometres at the destination.
    course_error = angle / (1 + degrees(10 / (km + 1)))
    score = destination["cases"] / (1 + course_error**2) ** 2
    time_bucket = floor(4 * log2(1 + try_divide(km * 1_000, speed) / 300))
    is_on_course = (angle < 9).cast("int")
    best_category = F.max(
        struct(score, (2 * time_bucket + is_on_course).alias("kind"))
    )["kind"]
    all_candidates = when(speed.between(_MIN_GROUND_SPEED, MAX_SPEED), col("places"))

    def filter_candidates(steps: DataFrame, candidates: Column) -> DataFrame:
        deviation = F.abs(
            F.abs(course_degrees(current_position(), destination) - col("behind")) - 180
        )
        return (
            steps.join(destinations, "area", "left")
            .withColumn("place", explode_outer(candidates))
            .filter(threshold.isNull() | (destination["cases"] >= threshold))
            .withColumns(
                {"km": distance_km(current_position(), destination), "angle": deviation}
            )
            .filter(threshold.isNull() | (score >= threshold))
        )

    step_columns = [*_CASE_COLUMNS, "area", "latitude", "longitude", "speed", "behind"]
    steps = (
        cases.withColumn("speed", step_speed(col("previous"), current_point()))
        .withColumn("behind", course_degrees(current_position(), col("previous")))
        .repartition(
            int(cases.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *_CASE_COLUMNS,
        )
        .withColumn("bar", lit(None).cast("double"))
    )
    for candidates in (F.slice(all_candidates, 1, _INITIAL_CANDIDATES), all_candidates):
        steps = (
            filter_candidates(steps, candidates)
            .groupBy(*step_columns)
            .agg((_ROUNDING_FACTOR * F.max(score)).alias("bar"))
        )
    return (
        filter_candidates(steps, all_candidates)
        .groupBy(*_CASE_COLUMNS)
        .agg(coalesce(best_category, lit(-1)).alias("kind"))
    )

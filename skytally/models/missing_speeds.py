"""Imputation of missing speeds.

The distance covered between polls is a strong but imperfect predictor of speed, because aircraft
climb, turn and taxi. The model therefore learns the median reported speed for each ground state
and band of track-derived speed. Rows without a valid step fall back to the median of their ground
state. Medians minimize absolute error and are robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    grouping,
    lit,
    percentile,
    trim,
    when,
    xxhash64,
)

from skytally.functions.clock import WEEK
from skytally.functions.geo import has_valid_coordinates
from skytally.functions.numbers import clamp, finite_or_null
from skytally.operators.tracks import (
    MAX_SPEED,
    step_speed,
    current_point,
    deduplicate_track_points,
    with_neighbours,
)
from skytally.sources.scratch import materialize

# Speed band width in m/s. With three ground states, this gives at most 123 medians.
BAND_WIDTH = 10

# Minimum number of training examples required to use a band's median.
MIN_EXAMPLES = 5

# Medians are computed from histograms with this many 0.1 m/s bins on either side of 0.
_HISTOGRAM_BINS = 20_000


def estimate_speeds(flights: DataFrame, test_seconds: int = WEEK) -> DataFrame:
    """Return an `estimate` for each row whose `role` is 'missing' or 'test'.

    The latest known speeds are held out as the test set, and the model is trained only on the
    remaining ones. `baseline` is the mean training speed for the row's ground state. The result
    is empty if there are no training rows.
    """
    last_training_time = flights.agg(F.max("timestamp") - test_seconds).first()[0]
    role = (
        when(col("actual").isNull(), "missing")
        .when(col("timestamp") > lit(last_training_time), "test")
        .otherwise("training")
    )
    is_training = col("role") == "training"
    labelled = (
        flights.withColumn("actual", finite_or_null("velocity"))
        .withColumn("role", role)
        .withColumn("example", when(is_training, col("actual")))
        # Include the callsign to distinguish transponders that share a default address.
        .withColumn("sender", xxhash64("icao24", trim("callsign")))
    )

    points = materialize(_points_with_speed_band(labelled), "speed-bands")
    band_medians = (
        _build_speed_histogram(points, "on_ground", "band")
        .groupBy(col("on_ground").alias("state"), col("band").alias("known_band"))
        .agg(_median_speed().alias("band_median"), F.sum("examples").alias("examples"))
        .filter(col("examples") >= MIN_EXAMPLES)
    )
    same_state = col("on_ground").eqNullSafe(col("state"))
    same_band = col("band") == col("known_band")
    median, mean = _ground_state_averages(labelled)
    # Rows with a null timestamp never match, so salt their join key by id to avoid partition skew.
    join_key = when(col("timestamp").isNotNull(), col("sender")).otherwise(
        xxhash64("id")
    )
    return (
        labelled.filter(~is_training & median.isNotNull())
        .withColumn("sender", join_key)
        .join(
            points.select("sender", "timestamp", "band"),
            ["sender", "timestamp"],
            "left",
        )
        .join(broadcast(band_medians), same_state & same_band, "left")
        .select(
            "id",
            "role",
            "actual",
            coalesce("band_median", median).alias("estimate"),
            mean.alias("baseline"),
        )
    )


def _points_with_speed_band(df: DataFrame) -> DataFrame:
    """Return each sender's points, banded by the mean of their inbound and outbound step speeds."""
    by_sender = df.filter(has_valid_coordinates()).withColumn("icao24", col("sender"))
    points = deduplicate_track_points(
        by_sender, "latitude", "longitude", "on_ground", "example"
    )
    inbound, outbound = (
        when(col(step) <= MAX_SPEED, col(step)) for step in ("to", "from")
    )
    speed = coalesce((inbound + outbound) / 2, inbound, outbound)
    return (
        with_neighbours(points)
        .withColumn("to", step_speed(col("previous"), current_point()))
        .withColumn("from", step_speed(current_point(), col("next")))
        .withColumn("band", floor(speed / BAND_WIDTH))
        .select(
            col("icao24").alias("sender"), "timestamp", "band", "on_ground", "example"
        )
    )


def _ground_state_averages(df: DataFrame) -> tuple[Column, Column]:
    """Return the median and mean training speed for each row's ground state.

    States absent from the training data fall back to the overall median and mean.
    """
    # Safe to collect: at most four rows, one per ground state plus the grand total.
    state_stats = (
        _build_speed_histogram(df, "on_ground")
        .rollup("on_ground")
        .agg(
            grouping("on_ground").alias("is_overall"),
            _median_speed().alias("median"),
            (F.sum("total") / F.sum("examples")).alias("mean"),
        )
        .collect()
    )
    median = mean = lit(None).cast("double")
    for stats in sorted(state_stats, key=lambda row: -row.is_overall):
        matches_state = col("on_ground").eqNullSafe(stats.on_ground) | bool(
            stats.is_overall
        )
        median = when(matches_state, stats.median).otherwise(median)
        mean = when(matches_state, stats.mean).otherwise(mean)
    return median, mean


def _build_speed_histogram(df: DataFrame, *group_cols: str) -> DataFrame:
    speed = col("example")
    return (
        df.filter(speed.isNotNull())
        .groupBy(
            *group_cols, floor(clamp(speed * 10, -_HISTOGRAM_BINS, _HISTOGRAM_BINS))
        )
        .agg(
            count("*").alias("examples"),
            F.min(speed).alias("speed"),
            F.sum(speed).alias("total"),
        )
    )


def _median_speed() -> Column:
    return percentile("speed", 0.5, col("examples"))

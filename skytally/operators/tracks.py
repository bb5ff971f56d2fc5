"""Building blocks for reconstructing aircraft tracks.

The data can be heavily skewed by address, because many transponders send a default one. No step
here therefore sorts an aircraft's full history. Rows are first deduplicated to one point per
second, then sorted within each UTC day, which bounds a window partition at 90,000 rows. Runs that
cross midnight are connected afterwards, using at most two rows per aircraft and day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from skytally.functions.clock import DAY, MAX_GAP_SECONDS
from skytally.functions.geo import distance_km
from skytally.functions.numbers import floor_to_multiple
from skytally.operators.picking import min_row_per_key
from skytally.sources.scratch import materialize

# Maximum plausible speed between two positions, in metres per second. Anything faster is a jump.
MAX_SPEED = 400

# Columns that identify a run in `aggregate_run_segments` output. Grouping by them needs no shuffle.
RUN_KEYS = ("icao24", "lane", "run_start")


def deduplicate_track_points(flights: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by aircraft and timestamp, taking `columns` from the row with the smallest id."""
    keys = ["icao24", "timestamp"]
    valid_rows = flights.filter(
        col("icao24").isNotNull() & col("timestamp").isNotNull()
    )
    return min_row_per_key(valid_rows.select("id", *keys, *columns), keys, "id").drop(
        "id"
    )


def daily_track_window() -> WindowSpec:
    """Return the window used by `with_neighbours`. Reusing it on that output needs no shuffle."""
    return Window.partitionBy("icao24", "day").orderBy("timestamp")


def with_neighbours(points: DataFrame) -> DataFrame:
    """Add the aircraft's `previous` and `next` point as structs, and the `day` in epoch seconds.

    A neighbour more than `MAX_GAP_SECONDS` away is null. Points that close to midnight are
    replicated into the adjacent day's partition, so the result matches a window over full histories.
    """
    time = col("timestamp")
    fields = [name for name in points.columns if name != "icao24"]
    days = array(
        floor_to_multiple(time - MAX_GAP_SECONDS, DAY),
        floor_to_multiple(time + MAX_GAP_SECONDS, DAY),
    )

    def get_neighbour(offset: int) -> Column:
        values = {
            name: lead(name, offset).over(daily_track_window()) for name in fields
        }
        within_max_gap = F.abs(values["timestamp"] - time) <= MAX_GAP_SECONDS
        return when(
            within_max_gap,
            struct(*(value.alias(name) for name, value in values.items())),
        )

    return (
        points.withColumn("day", explode(array_distinct(days)))
        .withColumns({"previous": get_neighbour(-1), "next": get_neighbour(1)})
        .filter(col("day") == floor_to_multiple(time, DAY))
    )


def current_point() -> Column:
    """Return the current row's timestamp and position as a struct like `previous` and `next`."""
    return struct("timestamp", "latitude", "longitude")


def step_speed(earlier: Column, later: Column) -> Column:
    """Return the implied speed between two points, in metres per second."""
    return try_divide(
        distance_km(earlier, later) * 1_000, later["timestamp"] - earlier["timestamp"]
    )


def aggregate_run_segments(
    linked_points: DataFrame, is_start: Column, is_end: Column, *aggregates: Column
) -> DataFrame:
    """Split the output of `with_neighbours` into runs, and aggregate one segment per run and day.

    `is_start` must be true for exactly the first point of every run and `is_end` for its last. Each
    segment has the `RUN_KEYS` columns, `first_seen`, `last_seen`, `points` and the `aggregates`.
    """
    return _with_run_start(
        _aggregate_daily_segments(linked_points, is_start, is_end, *aggregates)
    )


def collect_run_paths(
    linked_points: DataFrame, is_start: Column, is_end: Column, *fields: Column
) -> DataFrame:
    """Like `aggregate_run_segments`, but collect each segment's points and `fields` into `path`.

    Each segment also has `run_start`, `run_points` and the `start` and `end` point of its full run.
    These are computed without the paths, so no single task processes all points of a long run.
    """
    path = sort_array(
        collect_list(struct("timestamp", "latitude", "longitude", *fields))
    )
    endpoints = [path[0].alias("start"), element_at(path, -1).alias("end")]
    segments = materialize(
        _aggregate_daily_segments(
            linked_points, is_start, is_end, path.alias("path"), *endpoints
        ),
        "paths",
    )
    complete_runs = segments.filter(isnotnull("lane"))
    partial_runs = segments.filter(isnull("lane"))

    segment_keys = ["icao24", "first_seen"]
    run_window = Window.partitionBy(*RUN_KEYS)
    run_metadata = _with_run_start(partial_runs).select(
        *segment_keys,
        "run_start",
        F.sum("points").over(run_window).alias("run_points"),
        F.min("start").over(run_window).alias("start"),
        F.max("end").over(run_window).alias("end"),
    )
    multi_day_segments = partial_runs.select(*segment_keys, "path").join(
        run_metadata, segment_keys
    )
    return multi_day_segments.union(
        complete_runs.select(
            *segment_keys, "path", "first_seen", "points", "start", "end"
        )
    )


def aggregate_airborne_segments(
    linked_points: DataFrame, *aggregates: Column
) -> DataFrame:
    """Apply `aggregate_run_segments` to airborne runs, which end at a ground point or time gap."""
    return aggregate_run_segments(
        linked_points.filter(~col("on_ground")),
        coalesce("previous.on_ground", lit(True)),
        coalesce("next.on_ground", lit(True)),
        *aggregates,
    )


def _aggregate_daily_segments(
    linked_points: DataFrame, is_start: Column, is_end: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate points per run and day. `opened_at` is null if the run began on an earlier day."""
    time = col("timestamp")
    return (
        linked_points.withColumn(
            "opened_at", F.max(when(is_start, time)).over(daily_track_window())
        )
        .groupBy("icao24", "day", "opened_at")
        .agg(
            F.min(time).alias("first_seen"),
            F.max(time).alias("last_seen"),
            count("*").alias("points"),
            # A complete run gets its own `lane` partition key. Multi-day segments share the null key.
            when(bool_or(is_end), col("opened_at")).alias("lane"),
            *aggregates,
        )
    )


def _with_run_start(segments: DataFrame) -> DataFrame:
    lane_window = Window.partitionBy("icao24", "lane").orderBy("first_seen")
    run_start = F.max("opened_at").over(lane_window)
    return segments.withColumn("run_start", run_start).drop("day", "opened_at")

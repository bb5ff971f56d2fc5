"""Sessionize observations into periods during which an aircraft is continuously seen."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    when,
)

from skytally.functions.clock import MAX_GAP_SECONDS
from skytally.functions.numbers import floor_to_multiple
from skytally.schemas import SESSIONS_SCHEMA


def build_session_fragments(flights: DataFrame) -> DataFrame:
    """Pre-aggregate each aircraft's rows into time buckets too short to contain a session gap.

    This leaves at most 48 rows per aircraft and day, regardless of the number of observations.
    """
    return (
        flights.filter(col("icao24").isNotNull() & col("timestamp").isNotNull())
        .groupBy("icao24", floor_to_multiple("timestamp", MAX_GAP_SECONDS))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            count("*").alias("observations"),
            count_if(~col("on_ground")).alias("airborne_observations"),
        )
        .select(*SESSIONS_SCHEMA.names)
    )


def compute_session_changes(
    fragments: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return the sessions that new fragments create, extend or merge.

    Sessions are keyed by aircraft and `first_seen`. If a stored session's start changes, a
    tombstone for its old key is also returned, marked as `deleted`.
    """
    first_seen = col("first_seen")
    is_new = col("is_new")
    aircraft_window = Window.partitionBy("icao24").orderBy(first_seen, is_new)
    previous_end = F.max("last_seen").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(first_seen - previous_end > MAX_GAP_SECONDS, lit(True))
    merged = (
        fragments.withColumn("is_new", lit(True))
        .unionByName(stored_sessions.withColumn("is_new", lit(False)))
        .withColumn("opens", is_session_start)
        .withColumn(
            "start", F.max(when(col("opens"), first_seen)).over(aircraft_window)
        )
        .groupBy("icao24", "start")
        .agg(
            F.max("last_seen").alias("last_seen"),
            F.sum("observations").alias("observations"),
            F.sum("airborne_observations").alias("airborne_observations"),
            bool_or(is_new).alias("changed"),
            collect_list(when(~is_new, first_seen)).alias("stored_starts"),
        )
    )
    return (
        merged.filter("changed")
        .withColumn("first_seen", explode(array_union(array("start"), "stored_starts")))
        .select(*SESSIONS_SCHEMA.names, (first_seen != col("start")).alias("deleted"))
    )
